"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carequorum.llm import jobs
from carequorum.llm.deobfuscation import PII_PREFILTER_PATTERN
from carequorum.llm.pii import (
    PII_KINDS,
    find_personal_data,
    mask,
    masked,
    find_pii_spans,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import to_sorted_rows, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (0٣１İ\u200b",
    "b.c",
    "@d.e",
    "1.2",
    "256",
    "0000",
    "4111 1111",
    "1111-1111",
    "+1 (555) ",
    " one",
    " TWO ",
    " dot ",
    " at ",
    "[at]",
    "(.)",
    "org",
    " oh",
    " double",
    " triple",
    "-at-",
    "-dot-",
    "&commat;",
    "&period;",
    "%40",
    "%2B",
    " j o",
    " @ x . d e",
    "jo_b",
    "x.org",
]
OBFUSCATED_PII = [
    ("email", "jo [at] mail (dot) example {.} org"),
    ("email", "Jo dot Bloggs AT example DOT org"),
    ("email", "jo @ example.org"),
    ("email", "jо\u200bhn＠ехаmple。org"),
    ("email", "jo-at-my-mail-dot-example-dot-org"),
    ("email", "jo&#64;example&#x2E;org"),
    ("email", "jo&commat;example&period;org"),
    ("email", "jo%40example.org"),
    ("email", "jo @ example . org"),
    ("email", "j o . b @ e x a m p l e . o r g"),
    ("email", "Jo.Bloggs at mail.example.org"),
    ("email", "bloggs84 AT example.org"),
    ("ip", "10[.]0[.]0[.]7"),
    ("ip", "one nine two dot zero dot two dot 44"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one 1111–1111 111 one"),
    ("phone", "plus one (five five five) 010-0199"),
    ("phone", "+1 triple five oh one oh oh one double nine"),
    ("phone", "%2B1 555 010 0199"),
    ("phone", "+49 drei null fünf fünf fünf null eins neun neun"),
    ("phone", "+١ ٥٥٥ ٠١٠ ٠١٩٩"),
]


def reference_pii_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (m, kind)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (m.start(), kind, m.end()) for m, kind in matches if is_valid(kind, m.group())
    ]
    return sorted(spans, key=lambda span: span[0])


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not spans or re.search(PII_PREFILTER_PATTERN, text)


def test_detects_obfuscated_pii_at_original_offsets(spark):
    prefix = "\U0001f600 İ so\xadft one two, see: "
    suffix = "; thanks"
    docs_df = create_documents_df(
        spark,
        [(n, prefix + text + suffix) for n, (_, text) in enumerate(OBFUSCATED_PII)],
    )
    rows = find_personal_data(docs_df).orderBy("doc_id").collect()
    assert [[tuple(span) for span in row.spans] for row in rows] == [
        [(len(prefix), kind, len(prefix + text), True)] for kind, text in OBFUSCATED_PII
    ]
    assert to_sorted_rows(docs_df.select("doc_id", masked("text"))) == [
        (n, f"{prefix}[{kind.upper()}]{suffix}")
        for n, (kind, _) in enumerate(OBFUSCATED_PII)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. Or at home.",
        "It is for sale at example.com now.",
        "Get notes.pdf at example.org, the mp3 at example.org and jo_b at example.org/people.",
        "Buy 3 @ 4 . 5 each, or example.net at example.com.",
        "At one point we stopped at that point and looked at the dot on the map.",
        "Oh, a stay-at-home dot-com founder got a double one day, 5%40 of the time.",
        "un 4111111111111112 dos",
        "Version 1.2.3 of 300.1.2.3",
    ],
)
def test_text_without_pii_is_not_masked(text):
    assert mask(text) == text


def test_indefinite_article_after_number_is_not_parsed_as_digit():
    assert mask("Appelez le +1 555 010 0199 un soir.") == "Appelez le [PHONE] un soir."


def test_overlapping_spans_merge_into_one_mask():
    assert mask("to a@10.0.0.1, +1 555.010.0.199!") == "to [EMAIL], [PHONE]!"


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a@",
        "1",
        "1.",
        "+1",
        " ",
        "one ",
        "a at ",
        "[at]",
        "-.",
        "a-at-b-dot-",
        "-at",
        "a ",
        "a @ b . c d ",
        "a.b at c.org ",
    ],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    assert find_pii_spans(unit * 50_000 + " @, a@b.c")[-1].kind == "email"
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_rows_without_pii_are_unchanged(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert [row.spans for row in find_personal_data(docs_df).collect()] == [[]] * len(
        rows
    )
    assert to_sorted_rows(docs_df.select("doc_id", masked("text"))) == to_sorted_rows(
        docs_df.select("doc_id", "text")
    )


def test_job_counts_and_hashes_spans(spark, medium_data):
    expected = []
    for doc_id, text, *_ in read_table_rows(medium_data, "documents"):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in reference_pii_spans(text)
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *map(serialized_spans.count, PII_KINDS), digest, serialized_spans)
        )
    assert to_sorted_rows(jobs.personal_data(spark, medium_data)) == expected
