"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text and again on its normalised form (see ``deobfuscation``). Spans
from the second pass are mapped back to the source, so masking covers the whole obfuscated value.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from carequorum.llm.batches import map_texts
from carequorum.llm.deobfuscation import PII_PREFILTER_PATTERN, NormalisedText

PII_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds only skip start positions that cannot match, keeping long runs linear in time.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_SPAN_FIELDS = {
    "start": pa.int64(),
    "kind": pa.string(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}
_SPANS_SCHEMA = (
    "array<struct<start: long, kind: string, end: long, disguised: boolean>>"
)


class Span(NamedTuple):
    """A PII match covering code points ``start <= i < end`` of the source text."""

    start: int
    kind: str
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, spans)`` row per input row, including duplicates and null ids.

    Spans are sorted by start and then in ``PII_KINDS`` order. Spans of different kinds may overlap.
    Null or empty text has no spans. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select(
        "doc_id",
        map_texts("text", lambda: _find_spans_batch, _SPANS_SCHEMA).alias("spans"),
    )


def masked(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged into one placeholder, labelled with the kind of the first span.
    """
    return when(isnotnull(text), map_texts(text, lambda: _mask_batch, "string"))


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in the raw text, plus any found only after normalisation."""
    spans = [Span(start, kind, end, False) for kind, start, end in _detect(text)]
    normalised = NormalisedText(text)
    if normalised.text != text:
        raw_spans = {span[:3] for span in spans}
        for kind, *bounds in _detect(normalised.text):
            start, end = normalised.source_span(*bounds)
            if (start, kind, end) not in raw_spans:
                spans.append(Span(start, kind, end, True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def mask(text: str) -> str:
    parts, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield valid leftmost non-overlapping matches per kind; invalid matches are not retried."""
    if "@" in text:
        yield from (("email", *match.span()) for match in _EMAIL.finditer(text))
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            matches = pattern.finditer(text)
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match.group())
            )


def _is_valid_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = _DIGIT.findall(match)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 10 <= len(_DIGIT.findall(match)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_valid_ipv4),
    ("card", _CARD, _is_valid_card),
    ("phone", _PHONE, _is_valid_phone),
)


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    candidate_flags = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist()
    spans = (
        find_pii_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_flags)
    )
    return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))


def _mask_batch(texts: pa.Array) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
    masked_texts = pa.array(
        map(mask, texts.filter(is_candidate).to_pylist()), texts.type
    )
    return pc.replace_with_mask(texts, is_candidate, masked_texts)
