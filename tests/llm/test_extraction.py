"""All sites and pages in these tests are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carequorum.llm import jobs
from carequorum.llm.extraction import extract_main_text
from carequorum.llm.markup import CLOSE, LEAF, OPEN, tokenize
from carequorum.llm.templates import Skeleton, main_text, compute_page_votes
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df, to_sorted_rows, read_table_rows

# No tag or class name here identifies the article, so it must be inferred by comparing pages.
NESTED_DIV_LAYOUT = """
<div class=a1><a href=/>Home</a> Welcome to {boilerplate}</div>
<div class=b{number}><div class=c>{advert}</div>
  <div class=d><h1>{title}</h1><div class=e>Pass this on</div>{paragraphs}<p>Sign up today</div>
  <div class=f>{remarks}</div>
</div><div class=g>All rights reserved</div>"""
TABLE_LAYOUT = """
<table><tr><td>{boilerplate}<td><h1>{title}</h1>{paragraphs}<td>{advert}</table>Imprint"""
INLINE_BOILERPLATE_LAYOUT = """
<div class="page sidebar-left"><div class=k>{boilerplate}</div><div class=m><h1>{title}</h1>
{paragraphs}<div class=n>{advert}</div>{remarks}<ul><li><a href=/>{advert}</a></ul></div></div>"""
WRAPPED_PARAGRAPHS_LAYOUT = (
    "<div class=o>{advert}</div><h1>{title}</h1>{boxes}<div class=q>Imprint</div>"
)
NO_CONTAINER_LAYOUT = "<div class=r>{advert}</div><h1>{title}</h1>{paragraphs}<div class=s>{remarks}</div>Bye"
ARTICLE_TAG_LAYOUT = (
    "<div>{advert}</div><article><h1>{title}</h1><div>{paragraphs}</div>{remarks}"
)
LAYOUTS = [
    NESTED_DIV_LAYOUT,
    TABLE_LAYOUT,
    INLINE_BOILERPLATE_LAYOUT,
    WRAPPED_PARAGRAPHS_LAYOUT,
    NO_CONTAINER_LAYOUT,
    ARTICLE_TAG_LAYOUT,
]
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> <b> </b> <!-- < x &#0; "'.split()


def create_pages_df(spark, rows):
    pages_df = create_df(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(pages_df.coalesce(2))


def generate_site_pages(layout, page_ids):
    """Yield ``(page_id, html, article)``. A third of the articles share a line; 1 in 20 is tiny."""
    for n in page_ids:
        blocks = [
            generate_text((n, part), 40 if n % 20 else 1) for part in range(n % 4 + 1)
        ]
        blocks += ["A line that many quote."] * (n % 3 == 0)
        comments = (
            f"<div class=h><b>Al</b><p>{generate_text((n, -k), 50)}</div>"
            for k in range(1, n % 7)
        )
        page = layout.format(
            number=n,
            boilerplate=generate_text("fixed", 300),
            advert=generate_text((n, "advert"), 12),
            title=f"Title {n}",
            paragraphs="".join(f"<p>{block}</p>" for block in blocks),
            boxes="".join(f"<div class=p>{block}</div>" for block in blocks),
            remarks="".join(comments),
        )
        yield n, page, "\n\n".join([f"Title {n}", *blocks])


def test_templates_extract_article_without_semantic_markup(spark, either_plan):
    sites = {
        h: generate_site_pages(layout, range(30 * h, 30 * h + 30))
        for h, layout in enumerate(LAYOUTS)
    }
    rows = [
        (n, f"https://{h}.example/{n}", *rest) for h in sites for n, *rest in sites[h]
    ]
    extracted_df = extract_main_text(create_pages_df(spark, [row[:3] for row in rows]))
    assert to_sorted_rows(extracted_df) == [(n, url, text) for n, url, _, text in rows]


def test_class_crossing_its_enclosing_class_is_not_nested():
    keys = [0, 10, 20, 11, 21, 30, 31, 30, 31, 1]
    page = Skeleton([OPEN, *[LEAF] * 8, CLOSE], keys, [0] * 10, [0] * 10)
    votes = compute_page_votes(page, {key: key // 10 for key in keys}, ())
    nested = {vote.class_id: vote.is_nested for vote in votes}
    assert nested == {0: True, 1: True, 2: False, 3: True}


@pytest.mark.parametrize(
    "page, text",
    [
        ("a < b &amp;&#x41;&nbsp;\n c&lt;p&gt; &am", "a < b &A c<p> &am"),
        (
            "<P title='>'>un<B>bro</b>ken<br>line<br> <br>a<p>b",
            "unbroken line\n\na\n\nb",
        ),
        ("<title>t</title><script>x='</p>'</script><!-- <p>c --><p>a<style>p{}", "a"),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            "<p>a</div></i><p hidden>b<p>c<button>d</button><div id=cookie-bar>e",
            "a\n\nc",
        ),
        (
            "<div>longer text</div><article><header><h1>T</header><ul><li>a<li>b</ul>",
            "T\n\na\n\nb",
        ),
        (
            "<h1>T</h1><div id=x><p>a long story</div><div id=y>ad</div>",
            "T\n\na long story",
        ),
        ("<ul><li><a href=/>Home</a></ul><p><a href=/>A link</a>", "A link"),
        ("<article><p>a</p><section class=comments><p>first!</section></article>", "a"),
        ("<form><div class=has-sidebar><main><p>a</main></div></form>", "a"),
    ],
)
def test_extracts_main_text_without_template(page, text):
    assert main_text(tokenize(page), {}, ()) == text


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tokenize_balances_tags_for_any_markup(fragments):
    tokens = tokenize("".join(fragments))
    depth = 0
    for token in tokens[:-1]:
        depth += (token.kind == OPEN) - (token.kind == CLOSE)
        assert depth > 0
    assert depth == 1 and isinstance(main_text(tokens, {}, ()), str)


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, None, "<p>No address", "No address"),
        (2, "not a url", None, ""),
        (3, "http://odd.example", "", ""),
        (4, "http://odd.example", "<div>" * 20_000 + long_text, long_text),
        (5, "http://odd.example", f"&#{'9' * 5000};", "\ufffd"),
        (None, "http://odd.example", "<p>No id", "No id"),
        *[
            (
                6,
                "http://copies.example",
                "<nav>Menu</nav><p>The only story",
                "The only story",
            )
        ]
        * 9,
        *(
            (n, "//ads.example", f"<div>Buy {n}</div><article>Same", "Same")
            for n in range(7, 15)
        ),
    ]
    extracted_df = extract_main_text(create_pages_df(spark, [row[:3] for row in rows]))
    expected_df = create_pages_df(spark, [(n, url, text) for n, url, _, text in rows])
    assert to_sorted_rows(extracted_df) == to_sorted_rows(
        expected_df.select("page_id", "url", "html")
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_job_extracts_every_article(spark, medium_data):
    expected = []
    for page_id, url, page in read_table_rows(medium_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page).group(1)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_rows(jobs.page_texts(spark, medium_data)) == expected
