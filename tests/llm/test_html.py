"""Tests for HTML extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyglass.llm import queries
from tallyglass.llm.html_blocks import parse_page
from tallyglass.llm.html_extraction import Extractor
from tallyglass.llm.html_layout import Layout
from tallyglass.llm.min_cut import find_source_side
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import prose, read_stored_rows, with_clashing_columns

A, B, C = (f"{prose(seed, 40)}." for seed in range(3))
COMMENT_TEXT = f"{prose(9, 50)}."
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
BODY = f"<p>{A}</p><p>Yes</p><h2>Part</h2><p>{B}</p>"
ARTICLE = ["Title", A, "Yes", "Part", B]
COMMENTS_HTML = f"<div><div>Kim</div><p>{COMMENT_TEXT}</p></div>" * 6

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>
        <header><h1>Title</h1></header>{BODY}<footer>Filed under</footer></article>
        <section id=comments><article><p>{COMMENT_TEXT * 9}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer>{COMMENT_TEXT}</footer>""",
    "named divs": f"""<div class=cookieNotice><p>{COMMENT_TEXT}</p></div><div class="wrap has-sidebar">
        <div class="post tag-ads"><h1><a href=/t>Title</a></h1><div class=entry-content>{BODY}</div>
        <div class=comment-body><p>{COMMENT_TEXT}</p></div></div><div id=sidebar>{COMMENT_TEXT}</div></div>""",
    "nameless divs": f"""<div>{MENU}</div><div><p>{COMMENT_TEXT}</p></div><div><h1>Title</h1>{BODY}</div>
        <div><h3>Six remarks</h3>{COMMENTS_HTML}</div><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td>Buy now.<tr><td>Imprint</table>",
    "inserts": f"""<article><h1>Title</h1><p>{A}</p><div class="ad-slot"><p>{COMMENT_TEXT}</p></div>
        <p>Yes</p><form><p>Sign up.</p><button>Go</button></form><h2>Part</h2><p>{B}</p>
        {MENU}<p hidden>{COMMENT_TEXT}</p></article>""",
    "wrapped in a form": f"<form>{MENU}<div><h1>Title</h1>{BODY}</div></form>",
    "misleading wrapper": f"<div class=content-sidebar><div><h1>Title</h1>{BODY}</div>{MENU}</div>",
    "unclosed": f"<nav>{MENU}<article><h1>Title</h1><p><b>{A}<br><p>Yes<h2>Part</h2><P>{B}",
    "sections": f"""<div>{MENU}</div><div><h1>Title</h1><section><p>{A}</p><p>Yes</p></section>
        <section><h2>Part</h2><p>{B}</p></section></div><div>Imprint</div>""",
    "line breaks": f"<div>{MENU}</div><div><h1>Title</h1>{A}<br><br>Yes<h2>Part</h2>{B}</div>",
    "site header in the wrapper": f"""<div id=main><header><h1>Site</h1><p>Daily news.</p></header>
        <div><h2>Title</h2>{BODY}</div></div>""",
    "nameless inserts": f"<div><h1>Title</h1><div>By Kim</div>{BODY}<div>Advertisement</div>",
    "paragraphs as divs": f"{MENU}<div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><p>Imprint",
    "split by an advert": f"""{MENU}<div class=x1><h1>Title</h1><p>{A}<p>Yes</div><p><a href=/>Buy
        <div class=x1><h2>Part</h2><p>{B}</div><div class=x2><h4>About</h4><p>{C}</div>""",
    "parts under the headline": f"""<div>{MENU}</div><div><h1>Title</h1><div><p>{A}<p>Yes</div>
        <h2>Part</h2><div>{B}</div><div>{COMMENTS_HTML}</div></div><div><p>{C}</div>""",
    "flat": f"<nav>{MENU}</nav><h1>Title</h1>{BODY}<footer>{C}</footer>",
    "only article in a wrapper": f"<div class=sidebar-left><article><h2>Title</h2>{BODY}",
    "remarks in the article": f"<article><h1>Title</h1>{BODY}<div>{COMMENTS_HTML}</div></article>",
    "misleading class": f"""<div><h3>About</h3><p>{COMMENT_TEXT}</p></div>
        <article class="post comments-open"><h2>Title</h2>{BODY}</article>""",
    "unclosed link": f"<a href=/>Home<article><h1>Title</h1>{BODY}</article>{MENU}",
    "unclosed link before divs": f"<a href=/>Home<div><h1>Title</h1>{BODY}</div>",
    "nested articles": f"""<article><h1>Title</h1>{BODY}<section><h2>Comments</h2>
        <article><p>{COMMENT_TEXT * 9}</p></article></section></article>""",
    "nested articles in a list": f"""<article><h1>Title</h1>{BODY}<section><h2>Two views</h2><ol>
        {f"<li><article><h4>Kim</h4><p>{COMMENT_TEXT}</p></article>" * 2}</ol></section></article>""",
    "named sections in the article": f"""<article><h1>Title</h1>{BODY}
        <div class=newsletter><h3>Stay in touch</h3><p>{COMMENT_TEXT}</p></div>
        <section id=comments><h2>Comments</h2><p>{COMMENT_TEXT}</p></section>
        <section id=discussion><h2>Discussion</h2>{COMMENTS_HTML}</section></article>""",
}


@pytest.fixture(scope="module", params=["untrained", "trained"])
def extractor(request, spark, medium_data):
    pages = spark.read.parquet(f"{medium_data}/pages.parquet")
    return Extractor.fit(pages) if request.param == "trained" else Extractor()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    assert extractor.main_text(LAYOUTS[layout]).split("\n\n") == ARTICLE


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize(
    "name", ["side-effects", "legal-background", "discussion", "related-work"]
)
def test_keeps_article_sections_with_boilerplate_like_names(extractor, tag, name):
    heading = name.replace("-", " ").title()
    section = f"<{tag} id={name}><h2>{heading}</h2><p>{C}</{tag}>"
    page = f"<article><h1>Title</h1>{BODY}{section}</article>"
    assert extractor.main_text(page).split("\n\n") == [*ARTICLE, heading, C]


@pytest.mark.parametrize(
    "steps",
    [
        "<div><h4>Step 1</h4><p>{}</p></div><div><h4>Step 2</h4><p>{}</p></div>",
        "<ol><li><h4>Step 1</h4><p>{}</p><li><h4>Step 2</h4><p>{}</p></ol>",
        "<ul><li><b>Step 1</b><p>{}</p><li><b>Step 2</b><p>{}</p></ul>",
        "<p>Step 1</p><p><a href=/x>{}</a></p><p>Step 2</p><p><a href=/y>{}</a></p>",
    ],
)
def test_keeps_article_steps_and_linked_paragraphs(extractor, steps):
    page = f"{MENU}<article><h1>Title</h1><p>{A}</p>{steps.format(B, C)}</article>"
    assert extractor.main_text(page).split("\n\n") == [
        "Title",
        A,
        "Step 1",
        B,
        "Step 2",
        C,
    ]


def generate_random_page(rng: random.Random) -> tuple[str, set[str]]:
    """Return a page built from random templates and the text blocks of its article."""
    article_blocks = set()

    def render(template: str, is_content: bool = False) -> str:
        def fill_placeholder(match: re.Match) -> str:
            n_words = rng.randint(15, 90) if match[0] == "@" else rng.randint(3, 5)
            text = prose(rng.getrandbits(32), n_words) + "." * (match[0] == "@")
            article_blocks.update([text] * is_content)
            return text

        return re.sub("[@~]", fill_placeholder, template)

    content = ["<p>@</p>", "<h2>~</h2><p>@</p>", "<ul><li>~<li>~</ul>"]
    content += ["<blockquote><p>@</blockquote>"]
    content += [
        "<section id=social-history><h2>~</h2><p>@</section>",
        "<div><h3>~</h3><p>@</div>",
    ]
    content += ["<figure><figcaption>~</figure>", "<dl><dt>~<dd>@<dt>~<dd>@</dl>"]
    boilerplate = [
        "<div class=ad-unit><p>@</div>",
        "<aside><p>@</aside>",
        "<div class=share>~</div>",
    ]
    boilerplate += [
        f"<div class=related-posts><h3>~</h3>{MENU}</div>",
        "<form><p>@</form>",
    ]
    leading = [*boilerplate, f"<nav>{MENU}</nav>", f"<div>{MENU}</div>"]
    leading += ["<div class=cookie-bar>@</div>"]
    trailing = [
        *leading,
        "<footer>@</footer>",
        "<div id=sidebar><h3>~</h3><p>@</div>",
        "<div>~</div>",
    ]
    trailing += ["<div><h3>~</h3>" + "<div><div>~</div><p>@</div>" * 4 + "</div>"]
    body = [render(part, True) for part in rng.choices(content, k=rng.randint(1, 6))]
    body += map(render, rng.choices(boilerplate, k=rng.randint(0, 2)))
    tag = rng.choice(["article", "div", "main"])
    attrs = rng.choice(["", " class=post"])
    page = [*map(render, rng.choices(leading, k=2)), f"<{tag}{attrs}>"]
    page += [
        render("<h1>~</h1><p>@</p>", True),
        *rng.sample(body, len(body)),
        f"</{tag}>",
    ]
    return "".join([*page, *map(render, rng.choices(trailing, k=3))]), article_blocks


def block_accuracy(extractor: Extractor, seed: int) -> tuple[float, float]:
    rng = random.Random(seed)
    pages = (generate_random_page(rng) for _ in range(300))
    results = [
        (set(extractor.main_text(page).split("\n\n")), expected)
        for page, expected in pages
    ]
    true_positives = sum(len(actual & expected) for actual, expected in results)
    return tuple(
        true_positives / sum(map(len, block_sets)) for block_sets in zip(*results)
    )


def test_precision_and_recall_on_random_pages(extractor):
    assert min(block_accuracy(extractor, seed=1)) > 0.97


def test_keeps_article_lists_blockquotes_and_tables(extractor):
    page = f"""{MENU}<div><h1>Title</h1><p>{A} <a href=/s>Source</a></p><ul><li>One<li>Two</ul>
        <blockquote><p>{C}</p></blockquote><table><tr><td>1<td>2</table></div>"""
    expected = ["Title", f"{A} Source", "One", "Two", C, "1", "2"]
    assert extractor.main_text(page).split("\n\n") == expected


def test_keeps_all_top_level_div_paragraphs(extractor):
    page = f"<div>{MENU}</div><div>{A}</div><div>{B}</div><div>{C}</div><div class=z>Imprint.</div>"
    assert extractor.main_text(page).split("\n\n") == [A, B, C]


def test_keeps_negatively_scored_block_between_content_blocks():
    page = f"<div><h1>Title</h1><p>{A}</p><p>See <a href=/r>the report</a> too</p><p>{B}</p></div>"
    features = Layout(parse_page(page)).features()[2]
    assert (
        sum(weight * value for weight, value in zip(Extractor().weights, features)) < 0
    )
    assert "See the report too" in Extractor().main_text(page)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33; &#x1F600;&nbsp;\n <i>c</i>d<br>e",
            ["a &lt; b! 😀 cd e"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script>a<style>p{}</style><!-- <p>b -->",
            ["a"],
        ),
        ("<p title='a>b' class=\"c\">1 < 2</p></div></p>3", ["1 < 2", "3"]),
        (
            "a<svg><text>b</text></svg><svg/>c<span style='display: none'>d</span>",
            ["ac"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("a<p class='never closed", ["a"]),
        pytest.param(
            "&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"], id="long reference"
        ),
    ],
)
def test_parses_edge_case_markup_into_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values())))
    )
)
def test_strips_tags_from_malformed_html(fragments):
    assert "<" not in Extractor().main_text("".join(fragments))


@settings(deadline=None)
@given(
    st.lists(st.integers(-5, 5), min_size=6, max_size=6),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 4))),
)
def test_finds_min_cut_with_smallest_source_side(node_weights, edges):
    def cost(sides):
        cut_capacity = sum(capacity for a, b, capacity in edges if sides[a] != sides[b])
        return cut_capacity - sum(
            weight for weight, side in zip(node_weights, sides) if side
        ), sum(sides)

    assert tuple(find_source_side(node_weights, edges)) == min(
        product([False, True], repeat=6), key=cost
    )


def test_handles_edge_case_pages(spark):
    long_case = (
        "<article>" + f"<p>{A}</p><div class=ad>x</div>" * 20_000,
        "\n\n".join([A] * 20_000),
    )
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("<div>" * 50_000 + A, A),
        long_case,
    ]
    rows = [*enumerate(cases), (3, cases[3]), (None, cases[3])]
    pages = with_clashing_columns(
        make_df(spark, "page_id long, html string", [(n, c[0]) for n, c in rows])
    )
    result = Extractor.fit(pages).extract(pages.withColumn("text", pages.page_id))
    assert_rows(result.select("page_id", "text"), [(n, case[1]) for n, case in rows])
    assert Extractor.fit(pages.limit(0)).extract(pages.limit(0)).isEmpty()


def test_query_returns_article_element_text(spark, medium_data):
    def extract_article(markup):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return (text := "\n\n".join(filter(None, blocks))), len(text)

    pages = read_stored_rows(medium_data, "pages", "page_id", "url", "html")
    assert_rows(
        queries.main_texts(spark, medium_data),
        [(n, url, *extract_article(m)) for n, url, m in pages],
    )
