"""Tests for main-text extraction on sample and hand-written pages. All pages are synthetic."""

import random
import re
from html import unescape
from itertools import product

import pytest

from screenline.llm.corpus import read_table
from screenline.llm.pages import MainTextExtractor
from screenline.llm.pages.dom import Forest
from screenline.llm.pages.extraction import decode_node_labels
from screenline.llm.pages.layouts import Layout
from screenline.llm.queries import main_texts
from tests.llm import samples
from tests.llm.samples import normalise_rows, table

PAGES_SCHEMA = "page_id long, html string"
TITLE = "Otters return to the river"
FIRST = "After thirty years, otters have been seen below the mill again. Volunteers counted six."
SECOND = "The water is cleaner than at any time since records began, and the fish came back first."
READER_COMMENT = "I walk there every morning and have never seen one, so I find all this hard to believe."
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a>About</a></li></ul>'
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"

SAMPLE_PAGES = {
    "semantic": f"""<header><h2>Daily Example</h2><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><section id="comments"><h3>Comments</h3><article><p>{READER_COMMENT}</p></article>
        </section></main><aside><p>{READER_COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    "named_divs": f"""<div class="cookie-banner"><p>We use cookies. {READER_COMMENT}</p><button>OK</button>
        </div><div id="topNav">{MENU_HTML}</div><div class="wrap"><div class="post-body">{ARTICLE_HTML}</div>
        <div class="comment"><b>Sam</b><p>{READER_COMMENT}</p></div></div><div id="foot">Imprint</div>""",
    "bare_divs": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML} 2024 Example</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a>Terms</a> | <a>Privacy</a></table>",
    "intruders": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class="ad-slot">
        Buy now, pay later.</div><p>{SECOND}</p><form><label>Your address</label><input><button>Join
        </button></form><div class="comments"><p>{READER_COMMENT}</p></div><footer>Filed under nature
        </footer><p hidden>{READER_COMMENT}</p></article>""",
    "wrapped_in_a_form": f"<form><nav>{MENU_HTML}</nav><div id='content'>{ARTICLE_HTML}</div></form>",
    "nothing_else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark, corpus):
    return MainTextExtractor.fit(read_table(spark, corpus, "pages"))


def all_text(html):
    forest = Forest([html])
    return forest.texts([True] * len(forest.tags))[0]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a <b>b</b><i>c</i>\n <a>d</a><p>e<br>f</div></p>g", "a bc d\ne\nf\ng"),
        (
            "<P title='>'>&lt;b&gt; &amp;amp; &#x1F600;&nbsp;&copy 1 < 2",
            "<b> &amp; 😀 © 1 < 2",
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT><style>p{}</style>a<!-- <p> -->b<svg/>c",
            "abc",
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><!-- never closed <p>d", "a\nb\nc"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("&#" + "9" * 5000 + ";<a href='", "\ufffd"),
    ],
    ids=["blocks", "references", "invisible", "implied_ends", "deep", "broken"],
)
def test_converts_html_to_plain_text_blocks(html, text):
    assert all_text(html) == text


@pytest.mark.parametrize("seed", range(20))
def test_decoding_finds_optimal_consistent_labelling(seed):
    rng = random.Random(seed)
    parents = [rng.randrange(n or 1) for n in range(9)]
    log_odds = [rng.gauss(0, 2) for _ in range(9)]
    labellings = product((False, True), repeat=9)
    consistent = [
        mask
        for mask in labellings
        if all(mask[parent] >= label for label, parent in zip(mask, parents))
    ]
    best = max(
        consistent,
        key=lambda mask: sum(
            score for score, selected in zip(log_odds, mask) if selected
        ),
    )
    assert decode_node_labels(parents, log_odds) == list(best)


@pytest.mark.parametrize("layout", SAMPLE_PAGES)
def test_extracts_article_from_unseen_layouts(extractor, layout):
    assert extractor.main_texts([SAMPLE_PAGES[layout]]) == [
        f"{TITLE}\n{FIRST}\n{SECOND}"
    ]


def test_extracts_exact_text_from_most_held_out_layouts(extractor):
    layouts = [Layout(seed) for seed in range(10_000, 10_500)]
    texts = extractor.main_texts([layout.html for layout in layouts])
    exact_matches = sum(
        text == layout.main_text for text, layout in zip(texts, layouts)
    )
    assert exact_matches >= 0.85 * len(layouts)


def test_batch_extraction_matches_single_page_extraction(extractor):
    pages = [None, *(Layout(seed).html for seed in range(20_000, 20_030)), ""]
    assert extractor.main_texts(pages) == [
        extractor.main_texts([page])[0] for page in pages
    ]
    assert extractor.main_texts([]) == []


def test_handles_edge_case_rows(spark, extractor):
    long_html = f"<nav>{MENU_HTML}</nav><article><h1>{TITLE}</h1>{f'<p>{FIRST}' * 20_000}</article>"
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (None, long_html),
        (None, long_html),
    ]
    result = extractor.extract(
        samples.with_conflicting_columns(
            table(spark, pages, PAGES_SCHEMA), "text", "draw"
        )
    )
    long_row = (None, "\n".join([TITLE, *[FIRST] * 20_000]))
    assert normalise_rows(result.select("page_id", "text")) == [
        (1, ""),
        (2, ""),
        (3, ""),
        long_row,
        long_row,
    ]
    samples.assert_columns_preserved(result, "draw")


def test_handles_empty_input(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    assert MainTextExtractor.fit(empty_df, layouts=10).extract(empty_df).collect() == []


def test_query_returns_article_text_for_each_sample_page(spark, corpus):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_table(spark, corpus, "pages").collect()
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert normalise_rows(main_texts(spark, corpus)) == normalise_rows(expected)
