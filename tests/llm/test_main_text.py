"""Tests for article extraction across page layouts. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from colophon.llm import queries
from colophon.llm.main_text import (
    extract_main_text,
    extract_article_text,
    smooth,
    upper_cluster_mask,
)
from tests.helpers import to_multiset, make_df, read_stored_rows
from tests.llm.corpora import TextGenerator

_TEXT_GENERATOR = TextGenerator()
TITLE = "A day on the river"
PARAGRAPHS = [_TEXT_GENERATOR.text(count) for count in (2, 40, 25, 1, 50, 3)]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "start": "".join(f"<p>{text}" for text in PARAGRAPHS[:3]),
    "rest": "".join(f"<p>{text}" for text in PARAGRAPHS[3:]),
    "divs": "".join(f'<div class="t">{text}</div>' for text in PARAGRAPHS),
    "breaks": "<br><br>".join(PARAGRAPHS),
    "links": "<ul>"
    + "".join(f'<li><a href="/">{word}</a>' for word in _TEXT_GENERATOR.words(7))
    + "</ul>",
    "blurb": _TEXT_GENERATOR.text(12),
    "remarks": "".join(
        f"<div><b>Kim</b><p>{_TEXT_GENERATOR.text(35)}</p></div>" for _ in range(5)
    ),
    "form": "<form><p>Join our list today.</p><label>Mail</label><input><button>Go</button></form>",
}
FRAGMENTS = "<p> </p> <td> <li> </div> <div> <h1> <a> <![x <![ <! & > x <".split()
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>{title}"
    "</header>{start}<aside>{blurb}</aside>{rest}<footer>{blurb}</footer></article>"
    '<section id="comments"><article>{remarks}</article></section></main><footer>{blurb}</footer>',
    "named": '<div class="cookieNotice">{blurb}</div><div class="page has-sidebar">'
    '<div class="post">{title}{start}<div class="ad-slot">{blurb}</div>{rest}{form}</div>'
    '<div class="comment-list">{remarks}</div><div id="sidebar"><p>{blurb}</p>{links}</div></div>',
    "unnamed": "<div>{links}</div><div>{blurb}</div><div><div>{title}{body}</div>"
    "<div>{remarks}</div><div><p>{blurb}</p>{links}</div></div><div>{blurb}</div>",
    "headline apart": "<div>{links}</div><div>{title}<div>{divs}</div>{links}</div>"
    "<div>{blurb}</div>",
    "sections": "{links}<div>{title}<section>{start}</section><section>{rest}</section></div>"
    "{links}",
    "table": "<table><tr><td>{links}<td>{title}{breaks}<td>{blurb}{links}<tr><td>{blurb}</table>",
    "flat": "{links}{title}{body}{links}<div>Made by hand.</div>",
    "wrapped in a form": "<form>{links}<div>{title}{body}</div><div>{blurb}</div></form>",
    "invisible parts": "<article>{title}<script>a='<p>{blurb}</p>'</script><!-- {blurb} -->{body}"
    '<p hidden>{blurb}</p><div style="display: none"><p>{blurb}</div><svg><text>x</text></svg>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>"
    )

    assert extract_article_text(head + LAYOUTS[layout].format(**PARTS)).split("\n") == [
        TITLE,
        *PARAGRAPHS,
    ]


def test_decodes_html_entities_and_normalizes_whitespace():
    page = (
        "<p> Fish &amp;\n\t<b>chi</b>ps&#33; &lt;p&gt; <a href=x>caf&eacute;</a> </p>"
    )

    assert extract_article_text(f"{page}<p></p><p>Two") == "Fish & chips! <p> café\nTwo"


def test_smoothing_closes_gaps_and_blurs_edges():
    ratios = np.array([1, 2, 1, 1, 90, 80, 2, 95, 85, 1, 1, 2, 1.0])

    assert np.flatnonzero(upper_cluster_mask(ratios)).tolist() == [4, 5, 7, 8]
    assert np.flatnonzero(upper_cluster_mask(smooth(ratios, 1.0))).tolist() == [
        3,
        4,
        5,
        6,
        7,
        8,
        9,
    ]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    assert "  " not in extract_article_text("".join(fragments))


def test_handles_edge_case_rows(spark):
    cases = [(None, ""), ("", ""), ("<nav>Home</nav>", ""), ("plain 😀", "plain 😀")]
    cases += [
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>Go on." * 30_000, "\n".join(["Go on."] * 30_000)),
    ]
    cases += [(f"a&#{'9' * 5000};", "a\ufffd"), cases[3]]
    rows = [(None, None, page, "clash") for page, _ in cases]

    result_df = extract_main_text(
        make_df(spark, rows, "page_id long, url string, html string, text string")
    )

    assert to_multiset(result_df) == Counter(
        (None, None, text, len(text)) for _, text in cases
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for row in read_stored_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        expected[row["page_id"]] = "\n".join(filter(None, blocks))

    articles_df = queries.page_articles(spark, sample_dir)

    assert dict(articles_df.select("page_id", "text").collect()) == expected
