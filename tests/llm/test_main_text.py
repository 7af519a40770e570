"""Tests for main-text extraction. The pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, table
from tests.support import assert_same_rows
from tripflow.llm import main_text, queries
from tripflow.llm.boosting import BoostedTrees
from tripflow.llm.dom import Forest
from tripflow.llm.page_layouts import generate_layout_examples
from tripflow.llm.tables import read_table

FIRST, SECOND, OTHER = (f"{prose(45, seed)}." for seed in range(3))
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>Yes.</p>"
)
ARTICLE_TEXT = f"A title\n{FIRST}\nPart two\n{SECOND}\nYes."
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a><li><a href=/a>About</a></ul>"
COMMENTS = f"<div class=comment><b>Reader</b><p>{OTHER}</p></div>" * 8
HTML_FRAGMENTS = (
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a>",
    "<span hidden>",
    "</span>",
    "<!--",
    *"<x'> ",
)
LAYOUTS = {
    "semantic": f"<header><p>The site</p><nav>{LINKS}</nav></header>"
    f"<main><article>{ARTICLE_HTML}</article><section id=comments>{COMMENTS}</section></main>"
    f"<aside><p>{OTHER}</aside><footer>Legal</footer>",
    "named": f"<div class=cookieBanner><p>{OTHER}<button>OK</button></div>"
    f"<div id=menu>{LINKS}</div><div class='wrap has-sidebar'>"
    f"<div class=post-body>{ARTICLE_HTML}<div class=ad-slot>Buy it</div></div>"
    f"<div class=sidebar><p>{OTHER}</p></div></div><div class=comments>{COMMENTS}</div>",
    "unnamed": f"<div class=x1>{LINKS}</div><div class=x2>{ARTICLE_HTML}</div>"
    f"<div class=x3>{LINKS}<p>All rights reserved.</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}</table><form><label>Mail</label><input></form>",
    "clutter inside": f"<article>{ARTICLE_HTML}<aside><p>{OTHER}</p></aside><p hidden>{OTHER}</p>"
    f"<form><p>Get our letter</p><input></form><div id=comments>{COMMENTS}</div></article>",
    "bare": ARTICLE_HTML,
    "names run together": f"<div id=topnav>{LINKS}</div><div id=maincontent>{ARTICLE_HTML}"
    f"<div class=cookiebar>{OTHER}</div><div class=adslot>Buy the best shoes in town.</div>"
    f"<div class=commentlist><p>{OTHER}</p></div></div>",
    "roles": f"<div role=main>{ARTICLE_HTML}<div role=dialog><p>{OTHER}</p></div>"
    f"<div role=alertdialog><p>{OTHER}</p></div><div role=menubar>{LINKS}</div></div>",
    "linked headings": f"<header><h1><a href=/>The site</a></h1></header>"
    f"<nav>{LINKS}</nav><article>"
    + re.sub(r"(<h\d>)([^<]*)", r"\1<a href=#here>\2</a>", ARTICLE_HTML)
    + "</article><aside><h2><a href=/more>More stories</a></h2></aside>",
}


def extract_texts(*pages):
    return main_text.main_texts(pages, main_text.layout_model())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_texts(page) == [ARTICLE_TEXT]


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = (
        "<!DOCTYPE html><script>var end = '</p>';</script><style>p{}</style><article><H1>Fish &amp;"
        f"\n chips</H1><p title='a > b'><b>{FIRST}<br><p>1 &lt; 2 < 3, caf&eacute;&#33; "
        "<!-- <p>no -->un<i>broken</i> <a href=x>link</a>&nbsp;&amp;amp;<br>end</div>"
        f"<ul><li>one<li>two</ul><p>{SECOND}"
    )
    decoded_line = "1 < 2 < 3, café! unbroken link &amp;"
    expected_lines = ["Fish & chips", FIRST, decoded_line, "end", "one", "two", SECOND]
    assert extract_texts(page) == ["\n".join(expected_lines)]


def test_syntax_highlighted_code_is_not_boilerplate():
    page = f"<article>{ARTICLE_HTML}<pre>x = 1 <span class=comment># one</span></pre></article>"
    assert extract_texts(page) == [f"{ARTICLE_TEXT}\nx = 1 # one"]


def test_f1_score_on_held_out_layouts():
    pages, expected_texts = zip(*generate_layout_examples(300, seed=1))
    actual, expected = (
        {(n, line) for n, text in enumerate(texts) for line in text.split("\n")}
        for texts in (extract_texts(*pages), expected_texts)
    )
    assert 2 * len(actual & expected) / (len(actual) + len(expected)) > 0.97


def test_decoding_never_keeps_a_child_without_its_parent():
    forest = Forest(
        ["<div><p>sure</p><p>doubtful</p></div><div><p>b</p><p>c</p></div>"]
    )
    log_odds = np.array([9.0, 1, 5, 0.5, -1, 9, 9])
    assert main_text.decode_tree(forest, log_odds).tolist() == [True] * 3 + [False] * 4


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 4000))
    labels = (features[0] > 0) != (features[1] > 0)
    model = BoostedTrees.fit(features[:, :3000], labels[:3000], trees=15)
    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_non_empty_trimmed_lines(fragments):
    [text] = extract_texts("".join(fragments))
    assert all(line and line == line.strip() for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}"
    no_content_pages = [
        None,
        "",
        "<div>" * 5000,
        "<a b='" * 20_000,
        "<!--" * 50_000,
        f"<nav>{LINKS}</nav>",
    ]
    rows = [
        (1, ARTICLE_HTML, 0),
        (1, ARTICLE_HTML, 0),
        (None, long_page, 0),
        *((2, page, 0) for page in no_content_pages),
    ]
    pages = table(spark, rows, "page_id bigint, html string, text int")
    expected = (
        [(1, ARTICLE_TEXT)] * 2 + [(None, "\n".join([FIRST] * 5000))] + [(2, "")] * 6
    )
    assert_same_rows(main_text.extract_main_text(pages).drop("html"), expected)
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_extractor_learns_site_specific_layout_from_labelled_pages(spark, monkeypatch):
    def make_labelled_page(seed):
        text = prose(30, seed)
        return f"<article><p>{OTHER}</article><aside><dl><dd>{text}</dl></aside>", text

    monkeypatch.setattr(main_text, "LAYOUT_EXAMPLES", 30)
    labelled_df = table(
        spark,
        [*map(make_labelled_page, range(60)), (None, None)],
        "html string, text string",
    )
    unseen_page, expected_text = make_labelled_page(100)
    assert main_text.main_texts(
        [unseen_page], main_text.train_extractor(labelled_df)
    ) == [expected_text]


def test_query_extracts_articles_from_sample_pages(spark, large_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_table(spark, large_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, text := extract_article(p.html), len(text)) for p in pages
    ]
    assert_same_rows(queries.page_texts(spark, large_dir), expected)
