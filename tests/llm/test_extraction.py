"""Tests for main text extraction. The inline HTML pages are synthetic, and some are deliberately malformed."""

import html
import re
import time

import numpy as np
import pytest

from cofferlake.llm.decision_tree import Split, predict_label, fit_tree
from cofferlake.llm.extraction import (
    extract_block_features,
    extract_main_text,
    train_block_tree,
    with_main_text,
)
from cofferlake.llm.labelled_blocks import LABELLED_PAGES
from cofferlake.llm.queries import page_texts
from cofferlake.operators.frames import literal_table
from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_prose,
    read_table_records,
    with_clashing_columns,
)

BLOCK_TREE = train_block_tree()
FIRST, SECOND, ASIDE = (make_prose(45, seed) for seed in range(3))
ARTICLE_HTML = f"<h1>A short title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{MENU_HTML}</header><article>{ARTICLE_HTML}</article><aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
        f"<main><article>{ARTICLE_HTML}<section id=comments><article>{ASIDE}</article></section></article><p>{ASIDE}</main>",
        f"<div class=cookieNotice>{ASIDE}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div><p id=sidebar>{ASIDE}</p>",
        f"<article>{ARTICLE_HTML}<form><label>Your name</label><textarea>{ASIDE}</textarea></form>{MENU_HTML}</article>",
        f"<form><div class=sidebar-layout><main>{ARTICLE_HTML}<p hidden>{ASIDE}<div class=ad>Buy</div></main></div></form>",
        f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
        f"<div>Site</div>{MENU_HTML}<div>{ARTICLE_HTML}</div>{MENU_HTML}<div>All rights reserved.</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Back to the top</a></table>",
        f"<div><p>{ASIDE[:150]}</div>{MENU_HTML}<div>{ARTICLE_HTML}</div><div><b>A reader</b><p>{ASIDE[:150]}</div>{MENU_HTML}",
    ],
    ids=[
        "elements",
        "comments",
        "classes",
        "form",
        "wrappers",
        "own header",
        "unmarked",
        "table",
        "unmarked comment",
    ],
)
def test_extracts_only_article_text_across_layouts(page):
    assert (
        extract_main_text(page, BLOCK_TREE)
        == f"A short title\n\n{FIRST}\n\nYes.\n\n{SECOND}"
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("a&amp;b &lt;p&gt; &#x1F600;&nbsp;\n c&copy", "a&b <p> 😀 c©"),
        ("<P>un<b>clo</i>sed<br>line<p>next", "unclosed line\n\nnext"),
        ("a<script>x = '</p><p>'</script><style>p {}</style><!-- <p>no -->b", "ab"),
        ("1 < 2 <![odd]>stays", "1 < 2 stays"),
        ("cut <a href='of", "cut"),
        ("cut <!-- in a <p>comment", "cut"),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=range(7),
)
def test_strips_markup_and_decodes_html_entities(inside, text):
    assert extract_main_text(f"<article>{inside}", BLOCK_TREE) == text


@pytest.mark.parametrize(
    "run", ["<div>", "<b>", "</p>", "<a ", "<", "<!--", "&", "<a x='>"]
)
def test_parses_repeated_malformed_markup_in_linear_time(run):
    start_time = time.process_time()
    assert (
        extract_main_text(f"<article>kept</article>{run * 100_000}", BLOCK_TREE)
        == "kept"
    )
    assert time.process_time() - start_time < 20


def test_tree_splits_at_class_boundary():
    tree = fit_tree(
        np.array([[5, 1], [5, 2], [5, 8], [7, 9]]),
        np.array([False, False, True, True]),
        depth=3,
    )
    assert tree == Split(feature=1, threshold=5, low=False, high=True)


def test_tree_generalizes_to_held_out_pages():
    correct = []
    for page in LABELLED_PAGES:
        tree = train_block_tree(other for other in LABELLED_PAGES if other is not page)
        labels, blocks = zip(*page)
        correct += [
            predict_label(tree, row) == label
            for label, row in zip(labels, extract_block_features(blocks))
        ]
    assert np.mean(correct) >= 0.8


def test_edge_case_rows_get_non_null_text(spark):
    long_page = "<article>" + "<p>word</p>" * 100_000
    pages = literal_table(
        spark, zip([None, "", MENU_HTML, MENU_HTML, long_page]), "html string"
    )
    result = with_main_text(with_clashing_columns(pages), BLOCK_TREE).collect()
    assert sorted(row.text for row in result) == [""] * 4 + [
        "\n\n".join(["word"] * 100_000)
    ]
    assert_clashing_columns_kept(result)
    assert with_main_text(pages.limit(0), BLOCK_TREE).isEmpty()


def test_page_texts_match_article_content(spark, medium_extracts):
    expected = []
    for page in read_table_records(medium_extracts, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_rows(page_texts(spark, medium_extracts)) == sorted(expected)
