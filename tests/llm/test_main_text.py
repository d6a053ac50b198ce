"""Tests for HTML text block parsing and main text extraction. All pages here are synthetic."""

import html
import random
import re
import time
from functools import cache
from itertools import groupby, product

import numpy as np
import pytest

from tests.builders import create_df, values
from tests.llm.samples import random_sentences
from walletlens.llm import queries
from walletlens.llm.block_labels import labels_from_pages, generate_seed_labels
from walletlens.llm.html_blocks import Block, extract_text_blocks
from walletlens.llm.main_text import (
    FEATURES,
    TEXT_FEATURES,
    compute_block_features,
    fit_block_tree,
    extract_main_text,
)
from walletlens.llm.markup_hints import BESIDE, DOUBTFUL, INSIDE, PLAIN, hint_of

FIRST, SECOND, OTHER = (random_sentences(random.Random(seed), 6) for seed in range(3))
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href='/a'>About us</a></ul>"
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LAYOUTS = [
    f"<header>{OTHER}{MENU_HTML}</header><main><article>{ARTICLE_HTML}<aside>{OTHER}</aside></article></main><footer>{OTHER}",
    f'<div class="cookie-bar">{OTHER}</div><div class="post has-sidebar">{ARTICLE_HTML}</div><div id=sidebar>{OTHER}</div>',
    f'<article>{ARTICLE_HTML}</article><section class="comments"><article><p>{OTHER}</article></section><form>{OTHER}</form>',
    f"<div>{OTHER}</div><article>{ARTICLE_HTML}<div hidden>{OTHER}</div>{MENU_HTML}</article><div>{OTHER}</div>",
    f"<form>{MENU_HTML}<p>{OTHER}<div class=content>{ARTICLE_HTML}<form><p>{OTHER}</form></div></form>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>Copyright 2020 Acme</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=#top>Back to top</a></table>",
    f'{MENU_HTML}<article class="post comments-open">{ARTICLE_HTML}</article>',
    f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article><div class=sidebar>{OTHER}</div></div>',
    f'<div class="sidebar-right"><div>{ARTICLE_HTML}</div><div id="comments">{f"<p>{OTHER}" * 9}</div></div>',
    f'<article><h1>A title</h1><section id="social-policy"><p>{FIRST}<p>Yes.</section><p>{SECOND}</article>',
    f'<article>{ARTICLE_HTML}<div id="share-this">Tell a friend</div></article>',
    f'<article>{ARTICLE_HTML}</article><form><div class="form-content">{f"<p>{OTHER}" * 9}</div></form>',
    f'<div class=post>{ARTICLE_HTML}</div><form><div class="form-content">{OTHER}</div></form>',
    f'<main>{ARTICLE_HTML}<ol class="commentlist"><li>{OTHER}<li>{OTHER}<li>{OTHER}</ol></main>',
    f"<header><h1>A site</h1>{OTHER}</header>{MENU_HTML}<div>{ARTICLE_HTML}</div><div class='gdpr-notice'>{OTHER}</div>",
]


@cache
def starter_tree():
    return fit_block_tree(generate_seed_labels())


def run_text_extraction(spark, pages, tree=None):
    pages_df = create_df(spark, "page_id int, html string", enumerate(pages))
    return [
        text
        for _, text in values(
            pages_df.select(
                "page_id",
                extract_main_text("html", tree or starter_tree()).alias("text"),
            )
        )
    ]


def extract_marked_article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def without_hints(page):
    return re.sub("<(/?)(?:article|div|footer|nav)[^>]*>", r"<\1div>", page)


def reference_decision_paths(page):
    """Yield each block with the features tested along its decision path and the resulting leaf's prediction."""
    blocks = extract_text_blocks(page)
    doubtful_run_words = []
    for is_doubtful, run in groupby(blocks, lambda block: block.furniture == DOUBTFUL):
        non_link_words = [block.words - block.link_words for block in run]
        doubtful_run_words += [is_doubtful * sum(non_link_words)] * len(non_link_words)
    text_features = [
        (1, 0),
        *((block.link_words / block.words, block.words) for block in blocks),
        (1, 0),
    ]
    for i, block in enumerate(blocks):
        hints = block.is_heading, block.furniture, block.article, doubtful_run_words[i]
        features, node, used_features = (
            [*text_features[i + 1], *text_features[i], *text_features[i + 2], *hints],
            starter_tree(),
            set(),
        )
        while node.branches:
            condition, node = next(
                b
                for b in node.branches
                if (features[b[0].column] > b[0].threshold) == b[0].above
            )
            used_features.add(FEATURES[condition.column])
        yield block, used_features, node.value >= 0.5


def test_extracts_blocks_with_word_counts_and_markup_hints():
    page = "<nav><a href=/>Go home</a> now</nav>loose<article><H2>T<b>it</b>le</H2><p>a<br>b <a name=x>c</a><p>今日は晴れ"
    assert extract_text_blocks(page) == [
        Block("Go home now", 3, 2, False, PLAIN, BESIDE),
        Block("loose", 1, 0, False, 0, BESIDE),
        Block("Title", 1, 0, True, 0, INSIDE),
        Block("a b c", 3, 0, False, 0, INSIDE),
        Block("今日は晴れ", 3, 0, False, 0, INSIDE),
    ]


@pytest.mark.parametrize(
    "attributes, level",
    [
        *(
            (f"class={name}", PLAIN)
            for name in "commentlist mainMenu post-comments ad-leaderboard ads".split()
        ),
        *(
            (name, DOUBTFUL)
            for name in "id=market-share class=social-policy class=content-sidebar-wrap".split()
        ),
        *(
            (f"class={name}", 0)
            for name in "has-sidebar comments-open shadow address lead commentary".split()
        ),
    ],
)
def test_class_and_id_names_map_to_boilerplate_levels(attributes, level):
    assert hint_of("div", attributes, False).furniture == level


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<!DOCTYPE html><title>t</title><script>x = '</p>'</script><style>p{}</style><!-- <p>no -->a",
            ["a"],
        ),
        (
            "<p title='a > b'>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;\n x &nope;",
            ["<b> &amp; ééé x &nope;"],
        ),
        (
            "1 < 2 <3 </div></p> b <svg/>c<img alt=it's> d<script>never closed",
            ["1 < 2 <3", "b c d"],
        ),
        (f"&#{'9' * 5000};<p", ["�"]),
    ],
)
def test_handles_malformed_and_edge_case_markup(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<",
        "<a ",
        "<!--",
        "<script ",
        "<a b='",
        "</p>",
        "&",
        "<p class=a ",
        "<nav>a",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_extracts_article_from_every_layout(spark):
    assert run_text_extraction(spark, LAYOUTS) == [
        f"A title {FIRST} Yes. {SECOND}"
    ] * len(LAYOUTS)


def test_pages_without_content_are_empty_and_long_pages_are_not_truncated(spark):
    pages = [
        None,
        "",
        MENU_HTML,
        f"<nav>{OTHER}</nav>",
        f"<article>{f'<p>{FIRST}' * 8000}",
    ]
    assert run_text_extraction(spark, pages) == [
        "",
        "",
        "",
        "",
        " ".join([FIRST] * 8000),
    ]


def test_keeps_cjk_paragraph_without_spaces_or_markup_hints(spark):
    paragraph = "这是一个很长的段落，里面没有任何空格。" * 30
    assert (
        run_text_extraction(
            spark, [f"{MENU_HTML}<div>{paragraph}</div>{MENU_HTML}", paragraph]
        )
        == [paragraph] * 2
    )


def test_training_labels_determine_extracted_text(spark):
    title_only_tree = fit_block_tree(
        labels_from_pages((page, "A title") for page in LAYOUTS[1:])
    )
    assert run_text_extraction(spark, LAYOUTS[:1], title_only_tree) == ["A title"]


def test_block_length_does_not_override_article_or_boilerplate_hints():
    lengths = (1, 2, 4, 7, 11, 16, 22, 30, 60, 200, 5000)
    densities = (0, 1)
    feature_grid = np.array(
        list(
            product(
                [0], lengths, densities, (0, *lengths), densities, (0, *lengths), (0, 1)
            )
        )
    )
    for hints, is_main in [((0, INSIDE, 0), True), ((PLAIN, BESIDE, 0), False)]:
        features = np.hstack([feature_grid, np.tile(hints, (len(feature_grid), 1))])
        assert set(starter_tree().predict(features) >= 0.5) == {is_main}


def test_extracted_text_matches_article_element(spark, tables):
    pages = values(queries.Corpus(spark, tables)["pages"], "page_id", "url", "html")
    expected = [
        (page_id, url, extract_marked_article(page), len(extract_marked_article(page)))
        for page_id, url, page in pages
    ]
    assert values(queries.page_texts(spark, tables)) == expected


def test_extracted_text_matches_reference_tree_traversal(spark, tables):
    corpus_pages = values(queries.Corpus(spark, tables)["pages"], "html")
    pages = [*LAYOUTS, *corpus_pages, *map(without_hints, corpus_pages)]
    paths_by_page = [list(reference_decision_paths(page)) for page in pages]
    assert run_text_extraction(spark, pages) == [
        " ".join(block.text for block, _, is_main in paths if is_main)
        for paths in paths_by_page
    ]
    non_link_feature_sets = [
        used_features
        for paths in paths_by_page
        for block, used_features, _ in paths
        if not block.link_words
    ]
    assert all(
        used_features.intersection(TEXT_FEATURES[1:])
        for used_features in non_link_feature_sets
    )


def test_text_features_generalise_to_unseen_layout_without_markup_hints(spark, tables):
    pages = values(queries.Corpus(spark, tables)["pages"], "html")
    labels = labels_from_pages(
        (without_hints(page), extract_marked_article(page)) for page in pages
    )["is_main"].to_numpy()
    features = compute_block_features(
        [extract_text_blocks(without_hints(page)) for page in pages]
    )
    assert not features[:, FEATURES.index("furniture") :].any()
    predictions = starter_tree().predict(features) >= 0.5
    assert predictions[labels].mean() > 0.97 and predictions[~labels].mean() < 0.03
