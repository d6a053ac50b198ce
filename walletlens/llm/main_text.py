"""Main text extraction from HTML (Kohlschütter et al., "Boilerplate Detection using Shallow Text Features", 2010).

A decision tree classifies each text block. Its upper levels use only the word count and link density of the block and
its two neighbors. Deeper levels can also split on markup hints, so the effect of a hint is learned separately for each
kind of block, and the same tree handles pages with no hints.
"""

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from walletlens.llm.batches import apply_in_slices, sanitize_text
from walletlens.llm.html_blocks import Block, extract_text_blocks
from walletlens.llm.learning import Tree, fit_tree
from walletlens.llm.markup_hints import DOUBTFUL

TEXT_FEATURES = (
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
)
FEATURES = (*TEXT_FEATURES, "is_heading", "furniture", "article", "doubted_words")


def fit_block_tree(
    labelled_blocks: pa.Table, text_levels: int = 3, depth: int = 12
) -> Tree:
    """Train the block classifier on a small table with ``page``, the ``Block`` fields and an ``is_main`` label.

    The rows of each page must be contiguous and in document order.
    """
    rows_by_page = groupby(labelled_blocks.to_pylist(), itemgetter("page"))
    pages = [
        [Block(*(row[field] for field in Block._fields)) for row in rows]
        for _, rows in rows_by_page
    ]
    columns_by_level = [range(len(TEXT_FEATURES))] * text_levels + [
        range(len(FEATURES))
    ]
    return fit_tree(
        compute_block_features(pages),
        labelled_blocks["is_main"].to_numpy().astype(np.float64),
        columns_by_level,
        depth,
    )


def extract_main_text(html: Column | str, tree: Tree) -> Column:
    """Return all blocks classified as main text, joined by single spaces. Blocks scoring exactly 0.5 are included.

    Null, empty and boilerplate-only pages yield an empty string. This is a row-wise transformation with no shuffle, so
    duplicate rows and other columns do not affect the result, and empty input yields empty output.
    """
    return apply_in_slices(
        partial(_extract_batch, tree=tree), sanitize_text(html), "string"
    )


def compute_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block and the columns in ``FEATURES``.

    A missing neighbor defaults to a link density of 1 and a word count of 0. ``doubted_words`` is the non-link word
    count of the run of consecutive ``DOUBTFUL`` blocks containing the block. It is high for an article section and low
    for a row of buttons.
    """
    page_indices = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    raw_features = np.array([block[1:] for page in pages for block in page], np.float64)
    words, link_words, is_heading, boilerplate_level, article_position = (
        raw_features.reshape(-1, 5).T
    )

    current = np.column_stack([link_words / words, words])
    previous, following = np.tile([1.0, 0.0], (2, len(current), 1))
    with_next = np.flatnonzero(page_indices[1:] == page_indices[:-1])
    previous[with_next + 1], following[with_next] = (
        current[with_next],
        current[with_next + 1],
    )

    is_ambiguous = boilerplate_level == DOUBTFUL
    run_ids = np.cumsum(~is_ambiguous) + page_indices
    ambiguous_run_words = (
        np.bincount(run_ids, is_ambiguous * (words - link_words))[run_ids]
        * is_ambiguous
    )
    return np.column_stack(
        [
            current,
            previous,
            following,
            is_heading,
            boilerplate_level,
            article_position,
            ambiguous_run_words,
        ]
    )


def _extract_batch(htmls: pa.Array, tree: Tree) -> pa.Array:
    pages = [extract_text_blocks(html) for html in htmls.to_pylist()]
    is_main = iter((tree.predict(compute_block_features(pages)) >= 0.5).tolist())
    return pa.array(
        [" ".join([block.text for block in page if next(is_main)]) for page in pages],
        pa.string(),
    )
