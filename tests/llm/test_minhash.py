"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    words,
)
from walletlens.llm import minhash
from walletlens.llm.rare_shingles import rare_shingle_buckets
from walletlens.llm.shingles import (
    SimilarityConfig,
    compute_min_max_hashes,
    compute_shingle_sets,
    signatures,
)


def reference_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_duplicates(texts, width):
    shingle_sets = [reference_shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = reference_connected_components(len(shingle_sets), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_edge_case_corpus():
    """Build a corpus with near-threshold variants, a long edit chain, a shared passage, duplicates and edge cases."""
    rng = random.Random(7)
    base_words = words(rng, 80)
    passage = words(rng, 60)
    chain = [words(rng, 60)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    variants = [
        replace_random_words(rng, base_words, rng.randint(1, 6)) for _ in range(200)
    ]
    shared_passage_docs = [passage + words(rng, rng.randint(4, 20)) for _ in range(60)]
    texts = [
        " ".join(text)
        for text in (*chain, *variants, *shared_passage_docs, *[words(rng, 9)] * 150)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "A\tB",
        "a b ",
        "É",
        "é",
        "a\xa0b",
        "p q r s t u",
        "p q r s t",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, tiny_tiles", [(2, True), (5, False)])
def test_components_match_brute_force(spark, monkeypatch, width, tiny_tiles):
    if tiny_tiles:
        monkeypatch.setattr(minhash, "TILE_SKETCHES", 16)
        monkeypatch.setattr(minhash, "TILE_TEXT_BYTES", 8000)
    texts = make_edge_case_corpus()
    result_df = minhash.near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(words=width)
    )
    assert values(result_df) == brute_force_near_duplicates(texts, width)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_near_duplicate_pairs_share_rare_shingle_bucket_with_eligible_leader(
    spark, percent
):
    rng = random.Random(percent)
    sets = [set(rng.sample("abcdefghijklmn", rng.randint(1, 12))) for _ in range(300)]
    texts_df = create_df(
        spark, "node long, text string", enumerate(map(" ".join, sets))
    )
    buckets = defaultdict(set)
    leader_buckets = defaultdict(set)
    for bucket, node, can_lead, _ in rare_shingle_buckets(
        texts_df, SimilarityConfig(1, percent)
    ).collect():
        buckets[node].add(bucket)
        leader_buckets[node].update([bucket] * can_lead)

    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert edges and all(
        leader_buckets[i] & buckets[j] or leader_buckets[j] & buckets[i]
        for i, j in edges
    )


def test_cost_is_linear_for_texts_with_shared_passage(spark, monkeypatch):
    tile_row_counts, map_tiles = [], minhash.map_tiles

    def map_tiles_spy(df, *args):
        tile_row_counts.append(df.count())
        return map_tiles(df, *args)

    monkeypatch.setattr(minhash, "map_tiles", map_tiles_spy)
    rng = random.Random(8)
    passage = words(rng, 60)
    suffix_lengths = [20, 12, 3] * 4000
    texts = [" ".join(passage + words(rng, count)) for count in suffix_lengths]
    actual = values(
        minhash.near_duplicates(create_documents_df(spark, texts)),
        "doc_id",
        "component_id",
    )

    # One more shared word pushes a text with a 12-word suffix over the similarity threshold.
    first_words = {text.split()[60] for text in texts[2::3]}
    linked = [
        n % 3 == 2 or (n % 3 == 1 and text.split()[60] in first_words)
        for n, text in enumerate(texts)
    ]
    assert actual == [
        (n, linked.index(True) if is_linked else n)
        for n, is_linked in enumerate(linked)
    ]
    assert sum(tile_row_counts) < 30 * len(texts)


def make_overlapping_pairs(num_pairs, shared, apart):
    """Build pairs of texts with `shared` words in common and `apart` words unique to each text."""
    spans = (range(shared + apart), range(apart, shared + 2 * apart))
    return pa.array(
        [
            " ".join(f"{pair}-{word}" for word in span)
            for pair in range(num_pairs)
            for span in spans
        ]
    )


def test_min_max_hash_is_unbiased_with_lower_variance_than_independent_hashes():
    hashes = compute_min_max_hashes(
        *compute_shingle_sets(make_overlapping_pairs(4000, shared=2, apart=1), 1),
        permutations=16,
    )
    estimates = (hashes[0::2] == hashes[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 32


def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter():
    config = SimilarityConfig(words=1)
    signature_array = signatures(
        make_overlapping_pairs(3000, shared=40, apart=5), config
    )
    bands, sketches = (
        np.array(signature_array.field(name).to_pylist())
        for name in ("bands", "sketch")
    )
    distances = np.bitwise_count((sketches[0::2] ^ sketches[1::2]).view(np.uint64)).sum(
        axis=1
    )

    assert (bands[0::2] == bands[1::2]).any(axis=1).all()
    assert (bands[0::2] == bands[1::2]).mean() == pytest.approx(0.8**6, abs=0.01)
    assert distances.max() <= config.sketch_tolerance


def test_finds_pairs_at_threshold_without_leader_pass(spark, monkeypatch):
    monkeypatch.setattr(minhash, "LEADERS_TRIED_FIRST", 0)
    texts = make_overlapping_pairs(300, shared=40, apart=5).to_pylist()
    result_df = minhash.near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(words=1)
    )
    assert values(result_df, "component_id") == [
        doc_id - doc_id % 2 for doc_id in range(600)
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    rows = [
        (3, "a b", "x"),
        (1, "A  b", "y"),
        (1, "A  b", "y"),
        (4, None, None),
        (5, "", "z"),
        (None, "c", "n"),
    ]
    input_df = create_df(
        spark, "doc_id int, text string, kept string", rows
    ).selectExpr("*", "kept AS version", "1 AS place")
    deduplicated_df = minhash.drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert values(deduplicated_df) == [
        (1, "A  b", "y", "y", 1),
        (4, None, None, None, 1),
        (5, "", "z", "z", 1),
    ]


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="impossible"):
        SimilarityConfig(percent=0)
