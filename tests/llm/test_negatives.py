"""Tests for hard-negative mining against brute-force pairwise scoring. All vectors are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from tests.builders import create_df, values
from walletlens.llm import negatives, queries
from walletlens.llm.negatives import MiningConfig, mine_hard_negatives
from walletlens.llm.segment_bounds import Summarised, pairs_within_bounds

EMBEDDING_SCHEMA = (
    "vec_id long, label int, embedding array<double>, score string, vector string"
)


def brute_force_triples(rows, anchor_interval):
    valid = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = []
    for anchor in sorted(vec_id for vec_id in valid if vec_id % anchor_interval == 0):
        anchor_label, anchor_vector = valid[anchor]
        candidates = [
            vec_id
            for vec_id, (_, vector) in valid.items()
            if vec_id != anchor and len(vector) == len(anchor_vector)
        ]
        score = {
            vec_id: math.sumprod(anchor_vector, valid[vec_id][1])
            for vec_id in candidates
        }
        ranked = sorted(candidates, key=lambda vec_id: (-score[vec_id], vec_id))
        negative_ids = [vec_id for vec_id in ranked if valid[vec_id][0] != anchor_label]
        for positive in [
            vec_id for vec_id in ranked if valid[vec_id][0] == anchor_label
        ][:5]:
            hard_negatives = [
                n
                for n in negative_ids
                if 50 * score[positive] <= 100 * score[n] <= 95 * score[positive]
            ][:3]
            triples += [
                (anchor, positive, rank, n, score[positive], score[n])
                for rank, n in enumerate(hard_negatives, 1)
            ]
    return sorted(triples)


def mine_triples(spark, rows, anchor_interval, config=MiningConfig()):
    return values(
        mine_hard_negatives(
            create_df(spark, EMBEDDING_SCHEMA, rows),
            col("vec_id") % anchor_interval == 0,
            config,
        )
    )


@given(
    arrays(
        np.int64,
        st.tuples(st.just(2), st.integers(0, 70)),
        elements=st.integers(-(2**28), 2**28),
    )
)
def test_no_level_prunes_score_equal_to_bounds(pair):
    score = np.array([pair[0] @ pair[1]])
    anchor = Summarised.of(pair[:1])
    candidate = Summarised.of(pair[1:])
    matches, _ = pairs_within_bounds(
        anchor, candidate, np.ones((1, 1), bool), score, score
    )
    assert len(matches) == 1


def test_each_finer_level_prunes_more_pairs():
    random_walks = np.random.default_rng(13).integers(-20, 21, (200, 64)).cumsum(axis=1)
    scores = random_walks @ random_walks.T
    full_summary = Summarised.of(random_walks)
    bounds = np.quantile(scores, [0.9, 0.95], axis=1)
    pair_counts = []
    for depth in range(len(full_summary.levels) + 1):
        partial_summary = Summarised(
            random_walks, full_summary.norms, full_summary.levels[:depth]
        )
        pair_counts.append(
            len(
                pairs_within_bounds(
                    partial_summary,
                    partial_summary,
                    np.ones(scores.shape, bool),
                    *bounds
                )[0]
            )
        )
    assert (
        pair_counts == sorted(set(pair_counts), reverse=True)
        and pair_counts[-1] < 0.1 * scores.size
    )


def test_score_range_is_inclusive_and_ties_break_by_smallest_id(spark):
    rows = [
        (0, 1, [1]),
        (1, 1, [100]),
        (2, 1, [101]),
        (3, 1, [-4]),
        (4, 2, [96]),
        (6, 2, [95]),
        (5, 3, [95]),
    ]
    rows += [(7, 2, [50]), (8, 2, [49]), (9, 2, [-3])]
    assert mine_triples(spark, rows, 100, MiningConfig(scale=1)) == [
        (0, 1, 1, 5, 100, 95),
        (0, 1, 2, 6, 100, 95),
        (0, 1, 3, 7, 100, 50),
        (0, 2, 1, 5, 101, 95),
        (0, 2, 2, 6, 101, 95),
    ]


@pytest.mark.parametrize("tile_components", [300, negatives.TILE_COMPONENTS])
def test_matches_brute_force_with_ties_duplicates_and_invalid_rows(
    spark, monkeypatch, tile_components
):
    monkeypatch.setattr(negatives, "TILE_COMPONENTS", tile_components)
    rng = np.random.default_rng(7)
    vectors = [
        *(rng.integers(-2, 3, (600, 7)) / 256).tolist(),
        *[[0.004] * 7] * 300,
        *[[0.0] * 7] * 9,
        *[[]] * 9,
    ]
    vectors += [
        *rng.normal(0, 1e5, (40, 3)).tolist(),
        None,
        *([x] * 7 for x in (None, math.nan, math.inf)),
    ]
    rows = [
        (int(n), int(rng.choice(3, p=[0.7, 0.2, 0.1])), v)
        for n, v in zip(rng.permutation(2000) - 500, vectors)
    ]
    rows += [
        *rows[:50],
        (None, 1, [0.004] * 7),
        (3000, None, [0.004] * 7),
        (3003, 8, [0.004] * 7),
    ]
    expected = brute_force_triples(rows, 3)
    assert mine_triples(spark, rows, 3) == expected and len(expected) > 3000


def test_skips_pairs_whose_score_would_overflow(spark):
    rows = [
        (0, 1, [2.0**32]),
        (1, 1, [2.0**32 + 100]),
        (2, 1, [100]),
        (3, 2, [90]),
        (4, 2, [1e300]),
    ]
    assert mine_triples(spark, rows, 100, MiningConfig(scale=1)) == [
        (0, 2, 1, 3, 100 * 2**32, 90 * 2**32)
    ]


def test_training_triples_job_matches_brute_force(spark, tables):
    rows = (
        queries.Corpus(spark, tables)["embeddings"]
        .select("vec_id", "label", "embedding")
        .collect()
    )
    assert (
        values(queries.training_triples(spark, tables))
        == brute_force_triples(rows, 50)
        != []
    )
