"""Tests for splitting documents into pieces and packing the pieces into sequences."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.builders import create_df, values
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, random_sentences
from walletlens.llm.bpe import TOKEN_ID_DTYPE
from walletlens.llm.packing import (
    PackingPattern,
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    tokenize_into_pieces,
)


def plan_packing(lengths, capacity):
    return list(best_two_fit(np.bincount(lengths, minlength=capacity + 1)))


def test_swaps_shortest_piece_for_two_to_beat_greedy_packing():
    assert plan_packing([5, 4, 3, 3, 3, 2], 10) == [
        PackingPattern((5, 3, 2), 1),
        PackingPattern((4, 3, 3), 1),
    ]


def reference_packing(lengths, capacity):
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        while len(sequence) > 1:
            free_capacity = capacity - sum(sequence[:-1])
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if sequence[-1] < sum(pair) <= free_capacity
            ]
            if not pairs:
                break
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, sequence[-1]]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            sequence = sorted([*sequence[:-1], *best_pair], reverse=True)
        sequences.append(tuple(sequence))
        while Counter(sequence) <= Counter(remaining):
            remaining = sorted(
                (Counter(remaining) - Counter(sequence)).elements(), reverse=True
            )
            sequences.append(tuple(sequence))
    return sequences


@pytest.mark.parametrize("seed", range(10))
def test_plan_matches_reference_packing(seed):
    lengths = random.Random(seed).choices(range(3, 30 + seed), k=120)
    assert [
        p.lengths for p in plan_packing(lengths, 50) for _ in range(p.repeats)
    ] == reference_packing(lengths, 50)


def test_plan_size_is_independent_of_corpus_size():
    histogram = np.bincount([5, 4, 3, 3, 3, 2], minlength=11) * 10**12
    patterns = list(best_two_fit(histogram))
    assert (
        len(patterns) < 10
        and sum(len(pattern.lengths) * pattern.repeats for pattern in patterns)
        == 6 * 10**12
    )


@pytest.mark.parametrize("seed", range(5))
def test_plan_includes_each_piece_once_and_is_near_optimal(seed):
    lengths = np.random.default_rng(seed).lognormal(4, 0.6, 3000).astype(int) % 256 + 1
    patterns = plan_packing(lengths, 256)
    assert Counter(
        length for p in patterns for length in p.lengths * p.repeats
    ) == Counter(lengths.tolist())
    assert max(sum(pattern.lengths) for pattern in patterns) <= 256
    assert sum(pattern.repeats for pattern in patterns) <= 1.01 * math.ceil(
        lengths.sum() / 256
    )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, library):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(random_sentences(rng, rng.randint(1, 5)) for _ in range(200)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, texts).coalesce(2), vocabulary, 64, end_id=2
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    restored = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in values(
        packed_df.drop("ids")
    ):
        assert start == len(restored[doc_id]) and (piece == 0 or length == 64)
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == [
        [*library.encode(text or "", add_special_tokens=False).ids, 2] for text in texts
    ]
    assert max(map(len, sequences.values())) == 64 and sum(
        map(len, sequences.values())
    ) == sum(map(len, restored))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    schema = "doc_id long, piece int, length long, offset string, rank string, place string, carried string"
    packed_df = pack_pieces(
        create_df(spark, schema, [(None, 0, 3, "old", "r", "p", "c")] * 3), 7
    )
    assert values(packed_df, "sequence_id", "offset", "rank || place || carried") == [
        (0, 0, "rpc"),
        (0, 3, "rpc"),
        (1, 0, "rpc"),
    ]


@pytest.mark.parametrize("length", [None, 0, 8])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces are not between 1 and 7"):
        pack_pieces(
            create_df(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, length), (2, 0, 7)],
            ),
            7,
        )


def test_skewed_length_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed_df = pack_pieces(
        spark.range(20_000).selectExpr("id AS doc_id", "0 AS piece", "5L AS length"), 20
    )
    assert packed_df.select("sequence_id", "offset").distinct().count() == 20_000
    assert (
        max(
            values(
                packed_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 5000
    )
