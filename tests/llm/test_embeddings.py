"""Tests for near-duplicate embedding detection, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df, values
from tests.llm.samples import reference_connected_components
from walletlens.llm import embeddings
from walletlens.llm.embeddings import near_duplicate_vectors
from walletlens.llm.sign_tables import VECTORS_PER_BUCKET, SignTables
from walletlens.llm.tiles import lists_to_matrix

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def rotate_to_cosine(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("tile_vectors", "cluster_vectors"), [(60, 25), (2048, 128)])
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, tile_vectors, cluster_vectors
):
    monkeypatch.setattr(embeddings, "TILE_VECTORS", tile_vectors)
    monkeypatch.setattr(embeddings, "CLUSTER_VECTORS", cluster_vectors)
    rng = np.random.default_rng(1)
    random_vectors = l2_normalize(rng.standard_normal((300, 16)))
    chain = [l2_normalize(rng.standard_normal((1, 16)))]
    for _ in range(30):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.92))
    loose_cluster = rotate_to_cosine(
        rng, np.repeat(random_vectors[:1], 600, axis=0), 0.93
    )
    tight_clusters = rotate_to_cosine(
        rng,
        np.repeat(
            [random_vectors[0], loose_cluster[0], random_vectors[1]], 200, axis=0
        ),
        0.988,
    )
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                loose_cluster,
                tight_clusters,
                *chain,
                np.repeat(loose_cluster[:2], 120, axis=0),
            ]
        )
    )

    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    result_df = near_duplicate_vectors(
        create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())), miss_rate=1e-9
    )
    assert values(result_df) == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def test_large_clique_is_counted_without_pairwise_comparison(spark):
    # Comparing all five billion pairs in each LSH table would take hours.
    vectors_df = spark.range(100_000).selectExpr(
        "id AS vec_id", "array(1, sin(id) / 99, cos(3 * id) / 99) AS embedding"
    )
    assert values(
        near_duplicate_vectors(vectors_df).groupBy("n_links", "component_id").count()
    ) == [(99_999, 0, 100_000)]


@pytest.mark.parametrize(("insiders", "tiles"), [(0, 36), (990, 9), (1000, 0)])
def test_dense_clusters_use_small_tiles_and_cliques_skip_verification(
    spark, insiders, tiles
):
    member_exprs = (
        "id AS node",
        "0L AS side",
        "0L AS table_no",
        "7L AS tile",
        "0L AS pivot",
        "1000L AS members",
    )
    cliques_df = spark.range(insiders).selectExpr(
        "id AS node", "1 AS copies", "0L AS clique"
    )
    assignments_df = embeddings._assign_clusters_to_tiles(
        spark.range(1000).selectExpr(*member_exprs), cliques_df
    )
    tile_sizes = values(assignments_df.groupBy("tile").count(), "count")
    assert (
        len(tile_sizes) == tiles
        and max(tile_sizes, default=0) <= 2.5 * embeddings.CLUSTER_VECTORS
    )


def test_high_recall_at_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:1000], 0.900001),
            rotate_to_cosine(rng, originals[1000:], 0.899999),
        ]
    )
    result_df = near_duplicate_vectors(
        create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    )
    duplicate_ids = values(result_df.filter("NOT kept"), "vec_id")
    assert len(duplicate_ids) >= 990 and max(duplicate_ids) < 2500


@pytest.mark.parametrize("vectors", [0, 10**5, 10**9])
def test_lsh_meets_target_recall_across_dataset_sizes(vectors):
    lsh = SignTables.sized_for(vectors, 0.9, 1e-3)
    assert (1 - (1 - math.acos(0.9) / math.pi) ** lsh.hyperplanes) ** lsh.tables <= 1e-3
    assert vectors / 2**lsh.hyperplanes <= VECTORS_PER_BUCKET

    rng = np.random.default_rng(3)
    originals = l2_normalize(rng.standard_normal((20_000, 256)))
    pairs = (originals, rotate_to_cosine(rng, originals, 0.9))
    differing_bits = np.bitwise_xor(
        *(lists_to_matrix(lsh.signatures(pa.array(list(side)))) for side in pairs)
    )
    shares_bucket = np.any(
        [~(differing_bits & mask).any(axis=1) for mask in lsh.masks], axis=0
    )
    within_tolerance = (
        np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1) <= lsh.tolerance
    )
    # At most 20 false negatives are expected; 35 is more than three standard deviations above that.
    assert (~(shares_bucket & within_tolerance)).sum() <= 35


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vector_rows = [
        (20, [1e-300, 0.0]),
        (21, [1e300, 1.0]),
        (21, [1e300, 1.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_df(
        spark, EMBEDDING_SCHEMA, [*enumerate(invalid_vectors), *valid_vector_rows]
    ).selectExpr("*", "'x' AS vector", "1 AS n_links")
    assert values(near_duplicate_vectors(vectors_df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
