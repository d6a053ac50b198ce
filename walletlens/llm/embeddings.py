"""Group near-duplicate vectors using random-hyperplane LSH candidates verified by exact cosine similarity.

The LSH tables are searched using only signatures, in size-bounded tiles. A vector is fetched and sent to a tile only if
it has a candidate there, so vectors without near duplicates are never shuffled. A pair is counted only in the first
table where it collides, so tiles can emit per-vector link counts and a spanning forest instead of the pairs themselves.
Each *cluster* (a connected component of a tile's candidate pairs) is verified separately, dense ones across many tasks.

A huge group of nearly identical vectors would still need a quadratic number of comparisons. However, vectors within
half the threshold angle of a pivot are all linked to each other, so such a *clique* is counted without comparing pairs.
Pivots are chosen from oversized buckets before the search and from dense clusters after it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, size

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    skew_join_totals,
    prefilter,
    select_exprs,
    salted_join,
    union_all,
)
from walletlens.llm.copies import Copies
from walletlens.llm.sign_tables import SignTables, rescale_vectors
from walletlens.llm.tiles import (
    union_components,
    assign_self_join_tiles,
    map_tiles,
    lists_to_matrix,
)
from walletlens.operators.components import connected_components
from walletlens.session import materialize, ship_package, spool

# Maximum average size of each side of a tile: signatures when screening, and vectors when verifying a dense cluster.
TILE_VECTORS = 2048
CLUSTER_VECTORS = 128
_BLOCK_ROWS = 128

_VALID_VECTOR_FILTER = (
    "forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
)
_ASSIGNMENT_COLUMNS = ("node", "side", "table_no")
_SCREENED_COLUMNS = ["tile", *_ASSIGNMENT_COLUMNS, "pivot", "members"]


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, miss_rate: float = 1e-3
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``vec_id``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is missed with probability at most ``miss_rate`` at any input size, and closer pairs far less often.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite component, is never linked. Vectors of
    different lengths are never linked to each other. Rows that share an id are deduplicated to one vector, chosen by
    hash, and rows with a null id are dropped. No other columns are read.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    vectors_df = select_exprs(
        embeddings.filter("vec_id IS NOT NULL"),
        "bigint(vec_id) AS id",
        "embedding AS vector",
    )
    contents = add_columns(
        vectors_df,
        digest=f"IF({_VALID_VECTOR_FILTER}, struct(xxhash64(vector), xxhash64(1, vector)), NULL)",
    )

    ship_package(embeddings.sparkSession)
    tables = SignTables.sized_for(embeddings.count(), threshold, miss_rate)
    signature = arrow_udf(tables.signatures, "array<long>")(
        expr("IF(digest IS NULL, array(1F), vector)")
    )
    signatures_df = spool(
        contents.select(
            "id",
            "digest",
            size("vector").alias("dimensions"),
            signature.alias("signature"),
        )
    )
    exact_duplicates = Copies.among(
        top_n_per_group(
            signatures_df.select("id", "digest"), ["id"], "digest NULLS LAST"
        )
    )
    nodes_df = spool(exact_duplicates.representatives(signatures_df))

    oversized_entries_df = spool(_oversized_bucket_entries(nodes_df, tables))
    cliques_df = spool(_assign_cliques(oversized_entries_df, contents, threshold))
    with_cliques_df = nodes_df.join(cliques_df.drop("copies"), "node", "left")
    assignments_df = spool(
        _find_candidate_assignments(
            with_cliques_df.join(
                _plan_bucket_splits(oversized_entries_df, cliques_df), "node", "left"
            ),
            tables,
        )
    )

    dense_df = assignments_df.filter(f"members > {CLUSTER_VECTORS}").join(
        nodes_df, "node"
    )
    cliques_df = spool(
        union_all(
            [
                cliques_df,
                _assign_cliques(dense_df, contents, threshold).join(
                    cliques_df, "node", "anti"
                ),
            ]
        )
    )
    tiles_df = (
        _assign_clusters_to_tiles(assignments_df, cliques_df)
        .join(_prefilter_vectors(contents, assignments_df), "node")
        .join(nodes_df, "node")
    )
    verify = partial(_verify_tile, tables=tables, threshold=threshold)
    verified_links_df = map_tiles(
        tiles_df,
        (*_ASSIGNMENT_COLUMNS, "clique", "signature", "copies", "vector"),
        verify,
        ["node", "links", "smaller"],
    )

    all_links_df = materialize(
        union_all([_links_within_cliques(cliques_df), verified_links_df])
    )
    components_df = connected_components(
        all_links_df.filter("smaller < node").select("node", "smaller")
    )
    members_df = exact_duplicates.expand(
        aggregate(all_links_df, ["node"], links="sum(links)").join(
            components_df, "node", "left"
        )
    )
    n_links_expr = "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"
    return select_exprs(
        members_df, "id AS vec_id", n_links_expr, "component_id", "kept"
    )


def _prefilter_vectors(contents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the ``vector`` of each ``node`` in ``wanted``, plus a few false positives. Follow with an exact join."""
    prefiltered_df = prefilter(contents.withColumnRenamed("id", "node"), wanted, "node")
    return top_n_per_group(prefiltered_df, ["node"], "digest NULLS LAST").drop("digest")


def _oversized_bucket_entries(nodes_df: DataFrame, tables: SignTables) -> DataFrame:
    """Return the entries of buckets larger than a tile, with the bucket's hash-sampled ``pivot`` (null if too far)."""
    entries_df = tables.entries(nodes_df)
    buckets_df = aggregate(
        entries_df, ["bucket"], size="count(*)", pivot="min_by(node, xxhash64(node))"
    )
    pivot_signatures_df = select_exprs(nodes_df, pivot="node", centre="signature")
    oversized_buckets_df = materialize(
        buckets_df.filter(f"size > {TILE_VECTORS}").join(pivot_signatures_df, "pivot")
    )
    oversized_entries_df = skew_join_totals(
        prefilter(entries_df, oversized_buckets_df, "bucket"),
        oversized_buckets_df,
        ["bucket"],
        "size",
    )
    pivot_expr = (
        f"IF({tables.within_tolerance('signature', 'centre')}, pivot, NULL) AS pivot"
    )
    return select_exprs(
        oversized_entries_df, "node", "copies", "table_no", "bucket", pivot_expr
    )


def _assign_cliques(
    entries_df: DataFrame, contents: DataFrame, threshold: float
) -> DataFrame:
    """Assign nodes to a pivot within half the threshold angle. Returns ``node``, ``copies`` and ``clique`` (the pivot)."""
    candidates_df = entries_df.filter("pivot IS NOT NULL").select(
        "node", "copies", "pivot"
    )
    vectors_df = _prefilter_vectors(contents, candidates_df)
    pivots_df = select_exprs(
        vectors_df.join(candidates_df.filter("node = pivot"), "node", "semi"),
        pivot="node",
        centre="vector",
    )
    pairs_df = salted_join(
        candidates_df.distinct().join(vectors_df, "node"),
        pivots_df,
        ["pivot"],
        spread_by="node",
    )

    # The epsilon prevents rounding errors from admitting a vector just outside the half angle.
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    matched_df = pairs_df.filter(
        arrow_udf(_cosine_similarities, "double")("vector", "centre")
        >= half_angle_cosine
    )
    return top_n_per_group(
        select_exprs(matched_df, "node", "copies", clique="pivot"),
        ["node"],
        "xxhash64(clique)",
    )


def _links_within_cliques(cliques_df: DataFrame) -> DataFrame:
    totals_df = aggregate(
        cliques_df,
        ["clique"],
        size="count(*)",
        vectors="sum(copies)",
        smaller="min(node)",
    )
    return select_exprs(
        skew_join_totals(cliques_df, totals_df, ["clique"], "size"),
        "node",
        "smaller",
        links="vectors - copies",
    )


def _largest_cliques(members_df: DataFrame, group: str) -> DataFrame:
    """Return each group's ``size``, its ``largest`` clique and its number of members in that clique (``insiders``)."""
    return aggregate(
        aggregate(members_df, [group, "clique"], share="count(*)"),
        [group],
        size="sum(share)",
        insiders="max(IF(clique IS NULL, 0, share))",
        largest="max_by(clique, struct(clique IS NOT NULL, share, clique))",
    )


def _plan_bucket_splits(
    oversized_entries_df: DataFrame, cliques_df: DataFrame
) -> DataFrame:
    """For each ``node``, map table numbers to its oversized bucket's ``size``, ``insiders`` and ``largest`` clique."""
    entries_df = oversized_entries_df.select("node", "table_no", "bucket")
    bucket_stats_df = _largest_cliques(
        entries_df.join(cliques_df, "node", "left"), "bucket"
    )
    splits_expr = "map_from_entries(collect_list(struct(table_no, struct(size, insiders, largest))))"
    return aggregate(
        skew_join_totals(entries_df, materialize(bucket_stats_df), ["bucket"], "size"),
        ["node"],
        splits=splits_expr,
    )


def _find_candidate_assignments(nodes_df: DataFrame, tables: SignTables) -> DataFrame:
    """Screen all pairs in each bucket by signature, skipping pairs within the bucket's largest clique."""
    tiles_df = assign_self_join_tiles(
        add_columns(tables.entries(nodes_df), crowd="try_element_at(splits, table_no)"),
        group="bucket",
        parts=f"greatest(ceil((crowd.size - crowd.insiders) / {TILE_VECTORS}), 1)",
        is_settled="clique = crowd.largest",
        settled_parts=f"ceil(crowd.insiders / {TILE_VECTORS})",
    )
    return map_tiles(
        tiles_df,
        (*_ASSIGNMENT_COLUMNS, "clique", "signature"),
        partial(_screen_tile, tables=tables),
        _SCREENED_COLUMNS,
    )


def _assign_clusters_to_tiles(
    assignments_df: DataFrame, cliques_df: DataFrame
) -> DataFrame:
    """Assign candidates to verification tiles. Dense clusters are split up, or skipped if contained in one clique.

    A cluster spanning two partitions of a bucket is not split, as that bucket is already spread over many tiles.
    """
    members_df = select_exprs(
        assignments_df, *_ASSIGNMENT_COLUMNS, "members", cluster="xxhash64(tile, pivot)"
    )
    with_cliques_df = members_df.join(cliques_df.drop("copies"), "node", "left")
    is_dense = f"side = 0 AND members > {CLUSTER_VECTORS}"
    mixed_clusters_df = materialize(
        _largest_cliques(with_cliques_df.filter(is_dense), "cluster").filter(
            "insiders < size"
        )
    )
    dense_tiles_df = assign_self_join_tiles(
        skew_join_totals(
            with_cliques_df.filter(is_dense).drop("side"),
            mixed_clusters_df,
            ["cluster"],
            "size",
        ),
        group="cluster",
        parts=f"ceil((size - insiders) / {CLUSTER_VECTORS})",
        is_settled="clique = largest",
        settled_parts=f"ceil(insiders / {CLUSTER_VECTORS})",
    )
    return union_all(
        [
            dense_tiles_df,
            add_columns(with_cliques_df.filter(f"NOT ({is_dense})"), tile="cluster"),
        ]
    ).select("tile", *_ASSIGNMENT_COLUMNS, "clique")


def _screen_tile(tile: pa.RecordBatch, tables: SignTables) -> tuple[np.ndarray, ...]:
    """Return the assignments of nodes that have a candidate in the tile, with their cluster's ``pivot`` and size.

    The pivot is the member with the most candidates, with ties broken by the smallest node id.
    """
    signature_words = np.ascontiguousarray(
        lists_to_matrix(tile["signature"]).view(np.uint64).T
    )

    def are_close(row_indices: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
        hamming_distances = np.zeros((len(row_indices), len(col_indices)), np.uint16)
        for word in signature_words:
            hamming_distances += np.bitwise_count(
                word[row_indices, None] ^ word[col_indices]
            )
        return hamming_distances <= tables.tolerance

    nodes = tile["node"].to_numpy()
    candidate_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for first, second in _iter_new_pairs(tile, tables, are_close):
        candidate_counts += np.bincount(
            np.concatenate([first, second]), minlength=len(tile)
        )
        roots = union_components(roots, first, second)
    matched_indices = np.flatnonzero(candidate_counts)
    matched_indices = matched_indices[
        np.lexsort((nodes[matched_indices], -candidate_counts[matched_indices]))
    ]
    clusters = np.unique_all(roots[matched_indices])
    pivots = nodes[matched_indices[clusters.indices]]
    sizes = clusters.counts
    assignments = (
        tile[name].to_numpy()[matched_indices].astype(np.int64)
        for name in ("tile", *_ASSIGNMENT_COLUMNS)
    )
    return (
        *assignments,
        pivots[clusters.inverse_indices],
        sizes[clusters.inverse_indices],
    )


def _verify_tile(
    tile: pa.RecordBatch, tables: SignTables, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's linked nodes, each one's number of linked vectors, and the smallest node in its component."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    vectors = rescale_vectors(lists_to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)

    def are_close(row_indices: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
        return (
            vectors[row_indices]
            @ vectors[col_indices].T
            / np.outer(norms[row_indices], norms[col_indices])
            >= threshold
        )

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for first, second in _iter_new_pairs(tile, tables, are_close):
        np.add.at(link_counts, first, copy_counts[second])
        np.add.at(link_counts, second, copy_counts[first])
        roots = union_components(roots, first, second)
    return (
        nodes[link_counts > 0],
        link_counts[link_counts > 0],
        nodes[roots[link_counts > 0]],
    )


def _iter_new_pairs(
    tile: pa.RecordBatch,
    tables: SignTables,
    are_close: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs block by block, skipping pairs that share a clique or an earlier table's bucket."""
    sides = tile["side"].to_numpy()
    signatures = lists_to_matrix(tile["signature"])
    # A node without a clique uses its own id as a singleton clique. This cannot collide, as pivots always have a clique.
    cliques = pc.coalesce(tile["clique"], tile["node"]).to_numpy()
    left_indices = np.flatnonzero(sides <= 0)
    right_indices = np.flatnonzero(sides >= 0)
    for start in range(0, len(left_indices), _BLOCK_ROWS):
        row_indices = left_indices[start : start + _BLOCK_ROWS]
        col_indices = right_indices if sides[0] else right_indices[start:]
        match_rows, match_cols = np.divmod(
            np.flatnonzero(are_close(row_indices, col_indices)), len(col_indices)
        )
        first = row_indices[match_rows]
        second = col_indices[match_cols]
        new_pairs = np.flatnonzero(
            (cliques[first] != cliques[second]) & ((first < second) | bool(sides[0]))
        )
        for mask in tables.masks[: tile["table_no"][0].as_py()]:
            if new_pairs.size:
                new_pairs = new_pairs[
                    (
                        (signatures[first[new_pairs]] ^ signatures[second[new_pairs]])
                        & mask
                    ).any(axis=1)
                ]
        yield first[new_pairs], second[new_pairs]


def _cosine_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    """Compute the row-wise cosine similarity of two vector arrays. Paired vectors must have the same length."""
    lengths = first.value_lengths().to_numpy()
    similarities = np.empty(len(first))
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        left, right = (
            rescale_vectors(lists_to_matrix(vectors.take(row_indices)))
            for vectors in (first, second)
        )
        similarities[row_indices] = np.vecdot(left, right) / np.sqrt(
            np.vecdot(left, left) * np.vecdot(right, right)
        )
    return pa.array(similarities)
