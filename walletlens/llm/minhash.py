"""Near-duplicate detection using min-max hashing and LSH banding, with every edge verified on the full shingle sets.

Clusters are the connected components of all near-duplicate pairs that share a bucket. Most of those pairs are never
compared, because an edge within a component cannot change the result:

1. Texts with identical shingle sets are deduplicated into a single node.
2. Each node is compared with the few bucket leaders (minimum node ids) it shares the most buckets with. This connects
   nearly all of a near-duplicate cluster, however large, at a cost linear in its size.
3. Buckets that still have many unconnected nodes, as when many texts share a passage, are replaced by finer buckets
   with no loss of recall (``rare_shingles``). Nodes are then compared with the leaders of those buckets too.
4. In buckets that still span multiple components, every cross-component pair is tested, first on sketches and then on
   full sets. Both tests run in tiles of bounded size and keep only the edges that merge components.

Each tile compares a probe side (guests) with a build side (hosts, marked by ``is_host``).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    skew_join_totals,
    prefilter,
    select_exprs,
    union_all,
)
from walletlens.llm.batches import apply_in_slices, sanitize_text
from walletlens.llm.copies import Copies
from walletlens.llm.rare_shingles import rare_shingle_buckets
from walletlens.llm.shingles import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    compute_shingle_sets,
    signatures,
)
from walletlens.llm.tiles import (
    union_components,
    assign_bipartite_tiles,
    map_tiles,
    lists_to_matrix,
)
from walletlens.operators.components import connected_components
from walletlens.session import materialize, spool

# Number of leaders compared with each node in step 2. Step 4 covers the rest, so this does not affect results.
LEADERS_TRIED_FIRST = 2

# Upper bounds on the average size of each side of a tile. A text's size is its byte length plus a fixed overhead.
TILE_SKETCHES = 256
TEXTS_PER_TILE = 128
TILE_TEXT_BYTES = 1 << 19
_TEXT_OVERHEAD = 256

# A leader is a single text and cheap to replicate, so the nodes compared with it are partitioned into smaller tiles.
FOLLOWERS_PER_TILE = 32

_PROBE_COLUMNS = ["node", "component", "block"]


def near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the minimum id in the connected component. Texts that are null or have no words never match.
    Rows with the same id are deduplicated, with the text chosen by hash. Rows with a null id are dropped, and empty
    input yields empty output. Only ``doc_id`` and ``text`` are read.
    """
    valid_docs = documents.filter("doc_id IS NOT NULL")
    texts = valid_docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text("text").alias("text")
    )
    signature = apply_in_slices(
        partial(signatures, resemblance=resemblance), col("text"), SIGNATURE_TYPE
    )
    doc_signatures = spool(
        select_exprs(
            texts.withColumn("signature", signature),
            "id",
            "signature.*",
            version="xxhash64(text)",
        )
    )
    exact_duplicates = Copies.among(
        top_n_per_group(doc_signatures.drop("bands", "sketch"), ["id"], "version").drop(
            "version"
        )
    )
    nodes = spool(
        exact_duplicates.representatives(doc_signatures).select(
            "node", "bands", "sketch"
        )
    )

    shared = spool(_find_shared_buckets(nodes))
    candidates = spool(_get_candidate_texts(texts, shared))
    roots = connected_components(_links_to_leaders(shared, candidates, resemblance))
    unresolved = _find_unresolved_buckets(add_columns(shared, can_lead="true"), roots)
    if not (
        skewed_buckets := unresolved.filter(f"outsiders > {TILE_SKETCHES}")
    ).isEmpty():
        skewed_candidates = spool(prefilter(candidates, skewed_buckets, "node"))
        refined_buckets = spool(rare_shingle_buckets(skewed_candidates, resemblance))
        roots = _merge_components(
            roots, _links_to_leaders(refined_buckets, skewed_candidates, resemblance)
        )
        unresolved = _find_unresolved_buckets(
            union_all(
                [refined_buckets, unresolved.filter(f"outsiders <= {TILE_SKETCHES}")]
            ),
            roots,
        )
    roots = _merge_components(
        roots,
        _links_across_components(unresolved, nodes, candidates, roots, resemblance),
    )
    return select_exprs(
        exact_duplicates.expand(roots),
        "id AS doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all original columns, for each document that ``near_duplicates`` keeps.

    Most retained rows avoid a shuffle. Only rows whose id may be dropped or is duplicated are shuffled.
    """
    text_hash = xxhash64(sanitize_text("text")).alias("version")
    full_row = struct("*").alias("whole")
    rows = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text_hash, full_row
    )
    dropped_ids = materialize(
        near_duplicates(documents, resemblance).filter("NOT kept").select("doc_id")
    )
    affected_ids = materialize(
        union_all(
            [
                dropped_ids,
                aggregate(rows, ["doc_id"], uses="count(*)").filter("uses > 1"),
            ]
        )
    )
    deduped_rows = top_n_per_group(
        prefilter(rows, affected_ids, "doc_id").join(dropped_ids, "doc_id", "anti"),
        ["doc_id"],
        "version",
    )
    return union_all(
        [prefilter(rows, affected_ids, "doc_id", "anti"), deduped_rows]
    ).select("whole.*")


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(
        union_all([select_exprs(roots, "node", smaller="root"), links])
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` (the bucket's minimum node) for buckets with multiple nodes."""
    members = select_exprs(nodes, "node", bucket="explode(bands)")
    buckets = materialize(
        aggregate(members, ["bucket"], leader="min(node)", size="count(*)").filter(
            "size > 1"
        )
    )
    return skew_join_totals(
        spool(prefilter(members, buckets, "bucket")), buckets, ["bucket"], "size"
    ).drop("size")


def _get_candidate_texts(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Return ``text``, ``weight`` (size in a tile) and ``home`` (minimum leader) for each node in a shared bucket."""
    candidate_nodes = materialize(aggregate(shared, ["node"], home="min(leader)"))
    prefiltered_texts = prefilter(
        texts.withColumnRenamed("id", "node"), candidate_nodes, "node"
    )
    candidate_texts = top_n_per_group(
        prefiltered_texts, ["node"], "xxhash64(text)"
    ).join(candidate_nodes, "node")
    return add_columns(
        candidate_texts, weight=f"octet_length(text) + {_TEXT_OVERHEAD}L"
    )


def _links_to_leaders(
    shared: DataFrame, candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    collision_counts = aggregate(
        shared.filter("node <> leader"), ["node", "leader"], buckets="count(*)"
    )
    top_leaders = top_n_per_group(
        collision_counts, ["node"], "buckets DESC, leader", LEADERS_TRIED_FIRST
    )
    hosts = select_exprs(candidates, "node", component="node", block="node")
    probes = select_exprs(top_leaders, "node", component="node", block="leader")
    return _verify_candidates(
        probes, hosts, candidates, resemblance, FOLLOWERS_PER_TILE
    )


def _find_unresolved_buckets(memberships: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that still have pairs to compare, with bucket ``size`` and ``outsiders`` counts.

    Members marked ``in_majority`` need no comparison with each other. They are either the largest component or all
    members with ``can_lead`` false, whichever set is larger. ``outsiders`` counts the remaining members.
    """
    with_roots = memberships.join(roots, "node", "left")
    members = spool(
        select_exprs(
            with_roots, "bucket", "node", "can_lead", component="coalesce(root, node)"
        )
    )
    bucket_stats = aggregate(
        aggregate(
            members,
            ["bucket", "component"],
            share="count(*)",
            leading="count_if(can_lead)",
        ),
        ["bucket"],
        size="sum(share)",
        outsiders="least(sum(share) - max(share), sum(leading))",
        majority="IF(sum(leading) < sum(share) - max(share), NULL, min_by(component, struct(-share, component)))",
    )
    unresolved = skew_join_totals(
        members, materialize(bucket_stats.filter("outsiders > 0")), ["bucket"], "size"
    )
    return spool(
        add_columns(
            unresolved, in_majority="coalesce(component = majority, NOT can_lead)"
        )
    )


def _links_across_components(
    unresolved: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    resemblance: SimilarityConfig,
) -> DataFrame:
    candidates = prefilter(candidates, unresolved, "node")
    blocks = materialize(
        _blocks(candidates, roots).join(nodes.select("node", "sketch"), "node")
    )

    # Every bucket member goes on the build side, and members outside the majority also go on the probe side.
    members = unresolved.join(blocks.drop("component"), "node")
    sides = add_columns(
        members, is_host="explode(IF(in_majority, array(true), array(true, false)))"
    )
    tiles = assign_bipartite_tiles(
        sides,
        "bucket",
        f"ceil(size / {TILE_SKETCHES})",
        f"ceil(outsiders / {TILE_SKETCHES})",
    )
    columns = ("node", "is_host", "in_majority", "component", "block", "sketch")
    probes = map_tiles(
        tiles,
        columns,
        partial(_screen_tile, tolerance=resemblance.sketch_tolerance),
        _PROBE_COLUMNS,
    )
    return _verify_candidates(
        probes.distinct(),
        blocks.select(_PROBE_COLUMNS),
        candidates,
        resemblance,
        TEXTS_PER_TILE,
    )


def _blocks(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each candidate's current ``component`` and its ``block``, a tile-sized hash partition of its ``home``.

    Similar texts share a block even if they are not yet connected, so one probe covers all pairs with that block.
    """
    totals = aggregate(
        candidates, ["home"], size="count(*)", parts=_parts(TEXTS_PER_TILE)
    )
    return select_exprs(
        skew_join_totals(
            candidates.select("node", "home"), totals, ["home"], "size"
        ).join(roots, "node", "left"),
        "node",
        component="coalesce(root, node)",
        block="xxhash64(home, pmod(xxhash64(node), parts))",
    )


def _parts(texts: int) -> str:
    """Return a SQL aggregate for the number of partitions needed to fit a group within a tile's byte and row limits."""
    return f"ceil(greatest(sum(weight) / {TILE_TEXT_BYTES}, count(*) / {texts}))"


def _verify_candidates(
    probes: DataFrame,
    hosts: DataFrame,
    candidates: DataFrame,
    resemblance: SimilarityConfig,
    probes_per_tile: int,
) -> DataFrame:
    """Compare each probe with all build-side nodes in its block and return the verified edges between components."""
    probes = materialize(probes.join(candidates.select("node", "weight"), "node"))
    block_stats = aggregate(
        probes, ["block"], size="count(*)", parts=_parts(probes_per_tile)
    )
    sides = union_all(
        [
            add_columns(hosts, is_host="true"),
            select_exprs(probes, *_PROBE_COLUMNS, is_host="false"),
        ]
    )
    tiles = assign_bipartite_tiles(
        skew_join_totals(sides, block_stats, ["block"], "size").join(
            candidates, "node"
        ),
        "block",
        "1",
        "parts",
    )
    compare_tile = partial(_link_tile, resemblance=resemblance)
    return map_tiles(
        tiles, ("component", "is_host", "text"), compare_tile, ["node", "smaller"]
    )


def _screen_tile(
    tile: pa.RecordBatch, tolerance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one probe per (probe-side node, block) pair that has a sketch match in a different component.

    Two sketches match if their Hamming distance is at most ``tolerance``.
    """
    nodes, is_build_side, in_majority, components, blocks = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("node", "is_host", "in_majority", "component", "block")
    )
    build_rows = np.flatnonzero(is_build_side)
    probe_rows = np.flatnonzero(~is_build_side)
    sketches = lists_to_matrix(tile["sketch"]).view(np.uint64)
    is_match = (
        np.bitwise_count(sketches[probe_rows, None] ^ sketches[build_rows]).sum(axis=2)
        <= tolerance
    )
    # Nodes outside the majority appear on both sides, so keep only one direction of each such pair.
    probe_components = components[probe_rows, None]
    is_match &= np.where(
        in_majority[build_rows],
        components[build_rows] != probe_components,
        components[build_rows] < probe_components,
    )
    distinct_blocks, build_block_indices = np.unique(
        blocks[build_rows], return_inverse=True
    )
    block_matches = np.zeros((len(probe_rows), len(distinct_blocks)), bool)
    probe_indices, build_indices = np.nonzero(is_match)
    block_matches[probe_indices, build_block_indices[build_indices]] = True
    probe_indices, block_indices = np.nonzero(block_matches)
    return (
        nodes[probe_rows[probe_indices]],
        components[probe_rows[probe_indices]],
        distinct_blocks[block_indices],
    )


def _link_tile(
    tile: pa.RecordBatch, resemblance: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all probe-side and build-side texts by Jaccard similarity and return (component, smaller root) edges."""
    is_build_side = tile["is_host"].to_numpy(zero_copy_only=False)
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    shingles, offsets = compute_shingle_sets(tile["text"], resemblance.words)
    sizes = np.diff(offsets)
    codes = np.unique(shingles, return_inverse=True)[1]
    build_codes = codes[np.repeat(is_build_side, sizes)]
    build_sizes = sizes[is_build_side]
    build_component_indices = component_indices[is_build_side]
    build_starts = np.cumsum(build_sizes) - build_sizes

    roots = np.arange(len(components))
    in_probe = np.zeros(len(codes), bool)
    for probe_row in np.flatnonzero(~is_build_side):
        probe_codes = codes[offsets[probe_row] : offsets[probe_row + 1]]
        in_probe[probe_codes] = True
        intersection_sizes = np.add.reduceat(
            in_probe[build_codes], build_starts, dtype=np.int64
        )
        in_probe[probe_codes] = False
        matches = build_component_indices[
            100 * intersection_sizes
            >= resemblance.percent
            * (len(probe_codes) + build_sizes - intersection_sizes)
        ]
        roots = union_components(
            roots, np.full_like(matches, component_indices[probe_row]), matches
        )
    is_merged = components[roots] < components
    return components[is_merged], components[roots[is_merged]]
