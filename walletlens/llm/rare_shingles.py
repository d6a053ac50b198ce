"""Split oversized buckets by prefix filtering on rare shingles (Xiao et al., "Efficient Similarity Joins", 2008).

Texts that share a long passage without being near duplicates land in the same LSH band buckets, where comparing all
pairs would take quadratic time. With each shingle set sorted from rarest to most frequent, the overlap of two sets is
bounded by the suffix starting at their first common shingle. For near duplicates that shingle must therefore appear
early in both sets, whereas shingles from the shared passage sort last. The filter is exact: every near-duplicate pair
in the input shares at least one of the resulting buckets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    skew_join_totals,
    select_exprs,
)
from walletlens.llm.batches import apply_in_slices
from walletlens.llm.shingles import SimilarityConfig, compute_shingle_sets
from walletlens.session import materialize, spool


def rare_shingle_buckets(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Bucket (``node``, ``text``) rows by rare shingle, returning ``bucket``, ``node``, ``can_lead`` and ``leader``.

    Within a bucket, only pairs where at least one node has ``can_lead`` set need to be compared. The ``leader`` is the
    node most likely to match the others.
    """
    percent = resemblance.percent
    shingles = apply_in_slices(
        partial(_shingle_lists, width=resemblance.words), col("text"), "array<long>"
    )
    shingle_sets = spool(
        add_columns(
            texts.select("node", shingles.alias("shingles")),
            total="bigint(size(shingles))",
        )
    )
    exploded = select_exprs(shingle_sets, "node", "total", bucket="explode(shingles)")
    shared_shingles = materialize(
        aggregate(exploded, ["bucket"], size="count(*)").filter("size > 1")
    )

    # Rank from the most frequent shingle, so shingles unique to one text can be dropped without changing the ranks.
    ranked = add_columns(
        skew_join_totals(exploded, shared_shingles, ["bucket"], "size"),
        rest="bigint(row_number() OVER (PARTITION BY node ORDER BY size DESC, bucket))",
    )
    prefixes = ranked.filter(f"100 * rest >= {percent} * total")
    max_match_size = f"{100 + percent} * rest DIV {percent} - total"
    members = spool(
        select_exprs(
            prefixes,
            "bucket",
            "node",
            "total",
            reach=max_match_size,
            can_lead="reach >= total",
        )
    )
    buckets = aggregate(
        members,
        ["bucket"],
        size="count(*)",
        smallest="min(total) FILTER (WHERE can_lead)",
        best="max(struct(reach, node)) FILTER (WHERE can_lead)",
    )
    joined = skew_join_totals(
        members,
        materialize(buckets.filter("size > 1 AND smallest IS NOT NULL")),
        ["bucket"],
        "size",
    )
    candidates = joined.filter("reach >= smallest AND total <= best.reach")
    return select_exprs(candidates, "bucket", "node", "can_lead", leader="best.node")


def _shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, width)
    return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
