"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

Both the positive and the negative search are exact. Anchors are compared with all rows in tiles of bounded size. Each
tile scores only the pairs that cannot be pruned using its segment summaries, and emits only the top k per anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    skew_join_totals,
    select_exprs,
    union_all,
)
from walletlens.llm.segment_bounds import Summarised, top_k_per_band
from walletlens.llm.tiles import (
    assign_bipartite_tiles,
    lists_to_matrix,
    partition_by_tile,
    iter_tile_batches,
)
from walletlens.session import materialize, spool

# Upper bound on the average number of vector components on each side of a tile. Small tables are split into smaller
# tiles so that every task gets one, but not into tiles of fewer than MIN_TILE_ROWS rows.
TILE_COMPONENTS = 1 << 21
MIN_TILE_ROWS = 1 << 10

_ANCHOR_BATCH_SIZE = 256
_MAX_LONG = 2**63 - 1
_MATCH_COLUMNS = ["anchor_id", "band", "id", "score"]


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's score: anything lower is
    too easy, and anything higher is probably mislabelled. Components are multiplied by ``scale`` and rounded down, so
    scores are integers and do not depend on summation order.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        is_valid_band = 0 <= self.lowest_percent <= self.highest_percent <= 100
        if min(self.positives, self.negatives, self.scale) < 1 or not is_valid_band:
            raise ValueError(f"impossible settings: {self}")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, hard negative) triples for the rows matching ``is_anchor``.

    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. The score is the inner product with the anchor, and rows are ranked by score descending, then
    by id. Positives are the top other rows with the anchor's ``label``. Each positive's negatives are the top rows with
    a different label in its score band. Positives without negatives are omitted, and empty input gives empty output.

    Rows with a null ``vec_id``, ``label`` or ``embedding``, or with a null or non-finite component, are dropped.
    Vectors are not compared if their dimensions differ or their score could overflow a long. Duplicate ids are
    deduplicated by row hash. No other columns are read, except those referenced by ``is_anchor``.
    """
    rows = spool(_quantise_embeddings(embeddings, is_anchor, config.scale))
    anchors = rows.filter("is_anchor")

    unbounded_anchors = add_columns(
        anchors, floors=f"array(-{_MAX_LONG}L)", ceilings=f"array({_MAX_LONG}L)"
    )
    matches = _search(
        unbounded_anchors, rows, ["dimension", "label"], "id", config.positives
    )
    positives = materialize(
        select_exprs(
            matches,
            "anchor_id",
            band="rank - 1",
            positive_id="id",
            positive_score="score",
        )
    )

    # Each anchor has only a few positives, so collect them into an array. Missing positives get empty score bands.
    bounds = {
        "floors": ("ceil", config.lowest_percent, 1),
        "ceilings": ("floor", config.highest_percent, 0),
    }
    bands = select_exprs(
        aggregate(
            positives,
            ["anchor_id AS id"],
            scores="sort_array(collect_list(positive_score), false)",
        ),
        "id",
        **{
            name: f"transform(sequence(0, {config.positives - 1}), n -> "
            f"coalesce(bigint({rounding}(get(scores, n) * {percent}BD * 0.01BD)), {default}L))"
            for name, (rounding, percent, default) in bounds.items()
        },
    )
    negatives = _search(
        anchors.join(bands, "id"), rows, ["dimension"], "label", config.negatives
    )
    triples = add_columns(
        negatives.join(positives, ["anchor_id", "band"]),
        negative_id="id",
        negative_score="score",
    )
    return triples.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("string"),
        expr(f"transform(embedding, x -> {scale} * double(x))").alias("scaled"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid = rows.filter(
        f"id IS NOT NULL AND label IS NOT NULL AND forall(scaled, x -> abs(x) < {_MAX_LONG})"
    )
    quantised = add_columns(
        valid, vector="transform(scaled, x -> floor(x))", dimension="size(scaled)"
    ).drop("scaled")
    return top_n_per_group(quantised, ["id"], "xxhash64(label, vector), is_anchor DESC")


def _search(
    anchors: DataFrame,
    rows: DataFrame,
    join_keys: list[str],
    exclusion_col: str,
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows, with their ``rank``, for each ``band`` of each anchor.

    A row is a candidate if it matches the anchor on ``join_keys`` and differs from it on ``exclusion_col``.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_tile = f"greatest({TILE_COMPONENTS} DIV (dimension + 1), 1)"
    groups = aggregate(
        rows,
        join_keys,
        size="count(*)",
        row_parts=f"greatest(ceil(count(*) / {rows_per_tile}), least(ceil(count(*) / {MIN_TILE_ROWS}), {num_partitions}))",
        anchor_parts=f"ceil(count_if(is_anchor) / {rows_per_tile})",
    )
    combined = union_all(
        [add_columns(rows, is_host="true"), add_columns(anchors, is_host="false")]
    )
    sized = skew_join_totals(
        combined, materialize(groups.filter("anchor_parts > 0")), join_keys, "size"
    )
    tiles = assign_bipartite_tiles(
        add_columns(sized, node="id", block="id"),
        ", ".join(join_keys),
        "row_parts",
        "anchor_parts",
    )

    partitioned = partition_by_tile(
        tiles,
        ["id", "is_host", "vector", "floors", "ceilings", f"{exclusion_col} AS kind"],
    )
    matches = partitioned.mapInArrow(
        lambda batches: (
            result
            for tile in iter_tile_batches(batches)
            for result in _search_tile(tile, count)
        ),
        ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
    )
    ranked = add_columns(
        matches,
        rank="row_number() OVER (PARTITION BY anchor_id, band ORDER BY score DESC, id)",
    )
    return ranked.filter(f"rank <= {count}")


def _search_tile(tile: pa.RecordBatch, count: int) -> list[pa.RecordBatch]:
    tile = tile.sort_by("id")
    is_row = tile["is_host"].to_numpy(zero_copy_only=False)
    if is_row.all() or not is_row.any():
        return []
    ids = tile["id"].to_numpy()
    kinds = tile["kind"].dictionary_encode().indices.to_numpy()
    vectors = lists_to_matrix(tile["vector"])
    rows = Summarised.of(vectors[is_row])
    row_ids = ids[is_row]
    row_kinds = kinds[is_row]

    results = []
    anchor_indices = np.flatnonzero(~is_row)
    for batch in np.split(
        anchor_indices,
        range(_ANCHOR_BATCH_SIZE, len(anchor_indices), _ANCHOR_BATCH_SIZE),
    ):
        floors, ceilings = (
            lists_to_matrix(tile[name].take(batch)) for name in ("floors", "ceilings")
        )
        allowed = kinds[batch, None] != row_kinds
        anchor, band, row, score = top_k_per_band(
            Summarised.of(vectors[batch]), rows, allowed, floors, ceilings, count
        )
        results.append(
            pa.record_batch(
                [ids[batch[anchor]], band, row_ids[row], score], names=_MATCH_COLUMNS
            )
        )
    return results
