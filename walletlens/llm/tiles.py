"""Pairwise comparison within groups of any size, using bounded tiles to spread a skewed group across many tasks.

A group's rows are hash-partitioned into parts by ``node``, and each tile holds two parts. Comparisons run inside the
task, which emits only a summary of at most a few rows per input row.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from walletlens.functions.frames import add_columns, select_exprs
from walletlens.session import ship_package

# Takes the rows of one tile and returns an array of longs for each result column.
type TileFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]

_TILES_PER_BATCH = 256


def assign_bipartite_tiles(
    rows: DataFrame, group: str, host_parts: str, guest_parts: str
) -> DataFrame:
    """Replicate rows so that each pair of a host (``is_host``) and a non-host in a group shares exactly one ``tile``.

    Host rows with the same ``block`` are assigned to the same part.
    """
    replicated = add_columns(
        rows,
        _part=f"pmod(xxhash64(IF(is_host, block, node)), IF(is_host, {host_parts}, {guest_parts}))",
        _other=f"explode(sequence(0L, IF(is_host, {guest_parts}, {host_parts}) - 1))",
    )
    return add_columns(
        replicated,
        tile=f"xxhash64({group}, IF(is_host, _part, _other), IF(is_host, _other, _part))",
    )


def assign_self_join_tiles(
    rows: DataFrame, group: str, parts: str, is_settled: str, settled_parts: str
) -> DataFrame:
    """Replicate rows so that each pair in a group is compared in exactly one ``tile``, unless both ``is_settled``.

    Settled rows are hashed into separate parts. ``side`` is -1 or 1 in a two-part tile and 0 in a single-part tile.
    """
    replicated = add_columns(
        rows,
        _part=f"IF({is_settled}, {parts} + pmod(xxhash64(node), {settled_parts}), pmod(xxhash64(node), {parts}))",
        _other=f"explode(sequence(0L, {parts} + IF({is_settled}, 0, coalesce({settled_parts}, 0)) - 1))",
    )
    tile_expr = f"xxhash64({group}, least(_part, _other), greatest(_part, _other))"
    return add_columns(replicated, tile=tile_expr, side="int(sign(_part - _other))")


def map_tiles(
    rows: DataFrame, columns: Iterable[str], function: TileFunction, results: list[str]
) -> DataFrame:
    """Apply ``function`` to the given columns of each tile. Tiles are streamed, so small ones add little overhead."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_results in batched(
            map(function, iter_tile_batches(batches)), _TILES_PER_BATCH
        ):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*tile_results)], names=results
            )

    return partition_by_tile(rows, columns).mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in results)
    )


def partition_by_tile(
    rows: DataFrame, columns: Iterable[str], *sort_columns: Column
) -> DataFrame:
    """Select ``tile`` and ``columns``, repartition by tile, and sort each partition by tile, then ``sort_columns``."""
    ship_package(rows.sparkSession)
    return (
        select_exprs(rows, "tile", *columns)
        .repartition("tile")
        .sortWithinPartitions("tile", *sort_columns)
    )


def iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's batches from ``partition_by_tile`` into one batch per tile."""
    return (
        pa.concat_batches([tile_slice for _, tile_slice in slices])
        for _, slices in groupby(_iter_tile_slices(batches), itemgetter(0))
    )


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find array and return it. ``roots`` maps each index to the smallest in its component."""
    while (disconnected := roots[src] != roots[dst]).any():
        src = roots[src[disconnected]]
        dst = roots[dst[disconnected]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, len(tile_ids)]
        ):
            yield tile_ids[start], batch.slice(start, end - start)
