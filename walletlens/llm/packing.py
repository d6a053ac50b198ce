"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing plan is computed once for the whole corpus from a length
histogram. The sizes of the histogram and the plan are bounded by the sequence capacity, not the corpus size. Each piece
is then placed according to its rank by length. Ranking uses range partitioning, which avoids skew by spreading a very
common length over many tasks.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline_outer, struct

from walletlens.functions.frames import aggregate, select_exprs, union_all
from walletlens.llm.batches import (
    apply_in_slices,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    span_indices,
    sanitize_text,
)
from walletlens.llm.bpe import TOKEN_ID_DTYPE, Codec, count_token_ids
from walletlens.llm.segment_encoders import MergingEncoder
from walletlens.llm.vocabulary import Vocabulary
from walletlens.operators.ordering import with_row_number
from walletlens.session import ship_package, spool


@dataclass(frozen=True)
class PackingPattern:
    """The piece ``lengths`` that make up a sequence, and the number of sequences (``repeats``) with that layout."""

    lengths: tuple[int, ...]
    repeats: int


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece, with ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and the binary ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and all others are full. Each input row is treated as a
    separate document, even if its id is null or duplicated. No other columns are read.
    """
    codec = documents.sparkSession.sparkContext.broadcast(
        Codec(vocabulary, MergingEncoder)
    )
    pieces = apply_in_slices(
        lambda texts: _split_into_pieces(codec.value.encode(texts), capacity, end_id),
        sanitize_text("text"),
        "array<struct<piece: int, start: long, ids: binary>>",
    )
    exploded = documents.select("doc_id", inline_outer(pieces))
    return exploded.select(
        "doc_id", "piece", "start", count_token_ids("ids").alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    Pieces of equal ``length`` are placed in ``doc_id``, ``piece`` order, and duplicate rows are placed separately.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. Empty input gives empty output.
    """
    payload = struct("*").alias("carried")
    spooled = spool(pieces.drop("sequence_id", "offset")).select(
        "length", "doc_id", "piece", payload
    )
    length_or_zero = f"IF(length BETWEEN 1 AND {capacity}, length, 0) AS length"
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in aggregate(
        spooled, [length_or_zero], pieces="count(*)"
    ).collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces are not between 1 and {capacity} tokens long"
        )

    ship_package(pieces.sparkSession)
    runs = pieces.sparkSession.sparkContext.broadcast(
        _patterns_to_runs(best_two_fit(histogram))
    )

    def lookup_placements(ranks: pa.Array) -> pa.Array:
        return _compute_placements(ranks.to_numpy() - 1, runs.value)

    ranked = with_row_number(spooled, ["length", "doc_id", "piece"], "rank")
    placed = ranked.withColumn(
        "place", arrow_udf(lookup_placements, "sequence_id long, offset long")("rank")
    )
    return placed.select("carried.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` and its pieces' ``doc_ids``, ``starts`` and ``lengths``."""
    sorted_parts = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids)))"
    )
    return select_exprs(
        aggregate(packed, ["sequence_id"], parts=sorted_parts),
        "sequence_id",
        doc_ids="parts.doc_id",
        starts="parts.start",
        lengths="parts.length",
        ids="aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))",
    )


def build_training_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the pieces with ``pack_pieces`` and assemble the sequences. Sequence ids are unique but not consecutive.

    A full-length piece is already a complete sequence, so most tokens of long documents are never shuffled.
    """
    spooled = spool(pieces)
    packed_sequences = assemble_sequences(
        pack_pieces(spooled.filter(f"NOT length <=> {capacity}"), capacity)
    )
    full_pieces = select_exprs(
        spooled.filter(f"length = {capacity}"),
        "ids",
        sequence_id="2 * monotonically_increasing_id() + 1",
        **{
            f"{column}s": f"array({column})" for column in ("doc_id", "start", "length")
        },
    )
    return union_all(
        [
            packed_sequences.withColumn("sequence_id", 2 * col("sequence_id")),
            full_pieces,
        ]
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Yield patterns that pack ``histogram[length]`` pieces of each length, with capacity ``len(histogram) - 1``.

    Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then swapped for the pair
    of unpacked pieces that best fills the freed space, for as long as this reduces the gap. The resulting pattern is
    repeated as many times as the remaining pieces allow.
    """
    unpacked = histogram.copy()
    capacity = len(histogram) - 1
    while unpacked.any():
        lengths, gap = [], capacity
        while (candidates := np.flatnonzero(unpacked[: gap + 1])).size:
            lengths.append(int(candidates[-1]))
            unpacked[lengths[-1]] -= 1
            gap -= lengths[-1]

        # Never swap out a sequence's only piece: it would need its own sequence later anyway.
        while (
            gap
            and len(lengths) > 1
            and sum(pair := _find_best_fit_pair(unpacked, gap + lengths[-1]))
            > lengths[-1]
        ):
            unpacked[lengths.pop()] += 1
            np.subtract.at(unpacked, list(pair), 1)
            lengths = sorted([*lengths, *pair], reverse=True)
            gap = capacity - sum(lengths)

        unique_lengths, counts = np.unique(lengths, return_counts=True)
        extra_repeats = int((unpacked[unique_lengths] // counts).min())
        unpacked[unique_lengths] -= extra_repeats * counts
        yield PackingPattern(tuple(lengths), 1 + extra_repeats)


def _find_best_fit_pair(unpacked: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two unpacked lengths with the largest sum that fits in ``free_space``, or ``()`` if no pair fits.

    Ties go to the most evenly sized pair.
    """
    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = np.flatnonzero(2 * lengths <= free_space)[::-1]
    longer = np.searchsorted(lengths, free_space - lengths[shorter], side="right") - 1
    available = (longer > shorter) | (unpacked[lengths[shorter]] > 1)
    pairs = np.column_stack([lengths[longer], lengths[shorter]])[available]
    return tuple(pairs[pairs.sum(axis=1).argmax()].tolist()) if len(pairs) else ()


def _patterns_to_runs(patterns: Iterator[PackingPattern]) -> np.ndarray:
    """Return rows of (length, first sequence, first offset, pieces per sequence, total pieces), sorted by length."""
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, count in Counter(pattern.lengths).items():
            runs.append((length, sequence_id, offset, count, count * pattern.repeats))
            offset += length * count
        sequence_id += pattern.repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _compute_placements(ranks: np.ndarray, runs: np.ndarray) -> pa.Array:
    first_ranks = sizes_to_offsets(runs[:, -1])
    run_index = np.searchsorted(first_ranks, ranks, side="right") - 1
    length, first_sequence, first_offset, pieces_per_sequence, _ = runs[run_index].T
    repeat, slot = np.divmod(ranks - first_ranks[run_index], pieces_per_sequence)
    return pa.StructArray.from_arrays(
        [first_sequence + repeat, first_offset + slot * length],
        ["sequence_id", "offset"],
    )


def _split_into_pieces(encoded: pa.Array, capacity: int, end_id: int) -> pa.Array:
    end, separator = (
        pa.scalar(value, encoded.type)
        for value in (end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"), b"")
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise(encoded, end, separator))
    lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
    counts = -(-lengths // capacity)
    piece_indices = span_indices(np.zeros_like(counts), counts)
    starts = np.maximum(
        0, np.repeat(lengths - counts * capacity, counts) + piece_indices * capacity
    )
    ids = unflatten_bytes(
        data,
        np.append(
            np.repeat(offsets[:-1], counts) + starts * TOKEN_ID_DTYPE.itemsize,
            len(data),
        ),
    )
    pieces = pa.StructArray.from_arrays(
        [piece_indices.astype(np.int32), starts, ids], ["piece", "start", "ids"]
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(counts), pieces)
