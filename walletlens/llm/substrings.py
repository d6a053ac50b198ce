"""Exact substring deduplication: remove long repeated passages from a corpus using suffix automata.

Matching every text against every other text's automaton would be quadratic, so seeds select each window's candidates:

1. The passage around the first occurrence of each repeated seed becomes *reference* text. The reference passages of one
   document, or of one block of a long document, form a *shard*.
2. Every later occurrence of that seed is streamed through the shard's automaton. Where the matching statistics reach
   the window length, the maximal span is removed. Words are compared directly, so hash collisions never remove text.
3. A window that shares only its seed with the reference may still duplicate another such window. These are reprocessed
   with the whole window as the seed until none remain. This nearly always takes two passes in total.

The automata of the hottest shards are broadcast, up to a size limit, so that boilerplate is matched without a shuffle.
All other shards are shuffled together with their candidate texts in tiles of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    skew_join_totals,
    prefilter,
    select_exprs,
    union_all,
)
from walletlens.llm.batches import apply_in_slices, sanitize_text
from walletlens.llm.seeds import SEEDS_TYPE, window_seeds
from walletlens.llm.suffix_automaton import SuffixAutomaton
from walletlens.llm.tiles import partition_by_tile
from walletlens.session import materialize, spool

# Seed length in words for the first pass. Shorter seeds are fewer, but more of them repeat by chance.
SEED_WORDS = 7

# Maximum number of consecutive windows of a document that one shard covers.
SHARD_WINDOWS = 1 << 14

# Per-pass broadcast limits: the number of shards and the total size of their reference text.
BROADCAST_SHARDS = 4096
BROADCAST_BYTES = 1 << 19

# Upper bound on the average amount of text streamed through a non-broadcast shard's automaton in one tile.
TILE_BYTES = 1 << 18

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_DOCUMENT_KEY = ["doc_id", "variant"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "start"]
_SEGMENT_SCHEMA = "doc_id long, variant long, start long, shard long, is_reference boolean, text binary"
_MATCH_RESULT_SCHEMA = "doc_id long, variant long, start long, end long, text binary"
_MATCH_RESULT_ARROW_TYPE = pa.struct(
    {**dict.fromkeys([*_PASSAGE_KEY, "end"], pa.int64()), "text": pa.binary()}
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
_RESULT_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(["doc_id", "n_words", "n_removed"], pa.int64()),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


def remove_repeated_spans(
    documents: DataFrame, window: int = 50, keep_layout: bool = False
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts at an earlier position in the input.

    Earlier means a smaller ``doc_id``, or an earlier word of the same text. Words are split on ASCII whitespace and
    compared without normalization. Each output row has ``n_words``, ``n_removed``, the maximal ``removed`` spans
    (zero-based word offsets, end exclusive) and ``text``, the remaining words joined by single spaces.

    With ``keep_layout``, spans are removed from the original text, preserving paragraphs and indentation. Of the
    whitespace before and after a span, the side with more line breaks is kept, with ties going to the latter; at the
    start or end of the text, the outer side is kept. A text with all its words removed becomes empty, and one with none
    removed is unchanged.

    Null text is treated as empty, and empty input returns an empty result. Rows with a null id are dropped. Rows with
    the same id and text count as one document and all get its result; different texts with the same id are ordered by
    hash. Only ``doc_id`` and ``text`` are read.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    valid_docs = documents.filter("doc_id IS NOT NULL")
    docs = valid_docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    # When ids are unique, use a constant tie-breaker to reduce the shuffle size.
    has_unique_ids = (
        aggregate(docs, ["doc_id"], uses="count(*)").filter("uses > 1").isEmpty()
    )
    docs = add_columns(docs, variant="0L" if has_unique_ids else "xxhash64(text)")

    passages = add_columns(docs if has_unique_ids else docs.distinct(), start="0L")
    pass_results = [_match_first_occurrences(passages, window, min(SEED_WORDS, window))]
    while not (
        unresolved := select_exprs(
            pass_results[-1].filter("text IS NOT NULL"),
            *_PASSAGE_KEY,
            text="string(text)",
        )
    ).isEmpty():
        pass_results.append(_match_first_occurrences(unresolved, window, window))

    spans = aggregate(
        union_all(pass_results).filter("text IS NULL"),
        _DOCUMENT_KEY,
        spans="collect_list(array(start, end))",
    )
    docs_with_spans = select_exprs(
        docs.join(spans.hint("shuffle_hash"), _DOCUMENT_KEY, "left"),
        "doc_id",
        "spans",
        text="binary(text)",
    )
    return docs_with_spans.mapInArrow(
        partial(map, partial(_remove_spans_from_batch, keep_layout=keep_layout)),
        _RESULT_SCHEMA,
    )


def _match_first_occurrences(
    passages: DataFrame, window: int, seed_words: int
) -> DataFrame:
    """Run one matching pass, returning duplicate spans (null ``text``) and unresolved spans (with their ``text``)."""
    seed_windows = _find_repeated_seed_windows(passages, window, seed_words)
    candidates = prefilter(passages, seed_windows, "doc_id").join(
        seed_windows.hint("shuffle_hash"), _PASSAGE_KEY
    )
    split_batches = partial(map, partial(_split_into_segments, window=window))
    segments = spool(
        select_exprs(candidates, *_PASSAGE_KEY, "uses", text="binary(text)").mapInArrow(
            split_batches, _SEGMENT_SCHEMA
        )
    )

    routed = segments.join(spool(_find_hot_shards(segments)), "shard", "left")
    broadcast_matches = _match_broadcast_shards(routed.filter("is_broadcast"), window)
    return spool(
        union_all(
            [
                broadcast_matches,
                _match_tiled_shards(routed.filter("NOT is_broadcast <=> true"), window),
            ]
        )
    )


def _find_repeated_seed_windows(
    passages: DataFrame, window: int, seed_words: int
) -> DataFrame:
    """Return each passage's windows with a repeated seed, in order, with the shard of the seed's first occurrence."""
    seeds = apply_in_slices(
        partial(window_seeds, window=window, seed_words=seed_words),
        col("text"),
        SEEDS_TYPE,
    )
    occurrences = select_exprs(
        spool(passages.select(*_PASSAGE_KEY, seeds.alias("seeds"))),
        *_PASSAGE_KEY,
        "inline(seeds)",
    )
    position_expr = "struct(doc_id, variant, start + first AS word)"
    first_occurrences = materialize(
        aggregate(
            occurrences, ["seed"], origin=f"min({position_expr})", size="count(*)"
        ).filter("size > 1")
    )
    with_shards = add_columns(
        skew_join_totals(
            prefilter(occurrences, first_occurrences, "seed"),
            first_occurrences,
            ["seed"],
            "size",
        ),
        shard=f"xxhash64(origin.doc_id, origin.variant, origin.word DIV {SHARD_WINDOWS})",
        is_reference=f"origin = {position_expr}",
    )
    # The collected list is bounded: at most one entry per word of the passage.
    sorted_windows_expr = (
        "sort_array(collect_list(struct(first, windows, shard, is_reference)))"
    )
    return spool(aggregate(with_shards, _PASSAGE_KEY, uses=sorted_windows_expr))


def _find_hot_shards(segments: DataFrame) -> DataFrame:
    """Return the shards to broadcast and the shards whose streamed text must be split into multiple ``parts``."""
    shard_sizes = aggregate(
        segments,
        ["shard"],
        own_bytes="sum(IF(is_reference, length(text), 0))",
        streamed_bytes="sum(IF(is_reference, 0, length(text)))",
    )
    broadcastable = shard_sizes.filter(f"own_bytes <= {BROADCAST_BYTES}")
    hottest = broadcastable.orderBy(desc("streamed_bytes"), "shard").limit(
        BROADCAST_SHARDS
    )
    cumulative_bytes_expr = "sum(own_bytes) OVER (ORDER BY streamed_bytes DESC, shard)"
    plans = [
        select_exprs(
            hottest,
            "shard",
            is_broadcast=f"{cumulative_bytes_expr} <= {BROADCAST_BYTES}",
        ),
        select_exprs(
            shard_sizes,
            "shard",
            parts=f"ceil(streamed_bytes / greatest(own_bytes, {TILE_BYTES}))",
        ).filter("parts > 1"),
    ]
    return aggregate(
        union_all(plans),
        ["shard"],
        is_broadcast="bool_or(is_broadcast)",
        parts="max(parts)",
    )


def _match_broadcast_shards(segments: DataFrame, window: int) -> DataFrame:
    shards = aggregate(
        segments.filter("is_reference"), ["shard"], texts="collect_list(text)"
    ).collect()
    automata = {
        shard: SuffixAutomaton(bytes(text).split() for text in texts)
        for shard, texts in shards
    }
    broadcast_automata = segments.sparkSession.sparkContext.broadcast(automata)

    def match_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = (
            _classify_spans(broadcast_automata.value[shard], *segment, window)
            for shard, *segment in _rows(batch)
        )
        return pa.RecordBatch.from_struct_array(
            pa.array(list(chain.from_iterable(results)), _MATCH_RESULT_ARROW_TYPE)
        )

    candidates = segments.filter("NOT is_reference").select(
        "shard", *_PASSAGE_KEY, "text"
    )
    return candidates.mapInArrow(partial(map, match_batch), _MATCH_RESULT_SCHEMA)


def _match_tiled_shards(segments: DataFrame, window: int) -> DataFrame:
    """Match segments in tiles, each holding a whole shard followed by one part of the text streamed through it.

    A task keeps only one automaton in memory at a time.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile = automaton = None
        for batch in batches:
            results = []
            for tile, is_reference, *passage_key, text in _rows(batch):
                if tile != current_tile:
                    current_tile, automaton = tile, SuffixAutomaton()
                if is_reference:
                    automaton.add(text.split())
                else:
                    results += _classify_spans(automaton, *passage_key, text, window)
            yield pa.RecordBatch.from_struct_array(
                pa.array(results, _MATCH_RESULT_ARROW_TYPE)
            )

    salt_expr = f"array(pmod(xxhash64({', '.join(_PASSAGE_KEY)}), parts))"
    salted = add_columns(
        segments.fillna(1, "parts"),
        part=f"explode(IF(is_reference, sequence(0L, parts - 1), {salt_expr}))",
    )
    tiled = add_columns(salted, tile="xxhash64(shard, part)")
    partitioned = partition_by_tile(
        tiled, ["is_reference", *_PASSAGE_KEY, "text"], desc("is_reference")
    )
    return partitioned.mapInArrow(match_partition, _MATCH_RESULT_SCHEMA)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples. The batch must not contain nulls."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def _split_into_segments(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split passages into segments of consecutive windows with the same ``shard`` and ``is_reference`` flag."""
    row_indices = passages["uses"].value_parent_indices().to_numpy()
    seed_windows = passages["uses"].flatten()
    offsets, window_counts, shards, is_reference = (
        field.to_numpy(zero_copy_only=False) for field in seed_windows.flatten()
    )
    is_start = np.ones(len(row_indices), bool)
    is_start[1:] = offsets[1:] != (offsets + window_counts)[:-1]
    for key in (row_indices, shards, is_reference):
        is_start[1:] |= key[1:] != key[:-1]
    ends = (offsets + window_counts)[np.roll(is_start, -1)] + window - 1

    texts = []
    for row_index, bounds in groupby(
        zip(row_indices[is_start], offsets[is_start], ends),
        key=lambda segment: segment[0],
    ):
        words = passages["text"][row_index].as_py().split()
        texts += [b" ".join(words[first:end]) for _, first, end in bounds]
    doc_ids, variants, starts = (
        passages[name].to_numpy()[row_indices[is_start]] for name in _PASSAGE_KEY
    )
    columns = [
        doc_ids,
        variants,
        starts + offsets[is_start],
        shards[is_start],
        is_reference[is_start],
        pa.array(texts, pa.binary()),
    ]
    return pa.record_batch(
        columns, names=[*_PASSAGE_KEY, "shard", "is_reference", "text"]
    )


def _classify_spans(
    shard: SuffixAutomaton,
    doc_id: int,
    variant: int,
    start: int,
    text: bytes,
    window: int,
) -> Iterator[tuple]:
    """Yield a segment's maximal spans of matched windows (without text) and of unmatched windows (with text).

    Matched windows between two overlapping unmatched ones are carried into the next pass with them. This is harmless
    and avoids fragmenting periodic text, where matched and unmatched windows may alternate.
    """
    words = text.split()
    first = 0
    matched = []
    unmatched = []
    for is_duplicate, windows in groupby(
        shard.matching_statistics(words)[window - 1 :], key=window.__le__
    ):
        next_first = first + len(list(windows))
        (matched if is_duplicate else unmatched).append(
            (first, next_first - 1 + window)
        )
        first = next_first
    for first, end in _merge_spans(matched):
        yield doc_id, variant, start + first, start + end, None
    for first, end in _merge_spans(unmatched):
        yield doc_id, variant, start + first, start + end, b" ".join(words[first:end])


def _remove_spans_from_batch(
    documents: pa.RecordBatch, keep_layout: bool
) -> pa.RecordBatch:
    results = []
    for doc_id, spans, text in zip(
        *(column.to_pylist() for column in documents.columns)
    ):
        words, removed = text.split(), _merge_spans(spans or ())
        deduplicated = (
            _remove_spans_from_text(text, removed)
            if keep_layout
            else b" ".join(chain.from_iterable(_slices_outside_spans(words, removed)))
        )
        results.append(
            (
                doc_id,
                len(words),
                sum(end - start for start, end in removed),
                removed,
                deduplicated,
            )
        )
    return pa.RecordBatch.from_struct_array(pa.array(results, _RESULT_ARROW_TYPE))


def _slices_outside_spans[T: Sequence](
    sequence: T, spans: Iterable[tuple[int, int]]
) -> Iterator[T]:
    """Return the slices before, between and after the given sorted spans."""
    return (
        sequence[start:end]
        for start, end in batched([0, *chain.from_iterable(spans), len(sequence)], 2)
    )


def _remove_spans_from_text(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove the given maximal word spans from the text, along with the whitespace on one side of each."""
    if not spans:
        return text
    in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    # Byte ranges of the whitespace before each word and after the last one.
    gaps = np.r_[
        0, np.flatnonzero(np.diff(in_word, prepend=False, append=False)), len(text)
    ].reshape(-1, 2)
    byte_spans = []
    for first, end in spans:
        gap_before = gaps[first]
        gap_after = gaps[end]
        is_last = end == len(gaps) - 1
        if first == 0 and is_last:
            return b""
        keep_gap_before = (
            first == 0
            or not is_last
            and text.count(b"\n", *gap_before) > text.count(b"\n", *gap_after)
        )
        byte_spans.append(
            (gap_before[1], gap_after[1])
            if keep_gap_before
            else (gap_before[0], gap_after[0])
        )
    return b"".join(_slices_outside_spans(text, byte_spans))


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
