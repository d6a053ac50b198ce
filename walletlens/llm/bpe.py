"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the layout that trainers memory-map.
Encoding and decoding are row-wise and need no shuffle, so duplicate rows and other columns have no effect, and empty
input gives empty output. Very long texts are processed in chunks, which does not change the ids.
"""

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from walletlens.llm.batches import (
    apply_in_slices,
    unflatten_bytes,
    flatten_bytes,
    map_in_chunks,
    sizes_to_offsets,
    span_indices,
    sanitize_text,
)
from walletlens.llm.segment_encoders import BacktrackingEncoder, SegmentEncoder
from walletlens.llm.segmenter import PART_BYTES, find_safe_split_points, segment_texts
from walletlens.llm.vocabulary import Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text into token ids, exactly following the BPE merges. Null or empty text produces no ids.

    No special tokens are added, but a special token's string within the text is encoded as its id.
    """
    codec = SparkSession.active().sparkContext.broadcast(Codec(vocabulary))
    return apply_in_slices(
        lambda texts: codec.value.encode(texts), sanitize_text(text), "binary"
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    Null input and unknown ids decode to an empty string, and invalid UTF-8 sequences become U+FFFD.
    """
    codec = SparkSession.active().sparkContext.broadcast(Codec(vocabulary))
    utf8_bytes = apply_in_slices(
        lambda packed_ids: codec.value.decode(packed_ids),
        coalesce(ids, lit(b"")),
        "binary",
    )
    return make_valid_utf8(utf8_bytes.cast("string"))


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in a single Python worker, returning a struct of ``ids`` and the ``decoded`` UTF-8 bytes."""
    codec = SparkSession.active().sparkContext.broadcast(Codec(vocabulary))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "decoded"]
        )

    return apply_in_slices(
        encode_and_decode, sanitize_text(text), "struct<ids: binary, decoded: binary>"
    )


def count_token_ids(ids: Column | str) -> Column:
    """Count the token ids in each value of a binary column."""
    return (octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


class Codec:
    """Encodes and decodes Arrow arrays. It is broadcast without its lookup tables, which each worker builds lazily."""

    def __init__(
        self, vocabulary: Vocabulary, method: type[SegmentEncoder] = BacktrackingEncoder
    ) -> None:
        self._vocabulary = vocabulary
        self._method = method

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into packed token ids. Repeated segments are encoded only once."""
        return _concat_chunks(
            *map_in_chunks(
                self._encode,
                texts,
                find_safe_split_points(texts, self._vocabulary.specials),
            )
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value's packed token ids into bytes."""
        _, offsets = flatten_bytes(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(
                f"token ids must take {TOKEN_ID_DTYPE.itemsize} bytes each"
            )
        return _concat_chunks(
            *map_in_chunks(
                self._decode, packed_ids, np.arange(PART_BYTES, offsets[-1], PART_BYTES)
            )
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        segments = segment_texts(texts, self._vocabulary.specials)
        distinct_ids = pa.array(
            list(map(self._encoder.__getitem__, segments.distinct)), pa.large_binary()
        )
        return _concat_chunks(distinct_ids.take(segments.codes), segments.offsets)

    def _decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        token_bytes, token_offsets = self._offset_table
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self._vocabulary.tokens))
        sizes = np.diff(token_offsets).take(ids)
        decoded_bytes = token_bytes.take(span_indices(token_offsets.take(ids), sizes))
        return unflatten_bytes(
            decoded_bytes, sizes_to_offsets(sizes)[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    @cached_property
    def _encoder(self) -> SegmentEncoder:
        return _get_cached_encoder(self._method, self._vocabulary)

    @cached_property
    def _offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated token bytes and their offsets. Unknown ids map to an empty sentinel token at the end."""
        return flatten_bytes(pa.array([*self._vocabulary.tokens, b""]))


def _concat_chunks(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = flatten_bytes(parts)
    return unflatten_bytes(data, offsets[group_offsets])


@lru_cache(maxsize=1)
def _get_cached_encoder(
    method: type[SegmentEncoder], vocabulary: Vocabulary
) -> SegmentEncoder:
    """Return the worker's cached encoder, so that jobs on the same worker share one segment cache."""
    return method(vocabulary)
