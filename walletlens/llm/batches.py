"""Apply vectorized functions to Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from walletlens.session import ship_package

# Bytes a task processes at once (a longer text is taken whole), as intermediate arrays are tens of times the input size.
SLICE_BYTES = 2 << 20

_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one. Called by jobs, never by operators.

    Spark's default limit is 64 MB, and the executor and its Python worker would each hold several copies per task.
    """
    if spark.conf.get(_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF, SLICE_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD. All operators read text this way."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must map an array of non-null strings or binaries to one result per value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        # The Python worker is reused, and Arrow's memory pool would otherwise retain the memory this task freed.
        pa.default_memory_pool().release_unused()

    ship_package(SparkSession.active())
    return arrow_udf(apply, return_type)(values)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, each about ``slice_bytes`` long. Values are never split."""
    _, offsets = flatten_bytes(values)
    split_indices = np.searchsorted(
        offsets, np.arange(slice_bytes, offsets[-1], slice_bytes)
    )
    for start, end in pairwise(np.unique([0, *split_indices, len(values)])):
        yield values[start:end]


def map_in_chunks(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split the values into chunks and apply ``func`` to them one slice at a time.

    ``split_points`` are ascending byte offsets into the ``flatten_bytes`` buffer. Returns the results for all chunks
    and the offsets that delimit each input value's results.
    """
    data, offsets = flatten_bytes(values)
    results = map(
        func,
        iter_slices(unflatten_bytes(data, np.sort(np.append(offsets, split_points)))),
    )
    return pa.concat_arrays(list(results)), np.arange(len(offsets)) + np.searchsorted(
        split_points, offsets
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting ``data`` at the byte offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans with the given sizes, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all spans."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
