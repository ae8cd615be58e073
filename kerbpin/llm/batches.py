"""Utilities for processing Arrow batches in bounded-size chunks within a task."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName
from kerbpin.llm.columns import text_or_empty


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: ColumnOrName,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of about ``slice_bytes``, without splitting any text.

    Nulls are passed as '', and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes):
                yield function(texts[rows])

    return F.arrow_udf(apply_in_slices, result_type)(
        F.make_valid_utf8(text_or_empty(text))
    )


def broadcast_helper(spark: SparkSession, helper: object) -> Broadcast:
    """Broadcast a fixed-size helper with its class definition. Each Python worker deserializes it once."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(helper),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    bounds = bounds_of(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal ``keys``."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    bounds = bounds_of(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null ``texts``, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and its offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
