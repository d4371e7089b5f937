"""Helpers for running NumPy and Arrow code on size-bounded chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

T = TypeVar("T")

# Intermediate arrays use roughly a dozen times as much memory as the input text.
CHUNK_BYTES = 2 * 1024 * 1024
# Per-row memory overhead, incurred even when the text is empty.
ROW_BYTES = 256


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment sizes."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between consecutive offsets."""
    return np.diff(segment_offsets(values)[offsets])


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    offsets, start = segment_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _chunk_slices(values: pa.Array) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return runs(length_fn(values).fill_null(0).to_numpy() + ROW_BYTES, CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches on row boundaries into chunks with about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        for chunk in _chunk_slices(batch["text"]):
            yield batch[chunk]


def map_chunks(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to `column` chunk by chunk, as an Arrow UDF of Spark type `return_type`."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in _chunk_slices(values)]
        )

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)(column)


def to_struct_array(**columns: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(columns).to_struct_array()


def cache_per_worker(factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast `factory` and return a getter that calls it only once per Python worker.

    The instance outlives individual tasks, so later tasks reuse its lookup tables and caches.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create
