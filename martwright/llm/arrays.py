"""Shared helpers for operators that run Python on executors: bounded text chunks, hashing and packed arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from martwright.llm.columns import text_or_empty

CHUNK_BYTES = 4 * 2**20

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 64


class BoundedCache(dict):
    """A size-limited cache that memoises a function's results for short keys.

    When full, it evicts all but the first ``num_pinned`` entries. Frequent keys tend to appear early, so most are kept.
    """

    def __init__(
        self,
        function: Callable[[Any], Any],
        capacity: int = _MAX_CACHE_ENTRIES,
        num_pinned: int = 0,
    ):
        self._function = function
        self._capacity = capacity
        self._lasting = num_pinned

    def __missing__(self, key: str | tuple) -> Any:
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                pinned_entries = dict(islice(self.items(), self._lasting))
                self.clear()
                self.update(pinned_entries)
            self[key] = value
        return value


def utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text`` as input for :func:`text_chunks`. Null text becomes empty bytes."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield document IDs and whole texts in chunks of about ``size`` bytes to bound a task's memory use."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), size
        ):
            yield batch["doc_id"][row_slice], batch["text"][row_slice].to_pylist()


def slice_by_weight(weights: np.ndarray, size: int) -> list[slice]:
    """Return consecutive slices, each with a total weight of at most ``size`` excluding its last element."""
    return equal_runs((np.cumsum(weights) - weights) // size)


def equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        [slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(values)])]
        if len(values)
        else []
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert array lengths to start offsets in the concatenated array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, after lowercasing A-Z and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def unpack_arrays(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column of raw array bytes into one concatenated NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Sorting is several times faster than the hash table used by ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compress_batch(batch: pa.RecordBatch) -> bytes:
    """Serialise a record batch to a single zstd-compressed value, so scans and shuffles cannot split it."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write(batch)
    return sink.getvalue().to_pybytes()


def decompress_batch(value: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_py()).read_next_batch()
