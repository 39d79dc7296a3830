"""Shingle sets for distinct texts, filtered to the shingles that also occur in another text.

Most shingles in a corpus occur once. They count towards a set's size but can never be part of an intersection, so a
similarity join needs only their count. Shingles are 64-bit hashes, shuffled as packed arrays instead of one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from martwright.llm.arrays import (
    equal_runs,
    lengths_to_offsets,
    mix64,
    text_chunks,
    unpack_arrays,
    utf8_texts,
    word_hashes,
)
from martwright.llm.columns import digest
from martwright.llm.sizing import broadcast_if_small, group_one_per_partition
from martwright.operators.joins import lookup
from martwright.sources.scratch import ScratchSpace

# Bytes of input text per bucket. A task holds one bucket's shingles in memory at a time.
_BUCKET_BYTES = 8 * 2**20
_PACKED_SCHEMA = "bucket long, holds_sizes boolean, owners binary, values binary"


def shingle_set(text: bytes, ngram_size: int) -> np.ndarray:
    """Return the distinct word n-gram hashes. A text with fewer than ``ngram_size`` words is hashed as a whole."""
    hashes = word_hashes(text)
    num_shingles = max(len(hashes) - ngram_size + 1, 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(ngram_size, len(hashes))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(shingles)
    return shingles[_is_first_occurrence(shingles)]


def build_shared_shingle_sets(
    docs_df: DataFrame,
    ngram_size: int,
    min_shared_ratio: Fraction,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate texts and build their shared shingle sets. Each distinct text is identified by its lowest ``doc_id``.

    :return: two DataFrames. The first maps each ``doc_id`` to its input row count ``n_rows`` and its ``text_id``. The
        second has the full set ``size`` and shared ``shingles`` for each ``text_id``. ``shingles`` is empty if the
        shared fraction of the set is below ``min_shared_ratio``.
    """
    texts_df = (
        utf8_texts(docs_df)
        .dropna(subset="doc_id")
        .withColumn("digest", digest(col("text")))
    )
    digests_df, metrics = scratch.keep_and_measure(
        texts_df.select("doc_id", "digest", length("text").alias("bytes")),
        bytes=F.sum("bytes"),
    )
    unique_docs_df = digests_df.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), count("*").alias("n_rows")
    )
    text_ids_df = unique_docs_df.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    members_df = scratch.keep(lookup(unique_docs_df, text_ids_df, ["digest"], "inner"))
    duplicates_df = digests_df.join(
        members_df.filter("doc_id = text_id"), ["doc_id", "digest"], "left_anti"
    ).drop("bytes")
    distinct_df = texts_df.join(
        broadcast_if_small(duplicates_df, scratch), ["doc_id", "digest"], "left_anti"
    ).drop("digest")
    num_buckets = max(
        (metrics["bytes"] or 0) // _BUCKET_BYTES,
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in text_chunks(batches):
            ids, shingle_sets = ids.to_numpy(), [
                shingle_set(text, ngram_size) for text in chunk
            ]
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            shingles = np.concatenate(shingle_sets)
            yield _pack_buckets(
                _salted_bucket_keys(shingles, salt=ids[:1]) % num_buckets,
                np.repeat(ids, sizes),
                shingles,
            )
            yield _pack_buckets(mix64(ids) % num_buckets, ids, sizes, holds_sizes=True)

    def filter_shared_shingles(bucket: pa.Table) -> pa.Table:
        owner_ids, shingles = _unpack_bucket(bucket, holds_sizes=False)
        _, inverse_indices, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse_indices] > 1
        ids, sizes = _unpack_bucket(bucket, holds_sizes=True)
        shared_batch = _pack_buckets(
            mix64(owner_ids[is_shared]) % num_buckets,
            owner_ids[is_shared],
            shingles[is_shared],
        )
        return pa.Table.from_batches(
            [
                shared_batch,
                _pack_buckets(mix64(ids) % num_buckets, ids, sizes, holds_sizes=True),
            ]
        )

    sets_df = group_one_per_partition(
        distinct_df.mapInArrow(bucket_shingles, _PACKED_SCHEMA), "bucket", num_buckets
    ).applyInArrow(filter_shared_shingles, _PACKED_SCHEMA)
    sets_df = group_one_per_partition(sets_df, "bucket", num_buckets).applyInArrow(
        lambda bucket: _assemble_sets(bucket, min_shared_ratio),
        "text_id long, size long, shingles array<long>",
    )
    return members_df.drop("digest"), scratch.keep(sets_df)


def _salted_bucket_keys(shingles: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Return a bucket key for each shingle occurrence, salting hot keys.

    A chunk sends at most three occurrences of a shingle to its unsalted bucket. If there are more, all but two go to
    one salted bucket, where they are still detected as shared. This avoids skew when a passage occurs in every text.
    """
    order = np.argsort(shingles)
    run_starts = np.flatnonzero(_is_first_occurrence(shingles[order]))
    counts = np.diff(run_starts, append=len(shingles))
    indices_to_salt = order[
        np.repeat(counts > 3, counts)
        & (np.arange(len(shingles)) - np.repeat(run_starts, counts) > 1)
    ]
    salted = shingles.copy()
    salted[indices_to_salt] += mix64(salt)
    return mix64(salted)


def _assemble_sets(bucket: pa.Table, min_shared_ratio: Fraction) -> pa.Table:
    ids, sizes = _unpack_bucket(bucket, holds_sizes=True)
    ids, first_indices = np.unique(ids, return_index=True)
    owner_ids, shingles = _unpack_bucket(bucket, holds_sizes=False)
    order = np.lexsort((shingles, owner_ids))
    # Deduplicate (owner, shingle) pairs, since duplicate input rows emit the same shingles.
    order = order[
        _is_first_occurrence(owner_ids[order]) | _is_first_occurrence(shingles[order])
    ]
    owner_indices = np.searchsorted(ids, owner_ids[order])
    shared_counts = np.bincount(owner_indices, minlength=len(ids))
    meets_threshold = (
        shared_counts * min_shared_ratio.denominator
        >= sizes[first_indices] * min_shared_ratio.numerator
    )
    shingle_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(shared_counts * meets_threshold),
        shingles[order[meets_threshold[owner_indices]]],
    )
    return pa.table(
        {"text_id": ids, "size": sizes[first_indices], "shingles": shingle_lists}
    )


def _is_first_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _pack_buckets(
    bucket_ids: np.ndarray,
    owner_ids: np.ndarray,
    values: np.ndarray,
    holds_sizes: bool = False,
) -> pa.RecordBatch:
    """Pack owner ids and values into one row per bucket. Values are set sizes if ``holds_sizes``, otherwise shingles."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    groups = [order[run] for run in equal_runs(bucket_ids[order])]
    return pa.record_batch(
        {
            "bucket": pa.array(
                [int(bucket_ids[group[0]]) for group in groups], pa.int64()
            ),
            "holds_sizes": pa.array([holds_sizes] * len(groups), pa.bool_()),
            "owners": pa.array(
                [owner_ids[group].tobytes() for group in groups], pa.binary()
            ),
            "values": pa.array(
                [values[group].tobytes() for group in groups], pa.binary()
            ),
        }
    )


def _unpack_bucket(
    bucket: pa.Table, holds_sizes: bool
) -> tuple[np.ndarray, np.ndarray]:
    rows = bucket.filter(pc.equal(bucket["holds_sizes"], holds_sizes))
    return unpack_arrays(rows["owners"], np.int64), unpack_arrays(
        rows["values"], np.int64
    )
