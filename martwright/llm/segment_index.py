"""Candidate generation for an exact Jaccard join by partitioning the universe (Deng, Li, Wen and Feng, 2015).

Similar sets differ in few shingles. Shingles are hashed into segments, with the segment count set by the size band.
Each segment is allocated 0, 1 or 2 probe *steps*, totalling one more than the maximum allowed set difference. By the
pigeonhole principle, some segment then has fewer differences than steps. With one step, both sets have the same subset
in that segment. With two, the subsets may also differ by one deleted shingle. The inverted index therefore maps subsets
and their one-deletion neighbours to sets, and a probing set allocates its steps to the shortest posting lists.

The input sets contain only shared shingles, since every other shingle is a guaranteed difference. A set's *slack* is
what remains of its share of the allowed difference. Two sets match if and only if their shared shingles differ by at
most the sum of their slacks, so only the set with more slack needs to probe for the other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline_outer,
    lit,
    row_number,
    struct,
    when,
)

from martwright.llm.arrays import mix64, slice_by_weight
from martwright.operators.joins import lookup

_SHINGLES_PER_BATCH = 2**16

# Equal-length columns by name. A scalar represents a constant column.
Entries = dict[str, np.ndarray | int]


def scaled_slack(
    shared_count: Column | int, size: Column | int, threshold: Fraction
) -> Column | int:
    """Return a set's slack, scaled to an integer by the sum of the threshold's numerator and denominator."""
    return (
        shared_count * (threshold.numerator + threshold.denominator)
        - size * 2 * threshold.numerator
    )


def build_postings(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each ``text_id`` by the ``key`` of every subset and one-deletion neighbour in its own size band."""

    def generate_entries(size: int, shingles: np.ndarray) -> Iterator[Entries]:
        _, subset_keys, neighbour_keys = _partition_shingles(
            shingles, size.bit_length(), threshold
        )
        yield {"key": np.concatenate([subset_keys, ~neighbour_keys])}

    return _explode_entries(sets_df, generate_entries, "key")


def probes(sets_df: DataFrame, index_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``key`` of each posting list in ``index_df`` that a ``text_id`` must probe for candidates.

    The cost of a step is the number of other sets in its posting lists. Allocation is greedy: each segment starts with
    two steps and the most expensive surplus steps are dropped, a segment's second step always before its first.
    """

    def generate_entries(size: int, shingles: np.ndarray) -> Iterator[Entries]:
        for band, max_difference in _bands_to_search(size, len(shingles), threshold):
            shingle_segments, subset_keys, neighbour_keys = _partition_shingles(
                shingles, band, threshold
            )
            segments = np.arange(len(subset_keys))
            band_fields = {
                "band": band,
                "spare": 2 * len(subset_keys) - max_difference - 1,
            }
            yield band_fields | {
                "key": subset_keys,
                "segment": segments,
                "step": 1,
                "own": int(band == size.bit_length()),
            }
            yield band_fields | {
                "key": ~subset_keys,
                "segment": segments,
                "step": 2,
                "own": 0,
            }
            yield band_fields | {
                "key": neighbour_keys,
                "segment": shingle_segments,
                "step": 2,
                "own": 0,
            }

    candidates_df = _explode_entries(
        sets_df, generate_entries, "key", "segment", "step", "own", "band", "spare"
    )
    costs_df = lookup(candidates_df, index_df.groupBy("key").count(), ["key"], "inner")
    costs_df = (
        costs_df.withColumn("cost", col("count") - col("own"))
        .filter("cost > 0")
        .repartition("text_id")
    )

    def aggregate_step(step: int) -> Column:
        costs = [F.sum(when(col("step") == i, col("cost"))) for i in range(1, step + 1)]
        keys = collect_list(when(col("step") == step, col("key")))
        return struct(
            lit(step).alias("step"),
            greatest(lit(0), *costs).alias("cost"),
            keys.alias("keys"),
        )

    segments_df = costs_df.groupBy("text_id", "band", "spare", "segment").agg(
        array(aggregate_step(1), aggregate_step(2)).alias("steps")
    )
    steps_df = segments_df.select(
        "text_id", "band", "spare", "segment", inline_outer("steps")
    )
    cost_window = Window.partitionBy("text_id", "band").orderBy(
        desc("cost"), desc("step"), "segment"
    )
    allocated_df = steps_df.withColumn("number", row_number().over(cost_window)).filter(
        "number > spare"
    )
    return allocated_df.select(explode("keys").alias("key"), "text_id")


def _bands_to_search(
    size: int, shared_count: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield each band that may contain a match with equal or less slack, and the maximum difference to such a match.

    A band covers all set sizes with the same bit length.
    """
    own_slack = scaled_slack(shared_count, size, threshold)
    if own_slack < 0:
        return
    min_size = math.ceil(size * threshold)
    max_size = math.floor(shared_count * (1 + 1 / threshold)) - size
    for band in range(min_size.bit_length(), max_size.bit_length() + 1):
        candidate_size = min(max_size, 2**band - 1)
        total_slack = own_slack + min(
            own_slack, scaled_slack(candidate_size, candidate_size, threshold)
        )
        yield band, total_slack // (threshold.numerator + threshold.denominator)


def _partition_shingles(
    shingles: np.ndarray, band: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's segment, each segment's subset key, and each shingle's one-deletion neighbour key."""
    num_segments = math.floor((2**band - 1) * (1 / threshold - 1)) + 1
    shingle_segments = (mix64(shingles) % num_segments).astype(np.int64)
    subset_keys = mix64(np.arange(num_segments) + (band << 48)).view(np.int64)
    np.add.at(subset_keys, shingle_segments, shingles)
    return shingle_segments, subset_keys, subset_keys[shingle_segments] - shingles


def _explode_entries(
    sets_df: DataFrame,
    generate_entries: Callable[[int, np.ndarray], Iterator[Entries]],
    *col_names: str,
) -> DataFrame:
    """Apply ``generate_entries`` to each set and return one row per entry, with the set's ``text_id``."""
    col_names = (*col_names, "text_id")

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["size"].to_numpy(), _SHINGLES_PER_BATCH
            ):
                parts = [
                    part | {"text_id": text_id.as_py()}
                    for text_id, size, shingles in zip(*batch[row_slice].columns)
                    for part in generate_entries(
                        size.as_py(), shingles.values.to_numpy()
                    )
                ]
                if parts:
                    columns = [
                        [np.full(len(part["key"]), part[name]) for part in parts]
                        for name in col_names
                    ]
                    yield pa.record_batch(
                        [np.concatenate(column) for column in columns], names=col_names
                    )

    return sets_df.select("text_id", "size", "shingles").mapInArrow(
        explode_batches, ", ".join(f"{name} long" for name in col_names)
    )
