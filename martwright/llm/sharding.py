"""Uniform shuffle into exact-size shards using a hypergeometric communication matrix (Gustedt, 2008).

Under a uniform permutation, the row counts sent from each source partition to each target follow a multivariate
hypergeometric distribution. The algorithm samples these counts, permutes each source to assign its rows to targets,
exchanges the rows once, and permutes each target. Every ordering is equally likely, and no global sort is needed.

Targets are slices of shards. There are about as many targets as rows per target, so no task has to hold a whole shard.
The matrix is never materialized: each source derives its own row from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from martwright.llm.arrays import equal_runs
from martwright.llm.columns import unique_column_name
from martwright.operators.ids import position_in_partition
from martwright.sources.scratch import ScratchSpace


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, both zero-based, replacing any such columns.

    Shard sizes differ by at most one row, and slots are contiguous. Assignment ignores row values, so nulls and
    duplicates are treated like any other row. The result is deterministic for a given seed and input partitions.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    source_col, position_col, target_col = (
        unique_column_name(df, name) for name in ("source", "position", "target")
    )
    # A recomputed partition may contain different rows, so materialize the rows with their positions before counting.
    indexed_df = df.drop("shard", "slot").withColumns(
        {source_col: spark_partition_id(), position_col: position_in_partition()}
    )
    indexed_df = ScratchSpace(df.sparkSession).keep(indexed_df)
    partition_counts = dict(indexed_df.groupBy(source_col).count().collect())
    source_sizes = np.array(
        [
            partition_counts.get(source_id, 0)
            for source_id in range(max(partition_counts, default=0) + 1)
        ]
    )
    shard_ids, first_slots, target_sizes = _pieces(int(source_sizes.sum()), num_shards)

    @arrow_udf("shard int, first_slot long")
    def assign_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_source_id, cached_targets = None, None
        for source_ids, positions in batches:
            source_ids = source_ids.to_numpy()
            positions = positions.to_numpy()
            targets = np.empty(len(source_ids), np.int64)
            for run in equal_runs(source_ids):
                if cached_source_id != (source_id := int(source_ids[run.start])):
                    cached_source_id = source_id
                    cached_targets = assign_target_shards(
                        source_sizes, target_sizes, source_id, seed
                    )
                targets[run] = cached_targets[positions[run]]
            yield pa.StructArray.from_arrays(
                [shard_ids[targets], first_slots[targets]], ["shard", "first_slot"]
            )

    target_window = Window.partitionBy(target_col).orderBy(
        xxhash64(lit(seed), source_col, position_col), source_col, position_col
    )
    slot = col(target_col)["first_slot"] + row_number().over(target_window) - 1
    assigned_df = indexed_df.withColumn(
        target_col, assign_targets(source_col, position_col)
    )
    return assigned_df.withColumns(
        {"shard": col(target_col)["shard"], "slot": slot}
    ).drop(source_col, position_col, target_col)


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Write new Parquet partitions ``<output_dir>/shard=<number>``. Each file has whole shard slices, in slot order."""
    shuffled_df = shuffle_into_shards(df, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled_df.write.parquet(output_dir, mode="errorifexists", partitionBy="shard")


def assign_target_shards(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source_id: int, seed: int
) -> np.ndarray:
    """Return the target of each row in a source partition by expanding and permuting its transfer counts."""
    targets = np.repeat(
        np.arange(len(target_sizes)),
        sample_transfer_counts(source_sizes, target_sizes, source_id, seed),
    )
    return np.random.default_rng([seed, source_id, source_id + 1]).permutation(targets)


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source_id: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that partition ``source_id`` sends to each target.

    Bisects the source range down to one source, splitting the target capacities between the halves at each level.
    Each split is seeded by its source range, so all sources in that range sample the same split.
    """
    low = 0
    high = len(source_sizes)
    capacities = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        lower_counts = sample_hypergeometric(
            capacities,
            int(source_sizes[low:middle].sum()),
            np.random.default_rng([seed, low, high]),
        )
        low, high, capacities = (
            (low, middle, lower_counts)
            if source_id < middle
            else (middle, high, capacities - lower_counts)
        )
    return capacities


def sample_hypergeometric(
    category_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-category counts from the exact multivariate hypergeometric distribution, for any population size.

    Items are added or removed with equal probability until ``sample_size`` is reached, so all subsets are equally
    likely. NumPy's built-in sampler is limited to a population of one billion.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := sample_size - int(sampled.sum()):
        pool = category_sizes - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _pieces(
    num_rows: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the shards into target slices and return each slice's shard id, first slot and size."""
    targets_per_shard = math.isqrt(num_rows) // num_shards + 1
    shard_sizes = num_rows // num_shards + (
        np.arange(num_shards) < num_rows % num_shards
    )
    boundaries = (
        np.outer(shard_sizes, np.arange(targets_per_shard + 1)) // targets_per_shard
    )
    return (
        np.repeat(np.arange(num_shards, dtype=np.int32), targets_per_shard),
        boundaries[:, :-1].ravel(),
        np.diff(boundaries).ravel(),
    )
