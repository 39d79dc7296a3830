"""Skew-safe joins.

Adaptive query execution splits a hot key across tasks, but only if both sides of the join come
directly from a shuffle and the next step does not rely on the join's partitioning. An aggregation
on the join key, before or after the join, prevents this and sends the whole hot key to one task.
These joins preserve both conditions. They use no broadcast hint: Spark broadcasts a side if it is
small enough, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, octet_length, zeroifnull

# About 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000
MAX_BROADCAST_BYTES = 128 * 2**20
MAX_PUSHED_VALUES = 500

# A field's fixed-width slot in the row, plus padding and hash table overhead.
_BYTES_PER_FIELD = 16
_PARTITION_COUNT_UPPER_BOUND = 2**24


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table aggregated by ``join_keys``. Null keys never match."""
    return clear_output_partitioning(
        df.join(clear_output_partitioning(lookup_df), list(join_keys), how)
    )


def skew_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with a match in ``right_df``. Both sides may be skewed."""
    return lookup(
        left_df, right_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def skew_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no match in ``right_df``, including those with a null join key."""
    return lookup(
        left_df, right_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames that may both be skewed. In a plain left join, Spark splits only the left side."""
    return union_all(
        [
            lookup(left_df, right_df, join_keys, "inner"),
            skew_safe_anti_join(left_df, right_df, join_keys),
        ]
    )


def build_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of ``column`` in ``batch_df``, including null.

    With few distinct values this is an IN filter, which enables data skipping in the scan. Otherwise it matches all rows.
    """
    values = [
        row[0] for row in batch_df.select(column).distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    if len(values) > MAX_PUSHED_VALUES:
        return lit(True)
    return col(column).isin([value for value in values if value is not None]) | (
        isnull(column) & (None in values)
    )


def can_broadcast_ids(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows can be broadcast. Always False if auto-broadcast is disabled."""
    return row_count <= MAX_BROADCAST_IDS and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def can_broadcast_rows(df: DataFrame) -> bool:
    """Like :func:`can_broadcast_ids`, but also check the estimated size in bytes, including string data."""
    string_sizes = (
        zeroifnull(octet_length(column))
        for column, column_type in df.dtypes
        if column_type == "string"
    )
    row_bytes = sum(
        string_sizes, lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    )
    row_count, total_bytes = df.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    return total_bytes <= MAX_BROADCAST_BYTES and can_broadcast_ids(
        df.sparkSession, row_count
    )


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing the partitions."""
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
