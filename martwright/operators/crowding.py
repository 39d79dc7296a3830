"""Skew detection: find hot keys that have too many rows for a single task.

Plans that can split a hot key need two shuffles, while one is enough for data without skew. Row counts are
estimated from a sample, which affects only the choice of plan and never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

# Hot key threshold. Sampling misses a key with twice this many rows with a probability of about 1e-8.
CROWDED_ROWS = 50_000
MAX_ROWS_PER_TASK = 500_000
MAX_LISTED_VALUES = 10_000

_MIN_ROWS_PER_TASK = 25_000
_ROWS_PER_SAMPLED_ROW = 1000


def range_partition_unless_skewed(
    df: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Range-partition ``df`` by ``key`` for windows and aggregations, or return None if there is a hot key.

    The partition count grows with the input to bound task size. ``df`` is scanned several times, so it should
    be backed by files.
    """
    key_counts_df = _estimate_key_counts(df, key)
    total_rows, max_key_rows = key_counts_df.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    if max_key_rows >= CROWDED_ROWS:
        return None
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        total_rows // _MIN_ROWS_PER_TASK,
    )
    return df.repartitionByRange(
        max(parallelism, total_rows // MAX_ROWS_PER_TASK + 1), *key
    )


def is_hot_key(df: DataFrame, column: str) -> Column:
    """Return a non-null predicate matching the hot keys in ``column``, or all rows if there are too many keys to list."""
    hot_keys_df = _estimate_key_counts(df, [column]).filter(col("size") >= CROWDED_ROWS)
    hot_keys = [row[0] for row in hot_keys_df.take(MAX_LISTED_VALUES + 1)]
    if not hot_keys or len(hot_keys) > MAX_LISTED_VALUES:
        return lit(bool(hot_keys))
    in_hot_keys = col(column).isin([value for value in hot_keys if value is not None])
    return when(isnull(column), None in hot_keys).otherwise(in_hot_keys)


def _estimate_key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    sample_df = df.select(*key).sample(fraction=1 / _ROWS_PER_SAMPLED_ROW, seed=0)
    return sample_df.groupBy(*key).agg(
        (count("*") * _ROWS_PER_SAMPLED_ROW).alias("size")
    )
