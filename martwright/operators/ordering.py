"""Running totals, row numbers and lag values over groups that may be too large for one task.

A window function processes each group in a single task. These operators split a group into ordered
*blocks* instead. Values are computed within each block, and a window over one summary row per block
supplies the offsets and lag values from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lag,
    log1p,
    max_by,
    signum,
    spark_partition_id,
    struct,
)

from martwright.operators.ids import position_in_partition
from martwright.sources.scratch import ScratchSpace


def magnitude_bucket(column: Column | str) -> Column:
    """Assign numbers to logarithmic buckets about 0.1% wide. All decimal values fit in 175,000 buckets."""
    return floor(signum(column) * 1000 * log1p(F.abs(column)))


def with_window_columns(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[str],
    block: Column,
    running_totals: Mapping[str, Column | str],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running total and lag columns within each group.

    :param order_by: ascending sort columns, which must uniquely identify a row within its group.
    :param block: the block expression, which must be non-null and non-decreasing in ``order_by`` order.
    :param running_totals: maps each output column to the value to sum up to and including the current row.
    :param previous: maps each output column to the column to lag by one row, which must not contain nulls.
    """
    previous = previous or {}
    blocked_df = df.withColumn("block", block)
    group_window = Window.partitionBy(group_column).orderBy("block")
    block_window = Window.partitionBy(group_column, "block").orderBy(*order_by)

    block_summaries_df = blocked_df.groupBy(group_column, "block").agg(
        *(F.sum(value).alias(name) for name, value in running_totals.items()),
        *(
            max_by(column, struct(*order_by)).alias(name)
            for name, column in previous.items()
        ),
    )
    carryover_df = block_summaries_df.withColumns(
        {name: F.sum(name).over(group_window) - col(name) for name in running_totals}
        | {name: lag(name).over(group_window) for name in previous}
    )
    window_columns = {
        name: col(name) + F.sum(value).over(block_window)
        for name, value in running_totals.items()
    }
    window_columns |= {
        name: coalesce(lag(column).over(block_window), name)
        for name, column in previous.items()
    }
    return (
        blocked_df.join(carryover_df, [group_column, "block"])
        .withColumns(window_columns)
        .drop("block")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``position``, a consecutive row number starting at 1 and ordered by ``order_by``.

    The blocks are the range partitions of a distributed sort. Their boundaries are sampled, so the sorted data
    is materialized first to ensure that counting and numbering see the same partitions, even after recomputation.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"block": spark_partition_id(), "position": position_in_partition() + 1}
    )
    blocked_df = scratch.keep(sorted_df)
    preceding_row_count = F.sum("count").over(Window.orderBy("block")) - col("count")
    offsets_df = (
        blocked_df.groupBy("block")
        .count()
        .select("block", preceding_row_count.alias("offset"))
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    numbered_df = blocked_df.join(broadcast(offsets_df), "block")
    return numbered_df.withColumn("position", col("offset") + col("position")).drop(
        "block", "offset"
    )
