"""Order lifecycle expressions. Status matching is exact and case-sensitive: ``Done`` does not match ``done``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)

from martwright.functions.dates import month_label_or_unknown

# Statuses counted by the marts, in lifecycle order.
STATUSES = ("created", "in progress", "delivery", "done", "not done")
OPEN_STATUSES = STATUSES[:3]

# Maps each mart count column to its status.
STATUS_COUNTS = {
    f"count_order_{status.replace(' ', '_')}": status for status in STATUSES
}


def has_status(*statuses: str) -> Column:
    return col("order_status").isin(*statuses)


def has_unknown_status() -> Column:
    return ~coalesce(has_status(*STATUSES), lit(False))


def has_created_date() -> Column:
    return isnotnull("order_created_date")


def order_month() -> Column:
    """Truncate the creation date to the month, a cheaper grouping key than the month label."""
    return trunc("order_created_date", "month")


def order_months() -> Column:
    """Collect the orders' distinct month partitions. The set size is bounded by the number of calendar months."""
    return collect_set(month_label_or_unknown("order_created_date"))


def completion_days() -> Column:
    return datediff("order_completion_date", "order_created_date")


def order_progress_key(completion_date: Column, status: Column) -> Column:
    """Build a struct sort key for an order's states, where the most advanced state is the greatest.

    Null status sorts first, followed by the open statuses in lifecycle order. Any other status counts as closed.
    """
    stage = when(status.isNull(), 0)
    for rank, open_status in enumerate(OPEN_STATUSES, 1):
        stage = stage.when(status == open_status, rank)
    return struct(
        stage.otherwise(len(OPEN_STATUSES) + 1).alias("stage"),
        completion_date.alias("order_completion_date"),
        status.alias("order_status"),
    )
