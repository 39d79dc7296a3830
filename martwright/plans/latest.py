"""Deduplication rules that select one record per key in an idempotent load.

Both rules take the maximum under a total ordering, which is associative. The result therefore
depends neither on row order nor on how the rows are split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from martwright.functions.nulls import all_not_null
from martwright.functions.orders import order_progress_key
from martwright.model import F_ORDER, Table
from martwright.operators.winners import get_max_per_key


def get_latest_members(orders: DataFrame, dimension: Table) -> DataFrame:
    """Return the latest order's dimension attributes, date and id for each natural key without nulls."""
    sort_key = struct("order_created_date", "order_id", *dimension.overwritten)
    return get_max_per_key(
        orders.filter(all_not_null(dimension.key)), dimension.key, sort_key
    )


def furthest_states(linked_orders: DataFrame, **more: Column) -> DataFrame:
    """Return the most advanced status and completion date per fact key without nulls, plus the ``more`` aggregates."""
    sort_key = order_progress_key(col("order_completion_date"), col("order_status"))
    return get_max_per_key(
        linked_orders.filter(all_not_null(F_ORDER.key)), F_ORDER.key, sort_key, **more
    ).drop("stage")


def if_further(stored: Column, incoming: Column) -> Column:
    """Build an upsert condition that updates an order only if the incoming state is more advanced."""
    stored_progress, incoming_progress = (
        order_progress_key(state["order_completion_date"], state["order_status"])
        for state in (stored, incoming)
    )
    return incoming_progress > stored_progress
