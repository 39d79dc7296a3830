"""MERGE for plain tables: upsert by natural key without keeping history (SCD Type 1).

A merge has two steps. :func:`merge_matched_rows` performs the only join with the stored table. Its result is about the
size of the incoming batch, and :func:`get_unmatched_rows` uses it to identify existing keys. Unmatched stored rows appear
in neither result. Keys are compared exactly and nulls never match. Spark can split hot keys in both joins, and broadcast
a batch that is small enough.

When every stored row has to be shuffled anyway, :func:`merge_full_table` performs both steps in that one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.nulls import all_not_null
from martwright.model import Table
from martwright.operators.crowding import range_partition_unless_skewed
from martwright.operators.joins import lookup, union_all

# Decides whether to update a matched row, given the stored and incoming structs of the table's overwritten columns.
UpdateCondition = Callable[[Column, Column], Column]


def always(stored: Column, incoming: Column) -> Column:
    return lit(True)


def if_different(stored: Column, incoming: Column) -> Column:
    return ~stored.eqNullSafe(incoming)


def merge_matched_rows(
    stored: DataFrame,
    incoming: DataFrame,
    table: Table,
    load_time: datetime,
    update_condition: UpdateCondition = always,
) -> DataFrame:
    """Return the stored rows that match an incoming key, with their merged values and ``action``.

    A row with one match is ``updated``, even with nulls, or ``unchanged`` if ``update_condition`` is not met.
    A row with multiple matches is marked as a ``conflict`` and is not modified.
    """
    update_values = struct(*table.overwritten)
    # any_value is safe because the values are used only for keys that occur once in the batch.
    incoming_by_key_df = incoming.groupBy(*table.key).agg(
        count("*").alias("deliveries"), any_value(update_values).alias("incoming")
    )
    matched_df = lookup(stored, incoming_by_key_df, table.key, "inner").withColumn(
        "action", _action_on_match(table, update_condition)
    )
    return matched_df.withColumns(_merged_values(table, load_time)).select(
        *stored.columns, "action"
    )


def get_unmatched_rows(
    incoming: DataFrame, matched_df: DataFrame, table: Table, load_time: datetime
) -> DataFrame:
    """Return new incoming rows as ``inserted``, including duplicates, and rows that caused a conflict as ``rejected``.

    Their ids are null until they are assigned at write time.
    """
    matched_keys_df = matched_df.select(
        *table.key, (col("action") == "conflict").alias("disputed")
    ).distinct()
    remaining_df = lookup(incoming, matched_keys_df, table.key).filter(
        "disputed IS NOT FALSE"
    )
    return prepare_inserts(
        remaining_df,
        table,
        load_time,
        when(col("disputed"), "rejected").otherwise("inserted"),
    )


def prepare_inserts(
    incoming: DataFrame, table: Table, load_time: datetime, action: Column
) -> DataFrame:
    """Project incoming rows onto the table's columns, adding a null id, the load time and ``action``."""
    null_id = lit(None).cast("bigint").alias(table.id)
    return incoming.select(
        null_id,
        *table.values,
        timestamp_ntz_literal(load_time).alias("load_dttm"),
        action.alias("action"),
    )


def merge_full_table(
    stored: DataFrame,
    incoming: DataFrame,
    table: Table,
    load_time: datetime,
    update_condition: UpdateCondition = always,
) -> DataFrame | None:
    """Return the rows of :func:`merge_matched_rows` and :func:`get_unmatched_rows`, plus other stored rows as ``kept``.

    For a date-partitioned table, each task gets a contiguous date range and so touches few monthly partitions.
    Returns None if a key has too many rows for one task.
    """
    combined_df = union_all(
        [stored.withColumn("is_stored", lit(True)), incoming.select(*table.values)]
    )
    partitioned_df = range_partition_unless_skewed(
        combined_df, sorted(table.key, key=lambda column: column != table.dated_by)
    )
    if partitioned_df is None:
        return None
    is_incoming = isnull("is_stored")
    key_window = Window.partitionBy(*table.key)
    incoming_values = when(is_incoming, struct(*table.overwritten))
    windowed_df = partitioned_df.withColumns(
        {
            "deliveries": count_if(is_incoming).over(key_window),
            "stored_rows": count("is_stored").over(key_window),
            "incoming": first(incoming_values, ignorenulls=True).over(key_window),
        }
    )
    is_matched = all_not_null(table.key) & (least("deliveries", "stored_rows") > 0)
    action = (
        when(~is_matched, when(is_incoming, "inserted").otherwise("kept"))
        .when(~is_incoming, _action_on_match(table, update_condition))
        .when(col("deliveries") > 1, "rejected")
    )
    load_timestamp = when(is_incoming, timestamp_ntz_literal(load_time)).otherwise(
        col("load_dttm")
    )
    remaining_df = windowed_df.withColumns(
        {"action": action, "load_dttm": load_timestamp}
    ).filter(isnotnull("action"))
    return remaining_df.withColumns(_merged_values(table, load_time)).select(
        *stored.columns, "action"
    )


def _action_on_match(table: Table, update_condition: UpdateCondition) -> Column:
    single_match_action = when(
        update_condition(struct(*table.overwritten), col("incoming")), "updated"
    ).otherwise("unchanged")
    return when(col("deliveries") > 1, "conflict").otherwise(single_match_action)


def _merged_values(table: Table, load_time: datetime) -> dict[str, Column]:
    new_values = {column: col(f"incoming.{column}") for column in table.overwritten} | {
        "load_dttm": timestamp_ntz_literal(load_time)
    }
    is_updated = col("action") == "updated"
    return {
        column: when(is_updated, value).otherwise(col(column))
        for column, value in new_values.items()
    }
