"""Hold orders that the fact stream cannot load yet, and retry them once their late-arriving dimensions are loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from martwright.functions.nulls import any_null
from martwright.functions.text import join_matching_labels
from martwright.loads.delivery import open_delivery
from martwright.loads.facts import upsert_latest_order_states
from martwright.loads.warehouse import load_dimensions, open_load
from martwright.model import CONFORMED_COLUMNS, DIMENSIONS, F_ORDER, Table
from martwright.operators.joins import skew_safe_semi_join, lookup, can_broadcast_ids
from martwright.plans.conform import build_conformed_rows
from martwright.plans.keys import link_to_lowest_id, prune_dimensions
from martwright.plans.latest import if_further
from martwright.schedule import LOAD_TIME
from martwright.sources.runs import Run
from martwright.sources.tables import Report, Tables

HELD_ORDERS = Table("held_orders", CONFORMED_COLUMNS)


def retry_held_orders(
    spark: SparkSession, output_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Retry the fact stream's held orders against the current dimensions, and return those still held."""
    with Run(spark, output_dir) as run:
        return run.publish(_retry_held_rows(run, load_time))[HELD_ORDERS]


def merge_dimensions_and_retry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge a delivery into the three dimensions and retry the held orders, publishing both atomically.

    Returns each previously held row with its matching fact, or with the references that are still ``missing``.
    """
    inputs = open_delivery(spark, input_dir)
    with open_load(inputs, output_dir, load_time, "dimension load and retry") as run:
        run.create_missing(HELD_ORDERS)
        if not run.published:
            run.publish(
                load_dimensions(run, lambda: build_conformed_rows(inputs), load_time)
                | _retry_held_rows(run, load_time)
            )
    previous_snapshot = Tables(spark, output_dir, run.published.version - 1)
    return _get_held_order_outcomes(
        (
            previous_snapshot[HELD_ORDERS]
            if HELD_ORDERS in previous_snapshot
            else run.published[HELD_ORDERS]
        ),
        run.published,
    )


def update_facts_or_hold(run: Run, orders: DataFrame, load_time: datetime) -> Report:
    """Upsert facts with the most advanced state in the wide rows, and hold full rows missing a dimension id or date.

    Rows are materialized with a ``row_id``, which is carried through the dimension joins instead of their text columns.
    """
    orders = run.scratch.keep(
        orders.withColumn("row_id", monotonically_increasing_id())
    )
    held_row_id = when(any_null(F_ORDER.key), col("row_id")).alias("held")
    linked_orders = link_to_lowest_id(
        orders, prune_dimensions(orders, run), "left"
    ).select(*F_ORDER.values, held_row_id)
    linked_orders, counts = run.scratch.keep_and_measure(
        linked_orders, loaded_rows=count_if(isnull("held")), held_rows=count("held")
    )
    held_ids = linked_orders.select(col("held").alias("row_id")).dropna()
    if can_broadcast_ids(run.spark, counts["held_rows"]):
        held_ids = broadcast(held_ids)
    run.append(
        HELD_ORDERS,
        orders.join(held_ids, "row_id", "left_semi").select(*CONFORMED_COLUMNS),
    )
    return counts | {
        F_ORDER.name: upsert_latest_order_states(
            run, linked_orders, load_time, if_further
        )
    }


def _retry_held_rows(run: Run, load_time: datetime) -> Report:
    held_orders = run[HELD_ORDERS]
    run.create(HELD_ORDERS)
    return update_facts_or_hold(run, held_orders, load_time)


def _get_held_order_outcomes(held_orders: DataFrame, warehouse: Tables) -> DataFrame:
    linked_orders = link_to_lowest_id(held_orders, warehouse, "left")
    lowest_id_fact = F.min(struct(F_ORDER.id, *F_ORDER.overwritten)).alias("fact")
    facts = (
        _get_candidate_facts(linked_orders, held_orders.count(), warehouse)
        .groupBy(*F_ORDER.key)
        .agg(lowest_id_fact)
    )
    required_columns = {dimension.entity: dimension.id for dimension in DIMENSIONS} | {
        "date": "order_created_date"
    }
    return lookup(linked_orders, facts, F_ORDER.key).select(
        col("source_order_id").alias("order_id"),
        "order_created_date",
        *(column for dimension in DIMENSIONS for column in dimension.key),
        any_null(F_ORDER.key).alias("still_held"),
        join_matching_labels(
            {
                label: isnull(column)
                for label, column in sorted(required_columns.items())
            }
        ).alias("missing"),
        col("fact.order_id").alias("fact_order_id"),
        col("fact.order_completion_date").alias("fact_completion_date"),
        col("fact.order_status").alias("fact_status"),
    )


def _get_candidate_facts(
    linked_orders: DataFrame, row_count: int, warehouse: Tables
) -> DataFrame:
    """Return a superset of the facts whose key appears in ``linked_orders``.

    If ``row_count`` is small enough, the orders' key hashes are broadcast to avoid a shuffle.
    """
    if not can_broadcast_ids(warehouse.spark, row_count):
        return skew_safe_semi_join(warehouse[F_ORDER], linked_orders, F_ORDER.key)
    key_hash = xxhash64(*F_ORDER.key)
    order_key_hashes = broadcast(linked_orders.select(key_hash.alias("wanted")))
    return warehouse[F_ORDER].join(
        order_key_hashes, key_hash == col("wanted"), "left_semi"
    )
