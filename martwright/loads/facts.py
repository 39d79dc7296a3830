"""Order fact loads: look up the surrogate keys, then merge on those keys and the creation date.

The creation date is part of the merge key, so incoming rows can only match facts in the same month.
Only those months are read, and only files that contain an updated fact are rewritten.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.nulls import all_not_null
from martwright.functions.orders import order_months
from martwright.loads.delivery import open_delivery
from martwright.model import DIMENSION_IDS, DIMENSIONS, F_ORDER, WAREHOUSE_TABLES, Table
from martwright.operators.joins import build_pushdown_filter
from martwright.operators.merge import UpdateCondition, if_different
from martwright.plans.conform import build_conformed_rows, read_source_rows
from martwright.plans.keys import link_to_every_id, link_to_lowest_id
from martwright.plans.latest import furthest_states
from martwright.schedule import LOAD_TIME
from martwright.sources.changes import (
    load_empty_table,
    id_before_run,
    merge_into,
    read_with_actions,
)
from martwright.sources.runs import SideOutput, Run
from martwright.sources.tables import Report, Tables

STAGED_FACTS = Table("staged_facts")
UNRESOLVED_FACTS = Table("unresolved_facts")


def fact_key_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up surrogate keys for incoming orders, routing those with late-arriving dimensions to a separate table.

    Returns both the staged and the unresolved rows, distinguished by the ``resolved`` column.
    """
    inputs = Tables(spark, input_dir)
    with Run(spark, output_dir) as run:
        run.adopt(inputs, *DIMENSIONS)
        keyed_orders = link_to_every_id(build_conformed_rows(inputs), run, "left")
        facts = keyed_orders.select(
            "source_order_id",
            *F_ORDER.values,
            all_not_null(DIMENSION_IDS).alias("resolved"),
        )
        run.create(UNRESOLVED_FACTS)
        run.publish(
            run.replace(
                STAGED_FACTS, facts, SideOutput(UNRESOLVED_FACTS, ~col("resolved"))
            )
        )
    return run.published[STAGED_FACTS].unionByName(run.published[UNRESOLVED_FACTS])


def merge_order_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge incoming orders into the fact table, overwriting status and completion date. Dimensions are unchanged."""
    inputs = open_delivery(spark, input_dir)
    with Run(spark, output_dir) as run:
        run.adopt(inputs, *WAREHOUSE_TABLES)
        run.publish(merge_facts(run, build_conformed_rows(inputs), load_time))
    return facts_with_actions(run.published)


def fact_upsert_changed_only(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert the most advanced state of each incoming order, timestamping and returning only new or changed facts.

    Orders that are resent unchanged keep their load time, which excludes them from the next mart delta.
    """
    inputs = open_delivery(spark, input_dir)
    with Run(spark, output_dir) as run:
        run.adopt(inputs, *WAREHOUSE_TABLES)
        keyed_orders = link_to_lowest_id(read_source_rows(inputs), run)
        run.publish(
            upsert_latest_order_states(run, keyed_orders, load_time, if_different)
        )
    return (
        facts_with_actions(run.published)
        .filter(col("action").isin("inserted", "updated"))
        .drop(F_ORDER.id)
    )


def merge_facts(run: Run, orders: DataFrame, load_time: datetime) -> Report:
    """Merge one fact per conformed row and combination of matching dimension rows. Conflicts go to the rejects table."""
    keyed_orders = link_to_every_id(orders, run).select(*F_ORDER.values)
    if run.is_empty(F_ORDER):
        return load_empty_table(run, F_ORDER, keyed_orders, load_time)
    incoming, metrics = run.scratch.keep_and_measure(
        keyed_orders, months=order_months()
    )
    return merge_into(
        run, F_ORDER, run.located(F_ORDER, metrics["months"]), incoming, load_time
    )


def upsert_latest_order_states(
    run: Run,
    keyed_orders: DataFrame,
    load_time: datetime,
    update_condition: UpdateCondition,
) -> Report:
    """Upsert the most advanced state of each order. The input rows must already have surrogate keys."""
    latest_states, metrics = run.scratch.keep_and_measure(
        furthest_states(keyed_orders), months=order_months()
    )
    return upsert_facts(
        run, latest_states, metrics["months"], load_time, update_condition
    )


def upsert_facts(
    run: Run,
    incoming: DataFrame,
    months: Collection[str],
    load_time: datetime,
    update_condition: UpdateCondition,
) -> Report:
    """Upsert rows that are already deduplicated by fact key. All rows must fall within ``months``."""
    existing = run.located(F_ORDER, months).filter(
        build_pushdown_filter(incoming, F_ORDER.sorted_by)
    )
    return merge_into(run, F_ORDER, existing, incoming, load_time, update_condition)


def facts_with_actions(warehouse: Tables) -> DataFrame:
    """Return all facts with their merge action from the latest load and their id before that load."""
    stored_id = id_before_run(F_ORDER).alias("stored_order_id")
    return read_with_actions(warehouse, F_ORDER).select(
        "action", stored_id, *F_ORDER.columns
    )
