"""Streaming warehouse upserts that tolerate duplicate and out-of-order records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from martwright.functions.orders import order_months
from martwright.loads.delivery import require_columns
from martwright.loads.dimensions import upsert_dimension
from martwright.loads.facts import upsert_facts
from martwright.model import (
    CONFORMED_COLUMNS,
    D_CUSTOMER,
    DIMENSION_ATTRIBUTES,
    DIMENSIONS,
    F_ORDER,
    ORDER_ATTRIBUTES,
    S1_WIDE,
    WAREHOUSE_TABLES,
    Table,
)
from martwright.operators.crowding import range_partition_unless_skewed
from martwright.operators.joins import (
    build_pushdown_filter,
    skew_safe_semi_join,
    lookup,
    union_all,
)
from martwright.operators.merge import if_different
from martwright.plans.conform import SOURCES, fails_null_check, with_missing_columns
from martwright.plans.keys import link_to_lowest_id, prune_dimensions
from martwright.plans.latest import furthest_states, get_latest_members
from martwright.plans.star import join_dimension_attributes
from martwright.schedule import LOAD_TIME
from martwright.session import run_concurrently
from martwright.sources.runs import Run
from martwright.sources.tables import Report, Tables
from martwright.streaming.batches import (
    BATCH_BYTES,
    read_table_stream,
    consume_stream,
    read_multiplexed_stream,
    extract_table_rows,
)
from martwright.streaming.held_orders import update_facts_or_hold
from martwright.streaming.staging import STREAM_QUARANTINE, filter_new_rows

STREAMED_CUSTOMERS = Table(
    "streamed_customers",
    {column: CONFORMED_COLUMNS[column] for column in D_CUSTOMER.key},
    sorted_by=D_CUSTOMER.sorted_by,
)


def stream_customer_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert each customer's attributes from their latest order, so a late-arriving older order overwrites nothing.

    Streaming state tracks the latest order per customer and emits it for every customer in the current batch.
    """
    inputs = Tables(spark, input_dir)

    def prepare(run: Run) -> None:
        run.adopt(inputs, D_CUSTOMER, *inputs.present(*WAREHOUSE_TABLES))
        run.create_missing(STREAMED_CUSTOMERS)

    def process_batch(run: Run, batch_df: DataFrame) -> Report:
        latest_df = run.scratch.keep(batch_df)
        existing_keys = run[STREAMED_CUSTOMERS].filter(
            build_pushdown_filter(latest_df, D_CUSTOMER.sorted_by)
        )
        run.append(
            STREAMED_CUSTOMERS,
            latest_df.select(*D_CUSTOMER.key).subtract(existing_keys),
        )
        return upsert_dimension(run, latest_df, D_CUSTOMER, load_time, if_different)

    stream = get_latest_members(
        read_table_stream(inputs, S1_WIDE, batch_bytes), D_CUSTOMER
    )
    outputs = consume_stream(
        stream,
        "customer_upsert",
        output_dir,
        prepare,
        process_batch,
        output_mode="update",
    )
    streamed_keys = outputs[STREAMED_CUSTOMERS].withColumn("streamed", lit(True))
    stored_id = when(
        col("customer_id") <= inputs.last_id(D_CUSTOMER), col("customer_id")
    ).alias("stored_id")
    customers = lookup(outputs[D_CUSTOMER], streamed_keys, D_CUSTOMER.key).fillna(
        {"streamed": False}
    )
    return customers.select(stored_id, "customer_id", *D_CUSTOMER.values, "streamed")


def stream_fact_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert each order with its most advanced streamed state, never reverting to an earlier one.

    Rows with no creation date or with an unknown craftsman, product or customer are held back in full.
    Returns all facts, each labelled with how it changed relative to the initial warehouse.
    """
    inputs = Tables(spark, input_dir)

    def prepare(run: Run) -> None:
        run.adopt(inputs, *WAREHOUSE_TABLES)

    def process_batch(run: Run, batch_df: DataFrame) -> Report:
        return update_facts_or_hold(run, batch_df, load_time)

    outputs = consume_stream(
        read_table_stream(inputs, S1_WIDE, batch_bytes),
        "fact_upsert",
        output_dir,
        prepare,
        process_batch,
    )
    state = struct(*F_ORDER.overwritten)
    initial_state = col("at_start")
    initial_facts = inputs[F_ORDER].select("order_id", state.alias("at_start"))
    return (
        outputs[F_ORDER]
        .join(initial_facts, "order_id", "left")
        .select(
            when(initial_state.isNull(), "inserted")
            .when(initial_state == state, "kept")
            .otherwise("updated")
            .alias("action"),
            when(initial_state.isNotNull(), col("order_id")).alias("stored_order_id"),
            *F_ORDER.values,
        )
    )


def stream_warehouse_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Conform, validate and load order streams from all four sources, matching the result of one strict batch load.

    A state table per target tracks each key's top-ranked row, so a lower-ranked row is ignored however late it arrives.
    Returns each streamed fact key with its final values and ``stored_rows``, its row count in the initial warehouse.
    """
    inputs = Tables(spark, input_dir)
    require_columns(
        inputs, [link.lookup for source in SOURCES for link in source.links]
    )

    def prepare(run: Run) -> None:
        run.adopt(inputs, *WAREHOUSE_TABLES)
        run.create_missing(STREAM_QUARANTINE, *map(winners_of, WAREHOUSE_TABLES))

    def process_batch(run: Run, batch_df: DataFrame) -> Report:
        orders = union_all(
            source.widen(extract_table_rows(batch_df, source.orders), inputs)
            for source in SOURCES
        )
        return _load_batch(run, orders, load_time)

    stream = read_multiplexed_stream(
        inputs, (source.orders for source in SOURCES), batch_bytes
    )
    outputs = consume_stream(
        stream, "warehouse_load", output_dir, prepare, process_batch
    )
    final_states = _get_final_fact_states(outputs, inputs.last_id(F_ORDER))
    return join_dimension_attributes(final_states, outputs).select(
        *ORDER_ATTRIBUTES, *DIMENSION_ATTRIBUTES, "stored_rows"
    )


def winners_of(table: Table) -> Table:
    """Define the state table that logs each successive top-ranked row per key of ``table``, with its ranking columns."""
    column_names = (
        table.values
        if table == F_ORDER
        else (*table.values, "order_created_date", "order_id")
    )
    columns = {name: CONFORMED_COLUMNS[name] for name in column_names}
    return Table(
        f"{table.name}_winners",
        columns,
        dated_by=table.dated_by,
        sorted_by=table.sorted_by,
    )


def _get_final_fact_states(outputs: Tables, last_stored_id: int) -> DataFrame:
    """Return the final state of each streamed key. Fact keys and ids never change, so ids identify pre-existing rows."""
    facts = outputs[F_ORDER].select(
        *F_ORDER.values, (col(F_ORDER.id) <= last_stored_id).alias("was_stored")
    )
    # Streamed keys are unioned in with a null state, which ranks lowest.
    combined_df = union_all([facts, outputs[winners_of(F_ORDER)].select(*F_ORDER.key)])
    final_states = furthest_states(
        range_partition_unless_skewed(combined_df, F_ORDER.key) or combined_df,
        stored_rows=count_if("was_stored"),
        facts=count("was_stored"),
        delivered=bool_or(isnull("was_stored")),
    )
    return final_states.filter("delivered AND facts > 0").drop("delivered", "facts")


def _load_batch(run: Run, orders: DataFrame, load_time: datetime) -> Report:
    orders = run.scratch.keep(orders)
    valid_df = orders.filter(~fails_null_check())

    def load_dimension(dimension: Table) -> Report:
        dimension_updates = _record_best_per_key(
            run, dimension, valid_df, lambda df: get_latest_members(df, dimension)
        )
        return upsert_dimension(
            run, dimension_updates, dimension, load_time, if_different
        )

    invalid_df = filter_new_rows(
        run, orders.filter(fails_null_check()), STREAM_QUARANTINE
    )
    report = {
        STREAM_QUARANTINE.name: run.append(
            STREAM_QUARANTINE, with_missing_columns(invalid_df)
        )
    }
    report |= run_concurrently(run.spark, load_dimension, DIMENSIONS)
    fact_updates = _record_best_per_key(
        run,
        F_ORDER,
        link_to_lowest_id(valid_df, prune_dimensions(valid_df, run)),
        furthest_states,
    )
    months = fact_updates.agg(order_months()).first()[0]
    return report | {
        F_ORDER.name: upsert_facts(run, fact_updates, months, load_time, if_different)
    }


def _record_best_per_key(
    run: Run, table: Table, df: DataFrame, select_best: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Record and return the rows that outrank everything previously streamed for their keys.

    Only these may be upserted. Reapplying an earlier top-ranked row would overwrite changes made since by another load.
    """
    state_table = winners_of(table)
    best_df = select_best(df).select(*state_table.columns)
    if run.is_empty(state_table):
        run.append(state_table, best_df)
        return run[state_table]
    best_df, metrics = run.scratch.keep_and_measure(best_df, months=order_months())
    state_df = run.read(
        state_table, metrics["months"] if table.dated_by else None
    ).filter(build_pushdown_filter(best_df, table.sorted_by))
    previous_df = run.scratch.keep(skew_safe_semi_join(state_df, best_df, table.key))
    best_df = run.scratch.keep(
        select_best(best_df.unionByName(previous_df))
        .select(previous_df.columns)
        .subtract(previous_df)
    )
    run.append(state_table, best_df)
    return best_df
