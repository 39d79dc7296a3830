"""Mart refresh log and watermark-based delta extraction.

The log stores dates, not timestamps. Rows loaded after the start of the logged day are read again by
the next refresh, which gives at-least-once processing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, lit

from martwright.functions.dates import start_of_day, month_label, timestamp_ntz_literal
from martwright.functions.orders import completion_days
from martwright.model import (
    CUSTOMER_COLUMNS,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    WAREHOUSE_TABLES,
    Table,
    get_refresh_log_table,
)
from martwright.operators.joins import MAX_BROADCAST_IDS, union_all
from martwright.plans.measures import select_order_measures
from martwright.plans.star import (
    change_time,
    changed_since,
    load_time_of,
    get_facts_with_known_craftsman,
    star,
)
from martwright.schedule import LAST_MART_REFRESH, REFRESH_TIMES
from martwright.sources.runs import Run
from martwright.sources.tables import Report, Tables, create_literal_df

# The watermark of a mart that has never been refreshed, and the status message of a successful refresh.
INITIAL_WATERMARK = date(1900, 1, 1)
REFRESHED_MESSAGE = "Data Mart updated!"

REPLAY = Table("replay")


def mart_delta(
    spark: SparkSession, warehouse_dir: str, since: date = LAST_MART_REFRESH
) -> DataFrame:
    """Return the orders whose fact, customer, product or craftsman row was loaded after the start of ``since``."""
    return get_changed_orders(Tables(spark, warehouse_dir), since).select(
        "order_id",
        *CUSTOMER_COLUMNS,
        "product_id",
        "product_price",
        "product_type",
        "craftsman_id",
        completion_days().alias("diff_order_date"),
        "order_status",
        month_label("order_created_date").alias("report_period"),
        *map(load_time_of, reversed(WAREHOUSE_TABLES)),
    )


def mart_refresh_log(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = REFRESH_TIMES,
) -> DataFrame:
    """Replay a refresh schedule and return each run's watermark, delta size and overlap with the previous run.

    The replay uses its own refresh log and does not modify any mart.
    """
    changed_at = col("changed_at")
    run_stats = []
    in_previous_delta = lit(False)
    with Run(spark, output_dir) as run:
        orders_df = star(Tables(spark, warehouse_dir)).select(
            "customer_id", change_time().alias("changed_at")
        )
        changes_df = run.scratch.keep(orders_df)
        run.create(get_refresh_log_table(REPLAY))
        for run_time in run_times:
            since = get_watermark(run, REPLAY)
            in_delta = (changed_at > start_of_day(since)) & (
                changed_at <= timestamp_ntz_literal(run_time)
            )
            agg_exprs = (
                count("*"),
                count_distinct("customer_id"),
                count_if(in_previous_delta),
                F.max(changed_at),
            )
            *counts, latest_change = changes_df.filter(in_delta).agg(*agg_exprs).first()
            logged_date = (latest_change or run_time).date()
            append_to_log(run, REPLAY, logged_date)
            run_stats.append((run_time.date(), since, *counts, logged_date))
            in_previous_delta = in_delta
        run.publish({"runs": len(run_stats)})
    counts_schema = "delta_rows bigint, delta_customers bigint, repeated_rows bigint"
    return create_literal_df(
        spark,
        f"run_date date, watermark date, {counts_schema}, logged_date date",
        run_stats,
    )


def start_or_resume_refresh(
    mart: Table, warehouse: Tables, output_dir: str | None, run_time: datetime
) -> Run:
    """Start or resume a mart refresh, identified by its run time and the warehouse state."""
    run_name = f"refresh of {mart.name} from warehouse {warehouse.stamp(*WAREHOUSE_TABLES)} at {run_time}"
    return Run(warehouse.spark, output_dir, run_name)


def create_mart(run: Run, mart: Table) -> None:
    """Drop and recreate a mart with its refresh log and rejects table. A stale watermark would skip historical data."""
    run.create(mart, get_refresh_log_table(mart), mart.rejects)


def get_watermark(tables: Tables, mart: Table) -> date:
    """Return the latest date in the mart's refresh log, or ``INITIAL_WATERMARK`` if there is none."""
    log_table = get_refresh_log_table(mart)
    return (
        INITIAL_WATERMARK
        if tables.is_empty(log_table)
        else tables[log_table].agg(F.max("load_dttm")).first()[0] or INITIAL_WATERMARK
    )


def get_changed_orders(warehouse: Tables, since: date) -> DataFrame:
    """Return the star join rows whose fact row or any dimension row was loaded after the start of ``since``.

    A predicate spanning four tables cannot be pushed down to any of their scans. When the changed dimension
    ids are few enough to broadcast, they pre-filter the facts to avoid shuffling the full history.
    The only craftsman columns in the result are the id and the load time.
    """
    is_changed = col("load_dttm") > start_of_day(since)
    facts_df = warehouse[F_ORDER]
    changed_ids = {
        table.id: warehouse[table].filter(is_changed).select(table.id)
        for table in DIMENSIONS
    }
    if (
        since > INITIAL_WATERMARK
        and union_all(changed_ids.values()).count() <= MAX_BROADCAST_IDS
    ):
        dimension_filters = (
            col(column).isin(broadcast(ids_df))
            for column, ids_df in changed_ids.items()
        )
        facts_df = facts_df.filter(reduce(or_, dimension_filters, is_changed))
    orders_df = star(
        warehouse,
        D_PRODUCT,
        D_CUSTOMER,
        facts=get_facts_with_known_craftsman(warehouse, facts_df),
    )
    return orders_df.filter(changed_since(since))


def materialize_delta(run: Run, delta_df: DataFrame) -> tuple[DataFrame, Report]:
    """Materialize the delta's order measures and return them with their row count and latest load date."""
    measures_df = select_order_measures(
        delta_df, change_time().cast("date").alias("changed_on")
    )
    latest_load_date = F.max("changed_on").cast("string")
    return run.scratch.keep_and_measure(
        measures_df, delta_rows=count("*"), latest_load_date=latest_load_date
    )


def log_refresh(
    run: Run, mart: Table, update_report: Report, run_time: datetime
) -> Report:
    """Log the delta's latest load date, or the run date if the delta was empty."""
    logged_date = (
        date.fromisoformat(update_report["latest_load_date"])
        if update_report["delta_rows"]
        else run_time.date()
    )
    append_to_log(run, mart, logged_date)
    return {"status": REFRESHED_MESSAGE, "logged_date": logged_date, **update_report}


def append_to_log(run: Run, mart: Table, logged_date: date) -> None:
    log_table = get_refresh_log_table(mart)
    run.append(
        log_table, create_literal_df(run.spark, log_table.schema, [(None, logged_date)])
    )
