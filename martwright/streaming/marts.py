"""Aggregates maintained incrementally from the stream of order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from martwright.functions.orders import has_status, has_unknown_status
from martwright.marts.monthly import replace_customers
from martwright.model import D_CUSTOMER, F_ORDER, MONTHLY_MART, Table
from martwright.operators.joins import build_pushdown_filter, skew_safe_semi_join
from martwright.operators.merge import if_different
from martwright.plans.measures import (
    combine_aggregates,
    get_mart_orders,
    aggregate_by_month,
    build_monthly_rows,
    count_customer_orders,
)
from martwright.session import run_concurrently
from martwright.sources.runs import Run
from martwright.sources.tables import Report, Tables
from martwright.streaming.batches import BATCH_BYTES, read_table_stream, consume_stream

MONTHLY_AGGREGATES = Table("streamed_month_tallies", sorted_by="customer_id")
CRAFTSMAN_AGGREGATES = Table("streamed_craftsman_tallies", sorted_by="customer_id")
DAILY_LOADS = Table(
    "daily_loads",
    {
        "load_date": "date",
        "facts": "bigint",
        "done_facts": "bigint",
        "unknown_status_facts": "bigint",
        "late_facts": "bigint",
        "max_lag_days": "int",
    },
)

LATE_AFTER_DAYS = 30


def stream_monthly_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the monthly customer mart to match a full rebuild from all facts received, however late.

    Each fact must arrive exactly once, as only partial aggregates are stored. Each batch recomputes the
    affected customers from those aggregates and rewrites only the files that contain changed rows.
    """
    warehouse = Tables(spark, input_dir)

    def init_tables(run: Run) -> None:
        run.create_missing(MONTHLY_MART)

    def process_batch(run: Run, batch: DataFrame) -> Report:
        has_history = not run.is_empty(MONTHLY_AGGREGATES)
        orders = run.scratch.keep(get_mart_orders(warehouse, batch))
        batch_aggregates = {
            MONTHLY_AGGREGATES: aggregate_by_month(orders),
            CRAFTSMAN_AGGREGATES: count_customer_orders(orders, "craftsman_id"),
        }
        run_concurrently(
            spark,
            lambda table: run.append(table, batch_aggregates[table]),
            batch_aggregates,
        )

        monthly_aggregates = run[MONTHLY_AGGREGATES]
        craftsman_counts = run[CRAFTSMAN_AGGREGATES]
        if has_history:
            customer_filter = build_pushdown_filter(orders, "customer_id")
            monthly_aggregates = combine_aggregates(
                skew_safe_semi_join(
                    monthly_aggregates.filter(customer_filter), orders, ["customer_id"]
                )
            )
            grouped_counts = skew_safe_semi_join(
                craftsman_counts.filter(customer_filter), orders, ["customer_id"]
            ).groupBy("customer_id", "craftsman_id")
            craftsman_counts = grouped_counts.agg(F.sum("count").alias("count"))
        return replace_customers(
            run,
            warehouse,
            build_monthly_rows(
                monthly_aggregates, craftsman_counts, warehouse[D_CUSTOMER]
            ),
            if_different,
        )

    return consume_stream(
        read_table_stream(warehouse, F_ORDER, batch_bytes),
        "monthly_mart",
        output_dir,
        init_tables,
        process_batch,
    )[MONTHLY_MART]


def stream_load_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count total, completed, unknown-status and late facts (changes to old orders) per load date.

    The state holds only one row per day, so no watermark is needed and late data is never dropped.
    """
    load_date = col("load_dttm").cast("date")
    lag_days = datediff(load_date, "order_created_date")
    daily_metrics = (
        read_table_stream(Tables(spark, input_dir), F_ORDER, batch_bytes)
        .groupBy(load_date.alias("load_date"))
        .agg(
            count("*").alias("facts"),
            count_if(has_status("done")).alias("done_facts"),
            count_if(has_unknown_status()).alias("unknown_status_facts"),
            count_if(lag_days > LATE_AFTER_DAYS).alias("late_facts"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )

    def init_tables(run: Run) -> None:
        run.create_missing(DAILY_LOADS)

    def process_batch(run: Run, all_daily_metrics: DataFrame) -> Report:
        return run.replace(DAILY_LOADS, all_daily_metrics)

    return consume_stream(
        daily_metrics,
        "load_monitor",
        output_dir,
        init_tables,
        process_batch,
        output_mode="complete",
    )[DAILY_LOADS]
