"""Streaming jobs that conform, validate and stage orders.

Duplicates can arrive arbitrarily late, so deduplication state cannot expire. Instead of using streaming
state, each batch is deduplicated against the target tables: every row is stored with a hash in the
``fingerprint`` column, and a batch reads only that column, and only for the months in which its orders
were created. Files are sorted by an id, so a small batch reads only the pages that contain its ids.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.orders import order_months
from martwright.functions.text import row_hash
from martwright.loads.delivery import require_columns
from martwright.model import (
    CONFORMED_COLUMNS,
    QUARANTINE,
    S1_WIDE,
    S2_LISTINGS,
    S2_ORDERS,
    SITE_ORDERS,
    STAGED_ORDERS,
    Table,
)
from martwright.operators.joins import (
    build_pushdown_filter,
    skew_safe_anti_join,
    union_all,
)
from martwright.plans.conform import (
    NEW_SITE,
    SOURCE2,
    fails_null_check,
    with_missing_columns,
)
from martwright.sources.runs import SideOutput, Run
from martwright.sources.tables import Report, Tables
from martwright.streaming.batches import (
    BATCH_BYTES,
    read_table_stream,
    consume_stream,
    read_multiplexed_stream,
    extract_table_rows,
)


def _define_stream_table(
    table: Table, name: str, by_month: bool = False, sorted_by: str = "order_id"
) -> Table:
    dated_by = "order_created_date" if by_month else None
    return replace(
        table.plus(fingerprint="binary"),
        name=name,
        dated_by=dated_by,
        sorted_by=sorted_by,
    )


SOURCE1_STAGING = _define_stream_table(
    STAGED_ORDERS, "streamed_source1_orders", by_month=True
)
STREAM_QUARANTINE = _define_stream_table(QUARANTINE, "streamed_quarantine")
SITE_STAGING = _define_stream_table(
    STAGED_ORDERS, "streamed_site_orders", by_month=True
)
ORDERS_WITHOUT_CUSTOMER = _define_stream_table(
    SITE_ORDERS, "site_orders_without_customer"
)
SOURCE2_STAGING = replace(STAGED_ORDERS, name="streamed_source2_orders")
RECEIVED_ORDERS = _define_stream_table(
    S2_ORDERS, "received_source2_orders", by_month=True, sorted_by="product_id"
)
RECEIVED_LISTINGS = _define_stream_table(
    S2_LISTINGS, "received_source2_listings", sorted_by="product_id"
)


def stream_null_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate wide rows, stage those that pass the null check and quarantine the rest. Returns the quarantine."""
    tables = (SOURCE1_STAGING, STREAM_QUARANTINE)

    def process_batch(run: Run, batch_df: DataFrame) -> Report:
        new_df = with_missing_columns(filter_new_rows(run, batch_df, *tables))
        return run.append(
            SOURCE1_STAGING, new_df, SideOutput(STREAM_QUARANTINE, fails_null_check())
        )

    stream = read_table_stream(Tables(spark, input_dir), S1_WIDE, batch_bytes)
    outputs = consume_stream(
        stream,
        "null_gate",
        output_dir,
        lambda run: run.create_missing(*tables),
        process_batch,
    )
    return outputs[STREAM_QUARANTINE].drop("fingerprint")


def stream_conform_new_site(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Enrich the new site's order stream from its customer table, writing unmatched orders to a separate table."""
    inputs = Tables(spark, input_dir)
    (link,) = NEW_SITE.links
    require_columns(inputs, [link.lookup])

    def process_batch(run: Run, batch_df: DataFrame) -> Report:
        unmatched_df = skew_safe_anti_join(
            batch_df, inputs[link.lookup], link.on
        ).select(*SITE_ORDERS.columns)
        dfs_by_table = {
            SITE_STAGING: NEW_SITE.widen(batch_df, inputs),
            ORDERS_WITHOUT_CUSTOMER: unmatched_df,
        }
        return {
            table.name: run.append(table, filter_new_rows(run, df, table))
            for table, df in dfs_by_table.items()
        }

    def prepare(run: Run) -> None:
        run.create_missing(SITE_STAGING, ORDERS_WITHOUT_CUSTOMER)

    outputs = consume_stream(
        read_table_stream(inputs, SITE_ORDERS, batch_bytes),
        "conform_new_site",
        output_dir,
        prepare,
        process_batch,
    )
    return outputs[SITE_STAGING].drop("fingerprint")


def stream_join_orders_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Conform source 2 by joining its order and listing streams, regardless of which side arrives first.

    A matching row can arrive arbitrarily late, so both sides are stored as tables. Unlike the state of a
    stream-stream join, tables let Spark split a skewed join key (a listing with a large share of the orders).
    """
    inputs = Tables(spark, input_dir)
    (link,) = SOURCE2.links

    def process_batch(run: Run, batch_df: DataFrame) -> Report:
        existing_orders = run[RECEIVED_ORDERS]
        new_orders = run.scratch.keep(
            filter_new_rows(
                run, extract_table_rows(batch_df, S2_ORDERS), RECEIVED_ORDERS
            )
        )
        new_listings = run.scratch.keep(
            filter_new_rows(
                run, extract_table_rows(batch_df, S2_LISTINGS), RECEIVED_LISTINGS
            )
        )
        report = {
            "orders": run.append(RECEIVED_ORDERS, new_orders),
            "listings": run.append(RECEIVED_LISTINGS, new_listings),
        }
        # Every joined row has at least one new side and includes all values of both sides, so it cannot be a duplicate.
        joined_dfs = [
            new_orders.join(
                run[RECEIVED_LISTINGS].filter(
                    build_pushdown_filter(new_orders, "product_id")
                ),
                list(link.on),
            )
        ]
        if report["listings"]["rows"]:
            joined_dfs.append(
                existing_orders.filter(
                    build_pushdown_filter(new_listings, "product_id")
                ).join(new_listings, list(link.on))
            )
        return report | {
            "staged": run.append(
                SOURCE2_STAGING,
                union_all(df.select(*CONFORMED_COLUMNS) for df in joined_dfs),
            )
        }

    def prepare(run: Run) -> None:
        run.create_missing(RECEIVED_ORDERS, RECEIVED_LISTINGS, SOURCE2_STAGING)

    stream = read_multiplexed_stream(inputs, (S2_ORDERS, S2_LISTINGS), batch_bytes)
    return consume_stream(
        stream, "join_orders_listings", output_dir, prepare, process_batch
    )[SOURCE2_STAGING]


def filter_new_rows(run: Run, df: DataFrame, *tables: Table) -> DataFrame:
    """Return the distinct rows of ``df`` that are not yet in any of ``tables``, with a ``fingerprint`` column added."""
    df = df.distinct().withColumn("fingerprint", row_hash(df.columns))
    non_empty_tables = [table for table in tables if not run.is_empty(table)]
    if not non_empty_tables:
        return df
    metric_exprs = (
        {"months": order_months()}
        if any(table.dated_by for table in non_empty_tables)
        else {}
    )
    df, metrics = run.scratch.keep_and_measure(df, **metric_exprs)
    existing_df = union_all(
        run.read(table, metrics["months"] if table.dated_by else None)
        for table in non_empty_tables
    )
    existing_hashes = existing_df.filter(
        build_pushdown_filter(df, non_empty_tables[0].sorted_by)
    ).select("fingerprint")
    return df.join(existing_hashes, "fingerprint", "left_anti").select(df.columns)
