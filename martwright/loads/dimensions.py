"""SCD Type 1 dimension loads: incoming rows overwrite existing rows by natural key, and no history is kept."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from martwright.functions.nulls import all_not_null
from martwright.loads.delivery import open_delivery
from martwright.model import D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, WAREHOUSE_TABLES, Table
from martwright.operators.joins import build_pushdown_filter
from martwright.operators.merge import UpdateCondition, if_different
from martwright.operators.ordering import with_global_row_number
from martwright.plans.conform import read_source_rows
from martwright.plans.latest import get_latest_members
from martwright.schedule import LOAD_TIME
from martwright.sources.changes import (
    load_empty_table,
    id_before_run,
    merge_into,
    read_with_actions,
)
from martwright.sources.runs import Run
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Report, Tables


def merge_craftsman_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge incoming craftsmen on name and email, overwriting address and birthday."""
    return _merge_single_dimension(
        open_delivery(spark, input_dir), output_dir, D_CRAFTSMAN, load_time
    )


def merge_product_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge incoming products on name, description and price, overwriting the type. A new price inserts a new row."""
    return _merge_single_dimension(
        open_delivery(spark, input_dir), output_dir, D_PRODUCT, load_time
    )


def merge_customer_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge incoming customers on name and email, overwriting address and birthday."""
    return _merge_single_dimension(
        open_delivery(spark, input_dir), output_dir, D_CUSTOMER, load_time
    )


def customer_upsert_latest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert each customer with the attributes from their latest order, setting the load time only on changed rows.

    Unlike the plain merge, this neither rejects nor duplicates a customer who arrives with two addresses.
    """
    inputs = open_delivery(spark, input_dir)
    with Run(spark, output_dir) as run:
        run.adopt(inputs, D_CUSTOMER, *inputs.present(*WAREHOUSE_TABLES))
        latest_customers = run.scratch.keep(
            get_latest_members(read_source_rows(inputs), D_CUSTOMER)
        )
        run.publish(
            upsert_dimension(run, latest_customers, D_CUSTOMER, load_time, if_different)
        )
    return _read_merge_result(run.published, D_CUSTOMER)


def surrogate_key_assignment(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign deterministic, gapless surrogate keys to new customers, ordered by name and email, after the highest id."""
    natural_key = list(D_CUSTOMER.key)
    existing = Tables(spark, warehouse_dir or input_dir)[D_CUSTOMER]
    incoming = (
        read_source_rows(Tables(spark, input_dir))
        .select(natural_key)
        .filter(all_not_null(natural_key))
        .distinct()
    )
    new_customers = incoming.join(
        existing.select(natural_key).distinct(), natural_key, "left_anti"
    )
    new_id = col("position") + existing.agg(zeroifnull(F.max(D_CUSTOMER.id))).scalar()
    return with_global_row_number(
        new_customers, natural_key, ScratchSpace(spark)
    ).select(new_id.alias(D_CUSTOMER.id), *natural_key)


def merge_dimension(
    run: Run, orders: DataFrame, dimension: Table, load_time: datetime
) -> Report:
    """Merge the distinct dimension members in the conformed orders. Conflicting updates go to the rejects table."""
    incoming = orders.select(*dimension.values).distinct()
    if run.is_empty(dimension):
        return load_empty_table(run, dimension, incoming, load_time)
    return merge_into(
        run, dimension, run.located(dimension), run.scratch.keep(incoming), load_time
    )


def upsert_dimension(
    run: Run,
    incoming: DataFrame,
    dimension: Table,
    load_time: datetime,
    update_condition: UpdateCondition,
) -> Report:
    """Upsert dimension rows that are already deduplicated by natural key."""
    existing = run.located(dimension).filter(
        build_pushdown_filter(incoming, dimension.sorted_by)
    )
    return merge_into(run, dimension, existing, incoming, load_time, update_condition)


def _merge_single_dimension(
    inputs: Tables, output_dir: str | None, dimension: Table, load_time: datetime
) -> DataFrame:
    with Run(inputs.spark, output_dir) as run:
        run.adopt(inputs, dimension, *inputs.present(*WAREHOUSE_TABLES))
        run.publish(
            merge_dimension(run, read_source_rows(inputs), dimension, load_time)
        )
    return _read_merge_result(run.published, dimension)


def _read_merge_result(warehouse: Tables, dimension: Table) -> DataFrame:
    stored_id = id_before_run(dimension).alias("stored_id")
    return read_with_actions(warehouse, dimension).select(
        "action", stored_id, *dimension.columns
    )
