"""Reports based on sketches and histograms, whose shuffle size does not grow with the number of orders."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
    year,
)

from martwright.functions.dates import month_label
from martwright.functions.orders import completion_days, order_month
from martwright.model import DIMENSIONS, F_ORDER, Table
from martwright.plans.star import priced_orders
from martwright.reports.levels import ROLLUP_KEY, rollup_level
from martwright.sources.runs import Run
from martwright.sources.tables import Tables

BUYER_SKETCHES = Table("buyer_sketches")

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14
PERCENTILES = (50, 90, 99)
KEY_BUCKETS = 2**16


def approx_active_customers(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of buyers per month and product type, and estimate distinct buyers per rollup level."""
    sketches = (
        priced_orders(Tables(spark, warehouse_dir))
        .groupBy(order_month().alias("month"), "product_type")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    with Run(spark, output_dir) as run:
        return estimate_buyers_by_level(
            run.publish(run.replace(BUYER_SKETCHES, sketches))[BUYER_SKETCHES]
        )


def estimate_buyers_by_level(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the stored sketches to estimate distinct buyers per type, month and year, and overall."""
    rollup_df = (
        sketches.withColumn("report_year", year("month"))
        .rollup(*ROLLUP_KEY)
        .agg(
            rollup_level().alias("level"),
            F.sum("orders").alias("count_order"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )
    year_label = when(isnotnull("report_year"), format_string("%04d", "report_year"))
    period = coalesce(month_label("month"), year_label, lit("all"))
    return rollup_df.select(
        "level",
        period.alias("period"),
        "product_type",
        "count_order",
        "approx_customers",
    )


def approx_completion_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report the median and tail percentiles of completion time per year and product type.

    Completion times are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    group_columns = ["report_year", "product_type"]
    histogram = (
        priced_orders(Tables(spark, warehouse_dir))
        .filter(isnotnull("order_completion_date"))
        .groupBy(
            year("order_created_date").alias("report_year"),
            "product_type",
            completion_days().alias("days"),
        )
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(group_columns).orderBy("days")
    )
    cdf = histogram.withColumn(
        "percent",
        100 * running_count / F.sum("count").over(Window.partitionBy(group_columns)),
    )
    quantiles = (
        F.min(when(col("percent") >= p, col("days"))).alias(f"p{p}_days")
        for p in PERCENTILES
    )
    return cdf.groupBy(group_columns).agg(
        F.sum("count").alias("count_order"), *quantiles
    )


def approx_heavy_keys(
    spark: SparkSession, warehouse_dir: str, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters: customers, craftsmen and products with at least ``1 / one_in`` of all orders.

    The first pass counts hash buckets instead of ids. A heavy hitter's bucket must also reach the threshold, so
    the second pass counts only the ids in those buckets. There are no false negatives, and the counts are exact.
    """
    facts = Tables(spark, warehouse_dir)[F_ORDER]
    total_orders = facts.count()
    is_heavy = col("count") >= ceil(total_orders / one_in)
    ids = facts.select(
        *(col(dimension.id).alias(dimension.entity) for dimension in DIMENSIONS)
    )
    keys = ids.unpivot([], ids.columns, "entity", "entity_id")
    keys = keys.withColumn(
        "bucket", xxhash64("entity", "entity_id").bitwiseAND(KEY_BUCKETS - 1)
    )

    # Safe to broadcast: at most 3 * one_in buckets can reach the threshold.
    heavy_buckets = broadcast(keys.groupBy("bucket").count().filter(is_heavy))
    heavy_hitters = (
        keys.join(heavy_buckets, "bucket", "left_semi")
        .groupBy("entity", "entity_id")
        .count()
        .filter(is_heavy)
    )
    total_orders_column = lit(total_orders).cast("bigint")
    return heavy_hitters.withColumnRenamed("count", "approx_orders").withColumn(
        "total_orders", total_orders_column
    )
