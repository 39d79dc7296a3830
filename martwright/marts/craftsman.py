"""Monthly craftsman mart, the seller-side equivalent of the monthly customer mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnull, when

from martwright.functions.dates import month_label
from martwright.functions.money import cast_to_total, platform_fee
from martwright.functions.orders import STATUS_COUNTS, has_created_date
from martwright.model import D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, Table
from martwright.plans.measures import (
    compute_monthly_measures,
    aggregate_by_month,
    select_order_measures,
)
from martwright.plans.star import star
from martwright.sources.runs import Run
from martwright.sources.tables import Tables

CRAFTSMAN_MART = Table("craftsman_monthly_mart")


def craftsman_monthly_mart(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart of revenue, platform fee, customers, completion time and status counts per craftsman and month."""
    warehouse = Tables(spark, warehouse_dir)
    orders_df = select_order_measures(
        star(warehouse, D_CUSTOMER, D_PRODUCT).filter(has_created_date())
    )
    typed_order_count = when(isnull("product_type"), 0).otherwise(col("count_order"))
    monthly_df = compute_monthly_measures(
        aggregate_by_month(orders_df, "craftsman_id"),
        "craftsman_id",
        type_votes=typed_order_count,
    )
    customer_counts_df = orders_df.groupBy("craftsman_id", "month").agg(
        count_distinct("customer_id").alias("count_customer")
    )

    revenue = cast_to_total("money")
    fee = platform_fee(revenue).cast("bigint")
    mart_df = (
        monthly_df.join(warehouse[D_CRAFTSMAN], "craftsman_id")
        .join(customer_counts_df, ["craftsman_id", "month"])
        .select(
            "craftsman_id",
            month_label("month").alias("report_period"),
            "craftsman_name",
            revenue.alias("order_money"),
            fee.alias("platform_money"),
            cast_to_total(revenue - fee).alias("craftsman_money"),
            "count_order",
            "count_customer",
            col("median_time_order_completed").cast("decimal(10,1)"),
            "top_product_type",
            *STATUS_COUNTS,
        )
    )
    with Run(spark, output_dir) as run:
        return run.publish(run.replace(CRAFTSMAN_MART, mart_df))[CRAFTSMAN_MART]
