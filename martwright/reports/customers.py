"""Customer reports: favourites, RFM scores, cohort retention, reorder intervals and campaign audiences."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    col,
    collect_list,
    count,
    create_map,
    datediff,
    explode,
    first,
    get,
    isnull,
    lag,
    lit,
    months_between,
    size,
    sort_array,
    struct,
    when,
    year,
)

from martwright.functions.dates import month_label, next_anniversary
from martwright.functions.money import TOTAL_TYPE, cast_to_total, total
from martwright.functions.orders import has_status, order_month
from martwright.functions.text import is_blank
from martwright.model import D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, F_ORDER, Table
from martwright.operators.ordering import with_window_columns, magnitude_bucket
from martwright.operators.winners import most_frequent
from martwright.plans.activity import compute_buying_activity
from martwright.plans.star import priced_orders, star
from martwright.schedule import CAMPAIGN_END, CAMPAIGN_START, REPORT_DATE
from martwright.sources.runs import Run
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Tables

BIRTHDAY_AUDIENCE = Table("birthday_audience")

TOP_SCORE = 5


def customer_favourites(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report each customer's all-time favourite product type and craftsman, their counts, and the latest order."""
    warehouse = Tables(spark, warehouse_dir)
    by_type = ["customer_id", "product_type"]
    by_craftsman = ["customer_id", "craftsman_id"]
    latest_order = F.max(struct("order_load_dttm", "order_id", "order_status"))
    counts = (
        star(warehouse, D_CRAFTSMAN, D_PRODUCT)
        .groupingSets([by_type, by_craftsman], *by_type, "craftsman_id")
        .agg(count("*").alias("orders"), latest_order.alias("latest"))
    )
    # craftsman_id is null in the by-type grouping set, and product_type is null in the by-craftsman set.
    type_orders, craftsman_orders = (
        when(isnull(column), 0).otherwise(col("orders"))
        for column in ("product_type", "craftsman_id")
    )
    favourites = counts.groupBy("customer_id").agg(
        F.sum(craftsman_orders).alias("count_order"),
        most_frequent("product_type", type_orders).alias("top_product_type"),
        F.max(type_orders).alias("top_type_orders"),
        most_frequent("craftsman_id", craftsman_orders).alias("top_craftsman_id"),
        F.max(craftsman_orders).alias("top_craftsman_orders"),
        count("craftsman_id").alias("count_craftsman"),
        F.max("latest")["order_id"].alias("latest_order_id"),
        F.max("latest")["order_status"].alias("latest_order_status"),
    )
    return favourites.join(warehouse[D_CUSTOMER].select("customer_id"), "customer_id")


def customer_rfm_scores(
    spark: SparkSession, warehouse_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend, by the share of customers ranked below them."""
    warehouse = Tables(spark, warehouse_dir)
    activity = compute_buying_activity(warehouse, report_date).join(
        warehouse[D_CUSTOMER].select("customer_id"), "customer_id"
    )
    customers, metrics = ScratchSpace(spark).keep_and_measure(activity, size=count("*"))
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("count_order"),
        "money_score": col("customer_money"),
    }
    thresholds = _compute_score_thresholds(customers, metrics["size"], measures)
    score_increments = {
        name: [
            (measure > threshold).cast("int") for threshold in thresholds.get(name, ())
        ]
        for name, measure in measures.items()
    }
    return customers.withColumns(
        {name: sum(increments, lit(1)) for name, increments in score_increments.items()}
    )


def customer_cohort_retention(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report monthly retention and spend for customer cohorts defined by first order month."""
    monthly_spend = (
        priced_orders(Tables(spark, warehouse_dir))
        .groupBy("customer_id", order_month().alias("month"))
        .agg(F.sum("product_price").alias("money"))
    )
    cohort_months = (
        monthly_spend.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("money").alias("order_money"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_months.select(
        month_label("cohort").alias("cohort_period"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "order_money",
        cast_to_total(F.sum("order_money").over(cohort_window)).alias(
            "cumulative_money"
        ),
    )


def customer_reorder_intervals(
    spark: SparkSession, warehouse_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report each repeat customer's median gap between order dates, and flag those inactive beyond their longest gap."""
    facts = Tables(spark, warehouse_dir)[F_ORDER]
    order_dates = facts.select(
        "customer_id", col("order_created_date").alias("day")
    ).filter(col("day") < report_date)
    # Deduplicating dates bounds each customer's rows by the date range, regardless of their order count.
    gap = datediff(
        "day", lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    repeat_customers = (
        order_dates.distinct()
        .withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            sort_array(collect_list("gap")).alias("gaps"),
            F.max("day").alias("last_day"),
        )
        .filter("order_days > 1")
    )
    lower_median, upper_median = (
        get("gaps", ((size("gaps") - offset) / 2).cast("int")) for offset in (1, 0)
    )
    longest_gap = array_max("gaps")
    inactive_days = datediff(lit(report_date), "last_day")
    return repeat_customers.select(
        "customer_id",
        "order_days",
        ((lower_median + upper_median) / 2)
        .cast("decimal(10,1)")
        .alias("median_gap_days"),
        longest_gap.alias("longest_gap_days"),
        inactive_days.alias("silent_days"),
        (inactive_days > longest_gap).alias("lapsed"),
    )


def birthday_campaign_audience(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    start: date = CAMPAIGN_START,
    end: date = CAMPAIGN_END,
) -> DataFrame:
    """Write the mailing list of customers with a birthday during the campaign and a completed order in the year before."""
    warehouse = Tables(spark, warehouse_dir)
    birthday_customers = (
        warehouse[D_CUSTOMER]
        .filter((col("customer_birthday") < start) & ~is_blank("customer_email"))
        .withColumn("next_birthday", next_anniversary("customer_birthday", start))
        .filter(col("next_birthday") <= end)
    )
    is_recent = col("order_created_date") >= add_months(lit(start), -12)
    type_orders = when(isnull("product_type"), 0).otherwise(col("count"))
    recent_buyers = (
        priced_orders(warehouse, created_before=start)
        .filter(is_recent & has_status("done"))
        .groupBy("customer_id", "product_type")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("recent_orders"),
            most_frequent("product_type", type_orders).alias("top_product_type"),
        )
    )
    audience = birthday_customers.join(recent_buyers, "customer_id").select(
        "customer_id",
        "customer_name",
        "customer_email",
        "next_birthday",
        (year("next_birthday") - year("customer_birthday")).alias("turning_age"),
        "recent_orders",
        "top_product_type",
    )
    with Run(spark, output_dir) as run:
        return run.publish(run.replace(BIRTHDAY_AUDIENCE, audience))[BIRTHDAY_AUDIENCE]


def _compute_score_thresholds(
    customers: DataFrame, customer_count: int, measures: Mapping[str, Column]
) -> dict[str, list]:
    """Compute the four exact quintile thresholds per measure. Each one exceeded adds a point to the score.

    A customer outranks at least k/5 of all customers if and only if they exceed the lowest value whose
    cumulative share reaches k/5. Counting distinct values therefore avoids ranking every customer.
    """
    measure_map = create_map(
        *(
            expr
            for name, measure in measures.items()
            for expr in (lit(name), measure.cast(TOTAL_TYPE))
        )
    )
    counts = (
        customers.select(explode(measure_map).alias("measure", "merit"))
        .groupBy("measure", "merit")
        .count()
    )
    cumulative_counts = with_window_columns(
        counts,
        "measure",
        ["merit"],
        magnitude_bucket("merit"),
        running_totals={"at_or_below": "count"},
    )
    quintile_conditions = (
        col("at_or_below") * TOP_SCORE >= quintile * customer_count
        for quintile in range(1, TOP_SCORE)
    )
    thresholds = array(
        *(F.min(when(condition, col("merit"))) for condition in quintile_conditions)
    )
    return dict(cumulative_counts.groupBy("measure").agg(thresholds).collect())
