"""Sales reports: revenue, top sellers, price history, order backlog and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    year,
)

from martwright.functions.dates import month_label
from martwright.functions.money import TOTAL_TYPE, cast_to_total, platform_fee, total
from martwright.functions.orders import (
    OPEN_STATUSES,
    has_status,
    has_created_date,
    order_month,
)
from martwright.model import D_CRAFTSMAN, D_PRODUCT, F_ORDER
from martwright.operators.joins import lookup
from martwright.operators.ordering import with_window_columns
from martwright.plans.star import priced_orders
from martwright.reports.levels import ROLLUP_KEY, rollup_level
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Tables, create_literal_df


def platform_revenue_rollup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report revenue, fees, orders and customers per month and product type, with month, year and grand totals."""
    orders = priced_orders(Tables(spark, warehouse_dir))
    customer_totals = orders.groupBy(
        order_month().alias("month"), "product_type", "customer_id"
    ).agg(count("*").alias("orders"), F.sum("product_price").alias("money"))
    # Count only each customer's first row per group, so distinct counts are additive and the rollup duplicates no IDs.
    # Each window partition holds one customer, with at most one row per month and product type.
    previous_month = lag("month").over(
        Window.partitionBy("customer_id").orderBy("month", "product_type")
    )
    first_row_conditions = {
        "type": lit(True),
        "month": ~col("previous").eqNullSafe(col("month")),
        "year": ~year("previous").eqNullSafe(year("month")),
        "total": isnull("previous"),
    }
    customer_counts = {
        f"{level}_buyers": count(when(is_first, col("customer_id")))
        for level, is_first in first_row_conditions.items()
    }
    agg_exprs = {
        "count_order": F.sum("orders"),
        "money": F.sum("money"),
        **customer_counts,
    }
    rollup_df = (
        customer_totals.withColumns(
            {"previous": previous_month, "report_year": year("month")}
        )
        .groupBy(*ROLLUP_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .rollup(*ROLLUP_KEY)
        .agg(
            rollup_level().alias("level"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
        .withColumn(
            "count_customer",
            coalesce(
                *(
                    when(col("level") == level, col(f"{level}_buyers"))
                    for level in first_row_conditions
                )
            ),
        )
    )
    # Ensure a grand total row exists, since a rollup of empty input returns no rows.
    rollup_with_total = rollup_df.join(
        create_literal_df(spark, "level string", [("total",)]), "level", "full"
    )
    return rollup_with_total.fillna(0, ["count_order", "count_customer"]).select(
        "level",
        "report_year",
        month_label("month").alias("report_period"),
        "product_type",
        "count_order",
        "count_customer",
        cast_to_total("money").alias("order_money"),
        platform_fee(cast_to_total("money")).cast("bigint").alias("platform_money"),
    )


def top_craftsmen_by_type(
    spark: SparkSession, warehouse_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top craftsmen per month and product type by completed order revenue, with their revenue share."""
    warehouse = Tables(spark, warehouse_dir)
    is_sale = (
        has_status("done") & isnotnull("product_type") & (col("product_price") > 0)
    )
    sales = priced_orders(warehouse).filter(is_sale)
    craftsman_revenue = sales.groupBy(
        order_month().alias("month"), "product_type", "craftsman_id"
    ).agg(total("product_price").alias("order_money"), count("*").alias("count_order"))
    craftsman_names = warehouse[D_CRAFTSMAN].select("craftsman_id", "craftsman_name")
    craftsman_sales = ScratchSpace(spark).keep(
        craftsman_revenue.join(craftsman_names, "craftsman_id")
    )
    group_cols = ["month", "product_type"]

    # Spark applies the top-N limit within each task before shuffling for this window.
    rank = row_number().over(
        Window.partitionBy(group_cols).orderBy(desc("order_money"), "craftsman_id")
    )
    top_craftsmen = craftsman_sales.withColumn("place", rank).filter(
        col("place") <= places
    )
    group_totals = craftsman_sales.groupBy(group_cols).agg(
        F.sum("order_money").cast("double").alias("market_money")
    )
    return top_craftsmen.join(group_totals, group_cols).select(
        month_label("month").alias("report_period"),
        "product_type",
        "place",
        "craftsman_id",
        "craftsman_name",
        "order_money",
        "count_order",
        (col("order_money") / col("market_money")).alias("money_share"),
    )


def product_price_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Reconstruct the price history of products stored as one row per price, ordering prices by first sale."""
    warehouse = Tables(spark, warehouse_dir)
    family_key = ["product_name", "product_description"]
    products = warehouse[D_PRODUCT]
    families = products.groupBy(family_key).agg(
        F.min("product_id").alias("family_id"),
        (F.min("product_price") < F.max("product_price")).alias("repriced"),
    )
    repriced_products = lookup(
        products.filter(isnotnull("product_price")),
        families.filter("repriced"),
        family_key,
        "inner",
    )
    sales = (
        warehouse[F_ORDER]
        .filter(has_created_date())
        .groupBy("product_id")
        .agg(
            F.min("order_created_date").alias("first"),
            F.max("order_created_date").alias("last"),
            count("*").alias("orders"),
        )
    )
    price_steps = (
        repriced_products.join(sales, "product_id")
        .groupBy("family_id", "product_name", "product_price")
        .agg(
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            F.sum("orders").alias("count_order"),
        )
    )
    price_steps = ScratchSpace(spark).keep(price_steps)
    numbered_steps = with_window_columns(
        price_steps,
        "family_id",
        ["first_order_date", "product_price"],
        block=col("first_order_date"),
        running_totals={"step": lit(1)},
        previous={"previous_price": "product_price"},
    )
    return lookup(
        numbered_steps,
        price_steps.groupBy("family_id").count().filter("count > 1"),
        ["family_id"],
        "inner",
    ).select(
        "family_id",
        col("step").cast("int"),
        "product_name",
        "product_price",
        "previous_price",
        (col("product_price") - col("previous_price"))
        .cast(TOTAL_TYPE)
        .alias("price_change"),
        "first_order_date",
        "last_order_date",
        "count_order",
    )


def open_order_backlog(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report the number and value of the orders open at the end of each day, per product type.

    An order enters the backlog on its creation date and leaves on its completion date.
    These deltas are aggregated by day first, so the running totals process one row per day and product type.
    """
    created_date = col("order_created_date")
    completion_date = col("order_completion_date")
    backlog_delta = when(
        coalesce(completion_date > created_date, has_status(*OPEN_STATUSES)), 1
    ).otherwise(0)
    open_event = struct(
        created_date.alias("day"),
        backlog_delta.alias("move"),
        lit(True).alias("has_new_order"),
    )
    close_event = struct(
        completion_date.alias("day"),
        (-backlog_delta).alias("move"),
        lit(False).alias("has_new_order"),
    )
    daily_deltas = (
        priced_orders(Tables(spark, warehouse_dir))
        .select("product_type", "product_price", inline(array(open_event, close_event)))
        .filter(isnotnull("day"))
        .groupBy("product_type", "day")
        .agg(
            F.sum("move").alias("orders"),
            F.sum(col("move").cast("decimal(1,0)") * col("product_price")).alias(
                "money"
            ),
            bool_or("has_new_order").alias("has_new_order"),
        )
    )
    daily_deltas = ScratchSpace(spark).keep(daily_deltas)
    last_order_date = daily_deltas.filter("has_new_order").agg(F.max("day")).scalar()

    day_window = Window.partitionBy("product_type").orderBy("day")
    intervals = daily_deltas.filter(col("day") <= last_order_date).select(
        "product_type",
        "day",
        date_sub(lead("day").over(day_window), 1).alias("until"),
        F.sum("orders").over(day_window).alias("open_orders"),
        cast_to_total(F.sum("money").over(day_window)).alias("open_money"),
    )
    backlog_intervals = intervals.filter("open_orders > 0").withColumn(
        "until", coalesce("until", last_order_date)
    )
    backlog_date = explode(sequence("day", "until")).alias("backlog_date")
    return backlog_intervals.select(
        backlog_date, "product_type", "open_orders", "open_money"
    )


def product_type_affinity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute ``lift`` for pairs of product types bought together; values above 1 indicate a positive association.

    A basket is the set of product types a customer bought in one month, so its size is bounded by the number of types.
    Identical baskets are counted first, so only distinct baskets are exploded.
    """
    orders_with_type = priced_orders(Tables(spark, warehouse_dir)).filter(
        isnotnull("product_type")
    )
    product_types = sort_array(collect_set("product_type")).alias("types")
    baskets = orders_with_type.groupBy("customer_id", order_month()).agg(product_types)
    basket_counts, metrics = ScratchSpace(spark).keep_and_measure(
        baskets.groupBy("types").count(), baskets=F.sum("count")
    )

    items = basket_counts.withColumn("type_a", explode("types"))
    type_counts = items.groupBy("type_a").agg(F.sum("count").alias("baskets_a"))
    pair_counts = (
        items.withColumn("type_b", explode("types"))
        .filter("type_a < type_b")
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("baskets_both"))
    )
    count_both, count_a, count_b = (
        col(f"baskets_{suffix}").cast("double") for suffix in ("both", "a", "b")
    )
    return (
        pair_counts.join(type_counts, "type_a")
        .join(type_counts.toDF("type_b", "baskets_b"), "type_b")
        .select("type_a", "type_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn("lift", count_both * lit(metrics["baskets"]) / (count_a * count_b))
    )
