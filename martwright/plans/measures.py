"""Compute the data mart measures from star rows.

Orders are first reduced to *partial aggregates*, using plain sums that Spark combines before the shuffle. A month
has at most one such row per product type and distinct completion time, regardless of its order count.
This keeps the exact median and the most frequent type cheap even for a customer with a third of all orders,
and makes the partial aggregates additive across batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    rank,
    try_multiply,
    when,
)

from martwright.functions.dates import month_label
from martwright.functions.money import mean, platform_fee
from martwright.functions.orders import (
    STATUS_COUNTS,
    completion_days,
    has_status,
    order_month,
)
from martwright.model import CUSTOMER_COLUMNS, CUSTOMER_MART, D_PRODUCT, F_ORDER
from martwright.operators.constraints import fit_to_table
from martwright.operators.crowding import is_hot_key
from martwright.operators.winners import most_frequent
from martwright.plans.star import get_facts_with_known_craftsman, star
from martwright.sources.tables import Tables

_AGGREGATE_KEY = ("month", "product_type", "days")
_ADDITIVE_COLUMNS = ("money", "priced_orders", "count_order", *STATUS_COUNTS)


def select_order_measures(star_rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the order-level columns that the marts need."""
    return star_rows.select(
        "customer_id",
        "craftsman_id",
        "product_type",
        "product_price",
        "order_status",
        order_month().alias("month"),
        completion_days().alias("days"),
        *extra_columns,
    )


def get_mart_orders(warehouse: Tables, facts: DataFrame | None = None) -> DataFrame:
    """Return measures for facts with a known craftsman and product. Unknown customers are dropped after aggregation."""
    return select_order_measures(
        star(
            warehouse, D_PRODUCT, facts=get_facts_with_known_craftsman(warehouse, facts)
        )
    )


def aggregate_by_month(
    orders: DataFrame, group_column: str = "customer_id"
) -> DataFrame:
    """Sum and count :func:`select_order_measures` rows by ``group_column``, month, product type and completion time."""
    return orders.groupBy(group_column, *_AGGREGATE_KEY).agg(*_aggregate_exprs())


def preaggregate_by_customer(orders: DataFrame, warehouse: Tables) -> DataFrame:
    """Return partial aggregates that sum to :func:`aggregate_by_month`, shuffling only hot customer keys.

    Aggregation would barely reduce the other customers' orders, so each becomes its own partial aggregate.
    """
    is_hot_customer = is_hot_key(warehouse[F_ORDER], "customer_id")
    hot_aggregates = aggregate_by_month(orders.filter(is_hot_customer))
    count_conditions = {
        "priced_orders": isnotnull("product_price"),
        "count_order": lit(True),
    }
    count_conditions |= {
        column: has_status(status) for column, status in STATUS_COUNTS.items()
    }
    indicators = (
        when(condition, 1).otherwise(0).alias(column)
        for column, condition in count_conditions.items()
    )
    unaggregated = orders.filter(~is_hot_customer).select(
        "customer_id", *_AGGREGATE_KEY, col("product_price").alias("money"), *indicators
    )
    return hot_aggregates.unionByName(unaggregated)


def combine_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge the per-customer :func:`aggregate_by_month` results of several batches."""
    return aggregates.groupBy("customer_id", *_AGGREGATE_KEY).agg(*_sum_exprs())


def compute_monthly_measures(
    aggregates: DataFrame,
    group_column: str = "customer_id",
    type_votes: Column | None = None,
) -> DataFrame:
    """Compute amounts, counts and the interpolated median completion time per ``group_column`` and ``month``.

    The result is partitioned by ``group_column`` for downstream joins.

    :param type_votes: each row's weight when selecting ``top_product_type``. If None, that column is omitted.
    """
    aggregates = aggregates.repartition(group_column)
    top_type_exprs = []
    if type_votes is not None:
        aggregates = aggregates.withColumn(
            "votes",
            F.sum(type_votes).over(
                Window.partitionBy(group_column, "month", "product_type")
            ),
        )
        top_type_exprs = [
            most_frequent("product_type", "votes").alias("top_product_type")
        ]

    days_window = Window.partitionBy(group_column, "month").orderBy("days")
    completed_count = F.sum(when(isnotnull("days"), col("count_order")))
    running_count = completed_count.over(
        days_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = completed_count.over(
        days_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    midpoint_offset = col("past_half")
    lower_median, upper_median = (
        F.min(when(condition, col("days")))
        for condition in (midpoint_offset >= 0, midpoint_offset > 0)
    )
    return (
        aggregates.withColumn("past_half", 2 * running_count - total_count)
        .groupBy(group_column, "month")
        .agg(
            *_sum_exprs(),
            ((lower_median + upper_median) / 2).alias("median_time_order_completed"),
            *top_type_exprs,
        )
    )


def count_customer_orders(orders: DataFrame, column: str) -> DataFrame:
    """Count each customer's orders per value of ``column``."""
    return orders.groupBy("customer_id", column).count()


def get_favourite(counts: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return each customer's mode as ``top_<column>``, given :func:`count_customer_orders`. Null counts as a value."""
    return counts.groupBy("customer_id").agg(
        most_frequent(column, "count").alias(f"top_{column}"), *extra_aggs
    )


def build_monthly_rows(
    aggregates: DataFrame, craftsman_counts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one mart row per customer and month in ``aggregates``, with a ``problems`` column and no id.

    :param craftsman_counts: :func:`count_customer_orders` by craftsman over each customer's full history.
    """
    monthly_measures = compute_monthly_measures(
        aggregates, type_votes=col("count_order")
    )
    return _build_mart_rows(
        monthly_measures.join(
            get_favourite(craftsman_counts, "craftsman_id"), "customer_id"
        ),
        customers,
        lit(1),
    )


def build_latest_month_rows(
    aggregates: DataFrame, profiles: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one mart row per customer for their latest month in ``aggregates``, with a ``problems`` column.

    :param profiles: per customer, the row's ``id``, ``top_product_type``, ``top_craftsman_id``,
        and the ``times`` multiplier applied to sums and counts.
    """
    recency_rank = rank().over(
        Window.partitionBy("customer_id").orderBy(desc_nulls_last("month"))
    )
    latest_measures = compute_monthly_measures(
        aggregates.withColumn("recency", recency_rank).filter("recency = 1")
    )
    return _build_mart_rows(
        latest_measures.join(profiles, "customer_id"), customers, col("times"), "id"
    )


def _aggregate_exprs() -> list[Column]:
    return [
        F.sum("product_price").alias("money"),
        count("product_price").alias("priced_orders"),
        count("*").alias("count_order"),
        *(
            count_if(has_status(status)).alias(column)
            for column, status in STATUS_COUNTS.items()
        ),
    ]


def _sum_exprs() -> list[Column]:
    return [F.sum(column).alias(column) for column in _ADDITIVE_COLUMNS]


def _build_mart_rows(
    measures: DataFrame, customers: DataFrame, multiplier: Column, *extra_columns: str
) -> DataFrame:
    """Build mart rows, joining customer attributes last, when even hot keys have only one row per month."""
    amount = col("money")
    derived_columns = {
        "customer_money": amount * multiplier,
        "platform_money": platform_fee(amount * multiplier),
        "avg_price_order": mean(amount, "priced_orders"),
        "report_period": month_label("month"),
        **{
            column: try_multiply(column, multiplier)
            for column in ("count_order", *STATUS_COUNTS)
        },
    }
    mart_rows = measures.join(
        customers.select(*CUSTOMER_COLUMNS), "customer_id"
    ).withColumns(derived_columns)
    return fit_to_table(
        mart_rows.select(*extra_columns, *CUSTOMER_MART.values), CUSTOMER_MART
    )
