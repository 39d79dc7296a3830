"""Customer recency, frequency and monetary value (RFM) metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from martwright.functions.money import total
from martwright.plans.star import priced_orders
from martwright.sources.tables import Tables


def compute_buying_activity(warehouse: Tables, report_date: date) -> DataFrame:
    """Compute ``recency_days``, ``count_order`` and ``customer_money`` per customer from orders before ``report_date``."""
    return (
        priced_orders(warehouse, created_before=report_date)
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_date), F.max("order_created_date")).alias(
                "recency_days"
            ),
            count("*").alias("count_order"),
            total("product_price").alias("customer_money"),
        )
    )
