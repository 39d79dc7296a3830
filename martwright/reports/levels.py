"""Sales rollup levels: product type, month, year and grand total."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import grouping, when

ROLLUP_KEY = ("report_year", "month", "product_type")


def rollup_level() -> Column:
    """Return an aggregate expression that labels each group's level in a rollup by ``ROLLUP_KEY``.

    The label distinguishes a null product type from a monthly subtotal.
    """
    return (
        when(grouping("report_year") == 1, "total")
        .when(grouping("month") == 1, "year")
        .when(grouping("product_type") == 1, "month")
        .otherwise("type")
    )
