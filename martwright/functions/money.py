"""Monetary expressions. Amounts stay decimal throughout and are rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

TOTAL_TYPE = "decimal(38,2)"

# The marketplace's commission rate on customer payments.
PLATFORM_SHARE = Decimal("0.1")


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return cast_to_total(F.sum(amount))


def mean(amount_sum: Column, count: Column | str) -> Column:
    """Compute the mean to 15 decimal places. ``avg`` keeps 6, so double rounding can be a cent off in large groups."""
    return try_divide(amount_sum.cast("decimal(25,2)"), count)


def platform_fee(amount: Column) -> Column:
    """Return the platform fee rounded to whole units. A plain cast to bigint would truncate instead."""
    return F.round(amount * PLATFORM_SHARE, 0)
