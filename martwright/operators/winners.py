"""Top-1 selection per group. Partial aggregation reduces large groups before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, negative, struct


def get_max_per_key(
    rows: DataFrame, key: Sequence[str], rank_struct: Column, **extra_aggs: Column
) -> DataFrame:
    """Return each key with the fields of its maximum ``rank_struct``. Nulls sort lowest; strings sort by code point."""
    agg_exprs = (expr.alias(name) for name, expr in extra_aggs.items())
    return (
        rows.groupBy(*key)
        .agg(F.max(rank_struct).alias("winner"), *agg_exprs)
        .select(*key, "winner.*", *extra_aggs)
    )


def most_frequent(value_column: str, count_column: Column | str) -> Column:
    """Return an aggregate for the mode of pre-counted values. Ties resolve to the lowest value, with nulls last."""
    return F.min(struct(negative(count_column), isnull(value_column), value_column))[
        value_column
    ]
