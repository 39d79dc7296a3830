"""Null checks, written to support predicate pushdown against Parquet statistics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull

from martwright.functions.text import join_matching_labels


def any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def all_not_null(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the null columns, or null if there are none."""
    return join_matching_labels({column: isnull(column) for column in sorted(columns)})
