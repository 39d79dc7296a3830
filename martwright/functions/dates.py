"""Date and month helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    lit,
    substring_index,
    when,
    year,
)

UNKNOWN_MONTH = "unknown"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching ``load_dttm``. Plain ``lit`` would be time-zone-aware."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return timestamp_ntz_literal(datetime.combine(day, time.min))


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``; labels are unchanged. A substring is several times faster than ``date_format``."""
    return substring_index(
        (col(date_col) if isinstance(date_col, str) else date_col).cast("string"),
        "-",
        2,
    )


def month_label_or_unknown(date_col: Column | str) -> Column:
    return coalesce(month_label(date_col), lit(UNKNOWN_MONTH))


def month_labels(start_month: str, end_month: str) -> list[str]:
    """Return the ``yyyy-MM`` labels from ``start_month`` to ``end_month``, inclusive."""
    start, end = (
        datetime.strptime(label, "%Y-%m") for label in (start_month, end_month)
    )
    if end < start:
        raise ValueError(
            f"the last month, {end_month}, is before the first, {start_month}"
        )
    month_indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indexes]


def next_anniversary(date_col: Column | str, as_of_date: date) -> Column:
    """Return the first anniversary on or after ``as_of_date``. 29 February maps to the 28th in non-leap years."""
    this_year, next_year = (
        add_months(date_col, 12 * (as_of_date.year + year_offset - year(date_col)))
        for year_offset in (0, 1)
    )
    return when(this_year >= as_of_date, this_year).otherwise(next_year)
