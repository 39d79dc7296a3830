"""Text helpers. Loads compare text exactly; normalization is for jobs that need looser matching."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    nullif,
    sha2,
    trim,
    unhex,
    when,
)


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or contains only spaces. Return null for null input."""
    return trim(text) == ""


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if it is blank."""
    return when(~is_blank(text), lower(trim(text)))


def join_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose conditions are true, or null if there are none."""
    return nullif(
        concat_ws(
            ",", *(when(condition, label) for label, condition in conditions.items())
        ),
        lit(""),
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Compute the SHA-256 of a row's values. Values are length-prefixed so distinct rows serialize differently."""
    fields = (
        f"coalesce(octet_length(string({column})) || ':' || string({column}), '-')"
        for column in columns
    )
    return unhex(sha2(concat(*map(expr, fields)), 256))
