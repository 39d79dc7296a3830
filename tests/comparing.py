"""Helpers for comparing job results with reference SQL queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB with a view for each ``<table>.parquet`` in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not (
        extra or missing
    ), f"{len(extra)} extra: {extra[:2]} ...; {len(missing)} missing: {missing[:2]} ..."


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ignore_columns: Iterable[str] = ()
) -> None:
    """Assert that ``df`` has the query's columns and rows, excluding ``ignore_columns``, which the SQL leaves unspecified."""
    actual = df.drop(*ignore_columns)
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def assert_unique(df: DataFrame, column: str) -> None:
    values = [row[0] for row in df.select(column).collect()]
    assert None not in values
    assert len(set(values)) == len(values)


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current_row = [i]
        for j, char_b in enumerate(b):
            current_row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]
