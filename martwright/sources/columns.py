"""Detect declared columns that are missing from input files.

Parquet reads a dropped or renamed column as null, and a merge would overwrite valid data with those nulls. Each column
is therefore given a sentinel default that never occurs in the input, which Spark uses only for files missing the column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    input_file_name,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from martwright.functions.text import join_matching_labels
from martwright.model import Table

# Sentinel value that marks a missing column, by data type.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770013L",
    "date": "DATE '+123456-07-08'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+123456-07-08'",
    "decimal(15,2)": "-9999999987654.31BD",
    "string": "'\U0010ffff absent column'",
}


def build_sentinel_schema(table: Table) -> StructType:
    """Build a read schema for the table in which missing columns default to a sentinel instead of null."""
    fields = StructType.fromDDL(table.schema)
    field_metadata = (
        {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[column_type]}
        for column_type in table.columns.values()
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(fields, field_metadata)
        ]
    )


def find_missing_column_errors(sentinel_df: DataFrame, table: Table) -> DataFrame:
    """Return an error message in ``complaint`` for each row whose file is missing a column.

    Parquet statistics let Spark skip the other files.
    """
    return sentinel_df.filter(
        reduce(or_, _missing_column_conditions(table).values())
    ).select(_missing_column_message(table).alias("complaint"))


def fail_on_missing_columns(sentinel_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with the declared schema. Reading a row whose file is missing a column fails the job."""
    has_all_columns = (
        when(
            reduce(or_, _missing_column_conditions(table).values()),
            raise_error(_missing_column_message(table)),
        ).otherwise(1)
        == 1
    )
    return sentinel_df.filter(has_all_columns).select(
        *(
            col(name).cast(column_type).alias(name)
            for name, column_type in table.columns.items()
        )
    )


def _missing_column_conditions(table: Table) -> dict[str, Column]:
    return {
        column: expr(f"{column} = {_MISSING_COLUMN_SENTINELS[column_type]}")
        for column, column_type in table.columns.items()
    }


def _missing_column_message(table: Table) -> Column:
    # Unlike the _metadata column, input_file_name() prevents the optimizer from inferring constraints on every column.
    return format_string(
        f"{table.name} in %s lacks the columns %s",
        input_file_name(),
        join_matching_labels(_missing_column_conditions(table)),
    )
