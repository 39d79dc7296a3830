"""Surrogate key generation without a database sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)


def position_in_partition() -> Column:
    """Return the zero-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def with_new_ids(
    df: DataFrame, id_column: str, last_id: int, wanted: Column
) -> DataFrame:
    """Assign a unique id greater than ``last_id`` to each row matching ``wanted``, without a shuffle or count.

    Ids use the Cantor pairing of partition id and row index, so they have gaps. Use this only as
    the last step before a write. Spark commits exactly one attempt of each write task, so the
    stored ids are unique even after retries. Downstream steps must read them from the written files.
    For consecutive, deterministic ids see :func:`martwright.operators.ordering.with_global_row_number`.
    """
    indexed_df = df.withColumns(
        {"task": spark_partition_id(), "place": when(wanted, position_in_partition())}
    )
    new_id = last_id + 1 + expr("(task + place) * (task + place + 1) DIV 2 + task")
    return indexed_df.withColumn(id_column, coalesce(new_id, id_column)).drop(
        "task", "place"
    )
