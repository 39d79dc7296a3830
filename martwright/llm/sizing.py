"""Helpers that avoid unnecessary shuffles and materialization of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from martwright.sources.scratch import ScratchSpace

BROADCAST_SETTING = "spark.martwright.llm.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 128 * 2**20

# Conservative size estimate for a row's fixed-width columns and its hash table entry.
_ROW_BYTES = 128
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"
_PROPAGATE_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space for intermediate tables, cleaning up each step's shuffle files once its table is written.

    No running stage may still need those files, so AQE's empty relation propagation is disabled to keep it from
    short-circuiting a join with an empty side.
    """
    original_conf = {
        name: spark.conf.get(name, None) for name in (_SHUFFLE_CLEANUP, _EXCLUDED_RULES)
    }
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    spark.conf.set(
        _EXCLUDED_RULES,
        ",".join(
            filter(
                None, [original_conf[_EXCLUDED_RULES], _PROPAGATE_EMPTY_RELATION_RULE]
            )
        ),
    )
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def may_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(
    df: DataFrame, scratch: ScratchSpace, variable_bytes: Column | int = 0
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is within the limit. Otherwise it is shuffled.

    :param variable_bytes: the per-row size of variable-length columns, such as strings and arrays.
    """
    materialized_df, metrics = scratch.keep_and_measure(
        df, size=F.sum(lit(variable_bytes).cast("long") + _ROW_BYTES)
    )
    return (
        broadcast(materialized_df)
        if may_broadcast(df, metrics["size"] or 0)
        else materialized_df
    )


def bounded_sample(df: DataFrame, max_rows: int, scratch: ScratchSpace) -> DataFrame:
    """Sample up to ``max_rows`` rows of a narrow ``df`` by lowest ``doc_id`` hash, ready to join to their texts."""
    return broadcast_if_small(
        df.orderBy(xxhash64("doc_id"), *df.columns).limit(max_rows), scratch
    )


def group_one_per_partition(
    df: DataFrame, group_col: str, num_partitions: int
) -> GroupedData:
    """Group by an integer id below ``num_partitions``, one group per task. Hash partitioning would give some several."""
    return (
        df.withColumn(group_col, col(group_col).cast("int"))
        .repartitionById(num_partitions, group_col)
        .groupBy(group_col)
    )
