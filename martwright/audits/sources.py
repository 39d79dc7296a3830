"""Profiling of raw source tables, before joins and unions can mask data quality issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from martwright.functions.nulls import all_not_null, any_null
from martwright.functions.text import is_blank, join_matching_labels
from martwright.model import CONFORMED_COLUMNS, SOURCE_TABLES, Table
from martwright.operators.joins import lookup, union_all
from martwright.plans.conform import SOURCES, LookupJoin, Source
from martwright.sources.tables import Tables


def source_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null and blank values per source table and column, including join keys not covered by null validation."""
    inputs = Tables(spark, input_dir)
    return union_all(_null_profile(inputs[table], table) for table in SOURCE_TABLES)


def source_join_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the orders dropped, retained or duplicated by each join within a source."""
    inputs = Tables(spark, input_dir)
    return union_all(
        _join_outcome(inputs, source, join_spec)
        for source in SOURCES
        for join_spec in source.links
    )


def source_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count denormalized rows by the set of sources containing them, and the duplicates that conforming removes."""
    inputs = Tables(spark, input_dir)
    sources = sorted(SOURCES, key=lambda source: source.name)
    combined_df = union_all(
        _with_join_fanout(inputs, source).withColumn("bits", lit(1 << bit))
        for bit, source in enumerate(sources)
    )
    distinct_df = combined_df.groupBy(*CONFORMED_COLUMNS).agg(
        bit_or("bits").alias("bits"), F.sum("copies").alias("copies")
    )
    counts_df = distinct_df.groupBy("bits").agg(
        count("*").alias("distinct_rows"), F.sum("copies").alias("delivered_rows")
    )
    return counts_df.select(
        join_matching_labels(
            {
                source.name: bit_get("bits", lit(bit)) == 1
                for bit, source in enumerate(sources)
            }
        ).alias("sources"),
        "distinct_rows",
        "delivered_rows",
        (col("delivered_rows") - col("distinct_rows")).alias("removed_rows"),
    )


def _null_profile(df: DataFrame, table: Table) -> DataFrame:
    def profile_column(column: str) -> Column:
        blank_count = (
            count_if(is_blank(column)) if table.columns[column] == "string" else lit(0)
        )
        null_count = count_if(isnull(column))
        return struct(
            lit(column),
            count("*"),
            null_count,
            blank_count,
            lit(column in table.mandatory),
        )

    fields = "column_name string, row_count bigint, null_count bigint, blank_count bigint, mandatory boolean"
    column_profiles = array(
        *(profile_column(column).cast(f"struct<{fields}>") for column in table.columns)
    )
    return df.agg(column_profiles.alias("findings")).select(
        lit(table.name).alias("table_name"), inline("findings")
    )


def _join_outcome(inputs: Tables, source: Source, join_spec: LookupJoin) -> DataFrame:
    """Compute join cardinality from per-key counts on both sides, avoiding the row-level join."""
    order_counts_df = (
        inputs[source.orders].groupBy(*join_spec.on).agg(count("*").alias("orders"))
    )
    lookup_counts_df = (
        inputs[join_spec.lookup].groupBy(*join_spec.on).agg(count("*").alias("matches"))
    )
    match_count = col("matches")
    weights = {
        "order_rows": lit(1),
        "null_key_rows": any_null(join_spec.on),
        "unmatched_rows": all_not_null(join_spec.on) & match_count.isNull(),
        "single_match_rows": match_count == 1,
        "multi_match_rows": match_count > 1,
        "joined_rows": match_count,
    }
    return order_counts_df.join(lookup_counts_df, list(join_spec.on), "left").agg(
        lit(join_spec.lookup.name).alias("lookup_table"),
        *(
            zeroifnull(F.sum(col("orders") * weight.cast("bigint"))).alias(name)
            for name, weight in weights.items()
        ),
    )


def _with_join_fanout(inputs: Tables, source: Source) -> DataFrame:
    """Return a source's denormalized rows, with the fan-out that duplicate lookup rows would cause as ``copies``."""
    df = inputs[source.orders].withColumn("copies", lit(1).cast("bigint"))
    for join_spec in source.links:
        lookup_counts_df = (
            inputs[join_spec.lookup].groupBy(*join_spec.lookup.columns).count()
        )
        joined_df = lookup(df, lookup_counts_df, join_spec.on, "inner")
        df = joined_df.withColumn("copies", col("copies") * col("count")).drop("count")
    return df
