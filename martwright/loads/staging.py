"""Conform the sources into one denormalized staging table and check required columns for nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when

from martwright.model import (
    CONFORMED_COLUMNS,
    DIMENSIONS,
    QUARANTINE,
    SITE_CUSTOMERS,
    SITE_ORDERS,
    STAGED_ORDERS,
    Table,
)
from martwright.operators.joins import lookup
from martwright.plans.conform import (
    NEW_SITE,
    build_conformed_rows,
    read_source_rows,
    failing_rows,
    fails_null_check,
    with_missing_columns,
)
from martwright.session import run_concurrently
from martwright.sources.csv_dumps import MALFORMED_RECORD, read_dump
from martwright.sources.runs import SideOutput, Run
from martwright.sources.tables import Report, Tables


def conform_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the deduplicated, conformed rows of all four sources, and return it."""
    with Run(spark, output_dir) as run:
        return run.publish(
            stage_all_rows(run, build_conformed_rows(Tables(spark, input_dir)))
        )[STAGED_ORDERS]


def null_gate_sample(spark: SparkSession, input_dir: str, size: int = 5) -> DataFrame:
    """Return up to ``size`` distinct rows that fail the null check. An empty result means the whole delivery passes."""
    return (
        read_source_rows(Tables(spark, input_dir))
        .filter(fails_null_check())
        .distinct()
        .limit(size)
    )


def null_gate_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the rows that pass the null check. Quarantine the rest and return them with their missing columns listed."""
    with Run(spark, output_dir) as run:
        return run.publish(
            stage_with_quarantine(run, build_conformed_rows(Tables(spark, input_dir)))
        )[QUARANTINE]


def quarantine_repairs(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propose repairs for rows that fail the null check only on address, birthday or product type.

    A null is filled from the warehouse if the rows with that natural key have exactly one distinct non-null value.
    """
    warehouse = Tables(spark, warehouse_dir or input_dir)
    df = failing_rows(build_conformed_rows(Tables(spark, input_dir)))
    for dimension in DIMENSIONS:
        unambiguous_values = (
            when(F.min(c) == F.max(c), F.min(c)).alias(f"stored_{c}")
            for c in dimension.overwritten
        )
        lookup_df = (
            warehouse[dimension].groupBy(*dimension.key).agg(*unambiguous_values)
        )
        fill_exprs = {
            column: coalesce(column, f"stored_{column}")
            for column in dimension.overwritten
        }
        df = lookup(df, lookup_df, dimension.key).withColumns(fill_exprs)
    return df.filter(~fails_null_check()).select(
        *CONFORMED_COLUMNS, col("missing_columns").alias("repaired_columns")
    )


def ingest_site_dumps(
    spark: SparkSession, dump_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the new site's orders from its two CSV dumps. Malformed records go to the rejects tables."""
    with Run(spark, output_dir) as run:

        def ingest_dump(table: Table) -> Report:
            malformed_output = SideOutput(table.rejects, isnotnull(MALFORMED_RECORD))
            return run.replace(
                table, read_dump(spark, dump_dir, table), malformed_output
            )

        reports = run_concurrently(spark, ingest_dump, (SITE_ORDERS, SITE_CUSTOMERS))
        return run.publish(
            reports | stage_all_rows(run, build_conformed_rows(run, [NEW_SITE]))
        )[STAGED_ORDERS]


def stage_all_rows(run: Run, orders: DataFrame) -> Report:
    """Stage all conformed rows. Rows that fail the null check are counted but not quarantined."""
    counts = run.replace(STAGED_ORDERS, orders, failing=count_if(fails_null_check()))
    return _build_validation_report(counts["rows"], counts["failing"])


def stage_with_quarantine(run: Run, orders: DataFrame) -> Report:
    """Split conformed rows between the staging table and a new quarantine table in a single pass."""
    run.create(QUARANTINE)
    counts = run.replace(
        STAGED_ORDERS,
        with_missing_columns(orders),
        SideOutput(QUARANTINE, fails_null_check()),
    )
    return _build_validation_report(counts["rows"], counts["set_aside"])


def _build_validation_report(staged_count: int, invalid_count: int) -> Report:
    return {
        "staged_rows": staged_count,
        "failing_rows": invalid_count,
        "passed_gate": not invalid_count,
    }
