"""Open a delivery and validate its schema before a load overwrites existing values."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.model import CONFORMED_COLUMNS, SOURCE_TABLES, Table
from martwright.operators.joins import union_all
from martwright.plans.conform import SOURCES, Source
from martwright.session import run_concurrently
from martwright.sources.columns import find_missing_column_errors, build_sentinel_schema
from martwright.sources.tables import TableLayout, Tables


class BundledDelivery(Tables):
    """A delivery whose source tables are combined into one table, with ``source_table`` as the discriminator column."""

    def __init__(self, spark: SparkSession, root: str, bundle: str):
        super().__init__(spark, root)
        self.bundle = Table(bundle, CONFORMED_COLUMNS | {"source_table": "string"})

    def __contains__(self, table: Table) -> bool:
        return super().__contains__(self.bundle if table in SOURCE_TABLES else table)

    def layout(self, table: Table) -> TableLayout:
        return super().layout(self.bundle if table in SOURCE_TABLES else table)

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        if table not in SOURCE_TABLES:
            return super().read(table, months)
        return (
            super()
            .read(self.bundle)
            .filter(col("source_table") == table.name)
            .select(*table.columns)
        )


def open_delivery(
    spark: SparkSession,
    input_dir: str,
    sources: Iterable[Source] = SOURCES,
    bundle: str | None = None,
) -> Tables:
    """Return the tables in ``input_dir`` after validating that the sources have all their declared columns.

    :param bundle: the name of the combined table, if all source tables are delivered as one.
    """
    inputs = (
        BundledDelivery(spark, input_dir, bundle)
        if bundle
        else Tables(spark, input_dir)
    )
    require_columns(
        inputs,
        (
            [inputs.bundle]
            if bundle
            else [table for source in sources for table in source.tables]
        ),
    )
    return inputs


def require_columns(inputs: Tables, tables: Iterable[Table]) -> None:
    """Raise :class:`ValueError` if any file is missing a declared column. Parquet footers are read on the executors."""

    def check_first_file(table: Table) -> DataFrame | None:
        try:
            source_df = inputs.spark.read.parquet(*inputs.paths(table))
        except AnalysisException as error:
            # A table with no files is empty, so there is nothing to validate.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        actual_columns = {column.lower() for column in source_df.columns}
        if missing_columns := [
            column for column in table.columns if column not in actual_columns
        ]:
            raise ValueError(
                f"{table.name} in {inputs.root} lacks the columns {','.join(missing_columns)}"
            )
        if len(source_df.inputFiles()) == 1:
            return None
        return find_missing_column_errors(
            inputs.spark.read.schema(build_sentinel_schema(table)).parquet(
                *inputs.paths(table)
            ),
            table,
        )

    error_dfs = [
        df
        for df in run_concurrently(inputs.spark, check_first_file, tables).values()
        if df is not None
    ]
    if error_dfs and (
        error_message := union_all(error_dfs).agg(F.min("complaint")).first()[0]
    ):
        raise ValueError(error_message)
