"""Reset a mart and its refresh log so that the next refresh performs a full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.refresh_log import get_changed_orders, create_mart, get_watermark
from martwright.model import CUSTOMER_MART, MARTS, Table, get_refresh_log_table
from martwright.sources.runs import Run
from martwright.sources.tables import Tables, create_literal_df

_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, column_position int, data_type string, required boolean, "
    "rows_before bigint, rows_after bigint, pending_facts bigint"
)


def reset_mart(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    mart_name: str = CUSTOMER_MART.name,
) -> DataFrame:
    """Drop a mart and its refresh log, if they exist, and recreate both as empty tables in one commit.

    Returns one row per column of the two new tables, with the table's row counts before and after the reset
    and the number of facts pending for the next refresh.
    """
    marts_by_name = {mart.name: mart for mart in MARTS}
    if mart_name not in marts_by_name:
        raise ValueError(f"the mart must be one of {', '.join(marts_by_name)}")
    mart = marts_by_name[mart_name]
    tables = {"mart": mart, "refresh_log": get_refresh_log_table(mart)}
    with Run(spark, output_dir) as run:
        dropped_counts = {
            label: run[table].count() if table in run else 0
            for label, table in tables.items()
        }
        create_mart(run, mart)
        published_tables = run.publish({"dropped_rows": dropped_counts})

    pending_count = get_changed_orders(
        Tables(spark, warehouse_dir), get_watermark(published_tables, mart)
    ).count()
    description_rows = []
    for label, table in tables.items():
        stored_df = published_tables[Table(table.name)]
        counts = dropped_counts[label], stored_df.count(), pending_count
        for position, (column, column_type) in enumerate(stored_df.dtypes, 1):
            description_rows.append(
                (
                    label,
                    column,
                    position,
                    column_type,
                    column in table.mandatory,
                    *counts,
                )
            )
    return create_literal_df(spark, _DESCRIPTION_SCHEMA, description_rows)
