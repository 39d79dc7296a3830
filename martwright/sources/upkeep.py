"""Compaction and retention for output folders, where runs only ever add files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import HadoopFileSystem, get_parent_folders
from martwright.sources.runs import Run
from martwright.sources.tables import Tables, create_literal_df


def compact_tables(
    spark: SparkSession, output_dir: str, max_folders: int = 8
) -> DataFrame:
    """Compact each table or monthly partition that appends have spread over more than ``max_folders`` folders."""
    rewritten_counts = {}
    with Run(spark, output_dir) as run:
        for table in list(run):
            folders_by_month = run.layout(table).folders
            fragmented_months = [
                month
                for month in folders_by_month
                if len(set(map(_get_folder, folders_by_month[month]))) > max_folders
            ]
            if fragmented_months and run.is_by_month(table):
                rewritten_counts[table.name] = run.replace(
                    table, run.read(table, fragmented_months), months=fragmented_months
                )["rows"]
            elif fragmented_months:
                rewritten_counts[table.name] = run.replace(
                    table, run[table].hint("rebalance")
                )["rows"]
        if rewritten_counts:
            run.publish({"compacted_rows": rewritten_counts})
    return create_literal_df(
        spark, "table_name string, rewritten_rows bigint", rewritten_counts.items()
    )


def unused_folders(
    spark: SparkSession, output_dir: str, keep_versions: int = 10
) -> DataFrame:
    """List data folders not referenced by the latest ``keep_versions`` versions, for a retention policy to delete.

    The result includes folders from runs that have not published yet, so call this only between runs.
    """
    latest_snapshot = Tables(spark, output_dir)
    fs = HadoopFileSystem(spark, output_dir)
    previous_versions = range(
        max(latest_snapshot.version - keep_versions, 0) + 1, latest_snapshot.version
    )
    retained_snapshots = [
        latest_snapshot,
        *(Tables(spark, output_dir, version) for version in previous_versions),
    ]
    referenced_paths = {
        path
        for snapshot in retained_snapshots
        for table in snapshot
        for path in snapshot.paths(table)
    }
    referenced_parents = {
        folder for path in referenced_paths for folder in get_parent_folders(path)
    }

    def find_unused_paths(folder: str) -> list[str]:
        paths = [
            f"{folder}/{name}"
            for name in fs.names_in(folder)
            if not name.startswith(("_", "."))
        ]
        candidates = [path for path in paths if path not in referenced_paths]
        return [
            unused_path
            for path in candidates
            for unused_path in (
                find_unused_paths(path) if path in referenced_parents else [path]
            )
        ]

    unused = [
        (table.name, path)
        for table in latest_snapshot
        for path in find_unused_paths(f"{latest_snapshot.root}/{table.name}")
    ]
    return spark.createDataFrame(unused, "table_name string, folder string")


def _get_folder(entry: str) -> str:
    return entry.rpartition("/")[0] if entry.endswith(".parquet") else entry
