"""Read declared tables from a folder.

A folder is either *plain*, with one ``<table>.parquet`` file or folder per table, or a job *output*
folder. In an output folder, a manifest (``_versions/<number>.json``) lists each table's Parquet
folders, which allows atomic updates across tables. See :mod:`martwright.sources.runs`.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, inline, lit, struct, xxhash64

from martwright.functions.dates import month_label_or_unknown
from martwright.model import DIMENSIONS, F_ORDER, Table
from martwright.operators.joins import union_all
from martwright.sources.files import HadoopFileSystem

Report = dict[str, Any]

# Placeholder partition value for folders that are not partitioned by month.
ANY_MONTH = "all"


@dataclass(frozen=True)
class TableLayout:
    """Storage metadata for a table.

    :param folders: Parquet folders or single files, keyed by month. Paths inside the output folder are relative to it.
    :param schema: the schema as written, used for tables that declare none.
    :param dated_by: the date column used for monthly partitioning.
    :param sorted_by: the column by which the files are sorted.
    :param last_id: the highest id ever used, if known.
    """

    folders: dict[str, list[str]] = field(default_factory=dict)
    schema: str = ""
    dated_by: str | None = None
    sorted_by: str | None = None
    last_id: int | None = None


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a small DataFrame from literals, such as a run's counts, without needing a Python worker."""
    records = [struct(*map(lit, row)) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        inline(array(*records).cast(f"array<struct<{schema}>>"))
    )
    # limit(0) lets the optimizer eliminate joins against an empty table.
    return df if records else df.limit(0)


class Tables:
    """A snapshot of a folder's tables at one version: ``tables[D_CUSTOMER]`` is a DataFrame.

    ``run_id`` identifies the run that published this version, and ``report`` holds that run's report.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._files.read_text(self._manifest_path(self.version)))
            if self.version
            else {}
        )
        self.run_id: int | None = manifest.get("run_id")
        self.report: Report = manifest.get("report", {})
        self._layouts = {
            name: TableLayout(**layout)
            for name, layout in manifest.get("tables", {}).items()
        }
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __contains__(self, table: Table) -> bool:
        return table.name in self._layouts or self._files.exists(
            self._plain_path(table)
        )

    def __iter__(self) -> Iterator[Table]:
        """Yield the tables in the manifest. They declare no columns, so reads use the stored schema."""
        for name, layout in self._layouts.items():
            yield Table(name, dated_by=layout.dated_by, sorted_by=layout.sorted_by)

    def __getitem__(self, table: Table) -> DataFrame:
        return self.read(table)

    def present(self, *tables: Table) -> list[Table]:
        """Return the given tables that exist in this folder."""
        return [table for table in tables if table in self]

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read a table with its declared schema, pruning partitions to ``months`` if given."""
        df = self._scan(
            table.schema or self.layout(table).schema, self.paths(table, months)
        )
        if months is None or self.is_by_month(table):
            return df
        return df.filter(month_label_or_unknown(table.dated_by).isin(*months))

    def located(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but add a ``file`` column with each row's source file path."""
        file_path = (
            col("_metadata.file_path")
            if self.paths(table, months)
            else lit(None).cast("string")
        )
        return self.read(table, months).withColumn("file", file_path)

    def paths(self, table: Table, months: Collection[str] | None = None) -> list[str]:
        """Return a table's Parquet folders and files, for tools that read them directly."""
        return [
            self._resolved(folder)
            for month, folders in sorted(self.layout(table).folders.items())
            if months is None or month == ANY_MONTH or month in months
            for folder in folders
        ]

    def layout(self, table: Table) -> TableLayout:
        if table not in self:
            raise LookupError(f"{self.root} has no table {table.name}")
        return self._layouts.get(table.name) or TableLayout(
            {ANY_MONTH: [self._plain_path(table)]}
        )

    def is_by_month(self, table: Table) -> bool:
        """Return whether the table is fully partitioned by month, so that months can be overwritten individually."""
        return (
            table.dated_by is not None and ANY_MONTH not in self.layout(table).folders
        )

    def is_plain(self, table: Table) -> bool:
        """Return whether the table comes from a plain folder and no run has written to it."""
        layout = self.layout(table)
        return bool(layout.folders) and not layout.schema

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is missing or has had no rows written since it was created or replaced."""
        return table not in self or not self.layout(table).folders

    def last_id(self, table: Table) -> int:
        """Return the highest id the table is known to have used, or 0 if there is none.

        A plain folder does not record this, and its facts may still reference a deleted dimension row.
        Facts are scanned too, because reusing that id would link those orders to an unrelated entity.
        """
        if (recorded_id := self.layout(table).last_id) is not None:
            return recorded_id
        id_tables = self.present(table, F_ORDER) if table in DIMENSIONS else [table]
        return (
            union_all(self[id_table].select(table.id) for id_table in id_tables)
            .agg(F.max(table.id))
            .first()[0]
            or 0
        )

    def stamp(self, *tables: Table) -> str:
        """Return a fingerprint of the path, size and modification time of every file in the tables."""
        paths = sorted(
            {path for table in self.present(*tables) for path in self.paths(table)}
        )
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return str(
            files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
                0
            ]
        )

    def _scan(self, schema: str, paths: Sequence[str]) -> DataFrame:
        """Return a memoized scan of ``paths``, so files are listed once and all reads see the same files."""
        cache_key = (schema, *paths)
        if cache_key not in self._scans:
            reader = self.spark.read.schema(schema)
            self._scans[cache_key] = (
                reader.parquet(*paths)
                if paths
                else create_literal_df(self.spark, schema, [])
            )
        return self._scans[cache_key]

    def _plain_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def _resolved(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Return the latest version. Versions are consecutive from 1, so binary search avoids listing them all."""

        def is_unpublished(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)
