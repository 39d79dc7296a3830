"""Atomic writes across multiple tables.

Plain Parquet has no transactions, so a run writes only new folders and publishes them by creating
the next manifest. Nothing is overwritten or deleted, so a failed run leaves published data intact::

    <table>/<write>/[part=2024-11/]*.parquet    immutable data files
    _versions/0000000007.json                   manifest: each table's folders and the run report
    _runs/<run>/0000000006-<step>.json          step checkpoint for a named run
"""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Callable, Collection, Mapping
from hashlib import sha256
from typing import Any, NamedTuple, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, when

from martwright.functions.dates import month_label_or_unknown
from martwright.model import Table
from martwright.operators.ids import with_new_ids
from martwright.sources.files import get_parent_folders
from martwright.sources.scratch import (
    ScratchSpace,
    new_scratch_path,
    get_parquet_codec,
    write_parquet,
)
from martwright.sources.tables import ANY_MONTH, TableLayout, Report, Tables

log = logging.getLogger(__name__)

_PART_COLUMN = "part"
_SIDE_OUTPUT = "aside"
_PUBLISH_STEP = "publish"


class ConcurrentRunError(RuntimeError):
    """Another run published first. None of this run's writes are visible, and it is safe to retry."""


class SideOutput(NamedTuple):
    """Routes rows that match a condition to another table, such as a quarantine table."""

    table: Table
    condition: Column


class Run(Tables):
    """A transaction on an output folder. Other readers see its changes only after :meth:`publish`.

    A run reads its own writes on top of the version it started from. Without a ``root`` it writes
    to a new folder under ``spark.checkpoint.dir``. A run with a ``name`` is resumable: it skips
    completed steps, and ``published`` holds the result if an earlier attempt already published.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        super().__init__(spark, root or new_scratch_path(spark, "output"))
        self.name = name
        self.run_id = (
            int.from_bytes(sha256((name or uuid4().hex).encode()).digest()[:8]) >> 1
        )
        self._codec = get_parquet_codec(spark)
        self.scratch = ScratchSpace(spark, self._codec)
        self.published: Tables | None = self._earlier_outcome() if name else None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.scratch.discard()

    @property
    def next_version(self) -> int:
        return self.version + 1

    def last_id(self, table: Table) -> int:
        """Return the highest id used and cache it in the layout, since a plain table requires a scan to find it."""
        last_id = super().last_id(table)
        self._layouts[table.name] = dataclasses.replace(
            self.layout(table), last_id=last_id
        )
        return last_id

    def create(self, *tables: Table) -> None:
        """Drop the tables if they exist and create them empty."""
        self._layouts.update(
            {
                table.name: TableLayout(schema=table.schema, last_id=0)
                for table in tables
            }
        )

    def create_missing(self, *tables: Table) -> None:
        self.create(*(table for table in tables if table not in self))

    def take(self, source: Tables, *tables: Table) -> None:
        """Shallow-clone the tables from ``source``, referencing their files without copying them."""
        for table in tables:
            layout = source.layout(table)
            folders = {
                month: [
                    source._resolved(folder).removeprefix(f"{self.root}/")
                    for folder in paths
                ]
                for month, paths in layout.folders.items()
            }
            self._layouts[table.name] = dataclasses.replace(layout, folders=folders)

    def adopt(self, source: Tables, *tables: Table) -> None:
        """Shallow-clone the tables from ``source``, skipping any that already exist in this folder."""
        self.take(source, *(table for table in tables if table not in self))

    def withdraw(self, table: Table, files: Collection[str]) -> DataFrame:
        """Remove ``files`` (paths from :meth:`located`) from a table's layout and return their rows. Nothing is deleted.

        A plain folder is removed as a whole. For a date-partitioned table it is always removed, so that
        its rows get a one-time rewrite into monthly partitions.
        """
        paths_to_remove = {self._files.qualified(unquote(file)) for file in files}
        if table.dated_by:
            paths_to_remove.update(self.paths(table, months=()))
        affected_paths = paths_to_remove | {
            folder for file in paths_to_remove for folder in get_parent_folders(file)
        }
        removed_paths, remaining_folders = set(), {}
        for month, entries in self.layout(table).folders.items():
            for entry in entries:
                path, candidates = self._resolved(entry), [entry]
                if path in affected_paths and not entry.endswith(".parquet"):
                    candidates = [
                        f"{entry}/{name}"
                        for name in self._files.names_in(path)
                        if name.endswith(".parquet")
                    ]
                for candidate in candidates:
                    if self._resolved(candidate) in affected_paths:
                        removed_paths.add(self._resolved(candidate))
                    else:
                        remaining_folders.setdefault(month, []).append(candidate)
        if unmatched_paths := [
            file
            for file in paths_to_remove
            if removed_paths.isdisjoint([file, *get_parent_folders(file)])
        ]:
            raise LookupError(f"{table.name} has no file {unmatched_paths[0]}")
        layout = dataclasses.replace(
            self.layout(table), folders=remaining_folders, last_id=self.last_id(table)
        )
        self._layouts[table.name] = layout
        return self._scan(table.schema, sorted(removed_paths))

    def append(
        self,
        table: Table,
        rows: DataFrame,
        side_output: SideOutput | None = None,
        prepartitioned_rows: DataFrame | None = None,
        **metrics: Column,
    ) -> Report:
        """Append rows to a table. Rows with a null id are assigned one that the table has never used.

        Returns the appended (``rows``) and side output (``set_aside``) row counts, plus any requested metrics.

        :param prepartitioned_rows: additional rows read directly from single-month files, which need no shuffle.
        """
        return self.replace(
            table, rows, side_output, (), prepartitioned_rows, **metrics
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        side_output: SideOutput | None = None,
        months: Collection[str] | None = None,
        prepartitioned_rows: DataFrame | None = None,
        rebalance: bool = True,
        **metrics: Column,
    ) -> Report:
        """Like :meth:`append`, but overwrite the whole table, or only the partitions for ``months``.

        :param rebalance: set to False if ``rows`` already has evenly sized partitions that each span few months.
        """
        self.create_missing(table)
        if months and not self.is_by_month(table):
            # A table from a plain folder needs a one-time full rewrite to partition it by month.
            retained_rows = self[table].filter(
                ~month_label_or_unknown(table.dated_by).isin(*months)
            )
            rows = rows.unionByName(retained_rows, allowMissingColumns=True)
            months = None
        written, metric_values = self._write(
            table,
            _partition_for_write(
                table, rows, side_output, prepartitioned_rows, rebalance
            ),
            side_output,
            metrics,
        )

        schema = ", ".join(
            f"{column} {column_type}" for column, column_type in rows.dtypes
        )
        if side_output:
            self.create_missing(side_output.table)
            self._record(
                side_output.table,
                self._moved(written.pop(_SIDE_OUTPUT, None), side_output.table),
                (),
                schema=schema,
            )
        last_id = metric_values.pop("last_id", self.layout(table).last_id)
        layout_columns = {"dated_by": table.dated_by, "sorted_by": table.sorted_by}
        self._record(
            table, written, months, schema=schema, last_id=last_id, **layout_columns
        )
        return metric_values

    def step(self, name: str, step_fn: Callable[[], Report]) -> Report:
        """Run ``step_fn`` and return its report, or restore the checkpoint if an earlier attempt completed the step."""
        if not self.name:
            return step_fn()
        path = f"{self._steps_folder()}/{self.version:010d}-{name}.json"
        if self._files.exists(path):
            log.info("'%s' has already done its step '%s'", self.name, name)
            checkpoint = json.loads(self._files.read_text(path))
            self._layouts = {
                table: TableLayout(**layout)
                for table, layout in checkpoint["tables"].items()
            }
            return checkpoint["report"]
        report = step_fn()
        self._files.create_text(path, self._manifest(report))
        return report

    def publish(self, report: Report | None = None) -> Tables:
        """Atomically commit all writes so far, together with the run's report."""
        # The step checkpoint tells a restarted run which version it may have published.
        self.step(_PUBLISH_STEP, dict)
        try:
            self._files.create_text(
                self._manifest_path(self.next_version), self._manifest(report or {})
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"{self.root} has changed since version {self.version}"
            ) from error
        self.published = Tables(self.spark, self.root, self.next_version)
        self.published._scans = self._scans
        log.info(
            "published version %d of %s: %s",
            self.next_version,
            self.root,
            self.published.report,
        )
        return self.published

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        side_output: SideOutput | None,
        metrics: Mapping[str, Column],
    ) -> tuple[dict[str, str], Report]:
        """Write ``rows`` in one pass and return the folder of each partition (month or side output) and the metrics."""
        is_side_output = (
            col(_PART_COLUMN) == _SIDE_OUTPUT if side_output else lit(False)
        )
        metrics = {
            "rows": count_if(~is_side_output),
            "set_aside": count_if(is_side_output),
            **metrics,
        }
        if table.id:
            last_id = self.last_id(table)
            rows = with_new_ids(
                rows, table.id, last_id, wanted=isnull(table.id) & ~is_side_output
            )
            metrics["last_id"] = greatest(F.max(table.id), lit(last_id))
        folder = f"{table.name}/{uuid4().hex}"
        if not (table.dated_by or side_output):
            metric_values = write_parquet(
                rows.drop(_PART_COLUMN),
                self._resolved(folder),
                metrics,
                codec=self._codec,
            )
            return ({ANY_MONTH: folder} if metric_values["rows"] else {}), metric_values
        metric_values = write_parquet(
            rows,
            self._resolved(folder),
            metrics,
            split_by=_PART_COLUMN,
            codec=self._codec,
        )
        partition_folders = (
            name
            for name in self._files.names_in(self._resolved(folder))
            if name.startswith(f"{_PART_COLUMN}=")
        )
        return {
            name.partition("=")[2]: f"{folder}/{name}" for name in partition_folders
        }, metric_values

    def _moved(self, folder: str | None, table: Table) -> dict[str, str]:
        if folder is None:
            return {}
        target = f"{table.name}/{uuid4().hex}"
        self._files.move(self._resolved(folder), self._resolved(target))
        return {ANY_MONTH: target}

    def _record(
        self,
        table: Table,
        written: Mapping[str, str],
        replaced_months: Collection[str] | None,
        **layout_updates: Any,
    ) -> None:
        """Add the ``written`` folders to the layout, dropping those of ``replaced_months`` (all months if None)."""
        layout = self.layout(table)
        folders = (
            {}
            if replaced_months is None
            else {
                m: paths
                for m, paths in layout.folders.items()
                if m not in replaced_months
            }
        )
        for month, folder in written.items():
            folders[month] = [*folders.get(month, ()), folder]
        self._layouts[table.name] = dataclasses.replace(
            layout, folders=folders, **layout_updates
        )

    def _manifest(self, report: Report) -> str:
        tables = {
            name: dataclasses.asdict(layout) for name, layout in self._layouts.items()
        }
        manifest = {
            "run_id": self.run_id,
            "run_name": self.name,
            "report": report,
            "tables": tables,
        }
        return json.dumps(manifest, default=str, indent=1)

    def _steps_folder(self) -> str:
        return f"{self.root}/_runs/{self.run_id}"

    def _earlier_outcome(self) -> Tables | None:
        for step_file in self._files.names_in(self._steps_folder()):
            base_version, _, step = step_file.partition("-")
            if step == f"{_PUBLISH_STEP}.json" and int(base_version) < self.version:
                snapshot = Tables(self.spark, self.root, int(base_version) + 1)
                if snapshot.run_id == self.run_id:
                    log.warning(
                        "'%s' is already published as version %d of %s",
                        self.name,
                        snapshot.version,
                        self.root,
                    )
                    return snapshot
        return None


def _partition_for_write(
    table: Table,
    rows: DataFrame,
    side_output: SideOutput | None,
    prepartitioned_rows: DataFrame | None,
    rebalance: bool,
) -> DataFrame:
    """Add the partition column, then rebalance and sort the rows for writing as needed."""
    partition_value = (
        month_label_or_unknown(table.dated_by) if table.dated_by else lit(ANY_MONTH)
    )
    rows = rows.withColumn(
        _PART_COLUMN,
        (
            when(side_output.condition, _SIDE_OUTPUT).otherwise(partition_value)
            if side_output
            else partition_value
        ),
    )
    if table.dated_by and rebalance:
        # Rebalancing produces evenly sized files and avoids skew by splitting a large month across tasks.
        rows = rows.hint("rebalance", _PART_COLUMN)
    if prepartitioned_rows is not None:
        rows = rows.unionByName(
            prepartitioned_rows.withColumn(_PART_COLUMN, partition_value),
            allowMissingColumns=True,
        )
    return (
        rows.sortWithinPartitions(_PART_COLUMN, table.sorted_by)
        if table.sorted_by
        else rows
    )
