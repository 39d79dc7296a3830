"""Copy-on-write upserts for large tables, with row-level change tracking.

New rows are appended, and only files containing changed rows are rewritten. The files store two metadata columns
outside the declared schema, ``action`` and ``run_id``, which are hidden from normal reads.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    size,
    when,
)

from martwright.model import Table
from martwright.operators.joins import MAX_BROADCAST_IDS, union_all
from martwright.operators.merge import (
    UpdateCondition,
    always,
    prepare_inserts,
    merge_matched_rows,
    merge_full_table,
    get_unmatched_rows,
)
from martwright.session import run_concurrently
from martwright.sources.runs import SideOutput, Run
from martwright.sources.tables import Report, Tables

# Joins shuffle an incoming batch about four times, so a full rewrite is cheaper once it reaches a quarter of the table.
_BULK_FRACTION = 0.25


class SupersededRows(NamedTuple):
    """Existing rows to delete: a DataFrame of their IDs, the row count, and the files that contain them."""

    ids: DataFrame
    count: int
    files: Collection[str]


def merge_into(
    run: Run,
    table: Table,
    target_df: DataFrame,
    source_df: DataFrame,
    load_time: datetime,
    update_condition: UpdateCondition = always,
) -> Report:
    """Upsert ``source_df`` into the table and return row counts by action. Conflicting rows go to the rejects table.

    :param target_df: the table's :meth:`~Tables.located` rows, or a subset that includes every possible match.
    """
    if _needs_full_rewrite(run, table, source_df):
        merged_df = merge_full_table(
            run[table], source_df, table, load_time, update_condition
        )
        if merged_df is not None:
            return _replace_with_merged(run, table, merged_df, rebalance=False)

    is_updated = col("action") == "updated"
    matches_table = get_matches_table(table)
    metric_exprs = {
        "files": collect_set(when(is_updated, col("file"))),
        "matched_files": size(collect_set("file")),
        **_action_count_exprs(col("action"), "updated", "unchanged", "conflict"),
    }
    steps = {
        matches_table: lambda: run.replace(
            matches_table,
            _with_run_id(
                merge_matched_rows(
                    target_df, source_df, table, load_time, update_condition
                ),
                run,
            ),
            **metric_exprs,
        ),
        table: lambda: run.last_id(table),
    }
    match_metrics = run_concurrently(
        run.spark, lambda step_table: steps[step_table](), steps
    )[matches_table.name]

    matches_df = run[matches_table]
    superseded = SupersededRows(
        matches_df.filter(is_updated), match_metrics["updated"], match_metrics["files"]
    )
    if len(match_metrics["files"]) == match_metrics["matched_files"]:
        # Every matched row is rewritten, so the new data files can record each row's action directly.
        superseded = SupersededRows(
            matches_df, match_metrics["rows"], match_metrics["files"]
        )
        run.create(matches_table)
    upserts_df = superseded.ids.drop("file", "run_id").unionByName(
        get_unmatched_rows(source_df, matches_df, table, load_time)
    )
    report = delete_and_insert_rows(
        run, table, superseded, upserts_df, rejected=col("action") == "rejected"
    )
    return report | {
        action: match_metrics[action] for action in ("unchanged", "conflict")
    }


def load_empty_table(
    run: Run, table: Table, source_df: DataFrame, load_time: datetime
) -> Report:
    """Like :func:`merge_into`, but for an empty table. No rows can match, so ``source_df`` is read only once."""
    return _replace_with_merged(
        run,
        table,
        prepare_inserts(source_df, table, load_time, lit("inserted")),
        rebalance=True,
    )


def get_matches_table(table: Table) -> Table:
    """Return the table of rows matched by the latest merge. It is empty if the merge rewrote all of them."""
    return Table(f"{table.name}_matches")


def delete_and_insert_rows(
    run: Run, table: Table, superseded: SupersededRows, df: DataFrame, rejected: Column
) -> Report:
    """Delete the ``superseded`` rows, insert ``df`` and return row counts by ``action``.

    Rows matching ``rejected`` go to the rejects table instead. Rows that are only copied to a new file count as ``kept``.
    """
    prepartitioned_df = None
    if superseded.files or (table.dated_by and not run.is_by_month(table)):
        ids = superseded.ids.select(table.id)
        can_broadcast = superseded.count <= MAX_BROADCAST_IDS
        preserves_partitioning = can_broadcast and run.is_by_month(table)
        retained_df = run.withdraw(table, superseded.files).join(
            broadcast(ids) if can_broadcast else ids, table.id, "left_anti"
        )
        retained_df = retained_df.withColumn("action", lit("kept"))
        df, prepartitioned_df = (
            (df, retained_df)
            if preserves_partitioning
            else (union_all([df, retained_df]), None)
        )
    count_exprs = _action_count_exprs(
        when(~rejected, col("action")), "inserted", "updated", "kept"
    )
    return run.append(
        table,
        _with_run_id(df, run),
        SideOutput(table.rejects, rejected),
        prepartitioned_df,
        **count_exprs,
    )


def overwrite_rows(
    run: Run,
    table: Table,
    df: DataFrame,
    rejected: Column,
    months: Collection[str] | None,
) -> Report:
    """Like :func:`delete_and_insert_rows`, but overwrite the whole table or the partitions for ``months``."""
    count_exprs = _action_count_exprs(
        when(~rejected, col("action")), "inserted", "updated", "kept"
    )
    return run.replace(
        table,
        _with_run_id(df, run),
        SideOutput(table.rejects, rejected),
        months,
        **count_exprs,
    )


def read_with_actions(tables: Tables, table: Table) -> DataFrame:
    """Read the table with the ``action`` applied to each row by the run that published this version."""
    is_current_run = col("run_id") == tables.run_id
    df = tables[table.plus(action="string", run_id="bigint")]
    fallback_action = lit("kept")
    if not tables.is_empty(get_matches_table(table)):
        unmodified_matches_df = tables[get_matches_table(table)].filter(
            is_current_run & (col("action") != "updated")
        )
        df = df.join(
            unmodified_matches_df.select(table.id, col("action").alias("matched_as")),
            table.id,
            "left",
        )
        fallback_action = coalesce("matched_as", fallback_action)
    has_current_action = is_current_run & (col("action") != "kept")
    return df.select(
        *table.columns,
        when(has_current_action, col("action"))
        .otherwise(fallback_action)
        .alias("action"),
    )


def id_before_run(table: Table) -> Column:
    """Return each row's ID before the run, or null if it was inserted. Use with :func:`read_with_actions`."""
    return when(col("action") != "inserted", col(table.id))


def _needs_full_rewrite(run: Run, table: Table, source_df: DataFrame) -> bool:
    """Check whether the merge should rewrite the whole table.

    This applies to dated tables not yet partitioned by month, and to undated plain tables receiving a large batch.
    An undated plain table is fully rewritten by its first update anyway.
    """
    if table.dated_by:
        return not run.is_by_month(table)
    return (
        run.is_plain(table) and source_df.count() >= _BULK_FRACTION * run[table].count()
    )


def _replace_with_merged(
    run: Run, table: Table, df: DataFrame, rebalance: bool
) -> Report:
    run.create(get_matches_table(table))
    count_exprs = _action_count_exprs(
        col("action"), "inserted", "updated", "kept", "unchanged", "conflict"
    )
    rejects_output = SideOutput(table.rejects, col("action") == "rejected")
    return run.replace(
        table, _with_run_id(df, run), rejects_output, rebalance=rebalance, **count_exprs
    )


def _with_run_id(df: DataFrame, run: Run) -> DataFrame:
    return df.withColumn("run_id", lit(run.run_id).cast("bigint"))


def _action_count_exprs(action: Column, *names: str) -> dict[str, Column]:
    return {name: count_if(action == name) for name in names}
