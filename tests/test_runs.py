"""Tests for publishing runs: atomic commits, restarts, month partitions and ID generation."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, least, lit

from martwright.jobs import compact_tables, unused_folders
from martwright.model import D_CUSTOMER, Table
from martwright.operators.joins import build_pushdown_filter
from martwright.sources.runs import SideOutput, ConcurrentRunError, Run
from martwright.sources.scratch import ScratchSpace, new_scratch_path
from martwright.sources.tables import Tables, create_literal_df
from tests.comparing import assert_same_rows, assert_unique

NOTES = Table("notes", {"id": "bigint", "day": "date"}, id="id")
DATED_NOTES = replace(NOTES, name="diary", dated_by="day")
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture
def notes(spark):
    return lambda *days: create_literal_df(
        spark, NOTES.schema, [(None, day) for day in days]
    )


def test_writes_are_invisible_until_published_and_readers_keep_their_snapshot(
    spark, output_dir, notes
):
    run = Run(spark, output_dir)
    run.replace(NOTES, notes(MAY))
    assert NOTES not in Tables(spark, output_dir)
    run.publish({"status": "first"})
    snapshot = Tables(spark, output_dir)

    run = Run(spark, output_dir)
    run.replace(NOTES, notes(JUNE, JUNE))
    run.publish()

    assert (snapshot.report, snapshot[NOTES].count()) == ({"status": "first"}, 1)
    assert Tables(spark, output_dir)[NOTES].count() == 2


def test_second_concurrent_run_fails_to_publish(spark, output_dir, notes):
    first_run = Run(spark, output_dir)
    second_run = Run(spark, output_dir, "second")
    second_run.replace(NOTES, notes(MAY))
    first_run.publish()
    with pytest.raises(ConcurrentRunError):
        second_run.publish()
    assert NOTES not in Tables(spark, output_dir)
    assert Run(spark, output_dir, "second").published is None


def test_named_run_skips_completed_steps_and_detects_prior_publish(
    spark, output_dir, notes
):
    interrupted_run = Run(spark, output_dir, "nightly")
    interrupted_run.step("write", lambda: interrupted_run.append(NOTES, notes(MAY)))

    restarted_run = Run(spark, output_dir, "nightly")
    assert restarted_run.step("write", pytest.fail)["rows"] == 1
    restarted_run.publish()
    Run(spark, output_dir).publish()

    snapshot = Run(spark, output_dir, "nightly").published
    assert (snapshot.version, snapshot[NOTES].count()) == (1, 1)


def test_steps_rerun_after_another_run_publishes(spark, output_dir):
    Run(spark, output_dir, "nightly").step("write", lambda: {"attempt": 1})
    Run(spark, output_dir).publish()
    assert Run(spark, output_dir, "nightly").step("write", lambda: {"attempt": 2}) == {
        "attempt": 2
    }


def test_replacing_months_leaves_other_partitions_unchanged(spark, output_dir, notes):
    run = Run(spark, output_dir)
    run.replace(DATED_NOTES, notes(MAY, JUNE, None))
    may_paths = run.paths(DATED_NOTES, ["2024-05"])
    run.replace(DATED_NOTES, notes(JUNE, JUNE), months=["2024-06", "unknown"])
    assert run.paths(DATED_NOTES, ["2024-05"]) == may_paths
    assert_same_rows(run[DATED_NOTES].select("day"), [(MAY,), (JUNE,), (JUNE,)])


def test_replacing_month_of_unpartitioned_table_preserves_other_rows(
    spark, output_dir, notes
):
    create_literal_df(
        spark, DATED_NOTES.schema, [(1, MAY), (2, JUNE), (3, None)]
    ).write.parquet(f"{output_dir}/diary.parquet")
    run = Run(spark, output_dir)
    run.replace(DATED_NOTES, notes(JUNE), months=["2024-06"])
    assert run.is_by_month(DATED_NOTES)
    assert_same_rows(
        run[DATED_NOTES].select(least("id", lit(4)), "day"),
        [(1, MAY), (3, None), (4, JUNE)],
    )


def test_side_output_rows_are_written_to_separate_table_without_ids(
    spark, output_dir, notes
):
    run = Run(spark, output_dir)
    counts = run.replace(
        DATED_NOTES,
        notes(MAY, JUNE, None),
        SideOutput(DATED_NOTES.rejects, col("day") > MAY),
    )
    assert counts == {"rows": 2, "set_aside": 1}
    assert_same_rows(run[DATED_NOTES.rejects], [(None, JUNE)])


def test_ids_of_deleted_rows_are_not_reused(spark, output_dir, notes):
    run = Run(spark, output_dir)
    run.replace(NOTES, notes(MAY, MAY, MAY))
    max_id = max(note.id for note in run[NOTES].collect())
    run.replace(NOTES, notes())
    run.publish()

    run = Run(spark, output_dir)
    run.append(NOTES, notes(JUNE))
    assert run[NOTES].first().id > max_id


def test_ids_and_counts_are_correct_after_task_retries(spark, output_dir):
    def fail_on_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        yield from batches

    df = spark.range(60_000, numPartitions=3).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    run = Run(spark, output_dir)
    counts = run.replace(
        NOTES, df.select(lit(None).cast("bigint").alias("id"), lit(MAY).alias("day"))
    )
    assert counts["rows"] == run[NOTES].count() == 60_000
    assert_unique(run[NOTES], "id")


def test_pushdown_filter_skips_most_rows_of_sorted_table(spark, output_dir):
    run = Run(spark, output_dir)
    sorted_table = Table("tallies", sorted_by="customer_id")
    run.append(
        sorted_table,
        spark.range(500_000, numPartitions=1).selectExpr("id % 50000 AS customer_id"),
    )
    filtered_df = run[sorted_table].filter(
        build_pushdown_filter(
            create_literal_df(spark, "customer_id bigint", [(7,), (None,)]),
            "customer_id",
        )
    )
    assert len(filtered_df.collect()) == 10
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 500_000 / 20


def test_removing_file_from_table_preserves_sibling_files(spark, output_dir):
    run = Run(spark, output_dir)
    table = Table("numbers", {"id": "bigint"}, id="id")
    run.append(table, spark.range(6, numPartitions=3))
    removed_df = run.withdraw(table, [run.located(table).filter("id = 2").first().file])
    assert_same_rows(removed_df, [(2,), (3,)])
    assert_same_rows(run.publish()[table], [(0,), (1,), (4,), (5,)])
    (unused,) = unused_folders(spark, output_dir).collect()
    assert_same_rows(spark.read.parquet(unused.folder), removed_df)


def test_adopted_table_references_source_files_without_copying(
    spark, sample_dir, output_dir
):
    source = Tables(spark, sample_dir)
    run = Run(spark, output_dir)
    run.adopt(source, D_CUSTOMER)
    assert run.publish().paths(D_CUSTOMER) == source.paths(D_CUSTOMER)


def test_missing_table_error_includes_table_name(spark, output_dir):
    with pytest.raises(LookupError, match="no table notes"):
        Tables(spark, output_dir).read(NOTES)


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with ScratchSpace(spark) as scratch:
        scratch_file = Path(urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "scratch")


@pytest.mark.parametrize("table", [NOTES, DATED_NOTES], ids=lambda table: table.name)
def test_compaction_preserves_rows_and_ids_and_leaves_old_folders_unreferenced(
    spark, output_dir, notes, table
):
    run = Run(spark, output_dir)
    for days in [(MAY, JUNE), (JUNE,), (JUNE,)]:
        run.append(table, notes(*days))
    before = run.publish()

    compact_tables(spark, output_dir, max_folders=2)

    after = Tables(spark, output_dir)
    assert_same_rows(after[table], before[table])
    assert (len(after.paths(table, ["2024-06"])), after.last_id(table)) == (
        1,
        before.last_id(table),
    )
    assert unused_folders(spark, output_dir, keep_versions=2).isEmpty()
    unused_paths = tuple(
        row.folder
        for row in unused_folders(spark, output_dir, keep_versions=1).collect()
    )
    retained_paths = {
        path
        for path in before.paths(table) + after.paths(table)
        if not path.startswith(unused_paths)
    }
    assert retained_paths == set(after.paths(table))
