"""Test how much data the jobs shuffle, materialize and write. All people and orders are synthetic test data."""

from datetime import date
from types import SimpleNamespace

import pytest

from martwright import jobs, model
from martwright.marts.checks import mart_drift, verify_monthly_mart
from martwright.operators.merge import always, if_different
from martwright.operators.similarity import find_similar_texts
from martwright.plans.conform import build_conformed_rows, read_source_rows
from martwright.plans.keys import link_to_every_id, link_to_lowest_id
from martwright.plans.measures import get_mart_orders
from martwright.plans.star import join_dimension_attributes
from martwright.schedule import LOAD_TIME
from martwright.sources.changes import merge_into, read_with_actions
from martwright.sources.runs import Run
from martwright.sources.scratch import ScratchSpace, write_parquet
from martwright.sources.tables import Tables
from martwright.streaming.held_orders import merge_dimensions_and_retry
from tests.building import add_file, make_row, make_small_warehouse, write_tables
from tests.comparing import assert_same_rows
from tests.failing import failing_at


def collect_shuffle_metrics(df):
    """Execute ``df`` and return the column names and row count of each shuffle in its plan."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


@pytest.fixture
def only_asked_for_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})


def test_shuffles_full_rows_only_for_candidate_duplicates(spark, tmp_path):
    orders = [
        *(make_row(order_id=n) for n in range(200)),
        make_row(order_id=0),
        make_row(order_id=1, customer_address=None),
    ]
    conformed_df = build_conformed_rows(
        Tables(spark, write_tables(tmp_path, {model.S1_WIDE: orders}))
    )
    assert (
        sum(
            count
            for columns, count in collect_shuffle_metrics(conformed_df)
            if "product_description" in columns
        )
        == 3
    )
    assert conformed_df.count() == 201


@pytest.mark.parametrize("limit", [0, 10_000])
def test_deduplicates_wide_rows_regardless_of_broadcast_limit(
    spark, odd_dir, monkeypatch, only_asked_for_broadcasts, limit
):
    monkeypatch.setattr("martwright.operators.joins.MAX_BROADCAST_IDS", limit)
    tables = Tables(spark, odd_dir)
    assert_same_rows(build_conformed_rows(tables), read_source_rows(tables).distinct())


def test_marts_shuffle_facts_only_for_product_join(
    spark, odd_dir, only_asked_for_broadcasts
):
    assert (
        sum(
            "customer_id" in columns
            for columns, _ in collect_shuffle_metrics(
                get_mart_orders(Tables(spark, odd_dir))
            )
        )
        == 1
    )


def test_shuffles_craftsman_attributes_only_above_broadcast_limit(
    spark, odd_dir, monkeypatch, only_asked_for_broadcasts
):
    warehouse = Tables(spark, odd_dir)
    broadcast_join_df = join_dimension_attributes(warehouse[model.F_ORDER], warehouse)
    assert not any(
        "craftsman_address" in columns
        for columns, _ in collect_shuffle_metrics(broadcast_join_df)
    )
    monkeypatch.setattr("martwright.operators.joins.MAX_BROADCAST_BYTES", 0)
    shuffle_join_df = join_dimension_attributes(warehouse[model.F_ORDER], warehouse)
    assert any(
        "craftsman_address" in columns
        for columns, _ in collect_shuffle_metrics(shuffle_join_df)
    )
    assert_same_rows(broadcast_join_df, shuffle_join_df)


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_run_writes_zstd_unless_session_sets_codec(spark, output_dir, settings, chosen):
    settings({"spark.sql.parquet.compression.codec": chosen} if chosen else {})
    run = Run(spark, output_dir)
    table = model.Table("numbers")
    run.replace(table, spark.range(3))
    files = run[table].inputFiles() + run.scratch.keep(spark.range(3)).inputFiles()
    assert {file.split(".")[-2] for file in files} == {chosen or "zstd"}


def test_text_matching_scales_tasks_with_input_and_preserves_spark_conf(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    monkeypatch.setattr("martwright.session.ROWS_PER_SMALL_TASK", 100, raising=False)
    texts_df = spark.range(400).selectExpr("id AS block", "string(id) AS text")
    original_conf = spark.conf.getAll
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matches_df = find_similar_texts(texts_df, texts_df)
    assert spark.conf.getAll == original_conf | {
        "spark.sql.autoBroadcastJoinThreshold": "-1"
    }
    rows_per_task_df = (
        spark.read.parquet(*matches_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert (
        max(count for _, count in rows_per_task_df.collect()) < 240
        and matches_df.count() == 400
    )


def write_year_of_orders(input_dir):
    orders = [
        make_row(order_id=month, order_created_date=date(2023, month, 1))
        for month in range(1, 13)
    ]
    return write_tables(input_dir, make_small_warehouse(orders))


def test_monthly_mart_materializes_at_most_one_row_per_order(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_keep_and_measure = ScratchSpace.keep_and_measure

    def spy_keep_and_measure(scratch, df, **metrics):
        row_counts.append(df.count())
        return original_keep_and_measure(scratch, df, **metrics)

    monkeypatch.setattr(ScratchSpace, "keep_and_measure", spy_keep_and_measure)
    assert (
        jobs.monthly_mart_build(spark, write_year_of_orders(tmp_path)).count()
        == sum(row_counts)
        == 12
    )


def test_export_uses_zstd_compression(spark, odd_dir, output_dir):
    files = jobs.order_star_export(spark, odd_dir, output_dir).inputFiles()
    assert {file.split(".")[-2] for file in files} == {"zstd"}


@pytest.mark.parametrize("link", [link_to_every_id, link_to_lowest_id])
def test_id_lookup_shuffles_orders_twice_without_dimension_attributes(
    spark, odd_dir, only_asked_for_broadcasts, link
):
    tables = Tables(spark, odd_dir)
    shuffled_columns = [
        columns
        for columns, _ in collect_shuffle_metrics(
            link(tables[model.S1_WIDE], tables).select(*model.F_ORDER.values)
        )
    ]
    assert all(
        columns.isdisjoint(model.DIMENSION_ATTRIBUTES) for columns in shuffled_columns
    )
    assert sum("order_status" in columns for columns in shuffled_columns) == 2


def test_rollup_does_not_duplicate_customers_per_grouping_level(spark, tmp_path):
    shuffle_metrics = collect_shuffle_metrics(
        jobs.platform_revenue_rollup(spark, write_year_of_orders(tmp_path))
    )
    assert (
        max(count for columns, count in shuffle_metrics if "customer_id" in columns)
        == 12
    )


@pytest.fixture
def traffic(monkeypatch, settings, only_asked_for_broadcasts):
    """Record the columns and row count of each write in ``written`` and of its shuffles in ``shuffled``."""
    settings({"spark.sql.adaptive.forceApply": "true"})
    metrics = SimpleNamespace(written=[], shuffled=[])

    def spy_write_parquet(df, *args, **kwargs):
        metrics.written.append((set(df.columns), df.count()))
        if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
            metrics.shuffled.extend(collect_shuffle_metrics(df))
        return write_parquet(df, *args, **kwargs)

    monkeypatch.setattr("martwright.sources.scratch.write_parquet", spy_write_parquet)
    monkeypatch.setattr("martwright.sources.runs.write_parquet", spy_write_parquet)
    return metrics


def count_shuffled_rows_with_columns(metrics, *required_columns):
    return sum(
        count for columns, count in metrics if columns.issuperset(required_columns)
    )


def write_year_with_three_completed_orders(input_dir):
    orders = [
        make_row(order_id=month, order_created_date=date(2023, month, 1))
        for month in range(1, 13)
    ]
    completed_orders = [order | {"order_status": "done"} for order in orders[:3]]
    return write_tables(
        input_dir, make_small_warehouse(orders) | {model.S1_WIDE: completed_orders}
    )


def test_streaming_load_writes_wide_rows_once_and_reads_only_final_facts(
    spark, tmp_path, traffic
):
    result_df = jobs.stream_warehouse_load(
        spark, write_year_with_three_completed_orders(tmp_path)
    )
    assert (
        count_shuffled_rows_with_columns(traffic.written, *model.CONFORMED_COLUMNS) == 3
    )
    assert not any(f"{tmp_path}/f_order" in file for file in result_df.inputFiles())
    assert_same_rows(result_df.select("order_status", "stored_rows"), [("done", 1)] * 3)


def test_unpartitioned_facts_are_merged_and_partitioned_by_month_in_one_shuffle(
    spark, tmp_path, output_dir, traffic
):
    jobs.warehouse_load_strict(
        spark, write_year_with_three_completed_orders(tmp_path), output_dir
    )
    assert (
        count_shuffled_rows_with_columns(traffic.shuffled, *model.F_ORDER.columns)
        == 12 + 3
    )
    assert len(Tables(spark, output_dir)[model.F_ORDER].inputFiles()) == 12


@pytest.mark.parametrize(
    "table", [model.F_ORDER, model.D_CUSTOMER], ids=lambda table: table.name
)
@pytest.mark.parametrize("rule", [always, if_different])
def test_merge_results_match_with_and_without_skew_handling(
    spark, odd_dir, monkeypatch, table, rule
):
    inputs = Tables(spark, odd_dir)
    target_df = inputs[table]
    changed_column = table.overwritten[-1]
    key_column = next(
        column for column in table.key if table.columns[column] in ("bigint", "string")
    )
    source_df = (
        target_df.filter(f"{table.id} % 2 = 0")
        .unionByName(
            target_df.filter(f"{table.id} % 3 = 0").drop(changed_column),
            allowMissingColumns=True,
        )
        .unionByName(
            target_df.filter(f"{table.id} % 5 = 0").drop(key_column),
            allowMissingColumns=True,
        )
        .select(*table.values)
    )

    def run_merge(skew_threshold):
        monkeypatch.setattr(
            "martwright.operators.crowding.CROWDED_ROWS", skew_threshold
        )
        run = Run(spark)
        run.adopt(inputs, table)
        report = merge_into(run, table, run.located(table), source_df, LOAD_TIME, rule)
        counts = [
            report[name]
            for name in ("inserted", "updated", "unchanged", "conflict", "set_aside")
        ]
        return (
            read_with_actions(run, table).drop(table.id),
            run[table.rejects].drop("run_id"),
            counts,
        )

    (merged_df, rejects_df, counts), (skew_merged_df, skew_rejects_df, skew_counts) = (
        run_merge(10**9),
        run_merge(0),
    )
    assert_same_rows(merged_df, skew_merged_df)
    assert_same_rows(rejects_df, skew_rejects_df)
    assert counts == skew_counts and counts[0] and counts[-1]


def test_initial_load_writes_rows_only_to_staging_and_target_tables(
    spark, tmp_path, traffic
):
    assert (
        jobs.warehouse_first_load(
            spark, write_year_with_three_completed_orders(tmp_path)
        ).count()
        == 3
    )
    assert (
        count_shuffled_rows_with_columns(traffic.written)
        == 3 + len(model.DIMENSIONS) + 3
    )


def test_holding_and_retrying_orders_avoids_shuffling_text_columns_or_full_fact_table(
    spark, tmp_path, output_dir, traffic
):
    input_dir = write_year_with_three_completed_orders(tmp_path)
    add_file(input_dir, model.S1_WIDE, [make_row(customer_name="Bo")] * 2)
    jobs.stream_fact_upsert(spark, input_dir, output_dir)
    assert (
        traffic.shuffled
        and count_shuffled_rows_with_columns(traffic.shuffled, "product_description")
        == 0
    )

    retried_df = merge_dimensions_and_retry(spark, input_dir, output_dir)
    assert (
        count_shuffled_rows_with_columns(
            collect_shuffle_metrics(retried_df), "order_id", *model.F_ORDER.key
        )
        == 0
    )
    assert_same_rows(
        retried_df.select("customer_name", "still_held", "fact_status"),
        [("Bo", False, "created")] * 2,
    )


def test_resumed_load_does_not_rescan_sources_for_duplicates(
    spark, tmp_path, output_dir, traffic
):
    input_dir = write_year_with_three_completed_orders(tmp_path)
    with failing_at("martwright.loads.warehouse.merge_facts"):
        jobs.warehouse_load(spark, input_dir, output_dir)
    assert (
        jobs.warehouse_load(spark, input_dir, output_dir)
        .filter("action = 'updated'")
        .count()
        == 3
    )
    assert (
        count_shuffled_rows_with_columns(traffic.shuffled, "shared_hash", "count") == 3
    )


def test_large_batch_merges_into_unpartitioned_dimension_in_one_shuffle(
    spark, tmp_path, traffic
):
    jobs.warehouse_load_all_or_nothing(
        spark, write_year_with_three_completed_orders(tmp_path)
    )
    # The incoming customer is shuffled once for deduplication, then again with the existing row for the merge.
    assert sorted(
        count
        for columns, count in traffic.shuffled
        if count and "customer_name" in columns
    ) == [1, 2]


def test_join_fan_out_on_duplicate_keys_adds_no_shuffle(
    spark, odd_dir, monkeypatch, only_asked_for_broadcasts
):
    tables = Tables(spark, odd_dir)
    broadcast_join_df = link_to_every_id(tables[model.S1_WIDE], tables, "left").select(
        *model.F_ORDER.values
    )
    assert (
        sum(
            "order_status" in columns
            for columns, _ in collect_shuffle_metrics(broadcast_join_df)
        )
        == 2
    )
    monkeypatch.setattr("martwright.operators.joins.MAX_BROADCAST_IDS", -1)
    assert_same_rows(
        broadcast_join_df,
        link_to_every_id(tables[model.S1_WIDE], tables, "left").select(
            *model.F_ORDER.values
        ),
    )


def test_reconciliation_shuffles_stored_facts_once(
    spark, odd_dir, monkeypatch, only_asked_for_broadcasts
):
    reconciliation_df = jobs.source_warehouse_reconciliation(spark, odd_dir)
    assert (
        sum(
            columns.issuperset(model.F_ORDER.key)
            for columns, _ in collect_shuffle_metrics(reconciliation_df)
        )
        == 1
    )
    monkeypatch.setattr("martwright.operators.crowding.CROWDED_ROWS", 0)
    assert_same_rows(
        reconciliation_df, jobs.source_warehouse_reconciliation(spark, odd_dir)
    )


def test_monthly_mart_scales_tasks_with_order_count(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("martwright.session.ROWS_PER_SMALL_TASK", 20)
    rows_per_task = []
    original_keep = ScratchSpace.keep
    original_conf = spark.conf.getAll

    def spy_keep(scratch, df):
        materialized_df = original_keep(scratch, df)
        rows_per_task.extend(
            count
            for _, count in materialized_df.groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    orders = [make_row(product_id=product_id) for product_id in range(600)]
    mart_df = jobs.monthly_mart_build(
        spark, write_tables(tmp_path, make_small_warehouse(orders, d_product=orders))
    )
    assert max(rows_per_task) < 150 and mart_df.first().count_order == 600
    assert spark.conf.getAll == original_conf


def test_drift_report_prices_only_orders_in_compared_months(
    spark, tmp_path, output_dir, traffic
):
    input_dir = write_year_of_orders(tmp_path)
    jobs.mart_first_refresh(spark, input_dir, output_dir)
    assert sum("priced_orders" in columns for columns, _ in traffic.shuffled) == 1
    add_file(
        input_dir,
        model.F_ORDER,
        [make_row(order_id=13, order_created_date=date(2023, 12, 2))],
    )
    drift_df = mart_drift(spark, input_dir, output_dir)
    assert (
        count_shuffled_rows_with_columns(
            collect_shuffle_metrics(drift_df), "month", "days"
        )
        == 2
    )
    assert_same_rows(
        drift_df.select("report_period", "mart_count_order", "true_count_order"),
        [("2023-12", 1, 2)],
    )


def test_monthly_mart_verification_does_not_shuffle_rebuilt_rows(
    spark, tmp_path, output_dir, traffic
):
    input_dir = write_year_of_orders(tmp_path)
    jobs.monthly_mart_build(spark, input_dir, output_dir)
    add_file(input_dir, model.F_ORDER, [make_row(order_id=13)])
    mismatches_df = verify_monthly_mart(spark, input_dir, output_dir)
    assert (
        count_shuffled_rows_with_columns(
            traffic.shuffled + collect_shuffle_metrics(mismatches_df), "rebuilt"
        )
        == 0
    )
    assert count_shuffled_rows_with_columns(traffic.shuffled, "stored") == 12
    assert_same_rows(mismatches_df, [(1, "2024-10", "missing", None)])
