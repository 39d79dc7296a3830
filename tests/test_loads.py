"""Tests for load jobs: persisted output, idempotency, failure recovery and input validation."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from martwright import jobs
from martwright.loads import sql
from martwright.loads.facts import STAGED_FACTS, UNRESOLVED_FACTS
from martwright.model import (
    CUSTOMER_MART,
    D_CUSTOMER,
    F_ORDER,
    MONTHLY_MART,
    QUARANTINE,
    S1_WIDE,
    SOURCE_TABLES,
    STAGED_ORDERS,
    WAREHOUSE_TABLES,
    get_refresh_log_table,
)
from martwright.plans.sql import COMPLETE_ROWS
from martwright.sources.changes import read_with_actions
from martwright.sources.tables import Tables, create_literal_df
from tests.building import add_file, make_row, make_small_warehouse, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    assert_unique,
    to_multiset,
    run_sql,
)
from tests.failing import failing_at

NEXT_DAY = datetime(2025, 1, 2, 3, 0)


def write_load_inputs(input_dir, *orders, facts=None):
    return write_tables(input_dir, make_small_warehouse(facts) | {S1_WIDE: orders})


def test_null_gate_samples_up_to_five_distinct_invalid_rows(spark, any_dir):
    invalid_rows = to_multiset(
        row[:-1] for row in run_sql(any_dir, sql.QUARANTINED_ROWS).fetchall()
    )
    sampled_rows = to_multiset(jobs.null_gate_sample(spark, any_dir))
    assert sampled_rows <= invalid_rows
    assert len(sampled_rows) == min(5, len(invalid_rows))


def test_null_gate_stages_valid_rows_and_resets_for_each_batch(
    spark, odd_dir, tmp_path, output_dir
):
    invalid_count = jobs.null_gate_quarantine(spark, odd_dir, output_dir).count()
    output_tables = Tables(spark, output_dir)
    assert_matches_sql(output_tables[STAGED_ORDERS], odd_dir, COMPLETE_ROWS)
    assert (
        output_tables.report["failing_rows"],
        output_tables.report["passed_gate"],
    ) == (invalid_count, False)

    assert jobs.null_gate_quarantine(
        spark, write_load_inputs(tmp_path, make_row(customer_name="")), output_dir
    ).isEmpty()
    assert Tables(spark, output_dir).report == {
        "staged_rows": 1,
        "failing_rows": 0,
        "passed_gate": True,
    }


def test_key_lookup_routes_orders_of_unknown_customers_to_unresolved_facts(
    spark, tmp_path, output_dir
):
    jobs.fact_key_lookup(
        spark,
        write_load_inputs(
            tmp_path, make_row(order_id=7), make_row(order_id=8, customer_name="Bo")
        ),
        output_dir,
    )
    output_tables = Tables(spark, output_dir)
    assert_same_rows(
        output_tables[STAGED_FACTS].select("source_order_id", "customer_id"), [(7, 1)]
    )
    assert_same_rows(
        output_tables[UNRESOLVED_FACTS].select("source_order_id", "customer_id"),
        [(8, None)],
    )


def test_load_failing_at_fact_merge_publishes_nothing_and_resumes_from_that_step(
    spark, odd_dir, output_dir, monkeypatch
):
    with failing_at("martwright.loads.warehouse.merge_facts"):
        jobs.warehouse_load(spark, odd_dir, output_dir)
    assert Tables(spark, output_dir).version == 0

    monkeypatch.delattr("martwright.loads.warehouse.merge_dimension")
    for _ in range(2):
        assert_matches_sql(
            jobs.warehouse_load(spark, odd_dir, output_dir),
            odd_dir,
            sql.LOADED_FACTS,
            ["order_id"],
        )
    assert Tables(spark, output_dir).version == 1


def test_input_changed_after_failure_is_restaged(spark, tmp_path, output_dir):
    input_dir = write_load_inputs(tmp_path, make_row())
    with failing_at("martwright.loads.warehouse.merge_dimension"):
        jobs.warehouse_load(spark, input_dir, output_dir)
    add_file(input_dir, S1_WIDE, [make_row(customer_name="Bo")])
    facts_df = jobs.warehouse_load(spark, input_dir, output_dir)
    assert_same_rows(
        facts_df.select("action", "customer_name"),
        [("updated", "Ann Buyer"), ("inserted", "Bo")],
    )


@pytest.mark.parametrize("job", [jobs.merge_customer_dimension, jobs.warehouse_load])
def test_new_customer_does_not_reuse_id_referenced_by_orphaned_facts(
    spark, tmp_path, output_dir, job
):
    job(
        spark,
        write_load_inputs(
            tmp_path, make_row(customer_name="Bo"), facts=[make_row(customer_id=500)]
        ),
        output_dir,
    )
    assert (
        Tables(spark, output_dir)[D_CUSTOMER]
        .filter("customer_name = 'Bo'")
        .first()
        .customer_id
        > 500
    )


def test_load_accepts_source_without_files_but_fails_on_renamed_column(
    spark, tmp_path, output_dir
):
    for table in {*SOURCE_TABLES, *WAREHOUSE_TABLES} - {S1_WIDE}:
        add_file(tmp_path, table, [make_row()])
    (source1_dir := tmp_path / "s1_wide.parquet").mkdir()
    jobs.merge_customer_dimension(spark, str(tmp_path), output_dir)

    renamed_df = create_literal_df(spark, S1_WIDE.schema, []).withColumnRenamed(
        "customer_address", "address"
    )
    renamed_df.write.parquet(str(source1_dir), mode="append")
    with pytest.raises(
        ValueError, match="s1_wide .* lacks the columns customer_address"
    ):
        jobs.warehouse_load(spark, str(tmp_path), output_dir)


@pytest.mark.parametrize(
    "column", ["customer_address", "customer_birthday", "product_price", "order_id"]
)
def test_load_fails_if_any_file_is_missing_a_column(
    spark, tmp_path, output_dir, column
):
    input_dir = write_load_inputs(tmp_path, make_row())
    next((tmp_path / "s1_wide.parquet").iterdir()).rename(
        tmp_path / "s1_wide.parquet/0.parquet"
    )
    add_file(input_dir, S1_WIDE, [make_row(order_id=2)], without=column)
    with pytest.raises(
        ValueError, match=f"s1_wide in .*parquet lacks the columns {column}$"
    ):
        jobs.merge_customer_dimension(spark, input_dir, output_dir)
    assert Tables(spark, output_dir).version == 0


def test_modified_file_with_same_name_and_size_is_reloaded(spark, tmp_path, output_dir):
    input_dir = write_load_inputs(tmp_path, make_row())
    (source_file,) = (tmp_path / "s1_wide.parquet").iterdir()
    orders = pq.read_table(source_file).drop_columns("customer_address")
    file_sizes = set()
    for address in ("7 Market Row", "9 Market Row"):
        pq.write_table(
            orders.append_column("customer_address", [[address]]), source_file
        )
        file_sizes.add(source_file.stat().st_size)
        assert (
            jobs.warehouse_load(spark, input_dir, output_dir).first().customer_address
            == address
        )
    assert len(file_sizes) == 1


def test_upsert_rewrites_only_files_with_updated_facts(spark, tmp_path):
    output_dir = str(tmp_path / "an output")

    def upsert_and_list_files(batch_name, *orders):
        jobs.fact_upsert_changed_only(
            spark, write_load_inputs(tmp_path / batch_name, *orders), output_dir
        )
        return set(Tables(spark, output_dir)[F_ORDER].inputFiles())

    second_order = make_row(order_created_date=date(2024, 10, 2))
    initial_files = upsert_and_list_files("first", make_row(order_status="done"))
    files_after_insert = upsert_and_list_files(
        "unchanged and new", make_row(order_status="done"), second_order
    )
    files_after_update = upsert_and_list_files(
        "changed",
        make_row(order_status="done"),
        second_order | {"order_status": "delivery"},
    )

    assert (
        initial_files < files_after_insert
        and initial_files == files_after_insert & files_after_update
    )
    facts_df = read_with_actions(Tables(spark, output_dir), F_ORDER)
    assert_same_rows(
        facts_df.select("order_status", "action"),
        [("done", "unchanged"), ("delivery", "updated")],
    )


def test_incremental_load_rewrites_only_affected_month_partitions(
    spark, tmp_path, output_dir
):
    september_order = make_row(order_created_date=date(2024, 9, 9))
    jobs.warehouse_load(
        spark, write_load_inputs(tmp_path / "first", september_order), output_dir
    )
    before = Tables(spark, output_dir)

    facts_df = jobs.warehouse_load(
        spark,
        write_load_inputs(tmp_path / "second", make_row(order_status="done")),
        output_dir,
        NEXT_DAY,
    )

    assert Tables(spark, output_dir).paths(F_ORDER, ["2024-09"]) == before.paths(
        F_ORDER, ["2024-09"]
    )
    assert_same_rows(
        facts_df.select("action", "order_created_date", "order_status"),
        [("kept", date(2024, 9, 9), "created"), ("updated", date(2024, 10, 1), "done")],
    )


def test_first_load_does_not_overwrite_existing_warehouse(spark, tmp_path):
    warehouse_dir = write_load_inputs(tmp_path, make_row())
    with pytest.raises(ValueError, match="already holds a warehouse"):
        jobs.warehouse_first_load(spark, warehouse_dir, warehouse_dir)


def test_strict_load_is_idempotent(spark, odd_dir, tmp_path, output_dir):
    jobs.warehouse_load_strict(spark, odd_dir, output_dir)
    (redelivered_dir := tmp_path / "sent-again").symlink_to(odd_dir)
    jobs.warehouse_load_strict(spark, str(redelivered_dir), output_dir)

    first_snapshot = Tables(spark, output_dir, 1)
    second_snapshot = Tables(spark, output_dir, 2)
    assert_matches_sql(second_snapshot[QUARANTINE], odd_dir, sql.QUARANTINED_ROWS)
    for table in WAREHOUSE_TABLES:
        assert_same_rows(second_snapshot[table], first_snapshot[table])
        assert_unique(second_snapshot[table], table.id)


@pytest.mark.parametrize(
    "job", [jobs.customer_upsert_latest, jobs.fact_upsert_changed_only]
)
def test_repeated_upsert_inserts_and_updates_nothing(spark, odd_dir, output_dir, job):
    job(spark, odd_dir, output_dir)
    assert (
        job(spark, odd_dir, output_dir, NEXT_DAY)
        .filter("action IN ('inserted', 'updated')")
        .isEmpty()
    )


def test_scheduled_run_publishes_warehouse_and_mart_atomically(
    spark, tmp_path, output_dir
):
    first_batch_dir = write_load_inputs(
        tmp_path / "first",
        make_row(order_status="done"),
        make_row(order_id=2, product_type=None),
    )
    with failing_at("martwright.loads.scheduled.update_monthly_mart"):
        jobs.sources_to_mart_run(spark, first_batch_dir, output_dir)
    assert Tables(spark, output_dir).version == 0
    jobs.sources_to_mart_run(spark, first_batch_dir, output_dir)
    assert Tables(spark, output_dir)[QUARANTINE].count() == 1

    mart_df = jobs.sources_to_mart_run(
        spark,
        write_load_inputs(tmp_path / "second", make_row(customer_name="Bo")),
        output_dir,
        NEXT_DAY,
    )

    actual_df = mart_df.select(
        "stored_customer_id", "customer_name", "count_order", "count_order_done"
    )
    assert_same_rows(actual_df, [(1, "Ann Buyer", 1, 1), (None, "Bo", 1, 0)])
    output_tables = Tables(spark, output_dir)
    assert output_tables.report["status"] == "Data Mart updated!"
    assert_same_rows(
        output_tables[get_refresh_log_table(MONTHLY_MART)],
        [(1, date(2025, 1, 1)), (2, date(2025, 1, 2))],
    )


def test_scheduled_run_refreshes_both_marts_in_one_commit(spark, tmp_path, output_dir):
    input_dir = write_load_inputs(tmp_path, make_row(customer_name="Bo"))
    jobs.mart_first_refresh(spark, input_dir, output_dir)
    jobs.sources_to_mart_run(spark, input_dir, output_dir)
    output_tables = Tables(spark, output_dir)
    assert output_tables.version == 2
    for mart in (CUSTOMER_MART, MONTHLY_MART):
        assert_same_rows(
            output_tables[mart].select("customer_name"), [("Ann Buyer",), ("Bo",)]
        )
        assert (
            output_tables[get_refresh_log_table(mart)]
            .filter("load_dttm = '2025-01-01'")
            .count()
            == 1
        )
