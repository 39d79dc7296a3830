"""Tests for mart metrics, checked against hand-calculated values, and for mart refreshes."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright import jobs
from martwright.marts.refresh_log import REPLAY
from martwright.marts.sql import MONTHLY_MART_ROWS
from martwright.model import (
    CUSTOMER_MART,
    MONTHLY_MART,
    WAREHOUSE_TABLES,
    get_refresh_log_table,
)
from martwright.sources.tables import Tables
from tests.building import (
    make_dirty_tables,
    make_row,
    make_small_warehouse,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, assert_unique
from tests.failing import failing_at

LATER = datetime(2024, 11, 20, 6, 0)
NEXT_DAY = datetime(2025, 1, 2, 3, 0)


def make_midnight_row(**overrides):
    """Build a row loaded at midnight, so it is not reprocessed once its date becomes the refresh watermark."""
    return make_row(load_dttm=datetime(2024, 10, 2)) | overrides


def warehouse(warehouse_dir, facts, **dimensions):
    default_dimensions = {
        "d_customer": [
            make_midnight_row(customer_id=customer_id) for customer_id in (1, 2, 3)
        ],
        "d_craftsman": [
            make_midnight_row(craftsman_id=craftsman_id) for craftsman_id in (1, 2)
        ],
        "d_product": [make_midnight_row()],
    }
    return write_tables(
        warehouse_dir, make_small_warehouse(facts, **default_dimensions | dimensions)
    )


def test_money_rounds_half_away_from_zero_and_median_interpolates(spark, tmp_path):
    prices = {1: ["12.49", "12.51"], 2: ["-25.00"], 3: ["0.01", "0.02"]}
    completion_dates = {"12.49": date(2024, 9, 30), "12.51": date(2024, 10, 5)}
    sales = [
        (customer_id, price) for customer_id in prices for price in prices[customer_id]
    ]
    rows = [
        make_row(
            product_id=i,
            customer_id=customer_id,
            product_price=Decimal(price),
            order_completion_date=completion_dates.get(price),
        )
        for i, (customer_id, price) in enumerate(sales)
    ]
    mart_df = jobs.monthly_mart_build(spark, warehouse(tmp_path, rows, d_product=rows))
    assert_same_rows(
        mart_df.selectExpr(
            "customer_id",
            "platform_money",
            "string(avg_price_order)",
            "median_time_order_completed",
        ),
        [
            (1, 3, "12.50", Decimal("1.5")),
            (2, -3, "-25.00", None),
            (3, 0, "0.02", None),
        ],
    )


@pytest.fixture
def grown(spark, tmp_path, output_dir):
    """Build a legacy mart for customers 1 and 3, then return a warehouse where 1 has two more orders and 2 is new."""
    facts = [
        make_midnight_row(),
        make_midnight_row(),
        make_midnight_row(),
        make_midnight_row(customer_id=3),
    ]
    jobs.mart_first_refresh(spark, warehouse(tmp_path / "before", facts), output_dir)
    new_facts = [make_row(craftsman_id=2, load_dttm=LATER)] * 2 + [
        make_row(customer_id=2, load_dttm=LATER)
    ]
    return warehouse(tmp_path / "after", facts + new_facts)


def test_legacy_refresh_overcounts_existing_customers_and_drift_report_detects_it(
    spark, grown, output_dir
):
    original_ids_df = Tables(spark, output_dir)[CUSTOMER_MART].select(
        "customer_id", "id"
    )
    mart_df = jobs.refresh_customer_mart(spark, grown, output_dir)

    assert_same_rows(
        mart_df.select(
            "customer_id",
            "action",
            "count_order",
            "customer_money",
            "avg_price_order",
            "top_craftsman_id",
        ),
        [
            (1, "updated", 10, 100, 10, 2),
            (2, "inserted", 1, 10, 10, 1),
            (3, "kept", 1, 10, 10, 1),
        ],
    )
    assert_same_rows(
        mart_df.filter("customer_id <> 2").select("customer_id", "id"), original_ids_df
    )
    assert_same_rows(
        jobs.mart_drift(spark, grown, output_dir),
        [(1, "2024-10", "updated", 100, 50, 10, 5, "ceramics", "ceramics", 2, 1)],
    )


def test_refresh_retried_after_log_failure_updates_mart_and_log_exactly_once(
    spark, grown, output_dir
):
    with failing_at("martwright.marts.customer.log_refresh"):
        jobs.refresh_customer_mart(spark, grown, output_dir)
    assert Tables(spark, output_dir)[CUSTOMER_MART].count() == 2

    for _ in range(2):
        mart_df = jobs.refresh_customer_mart(spark, grown, output_dir)
        assert_same_rows(
            mart_df.select("customer_id", "action"),
            [(1, "updated"), (2, "inserted"), (3, "kept")],
        )
    log_df = Tables(spark, output_dir)[get_refresh_log_table(CUSTOMER_MART)]
    assert_same_rows(log_df, [(1, date(2024, 10, 2)), (2, LATER.date())])


@pytest.mark.parametrize(
    ("refresh", "mart", "remaining"),
    [
        (jobs.refresh_customer_mart, CUSTOMER_MART, [("kept",)]),
        (jobs.refresh_monthly_mart, MONTHLY_MART, []),
    ],
)
def test_refresh_rejects_row_that_becomes_invalid(
    spark, tmp_path, output_dir, refresh, mart, remaining
):
    refresh(spark, warehouse(tmp_path / "before", [make_midnight_row()]), output_dir)
    null_address_dir = warehouse(
        tmp_path / "after",
        [make_midnight_row()],
        d_customer=[make_row(customer_address=None, load_dttm=LATER)],
    )
    assert_same_rows(
        refresh(spark, null_address_dir, output_dir, NEXT_DAY).select("action"),
        remaining,
    )
    assert_same_rows(
        Tables(spark, output_dir)[mart.rejects].select("problems"),
        [("customer_address:null",)],
    )


def test_empty_delta_logs_run_date_and_rewrites_nothing(spark, tmp_path, output_dir):
    warehouse_dir = warehouse(tmp_path, [make_midnight_row()])
    jobs.monthly_mart_build(spark, warehouse_dir, output_dir)
    jobs.refresh_monthly_mart(spark, warehouse_dir, output_dir, NEXT_DAY)

    before = Tables(spark, output_dir, 1)
    after = Tables(spark, output_dir, 2)
    assert after.paths(MONTHLY_MART) == before.paths(MONTHLY_MART)
    assert_same_rows(
        after[get_refresh_log_table(MONTHLY_MART)],
        [(1, date(2024, 10, 2)), (2, NEXT_DAY.date())],
    )


@pytest.fixture
def stale_mart(spark, tmp_path, output_dir):
    """Build the monthly mart from the dirty test data loaded up to mid-November."""
    tables = make_dirty_tables(seed=1)
    snapshot = {
        table: [
            row for row in tables[table] if row["load_dttm"] <= datetime(2024, 11, 15)
        ]
        for table in WAREHOUSE_TABLES
    }
    jobs.monthly_mart_build(spark, write_tables(tmp_path, snapshot), output_dir)
    return Tables(spark, output_dir)


def test_monthly_refresh_matches_full_rebuild_and_preserves_ids(
    spark, odd_dir, stale_mart
):
    mart_df = jobs.refresh_monthly_mart(spark, odd_dir, stale_mart.root)
    assert_matches_sql(mart_df, odd_dir, MONTHLY_MART_ROWS, ["id", "action"])
    assert_unique(mart_df, "id")
    existing_df = mart_df.filter("action <> 'inserted'").select("id", *MONTHLY_MART.key)
    assert (
        not existing_df.isEmpty()
        and existing_df.subtract(
            stale_mart[MONTHLY_MART].select(existing_df.columns)
        ).isEmpty()
    )

    rerun_df = jobs.refresh_monthly_mart(spark, odd_dir, stale_mart.root, NEXT_DAY)
    assert_same_rows(rerun_df.drop("action"), mart_df.drop("action"))


def test_backfill_rewrites_only_requested_months_and_is_idempotent(
    spark, odd_dir, stale_mart
):
    mart_df = jobs.restate_months(spark, odd_dir, stale_mart.root, "2024-06", "2024-10")
    in_range = "report_period BETWEEN '2024-06' AND '2024-10'"
    expected_sql = f"SELECT * FROM ({MONTHLY_MART_ROWS}) WHERE {in_range}"
    assert_matches_sql(
        mart_df.filter("restated"), odd_dir, expected_sql, ["id", "restated"]
    )
    assert_same_rows(
        mart_df.filter("NOT restated").drop("restated"),
        stale_mart[MONTHLY_MART].filter(f"NOT {in_range}"),
    )

    after = Tables(spark, stale_mart.root)
    log_table = get_refresh_log_table(MONTHLY_MART)
    assert after.paths(MONTHLY_MART, ["2024-11"]) == stale_mart.paths(
        MONTHLY_MART, ["2024-11"]
    )
    assert after.paths(log_table) == stale_mart.paths(log_table)
    assert_same_rows(
        jobs.restate_months(spark, odd_dir, stale_mart.root, "2024-06", "2024-10"),
        mart_df,
    )


def test_verification_detects_changes_not_reflected_in_load_timestamps(
    spark, tmp_path, output_dir
):
    original_facts = [
        make_midnight_row(),
        make_midnight_row(order_status="done"),
        make_midnight_row(customer_id=2),
    ]
    jobs.monthly_mart_build(
        spark, warehouse(tmp_path / "before", original_facts), output_dir
    )
    modified_dir = warehouse(
        tmp_path / "after",
        [make_midnight_row(), make_midnight_row(), make_midnight_row(customer_id=3)],
    )
    assert_same_rows(
        jobs.verify_monthly_mart(spark, modified_dir, output_dir).drop("report_period"),
        [
            (1, "stale", "count_order_created,count_order_done"),
            (2, "surplus", None),
            (3, "missing", None),
        ],
    )


def test_constraint_check_reports_result_without_publishing_mart(
    spark, odd_dir, output_dir
):
    jobs.mart_constraint_check(spark, odd_dir, output_dir)
    output_tables = Tables(spark, output_dir)
    assert (
        output_tables.report["may_be_published_without_refused_rows"]
        and not output_tables.report["may_be_published_whole"]
    )
    assert MONTHLY_MART not in output_tables


def test_replay_logs_each_run_and_reprocesses_watermark_day(
    spark, tmp_path, output_dir
):
    warehouse_dir = warehouse(
        tmp_path, [make_midnight_row(), make_row(load_dttm=LATER)]
    )
    runs_df = jobs.mart_refresh_log(
        spark, warehouse_dir, output_dir, [datetime(2024, 1, 1), LATER, NEXT_DAY]
    )
    assert_same_rows(
        runs_df.select("delta_rows", "repeated_rows"), [(0, 0), (2, 0), (1, 1)]
    )
    log_df = Tables(spark, output_dir)[get_refresh_log_table(REPLAY)]
    assert_same_rows(
        log_df, [(1, date(2024, 1, 1)), (2, LATER.date()), (3, LATER.date())]
    )


def test_backfill_requires_existing_mart(spark, odd_dir, output_dir):
    with pytest.raises(LookupError, match="monthly_mart"):
        jobs.restate_months(spark, odd_dir, output_dir)


def test_reexport_overwrites_previous_export_for_plain_parquet_readers(
    spark, tmp_path, output_dir
):
    two_months_dir = warehouse(
        tmp_path / "before", [make_row(), make_row(order_created_date=date(2024, 9, 9))]
    )
    first_result = jobs.order_star_export(spark, two_months_dir, output_dir).collect()
    assert_same_rows(
        jobs.order_star_export(spark, two_months_dir, output_dir), first_result
    )

    jobs.order_star_export(
        spark,
        warehouse(tmp_path / "after", [make_row(order_status="done")]),
        output_dir,
    )
    exported_df = spark.read.parquet(f"{output_dir}/order_star")
    assert_same_rows(
        exported_df.select("order_id", "order_status", "report_period"),
        [(1, "done", "2024-10")],
    )


def test_refresh_after_customer_deduplication_matches_full_rebuild(
    spark, tmp_path, output_dir
):
    warehouse_dir = warehouse(
        tmp_path,
        [
            make_midnight_row(),
            make_midnight_row(customer_id=2, order_created_date=date(2024, 10, 2)),
        ],
    )
    jobs.monthly_mart_build(spark, warehouse_dir, output_dir)
    jobs.customer_dedup_rekey(spark, warehouse_dir, output_dir)
    mart_df = jobs.refresh_monthly_mart(spark, output_dir, output_dir, NEXT_DAY)
    assert_same_rows(mart_df.select("customer_id", "count_order"), [(1, 2)])


def test_reset_succeeds_when_mart_does_not_exist(spark, tmp_path, output_dir):
    summary_df = jobs.reset_mart(
        spark, warehouse(tmp_path, [make_row(), make_row(product_id=9)]), output_dir
    )
    assert_same_rows(
        summary_df.select("rows_before", "rows_after", "pending_facts"),
        [(0, 0, 1)] * 21,
    )
