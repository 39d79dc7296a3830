"""The streams end in the same state however their input is ordered, cut into batches or interrupted."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from martwright import jobs
from martwright.loads import sql as loads
from martwright.marts.sql import MONTHLY_MART_ROWS
from martwright.model import (
    D_CUSTOMER,
    F_ORDER,
    MONTHLY_MART,
    S1_WIDE,
    S2_LISTINGS,
    S2_ORDERS,
    S3_ORDERS,
    SITE_ORDERS,
    WAREHOUSE_TABLES,
)
from martwright.plans.sql import IS_COMPLETE
from martwright.sources.runs import Run
from martwright.sources.tables import Tables
from martwright.streaming import sql
from martwright.streaming.held_orders import HELD_ORDERS
from martwright.streaming.staging import (
    SOURCE1_STAGING,
    ORDERS_WITHOUT_CUSTOMER,
    STREAM_QUARANTINE,
)
from tests.building import (
    add_file,
    make_dirty_tables,
    make_row,
    make_small_warehouse,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, assert_unique

STREAMED_TABLES = {
    jobs.stream_null_gate: [S1_WIDE],
    jobs.stream_conform_new_site: [SITE_ORDERS],
    jobs.stream_join_orders_listings: [S2_ORDERS, S2_LISTINGS],
    jobs.stream_customer_upsert: [S1_WIDE],
    jobs.stream_fact_upsert: [S1_WIDE],
    jobs.stream_warehouse_load: [S1_WIDE, S2_ORDERS, S3_ORDERS, SITE_ORDERS],
    jobs.stream_monthly_mart: [F_ORDER],
    jobs.stream_load_monitor: [F_ORDER],
}


def run_in_pieces(spark, job, home):
    """Run a job on odd tables whose streamed ones arrive shuffled: a first file, and two more after a restart."""
    folder = home / "input"
    output_dir = str(home / "output")
    tables = make_dirty_tables(seed=2)
    draw = random.Random(2)
    shuffled = {
        table: draw.sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES[job]
    }
    start = partial(job, spark, str(folder), output_dir, batch_bytes=1)

    write_tables(
        folder, tables | {table: rows[0::3] for table, rows in shuffled.items()}
    )
    with pytest.raises(StreamingQueryException, match="before publishing"):
        start()
    for table, rows in shuffled.items():
        add_file(folder, table, rows[1::3])
        add_file(folder, table, rows[2::3])
    with pytest.raises(StreamingQueryException, match="after publishing"):
        start()
    result = start()
    written = Tables(spark, output_dir)
    assert written.version == 3
    return result, str(folder), written


@pytest.fixture(scope="module")
def in_pieces(spark, tmp_path_factory):
    """Each stream's result, input folder and tables, after one batch failed just before and just after publishing."""
    publish, attempts = Run.publish, Counter()

    def unreliable_publish(run, report):
        attempts[run.root] += 1
        if attempts[run.root] == 1:
            raise OSError("power cut before publishing")
        published = publish(run, report)
        if attempts[run.root] == 3:
            raise OSError("power cut after publishing")
        return published

    with patch.object(Run, "publish", unreliable_publish), ThreadPoolExecutor() as pool:
        homes = {job: tmp_path_factory.mktemp(job.__name__) for job in STREAMED_TABLES}
        outcomes = {
            job: pool.submit(run_in_pieces, spark, job, home)
            for job, home in homes.items()
        }
    return lambda job: outcomes[job].result()


def test_null_gate(in_pieces):
    result, folder, written = in_pieces(jobs.stream_null_gate)
    assert_matches_sql(result, folder, sql.QUARANTINED_ROWS)
    passed = f"SELECT DISTINCT * FROM s1_wide WHERE {IS_COMPLETE}"
    assert_matches_sql(written[SOURCE1_STAGING], folder, passed, ["fingerprint"])


def test_conform_new_site(in_pieces):
    result, folder, written = in_pieces(jobs.stream_conform_new_site)
    assert_matches_sql(result, folder, sql.STAGED_SITE_ROWS)
    held = "SELECT DISTINCT * FROM ext_products_orders ANTI JOIN ext_customers USING (customer_id)"
    assert_matches_sql(written[ORDERS_WITHOUT_CUSTOMER], folder, held, ["fingerprint"])


def test_join_of_two_streams(in_pieces):
    result, folder, _ = in_pieces(jobs.stream_join_orders_listings)
    assert_matches_sql(result, folder, sql.STAGED_SOURCE2_ROWS)


def test_customer_upsert(in_pieces):
    result, folder, _ = in_pieces(jobs.stream_customer_upsert)
    assert_matches_sql(result, folder, sql.CURRENT_CUSTOMERS, ["customer_id"])
    assert_unique(result, "customer_id")


def test_fact_upsert(in_pieces):
    result, folder, written = in_pieces(jobs.stream_fact_upsert)
    assert_matches_sql(result, folder, sql.CURRENT_FACTS)
    assert_unique(written[F_ORDER], "order_id")


def test_warehouse_load(spark, in_pieces, output_dir):
    result, folder, written = in_pieces(jobs.stream_warehouse_load)
    assert_matches_sql(result, folder, loads.DEDUPLICATED_ORDERS)
    assert_matches_sql(
        written[STREAM_QUARANTINE], folder, loads.QUARANTINED_ROWS, ["fingerprint"]
    )

    jobs.warehouse_load_strict(spark, folder, output_dir)
    for table in WAREHOUSE_TABLES:
        compared = [column for column in table.values if not column.endswith("_id")]
        assert_same_rows(
            written[table].select(compared),
            Tables(spark, output_dir)[table].select(compared),
        )
        assert_unique(written[table], table.id)


def test_monthly_mart(in_pieces):
    result, folder, _ = in_pieces(jobs.stream_monthly_mart)
    assert_matches_sql(result, folder, MONTHLY_MART_ROWS, ["id"])
    assert_unique(result, "id")


def test_load_monitor(in_pieces):
    result, folder, _ = in_pieces(jobs.stream_load_monitor)
    assert_matches_sql(result, folder, sql.DAILY_LOAD_METRICS)


def test_the_mart_rewrites_an_old_month_only_when_its_row_changes(
    spark, tmp_path, output_dir
):
    folder = write_tables(
        tmp_path,
        make_small_warehouse(d_craftsman=[make_row(), make_row(craftsman_id=2)]),
    )
    november = make_row(craftsman_id=2, order_created_date=date(2024, 11, 5))
    jobs.stream_monthly_mart(spark, folder, output_dir)
    for order_id in (2, 3):
        add_file(folder, F_ORDER, [november | {"order_id": order_id}])
    mart = jobs.stream_monthly_mart(spark, folder, output_dir, batch_bytes=1)

    first, tied, overtaken = (
        Tables(spark, output_dir, n).paths(MONTHLY_MART, ["2024-10"]) for n in (1, 2, 3)
    )
    assert first == tied != overtaken
    assert_same_rows(
        mart.select("report_period", "top_craftsman_id"),
        [("2024-10", 2), ("2024-11", 2)],
    )


def test_held_orders_are_kept_as_delivered_and_load_once_their_customer_is_known(
    spark, tmp_path, output_dir
):
    unloadable = [
        make_row(order_id=7, customer_id=70, customer_name="Bo"),
        make_row(order_id=8, order_created_date=None),
    ]
    folder = write_tables(
        tmp_path, make_small_warehouse() | {S1_WIDE: [make_row(), *unloadable]}
    )
    jobs.stream_fact_upsert(spark, folder, output_dir)
    expected = [
        tuple(order[column] for column in HELD_ORDERS.columns) for order in unloadable
    ]
    assert_same_rows(Tables(spark, output_dir)[HELD_ORDERS], expected)

    jobs.merge_customer_dimension(spark, folder, output_dir)
    assert_same_rows(jobs.retry_held_orders(spark, output_dir), expected[1:])
    assert Tables(spark, output_dir)[F_ORDER].count() == 2


def test_a_stream_without_files_returns_the_starting_state_and_leaves_the_settings(
    spark, tmp_path
):
    add_file(tmp_path, D_CUSTOMER, [make_row()])
    (tmp_path / "s1_wide.parquet").mkdir()
    before = spark.conf.getAll
    assert_same_rows(
        jobs.stream_customer_upsert(spark, str(tmp_path)).select(
            "stored_id", "streamed"
        ),
        [(1, False)],
    )
    assert spark.conf.getAll == before


def test_a_batch_undoes_no_newer_load_and_leaves_all_other_files_alone(
    spark, tmp_path, output_dir
):
    streamed = write_tables(
        tmp_path / "streamed", make_small_warehouse() | {S1_WIDE: [make_row()]}
    )
    jobs.stream_warehouse_load(spark, streamed, output_dir)
    newer = write_tables(
        tmp_path / "newer",
        {S1_WIDE: [make_row(customer_address="New Street", order_status="done")]},
    )
    jobs.warehouse_load_strict(spark, newer, output_dir)
    before = Tables(spark, output_dir)

    add_file(streamed, S1_WIDE, [make_row(), make_row(customer_name="Bo")])
    result = jobs.stream_warehouse_load(spark, streamed, output_dir)

    expected = [("Ann Buyer", "New Street", "done"), ("Bo", "2 Market Row", "created")]
    assert_same_rows(
        result.select("customer_name", "customer_address", "order_status"), expected
    )
    assert all(
        set(before.paths(table)) <= set(Tables(spark, output_dir).paths(table))
        for table in before
    )


@pytest.mark.parametrize("job", [jobs.stream_monthly_mart, jobs.stream_load_monitor])
def test_a_stream_refuses_input_that_it_cannot_see(spark, odd_dir, output_dir, job):
    with pytest.raises(LookupError, match="f_order"):
        job(spark, output_dir)
    run = Run(spark, output_dir)
    run.adopt(Tables(spark, odd_dir), *WAREHOUSE_TABLES)
    with pytest.raises(ValueError, match="manifest"):
        job(spark, run.publish().root)


def test_a_file_that_lacks_a_column_stops_a_stream_before_it_publishes(
    spark, tmp_path, output_dir
):
    folder = write_tables(tmp_path, make_small_warehouse() | {S1_WIDE: [make_row()]})
    add_file(folder, S1_WIDE, [make_row(order_id=2)], without="customer_address")
    with pytest.raises(
        StreamingQueryException, match="lacks the columns customer_address"
    ):
        jobs.stream_customer_upsert(spark, folder, output_dir)
    assert Tables(spark, output_dir).version == 0
