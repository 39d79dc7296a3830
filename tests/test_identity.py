"""Tests for fuzzy customer matching, deduplication and fact rekeying."""

from martwright import jobs
from martwright.identity.clusters import MASTER_IDS
from martwright.model import D_CUSTOMER, F_ORDER
from martwright.sources.tables import Tables
from tests.building import make_row, make_small_warehouse, write_tables
from tests.comparing import assert_same_rows, edit_distance, run_sql

SAME_BIRTHDAY = """
SELECT DISTINCT s.customer_name, d.customer_id, customer_birthday, d.customer_name
FROM ext_customers s JOIN d_customer d USING (customer_birthday)
WHERE trim(s.customer_name, ' ') <> '' AND trim(d.customer_name, ' ') <> ''"""


def test_fuzzy_matches_equal_all_pairs_comparison(spark, any_dir):
    pairs = run_sql(any_dir, SAME_BIRTHDAY).fetchall()
    scored_pairs = [
        (*pair, edit_distance(pair[0].lower().strip(" "), pair[3].lower().strip(" ")))
        for pair in pairs
    ]
    assert_same_rows(
        jobs.customer_fuzzy_match(spark, any_dir),
        [pair for pair in scored_pairs if pair[4] <= 2],
    )


def test_dedup_writes_master_records_rekeyed_facts_and_id_mapping(
    spark, tmp_path, output_dir
):
    # Synthetic customer records.
    customers = [
        make_row(customer_id=1),
        make_row(
            customer_id=2, customer_name="A. Buyer", customer_email=" ANN@example.test"
        ),
        make_row(
            customer_id=3, customer_name="a. buyer", customer_email="other@example.test"
        ),
        make_row(customer_id=4, customer_name="Bo", customer_email=""),
        make_row(customer_id=5, customer_name="Cy", customer_email=""),
        make_row(customer_id=6),
    ]
    warehouse_dir = write_tables(
        tmp_path, make_small_warehouse(customers[:4], d_customer=customers)
    )
    jobs.customer_dedup_rekey(spark, warehouse_dir, output_dir)

    output_tables = Tables(spark, output_dir)
    assert_same_rows(
        output_tables[D_CUSTOMER].select("customer_id"), [(1,), (4,), (5,)]
    )
    assert_same_rows(
        output_tables[F_ORDER].select("order_id", "customer_id"), [(3, 1), (4, 4)]
    )
    assert_same_rows(output_tables[MASTER_IDS], [(2, 1), (3, 1), (6, 1)])
    assert output_tables.last_id(D_CUSTOMER) == 6
