"""Tests for the CSV dump and JDBC connectors. The database is an embedded Derby instance in the test JVM."""

import random
from datetime import date
from decimal import Decimal

import pytest

from martwright import jobs
from martwright.model import D_CUSTOMER, SITE_CUSTOMERS, SITE_ORDERS
from martwright.plans.sql import CONFORMED_SITE_ROWS
from martwright.sources.csv_dumps import MALFORMED_RECORD, read_dump, write_dump
from martwright.sources.tables import Tables
from tests.building import make_row, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows


def test_dump_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings chosen to exercise CSV edge cases.
    fragments = ["", " ", "\t", ",", '"', '""', "\\", '\\"', "\n", "\r", "\r\n"]
    fragments += ["#", "null", "\\N", "\ufeff", "\0", "é", "🎁"]
    rng = random.Random(3)
    texts = [
        None,
        "long " * 50_000,
        *fragments,
        *("".join(rng.choices(fragments, k=4)) for _ in range(2000)),
    ]
    rows = [
        make_row(order_id=n, order_status=text, product_name=rng.choice(fragments))
        for n, text in enumerate(texts)
    ]
    rows += [
        make_row(order_created_date=day)
        for day in (date.min, date(1582, 10, 10), date.max)
    ]
    rows += [
        make_row(product_price=Decimal("-9999999999999.99")),
        dict.fromkeys(SITE_ORDERS.columns),
    ]
    source_df = Tables(spark, write_tables(tmp_path, {SITE_ORDERS: rows}))[SITE_ORDERS]

    write_dump(source_df, str(tmp_path), SITE_ORDERS, rows_per_file=500)

    assert_same_rows(
        read_dump(spark, str(tmp_path), SITE_ORDERS),
        [(*values, None) for values in source_df.collect()],
    )


def test_ingest_rejects_malformed_records_and_stages_valid_rows(
    spark, odd_dir, tmp_path, output_dir
):
    for table in (SITE_ORDERS, SITE_CUSTOMERS):
        write_dump(Tables(spark, odd_dir)[table], str(tmp_path), table)
    # Synthetic records that are intentionally malformed.
    malformed = [
        "one,Ann,Row,1990-01-01,a@example.test",
        "1,Ann,Row,1990-02-30,a@example.test",
        "1,Ann",
        "1,A,B,,C,D",
    ]
    (tmp_path / "ext_customers.csv" / "more.csv").write_text(
        "\n".join([",".join(SITE_CUSTOMERS.columns), *malformed])
    )

    assert_matches_sql(
        jobs.ingest_site_dumps(spark, str(tmp_path), output_dir),
        odd_dir,
        CONFORMED_SITE_ROWS,
    )
    output_tables = Tables(spark, output_dir)
    assert_same_rows(
        output_tables[SITE_CUSTOMERS.rejects].select(MALFORMED_RECORD),
        [(record,) for record in malformed],
    )
    assert output_tables.is_empty(SITE_ORDERS.rejects)


def test_read_dump_raises_on_column_order_mismatch(spark, tmp_path):
    (tmp_path / "ext_customers.csv").write_text(
        ",".join(reversed(SITE_CUSTOMERS.columns)) + "\n,,,,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_dump(spark, str(tmp_path), SITE_CUSTOMERS).collect()
