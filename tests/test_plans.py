"""Tests for query plans: skew handling, predicate pushdown, column pruning and JVM-only execution."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from martwright import jobs
from martwright.marts.sql import MART_DELTA
from martwright.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    S1_WIDE,
    S3_CRAFTSMEN,
    S3_CUSTOMERS,
    S3_ORDERS,
)
from martwright.operators.joins import skew_safe_left_join, lookup
from martwright.operators.merge import merge_matched_rows, get_unmatched_rows
from martwright.plans.conform import SOURCE3
from martwright.plans.keys import link_to_every_id, link_to_lowest_id
from martwright.plans.latest import get_latest_members
from martwright.plans.measures import aggregate_by_month, select_order_measures
from martwright.plans.star import star
from martwright.reports import influence
from martwright.sources.tables import Tables
from tests.comparing import assert_matches_sql

ROWS = 30_000
NOW = datetime(2025, 1, 1, 3, 0)

_VALUE_EXPRS_BY_TYPE = {
    "bigint": "n",
    "string": "string(n)",
    "decimal(15,2)": "CAST(n AS decimal(15,2))",
    "date": "date_from_unix_date(int(n))",
    "timestamp_ntz": "TIMESTAMP_NTZ '2024-01-01'",
}


@pytest.fixture
def lopsided(spark, settings):
    """Build skewed tables where a third of the orders are identical, with auto-broadcast off to mimic large inputs."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS n"
    )

    def build_table(table, df):
        return df.selectExpr(
            *(
                f"{_VALUE_EXPRS_BY_TYPE[dtype]} AS {column}"
                for column, dtype in table.columns.items()
            )
        )

    dimensions = (D_CRAFTSMAN, D_PRODUCT, D_CUSTOMER, S3_CRAFTSMEN, S3_CUSTOMERS)
    tables = {
        table: build_table(table, skewed_df.where("id = n")) for table in dimensions
    }
    return tables | {
        table: build_table(table, skewed_df) for table in (F_ORDER, S1_WIDE, S3_ORDERS)
    }


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lookup_avoids_skew_of_plain_join_to_aggregate(lopsided):
    facts_df = lopsided[F_ORDER]
    counts_df = facts_df.groupBy("customer_id").count()
    assert get_max_partition_size(facts_df.join(counts_df, "customer_id")) >= ROWS / 3
    assert (
        get_max_partition_size(lookup(facts_df, counts_df, ["customer_id"], "inner"))
        < ROWS / 10
    )


def build_duplicate_customers(tables):
    return (
        tables[S1_WIDE]
        .withColumn("load_dttm", lit(None).cast("timestamp_ntz"))
        .select(*D_CUSTOMER.columns)
    )


def build_craftsman_skewed_orders(tables):
    """Return the tables with half of the craftsmen sharing one natural key and the source orders deduplicated."""
    skewed_key = expr("IF(craftsman_id % 2 = 0, '0', craftsman_name)")
    craftsmen_df = tables[D_CRAFTSMAN].withColumns(
        dict.fromkeys(D_CRAFTSMAN.key, skewed_key)
    )
    return tables | {D_CRAFTSMAN: craftsmen_df, S1_WIDE: tables[S1_WIDE].distinct()}


def unresolved_or_linked(tables):
    tables = build_craftsman_skewed_orders(tables)
    return link_to_every_id(tables[S1_WIDE], tables, "left")


def left_joined(tables):
    tables = build_craftsman_skewed_orders(tables)
    return skew_safe_left_join(
        tables[S1_WIDE].select(*D_CRAFTSMAN.key), tables[D_CRAFTSMAN], D_CRAFTSMAN.key
    )


def build_merge_result(target_df, source_df, table):
    matches_df = merge_matched_rows(target_df, source_df, table, NOW)
    return matches_df.unionByName(get_unmatched_rows(source_df, matches_df, table, NOW))


SPLIT_PLANS = {
    "conform": SOURCE3.rows,
    "star": star,
    "link to every id": lambda tables: link_to_every_id(tables[S1_WIDE], tables),
    "link to lowest id": lambda tables: link_to_lowest_id(tables[S1_WIDE], tables),
    "link to a repeated key": unresolved_or_linked,
    "left join to a repeated key": left_joined,
    "merge": lambda tables: build_merge_result(
        tables[F_ORDER], tables[F_ORDER].select(*F_ORDER.values), F_ORDER
    ),
    "upsert": lambda tables: build_merge_result(
        build_duplicate_customers(tables),
        get_latest_members(tables[S1_WIDE], D_CUSTOMER),
        D_CUSTOMER,
    ),
}


@pytest.mark.parametrize("plan", SPLIT_PLANS)
def test_hot_key_is_split_across_partitions(lopsided, plan):
    result_df = SPLIT_PLANS[plan](lopsided)
    # Filter on every column so the optimizer cannot eliminate a join.
    assert (
        get_max_partition_size(result_df.where(xxhash64(*result_df.columns) != 0))
        < ROWS / 10
    )


def test_skewed_customer_is_aggregated_before_window_functions(lopsided):
    monthly_df = aggregate_by_month(select_order_measures(star(lopsided))).where(
        "customer_id = 0"
    )
    assert [row.count_order for row in monthly_df.collect()] == [ROWS / 3]


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_merge_scans_and_joins_target_facts_once(spark, sample_dir, lopsided, capsys):
    target_df = Tables(spark, sample_dir).located(F_ORDER)
    plan = get_physical_plan(
        merge_matched_rows(
            target_df, lopsided[F_ORDER].select(*F_ORDER.values), F_ORDER, NOW
        ),
        capsys,
    )
    operator_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    # One exchange shuffles the target facts. The other two shuffle the source rows for the count and for the join.
    assert (
        operator_counts["Scan"],
        operator_counts["SortMergeJoin"],
        operator_counts["Exchange"],
    ) == (1, 1, 3)


def test_integrity_audit_scans_facts_once_without_joins(spark, sample_dir, capsys):
    plan = get_physical_plan(jobs.warehouse_integrity_audit(spark, sample_dir), capsys)
    assert len(re.findall("Location: .*f_order", plan)) == 1 and "Join" not in plan


def test_score_propagation_splits_hubs_without_reshuffling_cached_edges(
    lopsided, monkeypatch, capsys
):
    monkeypatch.setattr(influence, "_EDGES_PER_CUT", 100)
    edges_df = (
        lopsided[F_ORDER]
        .select("craftsman_id", monotonically_increasing_id().alias("customer_id"))
        .checkpoint()
    )
    shares_df = edges_df.groupBy("craftsman_id").agg(
        count("*").alias("degree"), lit(1.0).alias("share")
    )
    with influence._cache_partitioned_edges(
        edges_df, "craftsman_id"
    ) as partitioned_edges:
        propagated_df = influence._propagate_shares(
            partitioned_edges, shares_df, "craftsman_id"
        )
        assert (
            len(
                re.findall(
                    r"hashpartitioning\(.*cut#.*ENSURE_REQUIREMENTS",
                    get_physical_plan(propagated_df, capsys),
                )
            )
            == 1
        )
        assert (
            propagated_df.count() == ROWS
            and get_max_partition_size(propagated_df) < ROWS / 10
        )


def test_mart_delta_prunes_unused_text_columns(spark, sample_dir, capsys):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_physical_plan(jobs.mart_delta(spark, sample_dir), capsys),
        )
    )
    assert (
        "customer_name" in read_schemas
        and "product_description" not in read_schemas
        and "craftsman_name" not in read_schemas
    )


@pytest.mark.parametrize(("limit", "broadcasts"), [(0, False), (1000, True)])
def test_changed_ids_are_broadcast_only_up_to_limit(
    spark, odd_dir, settings, monkeypatch, capsys, limit, broadcasts
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("martwright.marts.refresh_log.MAX_BROADCAST_IDS", limit)
    delta_df = jobs.mart_delta(spark, odd_dir)
    assert ("Broadcast" in get_physical_plan(delta_df, capsys)) == broadcasts
    assert_matches_sql(delta_df, odd_dir, MART_DELTA)


def test_null_gate_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    plan = get_physical_plan(jobs.null_gate_sample(spark, sample_dir), capsys)
    assert re.search(r"PushedFilters: .*IsNull\(order_id\)", plan)


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS if ".audits." in job.__module__]
)
def test_audits_use_no_cross_joins_or_python_workers(spark, sample_dir, capsys, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_physical_plan(job(spark, sample_dir), capsys),
    )
