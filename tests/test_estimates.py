"""Tests that compare approximate PageRank scores and distinct counts with exact results."""

import numpy as np
import pytest

from martwright import jobs
from martwright.model import F_ORDER
from martwright.reports.sql import REVENUE_ROLLUP
from tests.building import make_row, make_small_warehouse, write_tables
from tests.comparing import run_sql


def compute_exact_influence(warehouse_dir):
    edges = run_sql(
        warehouse_dir, "SELECT DISTINCT 'c' || customer_id, craftsman_id FROM f_order"
    ).fetchall()
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for customer, craftsman in edges:
        adjacency[index[customer], index[craftsman]] = adjacency[
            index[craftsman], index[customer]
        ] = 1
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(index), 0.15),
    )
    return {
        craftsman: (adjacency[index[craftsman]].sum(), scores[index[craftsman]])
        for _, craftsman in edges
    }


def assert_influence_within(spark, warehouse_dir, tolerance):
    ranked = jobs.craftsman_influence_rank(spark, warehouse_dir, tolerance).collect()
    actual = {craftsman: (degree, score) for craftsman, degree, score in ranked}
    exact = compute_exact_influence(warehouse_dir).items()
    assert actual == {
        craftsman: (degree, pytest.approx(score, rel=tolerance))
        for craftsman, (degree, score) in exact
    }


def test_influence_is_within_one_percent(spark, any_dir):
    assert_influence_within(spark, any_dir, 0.01)


def test_influence_meets_tighter_tolerance_on_hubs_and_chains(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("martwright.reports.influence._EDGES_PER_CUT", 64)
    customer_hub = [(0, craftsman) for craftsman in range(300)]
    craftsman_hub = [(customer, 0) for customer in range(500)]
    chain = [(1000 + n, 299 + n + step) for n in range(40) for step in (0, 1)]
    facts = [
        make_row(customer_id=customer, craftsman_id=craftsman)
        for customer, craftsman in customer_hub + craftsman_hub + chain
    ]
    assert_influence_within(spark, write_tables(tmp_path, {F_ORDER: facts}), 0.001)


def assert_buyer_estimates_close(spark, warehouse_dir):
    exact_sql = f"""
    SELECT level, coalesce(report_period, report_year::VARCHAR, 'all'), product_type, count_order, count_customer
    FROM ({REVENUE_ROLLUP}) WHERE count_order > 0"""
    actual = {
        tuple(group): n_buyers
        for *group, n_buyers in jobs.approx_active_customers(
            spark, warehouse_dir
        ).collect()
    }
    assert actual == {
        tuple(group): pytest.approx(n, rel=0.05, abs=2)
        for *group, n in run_sql(warehouse_dir, exact_sql).fetchall()
    }


def test_distinct_buyer_estimates_are_within_five_percent(spark, any_dir):
    assert_buyer_estimates_close(spark, any_dir)


def test_distinct_buyer_estimates_are_accurate_when_cardinality_exceeds_register_count(
    spark, tmp_path
):
    facts = [make_row(customer_id=customer_id) for customer_id in range(100_000)]
    assert_buyer_estimates_close(
        spark, write_tables(tmp_path, make_small_warehouse(facts))
    )
