"""Tests comparing each job's result with its reference SQL on sample, deliberately dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright import jobs
from martwright.audits import sql as audits
from martwright.identity import sql as identity
from martwright.learning import sql as learning
from martwright.loads import sql as loads
from martwright.marts import sql as marts
from martwright.reports import sql as reports
from martwright.streaming import sql as streaming
from tests.comparing import assert_matches_sql, assert_unique

EXPECTED_SQL_ALL_COLUMNS = {
    jobs.conform_sources: loads.STAGED_ROWS,
    jobs.null_gate_quarantine: loads.QUARANTINED_ROWS,
    jobs.quarantine_repairs: loads.REPAIRED_ROWS,
    jobs.surrogate_key_assignment: loads.NEW_CUSTOMER_IDS,
    jobs.fact_key_lookup: loads.LOOKED_UP_FACTS,
    jobs.fact_upsert_changed_only: loads.CHANGED_FACTS,
    jobs.new_site_onboarding: loads.ONBOARDING_COUNTS,
    jobs.warehouse_load_all_or_nothing: loads.ATOMIC_LOAD_COUNTS,
    jobs.warehouse_load_strict: loads.DEDUPLICATED_ORDERS,
    jobs.mart_delta: marts.MART_DELTA,
    jobs.mart_refresh_log: marts.REPLAYED_REFRESHES,
    jobs.mart_constraint_check: marts.MART_VIOLATIONS,
    jobs.late_changes_by_month: marts.LATE_CHANGES,
    jobs.craftsman_monthly_mart: marts.CRAFTSMAN_MART_ROWS,
    jobs.order_star_export: marts.EXPORT_TOTALS,
    jobs.stream_null_gate: streaming.QUARANTINED_ROWS,
    jobs.stream_conform_new_site: streaming.STAGED_SITE_ROWS,
    jobs.stream_join_orders_listings: streaming.STAGED_SOURCE2_ROWS,
    jobs.stream_fact_upsert: streaming.CURRENT_FACTS,
    jobs.stream_warehouse_load: loads.DEDUPLICATED_ORDERS,
    jobs.stream_load_monitor: streaming.DAILY_LOAD_METRICS,
    jobs.source_null_profile: audits.NULL_PROFILE,
    jobs.source_join_audit: audits.JOIN_OUTCOMES,
    jobs.source_overlap: audits.SOURCE_OVERLAP,
    jobs.dimension_merge_conflicts: audits.DIMENSION_CONFLICTS,
    jobs.dimension_change_feed: audits.DIMENSION_CHANGES,
    jobs.source_id_crosswalk: audits.ID_CROSSWALK,
    jobs.fact_merge_conflicts: audits.FACT_CONFLICTS,
    jobs.order_status_transitions: audits.STATUS_TRANSITIONS,
    jobs.source_warehouse_reconciliation: audits.RECONCILIATION,
    jobs.warehouse_integrity_audit: audits.INTEGRITY_FINDINGS,
    jobs.order_lifecycle_audit: audits.ORDER_PROBLEMS,
    jobs.new_site_overlap: identity.SITE_OVERLAP,
    jobs.customer_identity_clusters: identity.CUSTOMER_GROUPS,
    jobs.customer_dedup_rekey: identity.REKEYED_FACTS,
    jobs.platform_revenue_rollup: reports.REVENUE_ROLLUP,
    jobs.top_craftsmen_by_type: reports.TOP_CRAFTSMEN,
    jobs.product_price_history: reports.PRICE_STEPS,
    jobs.open_order_backlog: reports.DAILY_BACKLOG,
    jobs.product_type_affinity: reports.TYPE_AFFINITY,
    jobs.customer_favourites: reports.CUSTOMER_FAVOURITES,
    jobs.customer_rfm_scores: reports.RFM_SCORES,
    jobs.customer_cohort_retention: reports.COHORT_RETENTION,
    jobs.customer_reorder_intervals: reports.REORDER_INTERVALS,
    jobs.birthday_campaign_audience: reports.BIRTHDAY_AUDIENCE,
    jobs.approx_completion_quantiles: reports.COMPLETION_QUANTILES,
    jobs.approx_heavy_keys: reports.HEAVY_KEYS,
}

# Each entry also lists the columns excluded from the comparison. The first is a generated ID that must be unique.
EXPECTED_SQL_EXCLUDING_IDS = {
    jobs.merge_craftsman_dimension: (loads.MERGED_CRAFTSMEN, "craftsman_id"),
    jobs.merge_product_dimension: (loads.MERGED_PRODUCTS, "product_id"),
    jobs.merge_customer_dimension: (loads.MERGED_CUSTOMERS, "customer_id"),
    jobs.customer_upsert_latest: (loads.UPSERTED_CUSTOMERS, "customer_id"),
    jobs.merge_order_fact: (loads.MERGED_FACTS, "order_id"),
    jobs.warehouse_load: (loads.LOADED_FACTS, "order_id"),
    jobs.warehouse_first_load: (loads.FIRST_FACTS, "order_id"),
    jobs.sources_to_mart_run: (
        loads.MART_AFTER_VALIDATED_LOAD,
        "id",
        "customer_id",
        "top_craftsman_id",
    ),
    jobs.mart_first_refresh: (marts.FIRST_CUSTOMER_MART, "id"),
    jobs.monthly_mart_build: (marts.MONTHLY_MART_ROWS, "id"),
    jobs.stream_customer_upsert: (streaming.CURRENT_CUSTOMERS, "customer_id"),
    jobs.stream_monthly_mart: (marts.MONTHLY_MART_ROWS, "id"),
}

EXPECTED_SQL_EXCLUDING_PREDICTIONS = {
    jobs.product_type_imputation: (learning.PRODUCTS_TO_TYPE, "predicted_type"),
    jobs.completion_time_forecast: (learning.ORDERS_TO_FORECAST, "predicted_days"),
    jobs.repeat_purchase_propensity: (learning.REPEAT_OUTCOMES, "propensity"),
    jobs.customer_segments: (reports.BUYING_ACTIVITY, "segment"),
    jobs.craftsman_recommendations: (learning.PLACES_TO_FILL, "craftsman_id", "score"),
}

EXPECTED_SQL = (
    {job: (sql,) for job, sql in EXPECTED_SQL_ALL_COLUMNS.items()}
    | EXPECTED_SQL_EXCLUDING_IDS
    | EXPECTED_SQL_EXCLUDING_PREDICTIONS
)


def compare(spark, job, folder):
    sql, *excluded_columns = EXPECTED_SQL[job]
    result_df = job(spark, folder)
    assert_matches_sql(result_df, folder, sql, excluded_columns)
    if job in EXPECTED_SQL_EXCLUDING_IDS:
        assert_unique(result_df, excluded_columns[0])
    if job in EXPECTED_SQL_EXCLUDING_PREDICTIONS:
        assert result_df.dropna(subset=excluded_columns).count() == result_df.count()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since stage scheduling dominates job runtime on small tables."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["job"], params["tables"]) for params in selected_params]
    input_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir") for _, dataset in cases
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (job, dataset): pool.submit(compare, spark, job, input_dirs[dataset])
        for job, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_result_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
