"""Registry of all jobs. Each job takes a SparkSession and directory paths, and returns a DataFrame."""

from martwright.audits.delivery import (
    dimension_change_feed,
    dimension_merge_conflicts,
    fact_merge_conflicts,
    order_status_transitions,
    source_id_crosswalk,
    source_warehouse_reconciliation,
)
from martwright.audits.sources import (
    source_join_audit,
    source_null_profile,
    source_overlap,
)
from martwright.audits.warehouse import order_lifecycle_audit, warehouse_integrity_audit
from martwright.identity.clusters import (
    customer_dedup_rekey,
    customer_identity_clusters,
)
from martwright.identity.matching import customer_fuzzy_match, new_site_overlap
from martwright.learning.completion_times import completion_time_forecast
from martwright.learning.product_types import product_type_imputation
from martwright.learning.recommendations import craftsman_recommendations
from martwright.learning.repeat_purchases import repeat_purchase_propensity
from martwright.learning.segments import customer_segments
from martwright.loads.dimensions import (
    customer_upsert_latest,
    merge_craftsman_dimension,
    merge_customer_dimension,
    merge_product_dimension,
    surrogate_key_assignment,
)
from martwright.loads.facts import (
    fact_key_lookup,
    fact_upsert_changed_only,
    merge_order_fact,
)
from martwright.loads.follow_up import follow_up_quarantine
from martwright.loads.scheduled import (
    extract_load_and_publish,
    sources_to_legacy_mart_run,
    sources_to_mart_run,
)
from martwright.loads.staging import (
    conform_sources,
    ingest_site_dumps,
    null_gate_quarantine,
    null_gate_sample,
    quarantine_repairs,
)
from martwright.loads.warehouse import (
    new_site_onboarding,
    warehouse_first_load,
    warehouse_load,
    warehouse_load_all_or_nothing,
    warehouse_load_strict,
)
from martwright.marts.checks import (
    late_changes_by_month,
    mart_constraint_check,
    mart_drift,
    verify_monthly_mart,
)
from martwright.marts.craftsman import craftsman_monthly_mart
from martwright.marts.customer import mart_first_refresh, refresh_customer_mart
from martwright.marts.export import order_star_export
from martwright.marts.monthly import (
    monthly_mart_build,
    refresh_monthly_mart,
    restate_months,
)
from martwright.marts.refresh_log import mart_delta, mart_refresh_log
from martwright.marts.reset import reset_mart
from martwright.reports.customers import (
    birthday_campaign_audience,
    customer_cohort_retention,
    customer_favourites,
    customer_reorder_intervals,
    customer_rfm_scores,
)
from martwright.reports.estimates import (
    approx_active_customers,
    approx_completion_quantiles,
    approx_heavy_keys,
)
from martwright.reports.influence import craftsman_influence_rank
from martwright.reports.sales import (
    open_order_backlog,
    platform_revenue_rollup,
    product_price_history,
    product_type_affinity,
    top_craftsmen_by_type,
)
from martwright.sources.upkeep import compact_tables, unused_folders
from martwright.streaming.held_orders import (
    merge_dimensions_and_retry,
    retry_held_orders,
)
from martwright.streaming.marts import stream_load_monitor, stream_monthly_mart
from martwright.streaming.staging import (
    stream_conform_new_site,
    stream_join_orders_listings,
    stream_null_gate,
)
from martwright.streaming.warehouse import (
    stream_customer_upsert,
    stream_fact_upsert,
    stream_warehouse_load,
)

JOBS = (
    conform_sources,
    null_gate_sample,
    null_gate_quarantine,
    quarantine_repairs,
    follow_up_quarantine,
    ingest_site_dumps,
    merge_craftsman_dimension,
    merge_product_dimension,
    merge_customer_dimension,
    customer_upsert_latest,
    surrogate_key_assignment,
    fact_key_lookup,
    merge_order_fact,
    fact_upsert_changed_only,
    warehouse_load,
    warehouse_first_load,
    new_site_onboarding,
    warehouse_load_all_or_nothing,
    warehouse_load_strict,
    sources_to_mart_run,
    sources_to_legacy_mart_run,
    extract_load_and_publish,
    mart_delta,
    mart_refresh_log,
    mart_first_refresh,
    refresh_customer_mart,
    monthly_mart_build,
    refresh_monthly_mart,
    restate_months,
    reset_mart,
    mart_constraint_check,
    late_changes_by_month,
    verify_monthly_mart,
    mart_drift,
    craftsman_monthly_mart,
    order_star_export,
    stream_null_gate,
    stream_conform_new_site,
    stream_join_orders_listings,
    stream_customer_upsert,
    stream_fact_upsert,
    retry_held_orders,
    merge_dimensions_and_retry,
    stream_warehouse_load,
    stream_monthly_mart,
    stream_load_monitor,
    source_null_profile,
    source_join_audit,
    source_overlap,
    dimension_merge_conflicts,
    dimension_change_feed,
    source_id_crosswalk,
    fact_merge_conflicts,
    order_status_transitions,
    source_warehouse_reconciliation,
    warehouse_integrity_audit,
    order_lifecycle_audit,
    new_site_overlap,
    customer_fuzzy_match,
    customer_identity_clusters,
    customer_dedup_rekey,
    platform_revenue_rollup,
    top_craftsmen_by_type,
    product_price_history,
    open_order_backlog,
    product_type_affinity,
    customer_favourites,
    customer_rfm_scores,
    customer_cohort_retention,
    customer_reorder_intervals,
    birthday_campaign_audience,
    approx_active_customers,
    approx_completion_quantiles,
    approx_heavy_keys,
    craftsman_influence_rank,
    product_type_imputation,
    completion_time_forecast,
    repeat_purchase_propensity,
    customer_segments,
    craftsman_recommendations,
    compact_tables,
    unused_folders,
)
