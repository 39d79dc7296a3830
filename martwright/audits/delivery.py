"""Pre-load audits that compare source data with the warehouse to find conflicts, duplicates and silent overwrites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from martwright.functions.dates import month_label_or_unknown
from martwright.functions.money import total
from martwright.functions.nulls import all_not_null
from martwright.functions.orders import has_created_date
from martwright.model import D_PRODUCT, DIMENSIONS, F_ORDER, Table
from martwright.operators.crowding import range_partition_unless_skewed
from martwright.operators.joins import skew_safe_left_join, lookup
from martwright.plans.conform import (
    build_conformed_rows,
    read_source_rows,
    read_rows_by_source,
)
from martwright.plans.keys import (
    remap_facts_to_lowest_ids,
    link_to_every_id,
    link_to_lowest_id,
    with_stored_row_count,
)
from martwright.plans.members import (
    MEMBER_KEY,
    extract_source_members,
    get_stored_members,
)
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Tables


def dimension_merge_conflicts(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List natural keys with conflicting source attributes, which a merge would reject or insert more than once."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, input_dir, warehouse_dir)
    conflicts_df = _count_attribute_variants(inputs).filter("variants > 1")
    return with_stored_row_count(
        conflicts_df, get_stored_members(warehouse), MEMBER_KEY
    ).select(
        "table_name",
        "key_name",
        "key_detail",
        when(col("table_name") == D_PRODUCT.name, col("key_price")).alias("key_price"),
        "variants",
        "stored_rows",
        _conflict_outcome(),
    )


def dimension_change_feed(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the old and new values of each dimension attribute that the next load will overwrite."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, input_dir, warehouse_dir)
    matched_df = lookup(
        get_stored_members(warehouse),
        _count_attribute_variants(inputs).filter("variants = 1"),
        MEMBER_KEY,
        "inner",
    )
    attribute_pairs = arrays_zip(
        _by_dimension(lambda dimension: list(dimension.overwritten)).alias(
            "column_name"
        ),
        col("attributes").alias("old_value"),
        col("incoming").alias("new_value"),
    )
    comparison_df = matched_df.select(
        "table_name", col("member_id").alias("dimension_id"), inline(attribute_pairs)
    )
    return comparison_df.filter("old_value IS DISTINCT FROM new_value")


def source_id_crosswalk(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map each source's craftsman, product and customer ids to warehouse ids, or to null if unmatched."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, input_dir, warehouse_dir)
    orders_df = read_rows_by_source(inputs)
    members_df = extract_source_members(orders_df, "source").select(
        "source", col("member_id").alias("source_id"), *MEMBER_KEY
    )
    members_df = ScratchSpace(spark).keep(
        members_df.filter(isnotnull("source_id")).distinct()
    )
    joined_df = skew_safe_left_join(
        members_df, get_stored_members(warehouse), MEMBER_KEY
    )
    entity = _by_dimension(lambda dimension: dimension.entity).alias("entity")
    return joined_df.select(
        "source", entity, "source_id", col("member_id").alias("warehouse_id")
    ).distinct()


def fact_merge_conflicts(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List fact keys shared by multiple source rows.

    Multiple ``source_orders`` suggest repeat purchases; multiple ``states`` suggest versions of the same order.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, input_dir, warehouse_dir)
    candidates_df = link_to_every_id(
        build_conformed_rows(inputs).filter(has_created_date()), warehouse
    )
    key_counts_df = candidates_df.groupBy(*F_ORDER.key).agg(
        count("*").alias("candidates"),
        count_distinct("source_order_id").alias("source_orders"),
        count_distinct(struct(*F_ORDER.overwritten)).alias("states"),
    )
    return with_stored_row_count(
        key_counts_df.filter("candidates > 1"), warehouse[F_ORDER], F_ORDER.key
    ).select("*", _conflict_outcome())


def order_status_transitions(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count warehouse orders by stored and incoming status, including how many gain a completion date."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, input_dir, warehouse_dir)
    source_df = (
        link_to_lowest_id(read_source_rows(inputs), warehouse)
        .groupBy(*F_ORDER.key, col("order_status").alias("delivered_status"))
        .agg(bool_or(isnotnull("order_completion_date")).alias("completes"))
    )
    return (
        remap_facts_to_lowest_ids(warehouse)
        .join(source_df, list(F_ORDER.key))
        .groupBy(col("order_status").alias("stored_status"), "delivered_status")
        .agg(
            count("*").alias("orders"),
            count_if(col("completes") & isnull("order_completion_date")).alias(
                "newly_completed"
            ),
        )
    )


def source_warehouse_reconciliation(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count source orders per month that are in sync, stale or missing in the warehouse."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, input_dir, warehouse_dir)
    linked_df = link_to_lowest_id(build_conformed_rows(inputs), warehouse, "left")
    source_df = linked_df.select(
        *F_ORDER.values, "product_price", lit(False).alias("is_stored")
    )
    stored_df = (
        remap_facts_to_lowest_ids(warehouse)
        .filter(has_created_date())
        .select(*F_ORDER.values, lit(True).alias("is_stored"))
    )
    combined_df = (
        ScratchSpace(spark)
        .keep(source_df)
        .unionByName(stored_df, allowMissingColumns=True)
    )
    # Reuse one shuffle for both aggregations, unless a skewed key needs partial aggregation first.
    if (
        partitioned_df := range_partition_unless_skewed(combined_df, F_ORDER.key)
    ) is not None:
        combined_df = partitioned_df

    # Aggregate the union instead of joining, so duplicate keys cannot cause fan-out. No stored fact here
    # has a null key column, so source rows with one remain unmatched.
    is_stored = col("is_stored")
    row_count = col("rows")
    any_stored = bool_or(is_stored).alias("is_stored")
    state_totals_df = combined_df.groupBy(*F_ORDER.values).agg(
        count_if(~is_stored).alias("rows"),
        F.sum("product_price").alias("money"),
        any_stored,
    )
    key_totals_df = state_totals_df.groupBy(*F_ORDER.key).agg(
        F.sum(row_count).alias("rows"),
        F.sum(when(is_stored, row_count).otherwise(0)).alias("in_step"),
        F.sum("money").alias("money"),
        any_stored,
    )
    return (
        key_totals_df.filter(row_count > 0)
        .groupBy(month_label_or_unknown("order_created_date").alias("report_period"))
        .agg(
            F.sum(row_count).alias("delivered_rows"),
            F.sum("in_step").alias("in_step_rows"),
            F.sum(when(is_stored, row_count - col("in_step")).otherwise(0)).alias(
                "stale_rows"
            ),
            F.sum(when(is_stored, 0).otherwise(row_count)).alias("missing_rows"),
            total("money").alias("delivered_money"),
            total(when(~is_stored, col("money"))).alias("missing_money"),
        )
    )


def _open_inputs_and_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None
) -> tuple[Tables, Tables]:
    inputs = Tables(spark, input_dir)
    return inputs, Tables(spark, warehouse_dir) if warehouse_dir else inputs


def _count_attribute_variants(inputs: Tables) -> DataFrame:
    """Count distinct attribute sets per fully non-null natural key, returning an arbitrary one as ``incoming``."""
    members_df = extract_source_members(read_source_rows(inputs)).filter(
        all_not_null(MEMBER_KEY)
    )
    return (
        members_df.select(*MEMBER_KEY, "attributes")
        .distinct()
        .groupBy(*MEMBER_KEY)
        .agg(count("*").alias("variants"), any_value("attributes").alias("incoming"))
    )


def _by_dimension(get_value: Callable[[Table], str | list[str]]) -> Column:
    map_args = (
        lit(item)
        for dimension in DIMENSIONS
        for item in (dimension.name, get_value(dimension))
    )
    return create_map(*map_args)[col("table_name")]


def _conflict_outcome() -> Column:
    return (
        when(col("stored_rows") > 0, "conflict")
        .otherwise("multiple insert")
        .alias("outcome")
    )
