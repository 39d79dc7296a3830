"""Integrity checks for the warehouse, whose storage format does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
    zeroifnull,
)

from martwright.functions.nulls import all_not_null, any_null
from martwright.functions.orders import (
    OPEN_STATUSES,
    completion_days,
    has_status,
    has_unknown_status,
    has_created_date,
)
from martwright.functions.text import join_matching_labels
from martwright.model import (
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    ORDER_ATTRIBUTES,
    WAREHOUSE_TABLES,
    Table,
)
from martwright.operators.joins import union_all
from martwright.plans.star import star
from martwright.sources.tables import Tables


def warehouse_integrity_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count primary, natural and foreign key violations per table, and dimension rows that no fact references."""
    warehouse = Tables(spark, warehouse_dir)
    results = [_fact_and_id_findings(warehouse)]
    for dimension in DIMENSIONS:
        key_counts_df = warehouse[dimension].groupBy(*dimension.key).count()
        results.append(
            _aggregate_checks(
                key_counts_df, *_natural_key_checks(dimension, col("count"))
            )
        )
    return union_all(results)


def order_lifecycle_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List status, date and price problems that would distort the marts, one row per order and problem."""
    is_completed = isnotnull("order_completion_date")
    problem_conditions = {
        "unknown_status": has_unknown_status(),
        "undated": ~has_created_date(),
        "done_without_completion": has_status("done") & ~is_completed,
        "open_with_completion": has_status(*OPEN_STATUSES) & is_completed,
        "completed_before_created": completion_days() < 0,
        "bad_price": zeroifnull("product_price") <= 0,
    }
    orders_df = star(Tables(spark, warehouse_dir), D_PRODUCT, how="left")
    return orders_df.select(
        "order_id",
        explode(split(join_matching_labels(problem_conditions), ",")).alias("problem"),
        *ORDER_ATTRIBUTES,
    )


def _fact_and_id_findings(warehouse: Tables) -> DataFrame:
    """Check all fact keys and dimension ids in a single scan, using grouping sets instead of joins."""
    columns = (F_ORDER.id, *F_ORDER.key)
    keys_df = union_all(
        warehouse[table].select(
            *(column for column in columns if column in table.columns),
            lit(1).alias(table.name),
        )
        for table in WAREHOUSE_TABLES
    )
    grouping_sets = [list(F_ORDER.key), *([table.id] for table in WAREHOUSE_TABLES)]
    counts = (count(table.name).alias(table.name) for table in WAREHOUSE_TABLES)
    key_counts_df = keys_df.groupingSets(grouping_sets, *columns).agg(
        F.grouping_id().alias("left_out"), *counts
    )

    def get_group_size(table: Table, *key_columns: str) -> Column:
        """Return the table's row count per ``key_columns`` group, or null for other grouping sets."""
        grouping_id = sum(
            2**bit
            for bit, column in enumerate(reversed(columns))
            if column not in key_columns
        )
        return when(col("left_out") == grouping_id, col(table.name))

    checks = _natural_key_checks(F_ORDER, get_group_size(F_ORDER, *F_ORDER.key))
    checks += [
        _build_check(
            table, "repeated_id", get_group_size(table, table.id), col(table.name) > 1
        )
        for table in WAREHOUSE_TABLES
    ]
    for dimension in DIMENSIONS:
        member_count = get_group_size(dimension, dimension.id)
        fact_count = get_group_size(F_ORDER, dimension.id)
        is_unmatched = isnull(dimension.id) | (member_count == 0) | (fact_count == 0)
        checks.append(_build_check(dimension, "unused", member_count, is_unmatched))
        checks.append(
            _build_check(
                F_ORDER, f"unknown_{dimension.entity}", fact_count, is_unmatched
            )
        )
    return _aggregate_checks(key_counts_df, *checks)


def _natural_key_checks(table: Table, group_size: Column) -> list[Column]:
    return [
        _build_check(table, "null_natural_key", group_size, any_null(table.key)),
        _build_check(
            table,
            "repeated_natural_key",
            group_size,
            all_not_null(table.key) & (group_size > 1),
        ),
    ]


def _build_check(
    table: Table, name: str, group_size: Column, violation_condition: Column
) -> Column:
    """Build an aggregate of row and violation counts over groups that each represent ``group_size`` table rows."""
    return struct(
        lit(table.name).alias("table_name"),
        lit(name).alias("check_name"),
        zeroifnull(F.sum(group_size)).alias("row_count"),
        zeroifnull(F.sum(when(violation_condition, group_size))).alias("violations"),
    )


def _aggregate_checks(key_counts_df: DataFrame, *checks: Column) -> DataFrame:
    return key_counts_df.agg(array(*checks).alias("checks")).select(inline("checks"))
