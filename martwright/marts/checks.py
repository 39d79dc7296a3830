"""Data quality checks for the marts: constraint violations, stale rows, and drift between the two marts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    split,
    struct,
    substring_index,
    when,
)

from martwright.functions.dates import start_of_day, month_label
from martwright.functions.money import total
from martwright.functions.text import join_matching_labels
from martwright.marts.monthly import rows_of_orders
from martwright.marts.writing import foreign_keys, without_id
from martwright.model import (
    CUSTOMER_MART,
    D_CUSTOMER,
    F_ORDER,
    MONTHLY_MART,
    WAREHOUSE_TABLES,
)
from martwright.operators.constraints import violations
from martwright.operators.joins import lookup
from martwright.plans.measures import (
    preaggregate_by_customer,
    get_mart_orders,
    build_monthly_rows,
    count_customer_orders,
)
from martwright.plans.star import changed_since, load_time_of, star
from martwright.schedule import LAST_MART_REFRESH
from martwright.session import small_tasks
from martwright.sources.changes import read_with_actions
from martwright.sources.runs import SideOutput, Run
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Tables

REBUILT_MART = replace(MONTHLY_MART, name="trial_monthly_mart", dated_by=None)

_COMPARED_COLUMNS = (
    "customer_money",
    "count_order",
    "top_product_type",
    "top_craftsman_id",
)


def mart_constraint_check(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a trial monthly mart and return each ``null`` or ``overflow`` violation in its rejected rows.

    The run report states whether the mart can be published, either in full or without the rejected rows.
    """
    warehouse = Tables(spark, warehouse_dir)
    with Run(spark, output_dir) as run, small_tasks(spark, warehouse[F_ORDER].count()):
        run.create(REBUILT_MART, REBUILT_MART.rejects)
        mart_rows = without_id(rows_of_orders(get_mart_orders(warehouse), warehouse))
        counts = run.replace(
            REBUILT_MART,
            mart_rows,
            SideOutput(REBUILT_MART.rejects, isnotnull("problems")),
        )
        violated_constraints = violations(
            run[REBUILT_MART], REBUILT_MART, foreign_keys(warehouse)
        )
        validation_report = {
            "broken_constraints": violated_constraints,
            "may_be_published_whole": not violated_constraints
            and not counts["set_aside"],
            "may_be_published_without_refused_rows": not violated_constraints,
        }
        run.publish(counts | validation_report)
    column_violations = run.published[REBUILT_MART.rejects].withColumn(
        "found", explode(split("problems", ","))
    )
    return column_violations.select(
        *REBUILT_MART.key,
        substring_index("found", ":", 1).alias("column_name"),
        substring_index("found", ":", -1).alias("problem"),
    )


def late_changes_by_month(
    spark: SparkSession, warehouse_dir: str, since: date = LAST_MART_REFRESH
) -> DataFrame:
    """Summarize late-arriving changes to months already closed at the ``since`` refresh, with counts per table."""
    closed_month_orders = star(Tables(spark, warehouse_dir)).filter(
        col("order_created_date") < since.replace(day=1)
    )
    is_changed = changed_since(since)
    monthly_changes = closed_month_orders.groupBy(
        month_label("order_created_date").alias("report_period")
    ).agg(
        count("*").alias("count_order"),
        count_if(is_changed).alias("touched_orders"),
        count_distinct(when(is_changed, col("customer_id"))).alias("touched_customers"),
        *(
            count_if(col(load_time_of(table)) > start_of_day(since)).alias(
                f"by_{table.entity}"
            )
            for table in reversed(WAREHOUSE_TABLES)
        ),
        total(when(is_changed, col("product_price"))).alias("touched_money"),
    )
    return monthly_changes.filter("touched_orders > 0")


def verify_monthly_mart(
    spark: SparkSession, warehouse_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored monthly mart against a rebuild, returning ``missing``, ``surplus`` and ``stale`` rows.

    Incremental refreshes rely on load times, so they miss deletes, repairs, and loads at exactly midnight on the
    watermark date.
    """
    warehouse = Tables(spark, warehouse_dir)
    join_key = list(MONTHLY_MART.key)
    value_columns = [column for column in MONTHLY_MART.values if column not in join_key]
    mart = Tables(spark, mart_dir or warehouse_dir)[MONTHLY_MART].select(
        *join_key, struct(value_columns).alias("stored")
    )
    valid_rows = rows_of_orders(get_mart_orders(warehouse), warehouse).filter(
        isnull("problems")
    )
    joined = _join_stored_and_rebuilt(
        mart, valid_rows.select(*join_key, struct(value_columns).alias("rebuilt"))
    )

    stored = col("stored")
    rebuilt = col("rebuilt")
    mismatch_type = (
        when(stored.isNull(), "missing")
        .when(rebuilt.isNull(), "surplus")
        .otherwise("stale")
    )
    stale_columns = join_matching_labels(
        {
            column: ~stored[column].eqNullSafe(rebuilt[column])
            for column in value_columns
        }
    )
    mismatches = joined.filter(~stored.eqNullSafe(rebuilt)).select(
        *join_key,
        mismatch_type.alias("problem"),
        when(mismatch_type == "stale", stale_columns).alias("stale_columns"),
    )
    with small_tasks(spark, warehouse[F_ORDER].count()):
        return ScratchSpace(spark).keep(mismatches)


def mart_drift(
    spark: SparkSession, warehouse_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return the customers whose legacy mart row differs from the recomputed measures for its month."""
    warehouse = Tables(spark, warehouse_dir)
    join_key = list(MONTHLY_MART.key)
    legacy_mart = read_with_actions(
        Tables(spark, mart_dir or warehouse_dir), CUSTOMER_MART
    )
    facts = warehouse[F_ORDER].withColumn(
        "report_period", month_label("order_created_date")
    )
    preaggregated = preaggregate_by_customer(
        get_mart_orders(
            warehouse,
            lookup(facts, legacy_mart.select(join_key), join_key, "left_semi"),
        ),
        warehouse,
    )
    rebuilt = build_monthly_rows(
        preaggregated,
        count_customer_orders(get_mart_orders(warehouse), "craftsman_id"),
        warehouse[D_CUSTOMER],
    )

    measures = struct(*_COMPARED_COLUMNS)
    expected = rebuilt.filter(isnull("problems")).select(
        *join_key, measures.alias("true")
    )
    joined = legacy_mart.select(*join_key, "action", measures.alias("mart")).join(
        expected, join_key
    )
    comparison_columns = (
        col(side)[column].alias(f"{side}_{column}")
        for column in _COMPARED_COLUMNS
        for side in ("mart", "true")
    )
    return joined.filter(col("mart") != col("true")).select(
        *join_key, "action", *comparison_columns
    )


def _join_stored_and_rebuilt(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Full outer join on customer and month, preserving the rebuilt rows' partitioning by customer.

    Months are compared with ``between`` because an equality predicate would trigger another shuffle.
    Skew is limited because a customer has at most one row per month.
    """
    rebuilt = rebuilt.withColumnsRenamed(
        {column: f"rebuilt_{column}" for column in MONTHLY_MART.key}
    )
    customer = col("rebuilt_customer_id")
    month = col("rebuilt_report_period")
    join_condition = (col("customer_id") == customer) & col("report_period").between(
        month, month
    )
    key_columns = (
        coalesce(column, f"rebuilt_{column}").alias(column)
        for column in MONTHLY_MART.key
    )
    return stored.join(rebuilt, join_condition, "full").select(
        *key_columns, "stored", "rebuilt"
    )
