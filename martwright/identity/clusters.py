"""Cluster customer records by identity and deduplicate the warehouse accordingly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
)

from martwright.functions.orders import has_created_date
from martwright.functions.text import normalize_text
from martwright.marts.refresh_log import create_mart
from martwright.model import (
    D_CUSTOMER,
    DIMENSION_IDS,
    F_ORDER,
    MARTS,
    ORDER_ATTRIBUTES,
    WAREHOUSE_TABLES,
    Table,
)
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup
from martwright.session import run_concurrently
from martwright.sources.runs import Run
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Tables

MASTER_IDS = Table(
    "customer_master_ids",
    {"former_customer_id": "bigint", "master_customer_id": "bigint"},
)


def customer_identity_clusters(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Assign each customer the lowest id among rows transitively linked by email, or by name and birthday."""
    customers_df = Tables(spark, warehouse_dir)[D_CUSTOMER]
    return customers_df.join(
        find_linked_customers(customers_df, ScratchSpace(spark)), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("master_customer_id", "customer_id").alias("master_customer_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def customer_dedup_rekey(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers, rekey their orders to the master id, and deduplicate facts that then share a key.

    The most recently loaded fact is kept for each key. Load timestamps are preserved, so an incremental refresh would
    miss these changes. Marts in the output directory are therefore reset in the same commit and rebuilt on their next
    refresh. Returns the surviving facts, each with its former customer id and the number of facts it represents.
    """
    with Run(spark, output_dir) as run:
        warehouse = Tables(spark, warehouse_dir)
        run.take(warehouse, *warehouse.present(*WAREHOUSE_TABLES))
        customers_df = run[D_CUSTOMER]
        duplicates_df = run.scratch.keep(
            find_linked_customers(customers_df, run.scratch).filter(
                "customer_id <> master_customer_id"
            )
        )
        deduplicated_tables = {
            D_CUSTOMER: customers_df.join(duplicates_df, "customer_id", "left_anti"),
            F_ORDER: _merge_duplicate_facts(run[F_ORDER], duplicates_df),
        }
        report = run_concurrently(
            spark,
            lambda table: run.replace(table, deduplicated_tables[table]),
            deduplicated_tables,
        )
        id_map_df = duplicates_df.select(
            col("customer_id").alias("former_customer_id"), "master_customer_id"
        )
        for mart in run.present(*MARTS):
            create_mart(run, mart)
        run.publish(report | {MASTER_IDS.name: run.append(MASTER_IDS, id_map_df)})
    facts_df = run.published[
        F_ORDER.plus(former_customer_id="bigint", merged_rows="bigint")
    ]
    return facts_df.select(
        "order_id",
        *DIMENSION_IDS,
        "former_customer_id",
        *ORDER_ATTRIBUTES,
        "merged_rows",
    )


def find_linked_customers(customers_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``master_customer_id`` and ``group_size`` for each customer row linked to another.

    Names and emails are trimmed and lowercased before matching. Each row is linked only to the lowest id
    with the same match key, so the edge count is linear rather than quadratic in the rows sharing that key.
    """
    email_key = concat(lit("email "), normalize_text("customer_email"))
    birthday_name_key = concat(
        col("customer_birthday").cast("string"),
        lit(" "),
        normalize_text("customer_name"),
    )
    match_keys_df = customers_df.select(
        "customer_id", explode(array(email_key, birthday_name_key)).alias("trait")
    ).dropna()
    key_stats_df = match_keys_df.groupBy("trait").agg(
        F.min("customer_id").alias("lowest_id"), count("*").alias("holders")
    )
    edges_df = lookup(
        match_keys_df, key_stats_df.filter("holders > 1"), ["trait"], "inner"
    ).select("customer_id", "lowest_id")

    members_df = scratch.keep(
        connected_components(edges_df, scratch)
    ).withColumnRenamed("node", "customer_id")
    clusters_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("master_customer_id"), count("*").alias("group_size")
    )
    return lookup(members_df, clusters_df, ["component"], "inner").drop("component")


def _merge_duplicate_facts(
    facts_df: DataFrame, duplicate_customers_df: DataFrame
) -> DataFrame:
    rekeyed_df = facts_df.join(
        duplicate_customers_df, "customer_id", "left"
    ).withColumns(
        {
            "former_customer_id": col("customer_id"),
            "customer_id": coalesce("master_customer_id", "customer_id"),
        }
    )
    # Facts without a creation date have an incomplete key, so group them by order id to keep them separate.
    undated_order_id = when(~has_created_date(), col("order_id")).alias("alone")
    latest_fact = F.max(
        struct("load_dttm", "order_id", "former_customer_id", *F_ORDER.overwritten)
    )
    merged_df = rekeyed_df.groupBy(*F_ORDER.key, undated_order_id).agg(
        latest_fact.alias("survivor"), count("*").alias("merged_rows")
    )
    return merged_df.select("*", "survivor.*").select(
        *F_ORDER.columns, "former_customer_id", "merged_rows"
    )
