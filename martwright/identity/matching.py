"""Match the acquired site's customers and craftsmen to existing warehouse records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from martwright.functions.text import normalize_text
from martwright.model import D_CRAFTSMAN, D_CUSTOMER, SITE_CUSTOMERS, SITE_ORDERS, Table
from martwright.operators.joins import lookup
from martwright.operators.similarity import find_similar_texts
from martwright.sources.tables import Tables


def new_site_overlap(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify the site's customers and craftsmen as ``exact`` key matches, ``email``-only matches, or ``new``."""
    site = Tables(spark, input_dir)
    warehouse = Tables(spark, warehouse_dir or input_dir)
    customers_df = _match_to_dimension(site[SITE_CUSTOMERS], warehouse, D_CUSTOMER)
    return customers_df.unionByName(
        _match_to_dimension(site[SITE_ORDERS], warehouse, D_CRAFTSMAN)
    )


def customer_fuzzy_match(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match site customers to all warehouse customers with the same birthday and a name within edit distance 2."""
    match_columns = (
        col("customer_birthday").alias("block"),
        normalize_text("customer_name").alias("text"),
        "customer_name",
    )
    site_df = Tables(spark, input_dir)[SITE_CUSTOMERS].select(*match_columns).dropna()
    stored_df = (
        Tables(spark, warehouse_dir or input_dir)[D_CUSTOMER]
        .select(*match_columns, "customer_id")
        .dropna()
    )
    # Deduplicate first so each spelling is compared once, regardless of how many rows share it.
    similar_names_df = find_similar_texts(
        site_df.select("block", "text").distinct(),
        stored_df.select("block", "text").distinct(),
    )
    return (
        similar_names_df.join(
            site_df.distinct().toDF("block", "left_text", "site_name"),
            ["block", "left_text"],
        )
        .join(
            stored_df.toDF("block", "right_text", "stored_name", "customer_id"),
            ["block", "right_text"],
        )
        .select(
            "site_name",
            "customer_id",
            col("block").alias("customer_birthday"),
            "stored_name",
            "distance",
        )
    )


def _match_to_dimension(
    source_df: DataFrame, warehouse: Tables, dimension: Table
) -> DataFrame:
    name_col, email_col = dimension.key
    people_df = source_df.select(name_col, email_col).dropna().distinct()
    stored_df = warehouse[dimension]
    min_id = F.min(dimension.id)
    key_lookup_df = stored_df.groupBy(name_col, email_col).agg(
        min_id.alias("id_by_key")
    )
    email_lookup_df = stored_df.groupBy(normalize_text(email_col).alias("mailbox")).agg(
        min_id.alias("id_by_email")
    )
    joined_df = people_df.join(key_lookup_df, [name_col, email_col], "left").withColumn(
        "mailbox", normalize_text(email_col)
    )
    match_kind = (
        when(isnotnull("id_by_key"), "exact")
        .when(isnotnull("id_by_email"), "email")
        .otherwise("new")
    )
    return lookup(joined_df, email_lookup_df, ["mailbox"]).select(
        lit(dimension.entity).alias("role"),
        col(name_col).alias("person_name"),
        col(email_col).alias("person_email"),
        match_kind.alias("match_kind"),
        coalesce("id_by_key", "id_by_email").alias("warehouse_id"),
    )
