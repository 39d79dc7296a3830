"""Resolve the natural keys of source orders to warehouse surrogate ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, substring

from martwright.functions.nulls import all_not_null
from martwright.functions.text import row_hash
from martwright.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSION_IDS,
    F_ORDER,
    Table,
)
from martwright.operators.joins import (
    build_pushdown_filter,
    lookup,
    can_broadcast_ids,
    union_all,
    clear_output_partitioning,
)
from martwright.session import run_concurrently
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Report, Tables, create_literal_df

Dimensions = Tables | Mapping[Table, DataFrame]

# Look up craftsmen first: they can often be broadcast, which drops their key before any shuffle.
LOOKUP_ORDER = (D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT)

# With SHA-256 truncated to this length, the collision probability for ten billion keys is below 1e-18.
_KEY_BYTES = 16

# Aliases for the source id columns, to distinguish them from the warehouse ids.
SOURCE_IDS = {column: f"source_{column}" for column in (F_ORDER.id, *DIMENSION_IDS)}


def link_to_every_id(
    orders: DataFrame, warehouse: Dimensions, how: str = "inner"
) -> DataFrame:
    """Add warehouse ids to wide rows, returning one row per combination of matching dimension rows."""
    if how == "left":
        return _fan_out_to_duplicate_ids(
            link_to_lowest_id(orders, warehouse, how), warehouse
        )
    df = _with_hash_keys(orders.withColumnsRenamed(SOURCE_IDS), *LOOKUP_ORDER)
    for dimension in LOOKUP_ORDER:
        df = _with_ids(
            df, _get_ids_by_key(warehouse, dimension), warehouse, dimension, how
        )
    return df


def link_to_lowest_id(
    orders: DataFrame, warehouse: Dimensions, how: str = "inner"
) -> DataFrame:
    """Add the lowest warehouse id of each natural key to wide rows, so duplicate keys cause no fan-out."""
    df = _with_hash_keys(orders.withColumnsRenamed(SOURCE_IDS), *LOOKUP_ORDER)
    for dimension in LOOKUP_ORDER:
        df = _with_lowest_id(df, warehouse, dimension, dimension.id, how)
    return df


def prune_dimensions(orders: DataFrame, warehouse: Tables) -> Dimensions:
    """Apply pushdown filters to the dimensions, so few pages are read when ``orders`` references few members."""
    conditions = run_concurrently(
        warehouse.spark,
        lambda dimension: build_pushdown_filter(orders, dimension.sorted_by),
        LOOKUP_ORDER,
    )
    return {
        dimension: warehouse[dimension].filter(conditions[dimension.name])
        for dimension in LOOKUP_ORDER
    }


def remap_facts_to_lowest_ids(warehouse: Tables) -> DataFrame:
    """Remap stored facts to the lowest id of each natural key, to match the output of :func:`link_to_lowest_id`.

    Only the ids of duplicate keys need remapping, so the facts are never joined to the dimensions' text columns.
    The id mappings are counted first and broadcast if small enough.
    """
    facts = warehouse[F_ORDER]
    duplicates = _get_duplicate_key_ids(warehouse.spark, warehouse)
    for dimension in LOOKUP_ORDER:
        ids, metrics = duplicates[dimension.name]
        id_mapping = ids.filter(col(dimension.id) > col("lowest"))
        if can_broadcast_ids(warehouse.spark, metrics["rows"]):
            id_mapping = broadcast(id_mapping)
        joined = lookup(facts, id_mapping, [dimension.id])
        facts = joined.withColumn(dimension.id, coalesce("lowest", dimension.id)).drop(
            "lowest"
        )
    return facts


def with_stored_row_count(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``stored_rows`` to ``source`` (one row per key): the number of ``target`` rows a merge would match."""
    counts = target.groupBy(*key).agg(count("*").alias("stored_rows"))
    return source.join(counts, list(key), "left").fillna({"stored_rows": 0})


def _hash_key_name(dimension: Table) -> str:
    return f"{dimension.entity}_key"


def _with_hash_keys(df: DataFrame, *dimensions: Table) -> DataFrame:
    """Add a hash of each natural key as a join key, to avoid shuffling the key's text columns."""
    for dimension in dimensions:
        # Keep the hash non-nullable, or Spark would evaluate it again in the join's inferred null filter.
        hash_key = coalesce(substring(row_hash(dimension.key), 1, _KEY_BYTES), lit(b""))
        df = df.withColumn(_hash_key_name(dimension), hash_key)
    return df


def _get_ids_by_key(warehouse: Dimensions, dimension: Table) -> DataFrame:
    """Return hash keys and ids, excluding natural keys that contain a null so that nulls never match."""
    valid_members = warehouse[dimension].filter(all_not_null(dimension.key))
    return _with_hash_keys(valid_members, dimension).select(
        _hash_key_name(dimension), dimension.id
    )


def _with_ids(
    df: DataFrame, ids: DataFrame, warehouse: Dimensions, dimension: Table, how: str
) -> DataFrame:
    if dimension == D_CRAFTSMAN and can_broadcast_ids(
        df.sparkSession, warehouse[dimension].count()
    ):
        ids = broadcast(ids)
    return lookup(df, ids, [_hash_key_name(dimension)], how).drop(
        _hash_key_name(dimension)
    )


def _with_lowest_id(
    df: DataFrame, warehouse: Dimensions, dimension: Table, output_column: str, how: str
) -> DataFrame:
    lowest_ids = (
        _get_ids_by_key(warehouse, dimension)
        .groupBy(_hash_key_name(dimension))
        .agg(F.min(dimension.id).alias(output_column))
    )
    return _with_ids(df, lowest_ids, warehouse, dimension, how)


def _get_id_groups(warehouse: Dimensions, dimension: Table) -> DataFrame:
    """Map each id to the ``lowest`` id with the same natural key, excluding keys that contain a null."""
    return _with_lowest_id(
        _get_ids_by_key(warehouse, dimension), warehouse, dimension, "lowest", "inner"
    )


def _get_duplicate_key_ids(
    spark: SparkSession, warehouse: Dimensions
) -> dict[str, tuple[DataFrame, Report]]:
    """Return each dimension's :func:`_get_id_groups` mapping for duplicate keys only, with its ``rows`` count."""
    scratch = ScratchSpace(spark)

    def materialize_duplicate_ids(dimension: Table) -> tuple[DataFrame, Report]:
        ids = _get_ids_by_key(warehouse, dimension)
        key = _hash_key_name(dimension)
        key_stats = ids.groupBy(key).agg(
            F.min(dimension.id).alias("lowest"), count("*").alias("ids")
        )
        id_groups = lookup(ids, key_stats.filter("ids > 1"), [key], "inner").select(
            dimension.id, "lowest"
        )
        return scratch.keep_and_measure(id_groups, rows=count("*"))

    return run_concurrently(spark, materialize_duplicate_ids, LOOKUP_ORDER)


def _fan_out_to_duplicate_ids(
    linked_orders: DataFrame, warehouse: Dimensions
) -> DataFrame:
    """Expand rows linked to their lowest ids into one row per combination of ids with the same natural keys.

    If few ids share a key, they are broadcast to avoid a shuffle. Otherwise an inner join is used, because Spark
    only splits dimension-side skew for inner joins. A null row is added to the mapping to retain rows with a null id.
    """
    spark = linked_orders.sparkSession
    linked_id = col("linked")
    lowest_id = col("lowest")
    duplicates = _get_duplicate_key_ids(spark, warehouse)
    for dimension in reversed(LOOKUP_ORDER):
        (ids, metrics), df = duplicates[
            dimension.name
        ], linked_orders.withColumnRenamed(dimension.id, "linked")
        if can_broadcast_ids(spark, metrics["rows"]):
            joined = df.join(broadcast(ids), linked_id == lowest_id, "left")
            expanded = joined.withColumn(
                dimension.id, coalesce(dimension.id, linked_id)
            )
        else:
            ids = union_all(
                [
                    _get_id_groups(warehouse, dimension),
                    create_literal_df(spark, "lowest bigint", [(None,)]),
                ]
            )
            expanded = clear_output_partitioning(
                df.join(ids, linked_id.eqNullSafe(lowest_id))
            )
        linked_orders = expanded.drop("linked", "lowest")
    return linked_orders
