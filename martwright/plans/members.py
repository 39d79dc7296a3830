"""Map craftsmen, products and customers to a common schema, so a check can cover all three in one pass.

A dimension *member* has a ``table_name``, a ``member_id``, a natural key (``key_name``, ``key_detail`` and
``key_price``), and its overwritten (SCD type 1) ``attributes`` as a string array. Craftsmen and customers get
a price of 0, so the key contains a null only if the natural key does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from martwright.model import DIMENSIONS, PRODUCT_COLUMNS, Table
from martwright.operators.joins import union_all
from martwright.sources.tables import Tables

MEMBER_KEY = ("key_name", "key_detail", "key_price", "table_name")


def extract_source_members(
    orders: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Explode each wide row into its three dimension members, identified by their source ids."""
    return orders.select(
        *extra_columns,
        inline(
            array(*(struct(*_member_columns(dimension)) for dimension in DIMENSIONS))
        ),
    )


def get_stored_members(warehouse: Tables) -> DataFrame:
    """Union all three dimensions in the common member schema."""
    return union_all(
        warehouse[dimension].select(*_member_columns(dimension))
        for dimension in DIMENSIONS
    )


def _member_columns(dimension: Table) -> list[Column]:
    name, detail, *price = map(col, dimension.key)
    return [
        lit(dimension.name).alias("table_name"),
        col(dimension.id).alias("member_id"),
        name.alias("key_name"),
        detail.alias("key_detail"),
        (price[0] if price else lit(0))
        .cast(PRODUCT_COLUMNS["product_price"])
        .alias("key_price"),
        array(*(col(column).cast("string") for column in dimension.overwritten)).alias(
            "attributes"
        ),
    ]
