"""Define the four source order systems and conform each to the common 19-column schema.

Source ids are local to their system and are only used as join keys between that source's own tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from martwright import model
from martwright.functions.nulls import any_null, null_column_names
from martwright.model import (
    CONFORMED_COLUMNS,
    DIMENSION_IDS,
    ORDER_COLUMNS,
    STAGED_ORDERS,
    Table,
)
from martwright.operators.joins import lookup, can_broadcast_ids, union_all
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Tables


@dataclass(frozen=True)
class LookupJoin:
    """An inner join from a source's orders to one of its lookup tables."""

    lookup: Table
    on: tuple[str, ...]


@dataclass(frozen=True)
class Source:
    """A source system's order table and the lookup joins that enrich it."""

    name: str
    orders: Table
    links: tuple[LookupJoin, ...] = ()

    @property
    def tables(self) -> tuple[Table, ...]:
        return (self.orders, *(lookup_join.lookup for lookup_join in self.links))

    def widen(self, orders: DataFrame, tables: Tables) -> DataFrame:
        """Join ``orders`` to the lookup tables, dropping orders with a null or unmatched join key.

        Lookup tables are deduplicated first, because duplicate rows would fan out every matching
        order and the extra rows would only have to be removed again later.
        """
        for lookup_join in self.links:
            orders = lookup(
                orders, tables[lookup_join.lookup].distinct(), lookup_join.on, "inner"
            )
        return orders.select(*CONFORMED_COLUMNS)

    def rows(self, tables: Tables) -> DataFrame:
        return self.widen(tables[self.orders], tables)


SOURCE1 = Source("source1", model.S1_WIDE)
SOURCE2 = Source(
    "source2",
    model.S2_ORDERS,
    (LookupJoin(model.S2_LISTINGS, ("product_id", "craftsman_id")),),
)
SOURCE3 = Source(
    "source3",
    model.S3_ORDERS,
    (
        LookupJoin(model.S3_CRAFTSMEN, ("craftsman_id",)),
        LookupJoin(model.S3_CUSTOMERS, ("customer_id",)),
    ),
)
NEW_SITE = Source(
    "external", model.SITE_ORDERS, (LookupJoin(model.SITE_CUSTOMERS, ("customer_id",)),)
)
SOURCES = (SOURCE1, SOURCE2, SOURCE3, NEW_SITE)


def read_source_rows(tables: Tables, sources: Iterable[Source] = SOURCES) -> DataFrame:
    """Union the sources' wide rows without deduplicating, for jobs that aggregate by key anyway."""
    return union_all(source.rows(tables) for source in sources)


def read_rows_by_source(tables: Tables) -> DataFrame:
    """Return the rows of :func:`read_source_rows` with the system's name in a ``source`` column."""
    return union_all(
        source.rows(tables).withColumn("source", lit(source.name)) for source in SOURCES
    )


def build_conformed_rows(
    tables: Tables, sources: Iterable[Source] = SOURCES
) -> DataFrame:
    """Return the sources' deduplicated wide rows, using null-safe equality and exact string comparison.

    Duplicate wide rows come from orders with the same ids, dates and status. If few orders share a hash
    of these columns, only those are shuffled for deduplication. A hash collision only adds a candidate.
    """
    sources, order_hash = tuple(sources), xxhash64(*ORDER_COLUMNS, *DIMENSION_IDS)
    hashes = union_all(
        tables[source.orders].select(order_hash.alias("shared_hash"))
        for source in sources
    )
    duplicate_hashes, metrics = ScratchSpace(tables.spark).keep_and_measure(
        hashes.groupBy("shared_hash").count().filter("count > 1").drop("count"),
        rows=count("*"),
    )
    if not can_broadcast_ids(tables.spark, metrics["rows"]):
        return read_source_rows(tables, sources).distinct()

    def filter_and_conform(how: str) -> DataFrame:
        hash_matches = order_hash == col("shared_hash")
        return union_all(
            source.widen(
                tables[source.orders].join(
                    broadcast(duplicate_hashes), hash_matches, how
                ),
                tables,
            )
            for source in sources
        )

    return filter_and_conform("left_anti").unionByName(
        filter_and_conform("left_semi").distinct()
    )


def fails_null_check() -> Column:
    """Flag wide rows with a null in any column except the completion date. Empty strings are valid."""
    return any_null(STAGED_ORDERS.mandatory)


def failing_rows(df: DataFrame) -> DataFrame:
    """Return the wide rows that fail the null check, with their ``missing_columns``."""
    return with_missing_columns(df.filter(fails_null_check()))


def with_missing_columns(df: DataFrame) -> DataFrame:
    """Add ``missing_columns``: the names of the mandatory columns that are null, or null if there are none."""
    return df.withColumn("missing_columns", null_column_names(STAGED_ORDERS.mandatory))
