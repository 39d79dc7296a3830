"""Star joins between the order facts and their dimensions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest

from martwright.functions.dates import start_of_day
from martwright.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    WAREHOUSE_TABLES,
    Table,
)
from martwright.operators.joins import (
    can_broadcast_ids,
    can_broadcast_rows,
    clear_output_partitioning,
)
from martwright.sources.tables import Tables


def star(
    warehouse: Tables,
    *dimensions: Table,
    facts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join the facts to the given dimensions, or to all three by default.

    Facts with no matching dimension row are dropped unless ``how`` is ``left``. Pass the dimension
    with the widest required columns last, to keep those columns out of the fact shuffles.
    """
    df = (warehouse[F_ORDER] if facts is None else facts).withColumnRenamed(
        "load_dttm", load_time_of(F_ORDER)
    )
    for dimension in dimensions or DIMENSIONS:
        dimension_df = warehouse[dimension].withColumnRenamed(
            "load_dttm", load_time_of(dimension)
        )
        df = df.join(dimension_df, dimension.id, how)
    return clear_output_partitioning(df)


def get_facts_with_known_craftsman(
    warehouse: Tables, facts: DataFrame | None = None
) -> DataFrame:
    """Return facts that have a matching craftsman, with the craftsman's load time, as input for :func:`star`.

    Spark estimates table size from its files, including unused text columns. Using the craftsman row count
    to decide on a broadcast can avoid shuffling all facts.
    """
    craftsmen = warehouse[D_CRAFTSMAN].select(
        D_CRAFTSMAN.id, col("load_dttm").alias(load_time_of(D_CRAFTSMAN))
    )
    if can_broadcast_ids(craftsmen.sparkSession, craftsmen.count()):
        craftsmen = broadcast(craftsmen)
    return (warehouse[F_ORDER] if facts is None else facts).join(
        craftsmen, D_CRAFTSMAN.id
    )


def build_wide_star(
    warehouse: Tables,
    facts: DataFrame | None = None,
    how: str = "inner",
    final_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the :func:`star` join for callers that need all of its text columns.

    If the craftsmen can be broadcast, they are joined last so that their columns are never shuffled.

    :param final_shuffle: applies the last shuffle to the rows, keyed on fact columns.
    """
    craftsmen = warehouse[D_CRAFTSMAN].withColumnRenamed(
        "load_dttm", load_time_of(D_CRAFTSMAN)
    )
    full_star = final_shuffle(
        star(warehouse, D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, facts=facts, how=how)
    )
    if not can_broadcast_rows(craftsmen):
        return full_star
    partial_star = final_shuffle(
        star(warehouse, D_CUSTOMER, D_PRODUCT, facts=facts, how=how)
    )
    return partial_star.join(broadcast(craftsmen), D_CRAFTSMAN.id, how).select(
        full_star.columns
    )


def join_dimension_attributes(facts: DataFrame, warehouse: Tables) -> DataFrame:
    """Left join the facts to their dimension attributes, which are null for unmatched ids."""
    return build_wide_star(warehouse, facts, "left").withColumnRenamed(
        load_time_of(F_ORDER), "load_dttm"
    )


def priced_orders(warehouse: Tables, created_before: date | None = None) -> DataFrame:
    """Return facts that have a creation date and a matching product, with the product's type and price."""
    created_date = col("order_created_date")
    return star(warehouse, D_PRODUCT).filter(
        created_date < created_before if created_before else created_date.isNotNull()
    )


def load_time_of(table: Table) -> str:
    """Return the alias of a table's ``load_dttm`` column in the star join."""
    return f"{table.entity}_load_dttm"


def change_time() -> Column:
    """Return the latest load time across a star row's fact and dimension rows."""
    return greatest(*map(load_time_of, WAREHOUSE_TABLES))


def changed_since(watermark: date) -> Column:
    """Flag star rows changed strictly after 00:00 on the watermark date, including later that same day."""
    return change_time() > start_of_day(watermark)
