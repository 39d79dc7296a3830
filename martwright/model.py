"""Definitions of the source, warehouse, mart and auxiliary tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table's schema, keys and storage layout.

    :param columns: the data type of each column. Auxiliary tables such as rejects tables omit this
        and take the schema of the rows written to them.
    :param id: the surrogate key column, unique and never null.
    :param key: the natural key used to match incoming rows.
    :param overwritten: the columns updated when an incoming row matches.
    :param optional: the columns that may be null in a valid row.
    :param dated_by: the partition column: either a date, partitioned by month, or a label such as ``yyyy-MM``.
    :param sorted_by: the sort column within each file, which lets selective filters skip most pages.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict, hash=False)
    id: str | None = None
    key: tuple[str, ...] = ()
    overwritten: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    dated_by: str | None = None
    sorted_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {column_type}" for column, column_type in self.columns.items()
        )

    @property
    def mandatory(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.optional)

    @property
    def values(self) -> tuple[str, ...]:
        """The business columns: all except the surrogate key and the load time."""
        return tuple(
            column for column in self.columns if column not in (self.id, "load_dttm")
        )

    @property
    def entity(self) -> str:
        """The entity name of a warehouse table: ``craftsman``, ``product``, ``customer`` or ``order``."""
        return self.id.removesuffix("_id")

    @property
    def rejects(self) -> Table:
        """The table that stores this table's rejected rows."""
        return Table(f"{self.name}_rejects")

    def plus(self, **extra_columns: str) -> Table:
        """Return a copy whose read schema includes extra columns that the files may contain."""
        return replace(self, columns={**self.columns, **extra_columns})


ORDER_COLUMNS = {
    "order_id": "bigint",
    "order_created_date": "date",
    "order_completion_date": "date",
    "order_status": "string",
}
CRAFTSMAN_COLUMNS = {
    "craftsman_id": "bigint",
    "craftsman_name": "string",
    "craftsman_address": "string",
    "craftsman_birthday": "date",
    "craftsman_email": "string",
}
PRODUCT_COLUMNS = {
    "product_id": "bigint",
    "product_name": "string",
    "product_description": "string",
    "product_type": "string",
    "product_price": "decimal(15,2)",
}
CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "customer_name": "string",
    "customer_address": "string",
    "customer_birthday": "date",
    "customer_email": "string",
}
CONFORMED_COLUMNS = (
    ORDER_COLUMNS | CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS | CUSTOMER_COLUMNS
)
ORDER_ATTRIBUTES = ("order_created_date", "order_completion_date", "order_status")
DIMENSION_IDS = ("product_id", "craftsman_id", "customer_id")

_LOAD_TIME_COLUMN = {"load_dttm": "timestamp_ntz"}


def _ids(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "bigint")


def _define_source_table(name: str, columns: Mapping[str, str]) -> Table:
    return Table(name, columns, optional=("order_completion_date",))


S1_WIDE = _define_source_table("s1_wide", CONFORMED_COLUMNS)
S2_LISTINGS = _define_source_table(
    "s2_masters_products", CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS
)
S2_ORDERS = _define_source_table(
    "s2_orders_customers",
    ORDER_COLUMNS | _ids("craftsman_id", "product_id") | CUSTOMER_COLUMNS,
)
S3_ORDERS = _define_source_table(
    "s3_orders", ORDER_COLUMNS | _ids("craftsman_id", "customer_id") | PRODUCT_COLUMNS
)
S3_CRAFTSMEN = _define_source_table("s3_craftsmans", CRAFTSMAN_COLUMNS)
S3_CUSTOMERS = _define_source_table("s3_customers", CUSTOMER_COLUMNS)
SITE_ORDERS = _define_source_table(
    "ext_products_orders",
    ORDER_COLUMNS | CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS | _ids("customer_id"),
)
SITE_CUSTOMERS = _define_source_table("ext_customers", CUSTOMER_COLUMNS)
SOURCE_TABLES = (
    S1_WIDE,
    S2_LISTINGS,
    S2_ORDERS,
    S3_ORDERS,
    S3_CRAFTSMEN,
    S3_CUSTOMERS,
    SITE_ORDERS,
    SITE_CUSTOMERS,
)

STAGED_ORDERS = _define_source_table("staged_orders", CONFORMED_COLUMNS)
QUARANTINE = Table(
    "quarantined_orders", CONFORMED_COLUMNS | {"missing_columns": "string"}
)

D_CRAFTSMAN = Table(
    "d_craftsman",
    CRAFTSMAN_COLUMNS | _LOAD_TIME_COLUMN,
    id="craftsman_id",
    key=("craftsman_name", "craftsman_email"),
    overwritten=("craftsman_address", "craftsman_birthday"),
    sorted_by="craftsman_name",
)
D_PRODUCT = Table(
    "d_product",
    PRODUCT_COLUMNS | _LOAD_TIME_COLUMN,
    id="product_id",
    key=("product_name", "product_description", "product_price"),
    overwritten=("product_type",),
    sorted_by="product_name",
)
D_CUSTOMER = Table(
    "d_customer",
    CUSTOMER_COLUMNS | _LOAD_TIME_COLUMN,
    id="customer_id",
    key=("customer_name", "customer_email"),
    overwritten=("customer_address", "customer_birthday"),
    sorted_by="customer_name",
)
F_ORDER = Table(
    "f_order",
    _ids("order_id", *DIMENSION_IDS) | ORDER_COLUMNS | _LOAD_TIME_COLUMN,
    id="order_id",
    key=(*DIMENSION_IDS, "order_created_date"),
    overwritten=("order_completion_date", "order_status"),
    optional=("order_completion_date",),
    dated_by="order_created_date",
    sorted_by="customer_id",
)
DIMENSIONS = (D_CRAFTSMAN, D_PRODUCT, D_CUSTOMER)
WAREHOUSE_TABLES = (*DIMENSIONS, F_ORDER)
DIMENSION_ATTRIBUTES = (*D_CRAFTSMAN.values, *D_PRODUCT.values, *D_CUSTOMER.values)

CUSTOMER_MART = Table(
    "customer_mart",
    {
        "id": "bigint",
        **CUSTOMER_COLUMNS,
        "customer_money": "decimal(15,2)",
        "platform_money": "bigint",
        "count_order": "bigint",
        "avg_price_order": "decimal(10,2)",
        "median_time_order_completed": "decimal(10,1)",
        "top_product_type": "string",
        "top_craftsman_id": "bigint",
        "count_order_created": "bigint",
        "count_order_in_progress": "bigint",
        "count_order_delivery": "bigint",
        "count_order_done": "bigint",
        "count_order_not_done": "bigint",
        "report_period": "string",
    },
    id="id",
    key=("customer_id",),
    optional=("median_time_order_completed",),
)
MONTHLY_MART = replace(
    CUSTOMER_MART,
    name="monthly_mart",
    key=("customer_id", "report_period"),
    dated_by="report_period",
    sorted_by="customer_id",
)
MARTS = (CUSTOMER_MART, MONTHLY_MART)


def get_refresh_log_table(mart: Table) -> Table:
    """Return a mart's refresh log table, which has one row per refresh with the latest load date processed."""
    return Table(
        f"{mart.name}_refresh_log", {"id": "bigint", "load_dttm": "date"}, id="id"
    )
