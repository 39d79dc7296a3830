"""Shared fragments of the reference SQL that defines each job's expected results.

Each job package has an ``sql`` module with unoptimized DuckDB queries for what its jobs return on the
dates in :mod:`martwright.schedule`. Tests compare job output against these queries. No job runs this SQL,
and it omits columns whose values are unspecified, such as generated ids.
"""

from martwright.functions.orders import STATUS_COUNTS
from martwright.model import CONFORMED_COLUMNS, CUSTOMER_MART, STAGED_ORDERS

WIDE_COLUMNS = ", ".join(CONFORMED_COLUMNS)

SOURCE2_ROWS = f"""
SELECT {WIDE_COLUMNS} FROM s2_orders_customers JOIN s2_masters_products USING (product_id, craftsman_id)"""
SOURCE3_ROWS = f"""
SELECT {WIDE_COLUMNS} FROM s3_orders JOIN s3_craftsmans USING (craftsman_id) JOIN s3_customers USING (customer_id)"""
SITE_ROWS = f"SELECT {WIDE_COLUMNS} FROM ext_products_orders JOIN ext_customers USING (customer_id)"
ROWS_BY_SOURCE = f"""
SELECT 'source1' AS source, {WIDE_COLUMNS} FROM s1_wide
UNION ALL SELECT 'source2', * FROM ({SOURCE2_ROWS})
UNION ALL SELECT 'source3', * FROM ({SOURCE3_ROWS})
UNION ALL SELECT 'external', * FROM ({SITE_ROWS})"""
CONFORMED_ROWS = f"SELECT DISTINCT {WIDE_COLUMNS} FROM ({ROWS_BY_SOURCE})"
CONFORMED_SITE_ROWS = f"SELECT DISTINCT * FROM ({SITE_ROWS})"

IS_COMPLETE = " AND ".join(
    f"{column} IS NOT NULL" for column in STAGED_ORDERS.mandatory
)
COMPLETE_ROWS = f"SELECT * FROM ({CONFORMED_ROWS}) WHERE {IS_COMPLETE}"

FACT_KEY = "product_id, craftsman_id, customer_id, order_created_date"
MONTH = "strftime(order_created_date, '%Y-%m')"
STATUS_RANK = """
CASE WHEN order_status IS NULL THEN 0 WHEN order_status = 'created' THEN 1 WHEN order_status = 'in progress' THEN 2
     WHEN order_status = 'delivery' THEN 3 ELSE 4 END"""
MOST_ADVANCED_FIRST = f"{STATUS_RANK} DESC, order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST"
HAS_OPEN_STATUS = "order_status IN ('created', 'in progress', 'delivery')"
HAS_UNKNOWN_STATUS = "coalesce(order_status NOT IN ('created', 'in progress', 'delivery', 'done', 'not done'), true)"

PRICED_ORDERS = f"""
SELECT f.*, product_type, product_price, {MONTH} AS report_period
FROM f_order f JOIN d_product USING (product_id) WHERE order_created_date IS NOT NULL"""

STAR = f"""
SELECT f.* EXCLUDE (load_dttm), c.* EXCLUDE (craftsman_id, load_dttm), p.* EXCLUDE (product_id, load_dttm),
       u.* EXCLUDE (customer_id, load_dttm), {MONTH} AS report_period,
       (order_completion_date - order_created_date)::INT AS days,
       f.load_dttm AS order_load_dttm, u.load_dttm AS customer_load_dttm,
       p.load_dttm AS product_load_dttm, c.load_dttm AS craftsman_load_dttm,
       greatest(f.load_dttm, c.load_dttm, p.load_dttm, u.load_dttm) AS changed_at
FROM f_order f JOIN d_craftsman c USING (craftsman_id) JOIN d_product p USING (product_id)
JOIN d_customer u USING (customer_id)"""
CHANGED_STAR = f"SELECT * FROM ({STAR}) WHERE changed_at > TIMESTAMP '2024-11-15'"


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"


def normalize_text_sql(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"


def status_counts_sql(multiplier: str = "1") -> str:
    return ", ".join(
        f"count(*) FILTER (order_status = '{status}') * {multiplier} AS {column}"
        for column, status in STATUS_COUNTS.items()
    )


def quarantined_rows_sql(query: str) -> str:
    """Build SQL for the distinct rows of ``query`` that fail the null check, with their missing columns."""
    missing_column_exprs = ", ".join(
        f"CASE WHEN {column} IS NULL THEN '{column}' END"
        for column in sorted(STAGED_ORDERS.mandatory)
    )
    return f"SELECT DISTINCT *, concat_ws(',', {missing_column_exprs}) AS missing_columns FROM ({query}) WHERE NOT ({IS_COMPLETE})"


def dimension_lookup_sql(query: str, join_type: str = "JOIN", prefix: str = "") -> str:
    """Build SQL that looks up ids for the wide rows of ``query`` in the ``<prefix>d_*`` dimension tables."""
    return f"""
    SELECT r.order_id AS source_order_id, p.product_id, c.craftsman_id, u.customer_id,
           order_created_date, order_completion_date, order_status
    FROM ({query}) r
    {join_type} {prefix}d_craftsman c USING (craftsman_name, craftsman_email)
    {join_type} {prefix}d_product p USING (product_name, product_description, product_price)
    {join_type} {prefix}d_customer u USING (customer_name, customer_email)"""


def most_frequent_sql(orders: str, group_by: str, column: str) -> str:
    """Build SQL for each group's most frequent value as ``top_<column>`` and its count as ``<column>_orders``."""
    return f"""
    SELECT {group_by}, {column} AS top_{column}, count(*) AS {column}_orders FROM {orders} GROUP BY {group_by}, {column}
    QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, {column} NULLS LAST) = 1"""


def monthly_measures_sql(orders: str, multiplier: str = "1") -> str:
    """Build SQL for the mart measures per customer and month, before casting. The mean is rounded to whole cents."""
    total_cents = "sum((product_price::DECIMAL(30, 2) * 100)::HUGEINT)"
    mean_cents = f"sign({total_cents}) * ((2 * abs({total_cents}) + count(product_price)) // (2 * count(product_price)))"
    return f"""
    SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, report_period,
           sum(product_price) * {multiplier} AS customer_money,
           round(sum(product_price) * {multiplier} * 0.1) AS platform_money,
           count(*) * {multiplier} AS count_order,
           ({mean_cents})::DECIMAL(30, 0) * 0.01 AS avg_price_order,
           quantile_cont(days, 0.5) AS median_time_order_completed, {status_counts_sql(multiplier)}
    FROM {orders} GROUP BY ALL"""


def valid_mart_rows_sql(query: str) -> str:
    """Build SQL for the rows of ``query`` that satisfy the mart's constraints, cast to its schema without the id."""
    select_list = ", ".join(
        f"{column}::{CUSTOMER_MART.columns[column]} AS {column}"
        for column in CUSTOMER_MART.values
    )
    not_null_check = " AND ".join(
        f"r.{column} IS NOT NULL"
        for column in CUSTOMER_MART.mandatory
        if column != "id"
    )
    range_check = (
        f"abs(r.customer_money) < {10**13} AND abs(r.avg_price_order) < {10**8}"
    )
    return f"SELECT {select_list} FROM ({query}) r WHERE {not_null_check} AND {range_check}"
