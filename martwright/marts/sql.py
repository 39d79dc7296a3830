"""Plain SQL equivalents of the mart jobs' results. See :mod:`martwright.plans.sql`."""

from martwright.plans.sql import (
    CHANGED_STAR,
    STAR,
    most_frequent_sql,
    monthly_measures_sql,
    status_counts_sql,
    total,
    valid_mart_rows_sql,
)


def monthly_rows_sql(orders_sql: str) -> str:
    """Build a query that aggregates the star join ``orders_sql`` by customer and month, including invalid rows."""
    return f"""
    WITH mart_orders AS ({orders_sql})
    SELECT m.*, top_product_type, top_craftsman_id
    FROM ({monthly_measures_sql("mart_orders")}) m
    JOIN ({most_frequent_sql("mart_orders", "customer_id", "craftsman_id")}) USING (customer_id)
    JOIN ({most_frequent_sql("mart_orders", "customer_id, report_period", "product_type")}) t
      ON t.customer_id = m.customer_id AND t.report_period IS NOT DISTINCT FROM m.report_period"""


def latest_month_rows_sql(
    measure_source: str, ranking_source: str, multiplier: str = "1"
) -> str:
    """Build a query for each customer's latest month in ``measure_source``, dropping invalid results.

    The top craftsman and product type are computed from ``ranking_source``.
    """
    return valid_mart_rows_sql(
        f"""
    SELECT * FROM ({monthly_measures_sql(f"({measure_source})", multiplier)})
    JOIN ({most_frequent_sql(f"({ranking_source})", "customer_id", "craftsman_id")}) USING (customer_id)
    JOIN ({most_frequent_sql(f"({ranking_source})", "customer_id", "product_type")}) USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY report_period DESC NULLS LAST) = 1"""
    )


MONTHLY_MART_ROWS = valid_mart_rows_sql(monthly_rows_sql(STAR))

_INITIAL_LOAD_ROWS = f"SELECT * FROM ({STAR}) WHERE changed_at > TIMESTAMP '1900-01-01'"
FIRST_CUSTOMER_MART = latest_month_rows_sql(_INITIAL_LOAD_ROWS, _INITIAL_LOAD_ROWS)

MART_DELTA = f"""
SELECT order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email, product_id,
       product_price, product_type, craftsman_id, days AS diff_order_date, order_status, report_period,
       order_load_dttm, customer_load_dttm, product_load_dttm, craftsman_load_dttm
FROM ({CHANGED_STAR})"""

REPLAYED_REFRESHES = f"""
WITH RECURSIVE star AS ({STAR}),
runs(number, run_time) AS (VALUES (1, TIMESTAMP '2021-12-31 12:00:00'), (2, TIMESTAMP '2024-11-15 12:00:00'),
                                  (3, TIMESTAMP '2024-11-30 12:00:00'), (4, TIMESTAMP '2024-12-01 12:00:00')),
seen AS (SELECT *, (SELECT max(changed_at) FROM star WHERE changed_at <= run_time) AS latest FROM runs),
log(number, run_time, watermark, logged_date, greatest_date) AS (
    SELECT 0, NULL::TIMESTAMP, NULL::DATE, NULL::DATE, DATE '1900-01-01'
    UNION ALL
    SELECT s.number, s.run_time, greatest_date, if(latest > greatest_date, latest, s.run_time)::DATE AS logged,
           greatest(greatest_date, logged)
    FROM log JOIN seen s ON s.number = log.number + 1)
SELECT l.run_time::DATE AS run_date, l.watermark, count(order_id) AS delta_rows,
       count(DISTINCT customer_id) AS delta_customers,
       count(*) FILTER (changed_at > earlier.watermark AND changed_at <= earlier.run_time) AS repeated_rows,
       l.logged_date
FROM log l JOIN log earlier ON earlier.number = l.number - 1
LEFT JOIN star ON changed_at > l.watermark AND changed_at <= l.run_time
GROUP BY ALL"""

MART_VIOLATIONS = f"""
SELECT customer_id, report_period, found[1] AS column_name, found[2] AS problem FROM (
    SELECT customer_id, report_period, unnest([
        ('customer_name', 'null', customer_name IS NULL), ('customer_address', 'null', customer_address IS NULL),
        ('customer_birthday', 'null', customer_birthday IS NULL), ('customer_email', 'null', customer_email IS NULL),
        ('customer_money', 'null', customer_money IS NULL), ('platform_money', 'null', platform_money IS NULL),
        ('avg_price_order', 'null', avg_price_order IS NULL), ('top_product_type', 'null', top_product_type IS NULL),
        ('report_period', 'null', report_period IS NULL),
        ('customer_money', 'overflow', abs(customer_money) >= {10**13}),
        ('avg_price_order', 'overflow', abs(avg_price_order) >= {10**8})]) AS found
    FROM ({monthly_rows_sql(STAR)}))
WHERE found[3]"""

LATE_CHANGES = f"""
SELECT report_period, count(*) AS count_order, count(*) FILTER (changed_at > since) AS touched_orders,
       count(DISTINCT customer_id) FILTER (changed_at > since) AS touched_customers,
       count(*) FILTER (order_load_dttm > since) AS by_order,
       count(*) FILTER (customer_load_dttm > since) AS by_customer,
       count(*) FILTER (product_load_dttm > since) AS by_product,
       count(*) FILTER (craftsman_load_dttm > since) AS by_craftsman,
       {total("CASE WHEN changed_at > since THEN product_price END")} AS touched_money
FROM (SELECT *, TIMESTAMP '2024-11-15' AS since FROM ({STAR}) WHERE order_created_date < DATE '2024-11-01')
GROUP BY report_period HAVING touched_orders > 0"""

CRAFTSMAN_MART_ROWS = f"""
WITH dated AS (SELECT * FROM ({STAR}) WHERE report_period IS NOT NULL),
typed AS (SELECT * FROM dated WHERE product_type IS NOT NULL)
SELECT craftsman_id, report_period, craftsman_name, {total("product_price")} AS order_money,
       round(order_money * 0.1)::BIGINT AS platform_money,
       (order_money - platform_money)::DECIMAL(38, 2) AS craftsman_money,
       count(*) AS count_order, count(DISTINCT customer_id) AS count_customer,
       quantile_cont(days, 0.5)::DECIMAL(10, 1) AS median_time_order_completed, top_product_type, {status_counts_sql()}
FROM dated
LEFT JOIN ({most_frequent_sql("typed", "craftsman_id, report_period", "product_type")}) USING (craftsman_id, report_period)
GROUP BY craftsman_id, report_period, craftsman_name, top_product_type"""

EXPORT_TOTALS = f"""
SELECT coalesce(report_period, 'unknown') AS report_period, count(*) AS count_order,
       count(DISTINCT customer_id) AS customers, count(DISTINCT craftsman_id) AS craftsmen,
       count(DISTINCT product_id) AS products, {total("product_price")} AS order_money,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM ({STAR}) GROUP BY ALL"""
