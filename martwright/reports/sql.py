"""Plain SQL equivalents of the reports. See :mod:`martwright.plans.sql`."""

from martwright.plans.sql import (
    HAS_OPEN_STATUS,
    PRICED_ORDERS,
    STAR,
    most_frequent_sql,
    total,
)

_ROLLUP_LEVEL = """
CASE grouping(report_year, report_period, product_type) WHEN 0 THEN 'type' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
     ELSE 'total' END"""

REVENUE_ROLLUP = f"""
SELECT {_ROLLUP_LEVEL} AS level, report_year, report_period, product_type, count(*) AS count_order,
       count(DISTINCT customer_id) AS count_customer, {total("product_price")} AS order_money,
       round(order_money * 0.1)::BIGINT AS platform_money
FROM (SELECT *, year(order_created_date)::INT AS report_year FROM ({PRICED_ORDERS}))
GROUP BY ROLLUP (report_year, report_period, product_type)"""

TOP_CRAFTSMEN = f"""
SELECT report_period, product_type,
       row_number() OVER (market ORDER BY sum(product_price) DESC, craftsman_id)::INT AS place,
       craftsman_id, craftsman_name, {total("product_price")} AS order_money, count(*) AS count_order,
       sum(product_price)::DOUBLE / (sum(sum(product_price)) OVER market)::DOUBLE AS money_share
FROM ({PRICED_ORDERS}) JOIN d_craftsman USING (craftsman_id)
WHERE order_status = 'done' AND product_type IS NOT NULL AND product_price > 0
GROUP BY report_period, product_type, craftsman_id, craftsman_name
WINDOW market AS (PARTITION BY report_period, product_type) QUALIFY place <= 10"""

PRICE_STEPS = """
WITH members AS (
    SELECT *, min(product_id) OVER (PARTITION BY product_name, product_description) AS family_id
    FROM d_product WHERE product_name IS NOT NULL AND product_description IS NOT NULL)
SELECT family_id, (row_number() OVER steps)::INT AS step, product_name, product_price,
       lag(product_price) OVER steps AS previous_price,
       (product_price - previous_price)::DECIMAL(38, 2) AS price_change,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date, count(*) AS count_order
FROM members JOIN f_order USING (product_id) WHERE product_price IS NOT NULL AND order_created_date IS NOT NULL
GROUP BY family_id, product_name, product_price
WINDOW steps AS (PARTITION BY family_id ORDER BY min(order_created_date), product_price)
QUALIFY count(*) OVER (PARTITION BY family_id) > 1"""

DAILY_BACKLOG = f"""
WITH priced AS ({PRICED_ORDERS}),
calendar AS (
    SELECT unnest(generate_series(min(order_created_date), max(order_created_date), INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM priced)
SELECT backlog_date, product_type, count(*) AS open_orders, {total("product_price")} AS open_money
FROM calendar JOIN priced ON order_created_date <= backlog_date
WHERE order_completion_date > backlog_date OR order_completion_date IS NULL AND {HAS_OPEN_STATUS}
GROUP BY ALL"""

TYPE_AFFINITY = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_type) AS holding
    FROM (SELECT DISTINCT customer_id, report_period, product_type FROM ({PRICED_ORDERS}))
    WHERE product_type IS NOT NULL)
SELECT a.product_type AS type_a, b.product_type AS type_b, count(*) AS baskets_both,
       a.holding AS baskets_a, b.holding AS baskets_b,
       count(*) * (SELECT count(DISTINCT (customer_id, report_period)) FROM items) / (a.holding * b.holding) AS lift
FROM items a JOIN items b USING (customer_id, report_period) WHERE a.product_type < b.product_type
GROUP BY type_a, type_b, a.holding, b.holding"""

CUSTOMER_FAVOURITES = f"""
WITH star AS ({STAR}), typed AS (SELECT * FROM star WHERE product_type IS NOT NULL)
SELECT customer_id, count(*) AS count_order, top_product_type, coalesce(product_type_orders, 0) AS top_type_orders,
       top_craftsman_id, craftsman_id_orders AS top_craftsman_orders, count(DISTINCT craftsman_id) AS count_craftsman,
       last(order_id ORDER BY order_load_dttm, order_id) AS latest_order_id,
       last(order_status ORDER BY order_load_dttm, order_id) AS latest_order_status
FROM star JOIN ({most_frequent_sql("star", "customer_id", "craftsman_id")}) USING (customer_id)
LEFT JOIN ({most_frequent_sql("typed", "customer_id", "product_type")}) USING (customer_id)
GROUP BY ALL"""

BUYING_ACTIVITY = f"""
SELECT customer_id, (DATE '2024-12-01' - max(order_created_date))::INT AS recency_days, count(*) AS count_order,
       {total("product_price")} AS customer_money
FROM ({PRICED_ORDERS}) WHERE order_created_date < DATE '2024-12-01' GROUP BY customer_id"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY count_order) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY customer_money) - 1) // count(*) OVER ())::INT AS money_score
FROM ({BUYING_ACTIVITY}) SEMI JOIN d_customer USING (customer_id)"""

COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(order_created_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM ({PRICED_ORDERS})),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort),
cells AS (
    SELECT strftime(cohort, '%Y-%m') AS cohort_period,
           date_diff('month', cohort, order_created_date)::INT AS months_since,
           cohort_size, count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
           {total("product_price")} AS order_money
    FROM placed JOIN sizes USING (cohort) GROUP BY cohort_period, months_since, cohort_size)
SELECT *, sum(order_money) OVER (PARTITION BY cohort_period ORDER BY months_since) AS cumulative_money FROM cells"""

REORDER_INTERVALS = """
SELECT customer_id, count(*) AS order_days, quantile_cont(gap, 0.5)::DECIMAL(10, 1) AS median_gap_days,
       max(gap)::INT AS longest_gap_days, (DATE '2024-12-01' - max(order_created_date))::INT AS silent_days,
       silent_days > longest_gap_days AS lapsed
FROM (SELECT *, order_created_date - lag(order_created_date) OVER by_day AS gap
      FROM (SELECT DISTINCT customer_id, order_created_date FROM f_order WHERE order_created_date < DATE '2024-12-01')
      WINDOW by_day AS (PARTITION BY customer_id ORDER BY order_created_date))
GROUP BY customer_id HAVING order_days > 1"""

BIRTHDAY_AUDIENCE = f"""
WITH recent AS (
    SELECT * FROM ({PRICED_ORDERS})
    WHERE order_status = 'done' AND order_created_date BETWEEN DATE '2023-12-01' AND DATE '2024-11-30'),
typed AS (SELECT * FROM recent WHERE product_type IS NOT NULL),
born AS (SELECT *, month(customer_birthday) AS m, day(customer_birthday) AS d FROM d_customer)
SELECT customer_id, customer_name, customer_email,
       make_date(if(m = 12, 2024, 2025), m, if(m = 2, least(d, 28), d)) AS next_birthday,
       (if(m = 12, 2024, 2025) - year(customer_birthday))::INT AS turning_age,
       count(*) AS recent_orders, top_product_type
FROM born JOIN recent USING (customer_id)
LEFT JOIN ({most_frequent_sql("typed", "customer_id", "product_type")}) USING (customer_id)
WHERE m IN (12, 1, 2) AND customer_birthday < DATE '2024-12-01' AND trim(customer_email, ' ') <> ''
GROUP BY ALL"""

COMPLETION_QUANTILES = f"""
SELECT year(order_created_date)::INT AS report_year, product_type, count(*) AS count_order,
       {", ".join(f"list_sort(list(days))[({p} * count(*) + 99) // 100] AS p{p}_days" for p in (50, 90, 99))}
FROM (SELECT *, (order_completion_date - order_created_date)::INT AS days FROM ({PRICED_ORDERS}))
WHERE days IS NOT NULL GROUP BY ALL"""

HEAVY_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {entity}_id AS entity_id, count(*) AS approx_orders,
           (sum(count(*)) OVER ())::BIGINT AS total_orders
    FROM f_order GROUP BY {entity}_id QUALIFY 500 * approx_orders >= total_orders"""
    for entity in ("customer", "craftsman", "product")
)
