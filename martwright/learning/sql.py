"""Reference SQL for the rows each model scores and their actual outcomes. See :mod:`martwright.plans.sql`."""

PRODUCTS_TO_TYPE = """
SELECT product_id, product_type AS actual_type FROM d_product
WHERE product_type IS NULL OR load_dttm >= TIMESTAMP '2024-01-01'"""

ORDERS_TO_FORECAST = """
SELECT order_id, CASE WHEN order_status = 'done' AND order_completion_date >= order_created_date
                      THEN order_completion_date - order_created_date END::INT AS actual_days
FROM f_order SEMI JOIN d_product USING (product_id) WHERE order_created_date >= DATE '2024-07-01'"""

REPEAT_OUTCOMES = """
SELECT customer_id, count(*) FILTER (order_created_date < DATE '2024-06-01') AS past_orders,
       bool_or(order_created_date BETWEEN DATE '2024-06-01' AND DATE '2024-11-27') AS ordered_again
FROM f_order GROUP BY customer_id HAVING past_orders > 0"""

PLACES_TO_FILL = """
WITH past AS (SELECT * FROM f_order WHERE order_created_date < DATE '2024-07-01')
SELECT customer_id, unnest(generate_series(1, least(5, untried)))::INT AS place
FROM (SELECT customer_id, (SELECT count(DISTINCT craftsman_id) FROM past) - count(DISTINCT craftsman_id) AS untried
      FROM past GROUP BY customer_id)"""
