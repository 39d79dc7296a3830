"""Reference SQL for the results of the streams once all input is processed. See :mod:`martwright.plans.sql`."""

from martwright.loads.sql import latest_order_states, latest_dimension_values
from martwright.model import D_CUSTOMER
from martwright.plans.sql import (
    CONFORMED_SITE_ROWS,
    FACT_KEY,
    MOST_ADVANCED_FIRST,
    HAS_UNKNOWN_STATUS,
    SOURCE2_ROWS,
    quarantined_rows_sql,
)

QUARANTINED_ROWS = quarantined_rows_sql("FROM s1_wide")
STAGED_SITE_ROWS = CONFORMED_SITE_ROWS
STAGED_SOURCE2_ROWS = f"SELECT DISTINCT * FROM ({SOURCE2_ROWS})"

CURRENT_CUSTOMERS = f"""
SELECT s.customer_id AS stored_id, customer_name,
       if(w.customer_name IS NULL, s.customer_address, w.customer_address) AS customer_address,
       if(w.customer_name IS NULL, s.customer_birthday, w.customer_birthday) AS customer_birthday,
       customer_email, w.customer_name IS NOT NULL AS streamed
FROM d_customer s FULL JOIN ({latest_dimension_values(D_CUSTOMER, "FROM s1_wide")}) w USING (customer_name, customer_email)"""

CURRENT_FACTS = f"""
WITH states AS (
    SELECT 'kept' AS action, order_id AS stored_order_id, {FACT_KEY}, order_completion_date, order_status FROM f_order
    UNION ALL
    SELECT if(order_id IS NULL, 'inserted', 'updated'), order_id, w.*
    FROM ({latest_order_states("FROM s1_wide")}) w LEFT JOIN f_order USING ({FACT_KEY}))
SELECT * FROM states
QUALIFY row_number() OVER (PARTITION BY stored_order_id, {FACT_KEY} ORDER BY {MOST_ADVANCED_FIRST}, action) = 1"""

DAILY_LOAD_METRICS = f"""
SELECT load_dttm::DATE AS load_date, count(*) AS facts, count(*) FILTER (order_status = 'done') AS done_facts,
       count(*) FILTER ({HAS_UNKNOWN_STATUS}) AS unknown_status_facts,
       count(*) FILTER (load_dttm::DATE - order_created_date > 30) AS late_facts,
       max(load_dttm::DATE - order_created_date)::INT AS max_lag_days
FROM f_order GROUP BY ALL"""
