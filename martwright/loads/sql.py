"""Reference SQL for the results of the load jobs. See :mod:`martwright.plans.sql`."""

from martwright.marts.sql import MONTHLY_MART_ROWS
from martwright.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSION_ATTRIBUTES,
    DIMENSIONS,
    F_ORDER,
    WAREHOUSE_TABLES,
    Table,
)
from martwright.plans.sql import (
    COMPLETE_ROWS,
    CONFORMED_ROWS,
    CONFORMED_SITE_ROWS,
    FACT_KEY,
    MOST_ADVANCED_FIRST,
    IS_COMPLETE,
    dimension_lookup_sql,
    quarantined_rows_sql,
)

LOAD_TIME = "TIMESTAMP '2025-01-01 03:00:00'"

_ORDER_VALUES = "order_created_date, order_completion_date, order_status"
_DIMENSION_VALUES = ", ".join(DIMENSION_ATTRIBUTES)


def merge_sql(table: Table, source_sql: str, target: str | None = None) -> str:
    """Build a query for the table's contents after a merge, with ``action`` and ``stored_id`` columns."""
    merge_key = ", ".join(table.key)
    target = target or table.name
    new_values = ", ".join(
        f"max({column}) AS new_{column}" for column in table.overwritten
    )
    merged_values = ", ".join(
        f"if(n = 1, new_{c}, {c}) AS {c}" if c in table.overwritten else c
        for c in table.values
    )
    used_ids = (
        f"SELECT {table.id} FROM {target} UNION ALL SELECT {table.id} FROM f_order"
    )
    return f"""
    SELECT CASE WHEN n = 1 THEN 'updated' WHEN n > 1 THEN 'conflict' ELSE 'kept' END AS action,
           {table.id} AS stored_id, {table.id}, {merged_values}, if(n = 1, {LOAD_TIME}, load_dttm) AS load_dttm
    FROM {target} LEFT JOIN (SELECT {merge_key}, count(*) AS n, {new_values} FROM ({source_sql}) GROUP BY ALL) USING ({merge_key})
    UNION ALL
    SELECT 'inserted', NULL, (SELECT coalesce(max({table.id}), 0) FROM ({used_ids})) + row_number() OVER (),
           {", ".join(table.values)}, {LOAD_TIME}
    FROM ({source_sql}) ANTI JOIN {target} USING ({merge_key})"""


def load_ctes(source_sql: str, target_template: str = "{}") -> str:
    """Build a ``new_<table>`` CTE for each warehouse table after loading the conformed rows from ``source_sql``."""
    incoming = {
        dimension: _distinct_members(dimension, "FROM delivery")
        for dimension in DIMENSIONS
    }
    incoming[F_ORDER] = dimension_lookup_sql("FROM delivery", prefix="new_")
    ctes = (
        f"new_{t.name} AS MATERIALIZED ({merge_sql(t, incoming[t], target_template.format(t.name))})"
        for t in WAREHOUSE_TABLES
    )
    return f"delivery AS ({source_sql}), {', '.join(ctes)}"


def aggregate_per_table(aggregates: str) -> str:
    """Build a query that returns one row of ``aggregates`` for each warehouse table from :func:`load_ctes`."""
    return " UNION ALL ".join(
        f"SELECT '{t.name}' AS table_name, {aggregates} FROM new_{t.name}"
        for t in WAREHOUSE_TABLES
    )


def latest_dimension_values(dimension: Table, source_sql: str) -> str:
    """Build a query over conformed rows for the attributes from the latest order of each non-null natural key."""
    order_by = ", ".join(
        f"{c} DESC NULLS LAST"
        for c in ("order_created_date", "order_id", *dimension.overwritten)
    )
    return f"""
    SELECT {", ".join(dimension.values)} FROM ({source_sql}) WHERE {" AND ".join(f"{c} IS NOT NULL" for c in dimension.key)}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(dimension.key)} ORDER BY {order_by}) = 1"""


def latest_order_states(source_sql: str) -> str:
    """Build a query over conformed rows for the most advanced state per fact key, using the lowest surrogate keys."""
    return f"""
    WITH {_MIN_ID_CTES}
    SELECT * EXCLUDE (source_order_id) FROM ({dimension_lookup_sql(source_sql, prefix="lowest_")}) WHERE order_created_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY {MOST_ADVANCED_FIRST}) = 1"""


def _distinct_members(dimension: Table, source_sql: str) -> str:
    return f"SELECT DISTINCT {', '.join(dimension.values)} FROM ({source_sql})"


def _single_dimension_merge_sql(dimension: Table) -> str:
    return f"SELECT * EXCLUDE ({dimension.id}) FROM ({merge_sql(dimension, _distinct_members(dimension, CONFORMED_ROWS))})"


_MIN_ID_CTES = ", ".join(
    f"lowest_{d.name} AS (SELECT {', '.join(d.key)}, min({d.id}) AS {d.id} FROM {d.name} GROUP BY ALL)"
    for d in DIMENSIONS
)
_FACTS_WITH_DIMENSIONS = f"""
{_ORDER_VALUES}, f.load_dttm, {_DIMENSION_VALUES}
FROM new_f_order f LEFT JOIN new_d_craftsman USING (craftsman_id) LEFT JOIN new_d_product USING (product_id)
LEFT JOIN new_d_customer USING (customer_id)"""

STAGED_ROWS = CONFORMED_ROWS
QUARANTINED_ROWS = quarantined_rows_sql(CONFORMED_ROWS)

_FILL_FROM_WAREHOUSE = ", ".join(
    f"""
    coalesce(q.{column}, (SELECT if(count(DISTINCT {column}) = 1, max({column}), NULL) FROM {d.name} s
                          WHERE {" AND ".join(f"s.{c} = q.{c}" for c in d.key)})) AS {column}"""
    for d in DIMENSIONS
    for column in d.overwritten
)
REPAIRED_ROWS = f"""
SELECT * RENAME (missing_columns AS repaired_columns)
FROM (SELECT * REPLACE ({_FILL_FROM_WAREHOUSE}) FROM ({QUARANTINED_ROWS}) q) WHERE {IS_COMPLETE}"""

MERGED_CRAFTSMEN = _single_dimension_merge_sql(D_CRAFTSMAN)
MERGED_PRODUCTS = _single_dimension_merge_sql(D_PRODUCT)
MERGED_CUSTOMERS = _single_dimension_merge_sql(D_CUSTOMER)

UPSERTED_CUSTOMERS = f"""
SELECT CASE WHEN s.customer_id IS NULL THEN 'inserted' WHEN w.customer_name IS NULL THEN 'kept'
            WHEN s.customer_address IS DISTINCT FROM w.customer_address
              OR s.customer_birthday IS DISTINCT FROM w.customer_birthday THEN 'updated' ELSE 'unchanged' END AS action,
       s.customer_id AS stored_id, customer_name,
       if(action = 'kept', s.customer_address, w.customer_address) AS customer_address,
       if(action = 'kept', s.customer_birthday, w.customer_birthday) AS customer_birthday, customer_email,
       if(action IN ('inserted', 'updated'), {LOAD_TIME}, load_dttm) AS load_dttm
FROM d_customer s FULL JOIN ({latest_dimension_values(D_CUSTOMER, CONFORMED_ROWS)}) w USING (customer_name, customer_email)"""

NEW_CUSTOMER_IDS = f"""
SELECT (SELECT coalesce(max(customer_id), 0) FROM d_customer)
       + row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id, customer_name, customer_email
FROM (SELECT customer_name, customer_email FROM ({CONFORMED_ROWS})
      EXCEPT SELECT customer_name, customer_email FROM d_customer)
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL"""

LOOKED_UP_FACTS = f"""
SELECT *, product_id IS NOT NULL AND craftsman_id IS NOT NULL AND customer_id IS NOT NULL AS resolved
FROM ({dimension_lookup_sql(CONFORMED_ROWS, "LEFT JOIN")})"""

MERGED_FACTS = f"""
SELECT * EXCLUDE (order_id) RENAME (stored_id AS stored_order_id) FROM ({merge_sql(F_ORDER, dimension_lookup_sql(CONFORMED_ROWS))})"""

CHANGED_FACTS = f"""
SELECT if(order_id IS NULL, 'inserted', 'updated') AS action, order_id AS stored_order_id, w.*, {LOAD_TIME} AS load_dttm
FROM ({latest_order_states(CONFORMED_ROWS)}) w LEFT JOIN f_order f USING ({FACT_KEY})
WHERE order_id IS NULL OR f.order_status IS DISTINCT FROM w.order_status
   OR f.order_completion_date IS DISTINCT FROM w.order_completion_date"""

LOADED_FACTS = f"WITH {load_ctes(CONFORMED_ROWS)} SELECT f.action, f.stored_id AS stored_order_id, {_FACTS_WITH_DIMENSIONS}"
FIRST_FACTS = f"WITH {load_ctes(CONFORMED_ROWS, '(FROM {} LIMIT 0)')} SELECT {_FACTS_WITH_DIMENSIONS}"

_ACTION_COUNTS = ", ".join(
    f"count(*) FILTER (action = '{a}') AS {a}"
    for a in ("inserted", "updated", "conflict", "kept")
)
ONBOARDING_COUNTS = (
    f"WITH {load_ctes(CONFORMED_SITE_ROWS)} {aggregate_per_table(_ACTION_COUNTS)}"
)

ATOMIC_LOAD_COUNTS = f"""
WITH {load_ctes(CONFORMED_ROWS)}
SELECT table_name, conflict AS conflict_rows, inserted AS pending_inserts, sum(conflict) OVER () = 0 AS published,
       updated + conflict + kept + if(published, inserted, 0) AS row_count
FROM ({aggregate_per_table(_ACTION_COUNTS)})"""

DEDUPLICATED_ORDERS = f"""
WITH delivery AS ({COMPLETE_ROWS}), {_MIN_ID_CTES},
winners AS (
    SELECT {_ORDER_VALUES}, {", ".join(column for d in DIMENSIONS for column in d.key)} FROM delivery
    QUALIFY row_number() OVER (
        PARTITION BY order_created_date, {", ".join(column for d in DIMENSIONS for column in d.key)}
        ORDER BY {MOST_ADVANCED_FIRST}) = 1)
SELECT {_ORDER_VALUES}, {_DIMENSION_VALUES}, coalesce(n, 0) AS stored_rows
FROM winners
{" ".join(f"JOIN ({latest_dimension_values(d, 'FROM delivery')}) USING ({', '.join(d.key)})" for d in DIMENSIONS)}
{" ".join(f"LEFT JOIN lowest_{d.name} USING ({', '.join(d.key)})" for d in DIMENSIONS)}
LEFT JOIN (SELECT {FACT_KEY}, count(*) AS n FROM f_order GROUP BY ALL) USING ({FACT_KEY})"""

MART_AFTER_VALIDATED_LOAD = f"""
WITH {load_ctes(COMPLETE_ROWS)}
SELECT stored_id AS stored_customer_id, m.* EXCLUDE (customer_id, top_craftsman_id)
FROM (WITH {", ".join(f"{t.name} AS (SELECT * EXCLUDE (action, stored_id) FROM new_{t.name})" for t in WAREHOUSE_TABLES)}
      {MONTHLY_MART_ROWS}) m
JOIN new_d_customer USING (customer_id)"""
