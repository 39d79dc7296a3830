"""Plain SQL equivalents of the audit jobs. See :mod:`martwright.plans.sql`."""

from martwright.model import D_PRODUCT, DIMENSIONS, SOURCE_TABLES, WAREHOUSE_TABLES
from martwright.plans.conform import SOURCES
from martwright.plans.sql import (
    CONFORMED_ROWS,
    FACT_KEY,
    HAS_OPEN_STATUS,
    HAS_UNKNOWN_STATUS,
    MONTH,
    ROWS_BY_SOURCE,
    STAR,
    WIDE_COLUMNS,
    dimension_lookup_sql,
    total,
)

_OUTCOME = "if(stored_rows > 0, 'conflict', 'multiple insert') AS outcome"
_SAME_ORDER_CONDITION = " AND ".join(
    f"s.{c} = r.{c}"
    for c in ("order_created_date", *(c for d in DIMENSIONS for c in d.key))
)

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count,
           '{column}' <> 'order_completion_date' AS mandatory
    FROM {table.name}""" for table in SOURCE_TABLES for column in table.columns)

JOIN_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT '{join_spec.lookup.name}' AS lookup_table, count(*) AS order_rows, count(*) FILTER (keyless) AS null_key_rows,
           count(*) FILTER (n = 0 AND NOT keyless) AS unmatched_rows, count(*) FILTER (n = 1) AS single_match_rows,
           count(*) FILTER (n > 1) AS multi_match_rows, coalesce(sum(n), 0)::BIGINT AS joined_rows
    FROM (SELECT {" OR ".join(f"{c} IS NULL" for c in join_spec.on)} AS keyless,
                 (SELECT count(*) FROM {join_spec.lookup.name} l
                  WHERE {" AND ".join(f"l.{c} = o.{c}" for c in join_spec.on)}) AS n
          FROM {source.orders.name} o)"""
    for source in SOURCES
    for join_spec in source.links
)

SOURCE_OVERLAP = f"""
SELECT sources, count(*) AS distinct_rows, sum(n)::BIGINT AS delivered_rows, sum(n - 1)::BIGINT AS removed_rows
FROM (SELECT string_agg(DISTINCT source, ',' ORDER BY source) AS sources, count(*) AS n
      FROM ({ROWS_BY_SOURCE}) GROUP BY {WIDE_COLUMNS})
GROUP BY sources"""

DIMENSION_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{d.name}' AS table_name, {d.key[0]} AS key_name, {d.key[1]} AS key_detail,
           {"product_price" if d == D_PRODUCT else "NULL"}::DECIMAL(15, 2) AS key_price, variants,
           coalesce(n, 0) AS stored_rows, {_OUTCOME}
    FROM (SELECT {", ".join(d.key)}, count(*) AS variants
          FROM (SELECT DISTINCT {", ".join(d.values)} FROM ({CONFORMED_ROWS})) GROUP BY ALL)
    LEFT JOIN (SELECT {", ".join(d.key)}, count(*) AS n FROM {d.name} GROUP BY ALL) USING ({", ".join(d.key)})
    WHERE variants > 1 AND {" AND ".join(f"{c} IS NOT NULL" for c in d.key)}"""
    for d in DIMENSIONS
)

DIMENSION_CHANGES = " UNION ALL ".join(
    f"""
    SELECT '{d.name}' AS table_name, {d.id} AS dimension_id, '{column}' AS column_name,
           s.{column}::VARCHAR AS old_value, r.{column}::VARCHAR AS new_value
    FROM {d.name} s JOIN (SELECT DISTINCT {", ".join(d.values)} FROM ({CONFORMED_ROWS})) r USING ({", ".join(d.key)})
    QUALIFY count(*) OVER (PARTITION BY {d.id}) = 1 AND old_value IS DISTINCT FROM new_value"""
    for d in DIMENSIONS
    for column in d.overwritten
)

ID_CROSSWALK = " UNION ".join(
    f"""
    SELECT source, '{d.entity}' AS entity, r.{d.id} AS source_id, s.{d.id} AS warehouse_id
    FROM ({ROWS_BY_SOURCE}) r LEFT JOIN {d.name} s USING ({", ".join(d.key)}) WHERE r.{d.id} IS NOT NULL"""
    for d in DIMENSIONS
)

FACT_CONFLICTS = f"""
SELECT c.*, coalesce(n, 0) AS stored_rows, {_OUTCOME}
FROM (SELECT {FACT_KEY}, count(*) AS candidates, count(DISTINCT source_order_id) AS source_orders,
             count(DISTINCT (order_status, order_completion_date)) AS states
      FROM ({dimension_lookup_sql(CONFORMED_ROWS)}) WHERE order_created_date IS NOT NULL GROUP BY ALL HAVING candidates > 1) c
LEFT JOIN (SELECT {FACT_KEY}, count(*) AS n FROM f_order GROUP BY ALL) USING ({FACT_KEY})"""

STATUS_TRANSITIONS = f"""
SELECT s.order_status AS stored_status, r.order_status AS delivered_status, count(DISTINCT s.order_id) AS orders,
       count(DISTINCT s.order_id) FILTER (s.order_completion_date IS NULL AND r.order_completion_date IS NOT NULL)
           AS newly_completed
FROM ({STAR}) s JOIN ({CONFORMED_ROWS}) r ON {_SAME_ORDER_CONDITION} GROUP BY ALL"""

RECONCILIATION = f"""
WITH star AS ({STAR}),
judged AS (
    SELECT r.*, EXISTS (FROM star s WHERE {_SAME_ORDER_CONDITION}) AS found,
           EXISTS (FROM star s WHERE {_SAME_ORDER_CONDITION} AND s.order_status IS NOT DISTINCT FROM r.order_status
                   AND s.order_completion_date IS NOT DISTINCT FROM r.order_completion_date) AS in_step
    FROM ({CONFORMED_ROWS}) r)
SELECT coalesce({MONTH}, 'unknown') AS report_period, count(*) AS delivered_rows,
       count(*) FILTER (in_step) AS in_step_rows, count(*) FILTER (found AND NOT in_step) AS stale_rows,
       count(*) FILTER (NOT found) AS missing_rows, {total("product_price")} AS delivered_money,
       {total("CASE WHEN NOT found THEN product_price END")} AS missing_money
FROM judged GROUP BY ALL"""

_NULL_KEY_CONDITIONS = {
    table: " OR ".join(f"{column} IS NULL" for column in table.key)
    for table in WAREHOUSE_TABLES
}
_DUPLICATE_KEY_CONDITIONS = {
    table: f"count(*) OVER (PARTITION BY {', '.join(table.key)}) > 1"
    for table in WAREHOUSE_TABLES
}
_CHECKS = (
    *(
        (t.name, "repeated_id", f"count(*) OVER (PARTITION BY {t.id}) > 1")
        for t in WAREHOUSE_TABLES
    ),
    *((t.name, "null_natural_key", _NULL_KEY_CONDITIONS[t]) for t in WAREHOUSE_TABLES),
    *(
        (
            t.name,
            "repeated_natural_key",
            f"NOT ({_NULL_KEY_CONDITIONS[t]}) AND {_DUPLICATE_KEY_CONDITIONS[t]}",
        )
        for t in WAREHOUSE_TABLES
    ),
    *(
        (d.name, "unused", f"{d.id} NOT IN (SELECT {d.id} FROM f_order)")
        for d in DIMENSIONS
    ),
    *(
        (
            "f_order",
            f"unknown_{d.entity}",
            f"{d.id} NOT IN (SELECT {d.id} FROM {d.name})",
        )
        for d in DIMENSIONS
    ),
)
INTEGRITY_FINDINGS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS row_count,
           count(*) FILTER (fails) AS violations
    FROM (SELECT {violation_condition} AS fails FROM {table})"""
    for table, check, violation_condition in _CHECKS
)

ORDER_PROBLEMS = " UNION ALL ".join(
    f"""
    SELECT order_id, '{problem}' AS problem, order_created_date, order_completion_date, order_status
    FROM f_order WHERE {condition}"""
    for problem, condition in {
        "unknown_status": HAS_UNKNOWN_STATUS,
        "undated": "order_created_date IS NULL",
        "done_without_completion": "order_status = 'done' AND order_completion_date IS NULL",
        "open_with_completion": f"{HAS_OPEN_STATUS} AND order_completion_date IS NOT NULL",
        "completed_before_created": "order_completion_date < order_created_date",
        "bad_price": "product_id NOT IN (SELECT product_id FROM d_product WHERE product_price > 0)",
    }.items()
)
