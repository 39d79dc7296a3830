"""Plain SQL equivalents of the identity resolution jobs. See :mod:`martwright.plans.sql`."""

from martwright.plans.sql import normalize_text_sql

CUSTOMER_GROUPS = f"""
WITH RECURSIVE traits AS (
    SELECT customer_id, {normalize_text_sql("customer_email")} AS email, {normalize_text_sql("customer_name")} AS name, customer_birthday
    FROM d_customer),
links(one, other) AS (
    SELECT a.customer_id, b.customer_id FROM traits a JOIN traits b USING (email)
    UNION SELECT a.customer_id, b.customer_id FROM traits a JOIN traits b USING (name, customer_birthday)),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM d_customer
    UNION SELECT customer_id, other FROM reach JOIN links ON one = reached)
SELECT customer_id, min(reached) AS master_customer_id, count(*) AS group_size FROM reach GROUP BY customer_id"""

REKEYED_FACTS = f"""
SELECT order_id, product_id, craftsman_id, master AS customer_id, f.customer_id AS former_customer_id,
       order_created_date, order_completion_date, order_status, count(*) OVER same_key AS merged_rows
FROM (SELECT *, coalesce(master_customer_id, customer_id) AS master
      FROM f_order LEFT JOIN ({CUSTOMER_GROUPS}) USING (customer_id)) f
WINDOW same_key AS (
    PARTITION BY product_id, craftsman_id, master, order_created_date, if(order_created_date IS NULL, order_id, 0))
QUALIFY row_number() OVER (same_key ORDER BY load_dttm DESC, order_id DESC) = 1"""

SITE_OVERLAP = " UNION ALL ".join(
    f"""
    SELECT '{role}' AS role, person_name, person_email,
           CASE WHEN by_key IS NOT NULL THEN 'exact' WHEN by_email IS NOT NULL THEN 'email'
                ELSE 'new' END AS match_kind,
           coalesce(by_key, by_email) AS warehouse_id
    FROM (SELECT *,
                 (SELECT min({role}_id) FROM d_{role}
                  WHERE {role}_name = person_name AND {role}_email = person_email) AS by_key,
                 (SELECT min({role}_id) FROM d_{role}
                  WHERE {normalize_text_sql(f"{role}_email")} = {normalize_text_sql("person_email")}) AS by_email
          FROM (SELECT DISTINCT {role}_name AS person_name, {role}_email AS person_email FROM {table})
          WHERE person_name IS NOT NULL AND person_email IS NOT NULL)"""
    for role, table in {
        "customer": "ext_customers",
        "craftsman": "ext_products_orders",
    }.items()
)
