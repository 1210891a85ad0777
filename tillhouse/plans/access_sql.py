"""Expected results of the access control jobs, expressed in DuckDB SQL."""

from tillhouse.plans.inputs_sql import AMOUNT, DATA_LINES, LINES
from tillhouse.plans.marts_sql import GOLD_SALES

_ADMINS = "(SELECT principal FROM group_members WHERE group_name = 'admin')"


def _secured_view_sql(table: str, row_filter: str = "true") -> str:
    return f"""
SELECT * REPLACE (CASE WHEN reader IN {_ADMINS} THEN ssn ELSE '***-**-****' END AS ssn)
FROM (SELECT unnest(['ops_admin', 'analyst_01']) AS reader, * FROM {table})
WHERE reader IN {_ADMINS} OR {row_filter}"""


EFFECTIVE_PRIVILEGES = f"""
WITH everyone AS (
    SELECT DISTINCT principal, unnest((SELECT list(layer_name) FROM layer_grants)) AS layer_name FROM group_members),
held AS (
    SELECT principal, layer_name, list_sort(list(DISTINCT privilege_name)) AS names
    FROM group_members JOIN layer_grants USING (group_name) GROUP BY ALL)
SELECT principal, layer_name, coalesce(names, []) AS privileges,
       coalesce(list_contains(names, 'ALL PRIVILEGES') OR list_has_all(names, ['USE CATALOG', 'USE SCHEMA', 'SELECT']),
                false) AS can_read,
       principal IN {_ADMINS} AS is_admin
FROM everyone LEFT JOIN held USING (principal, layer_name)"""

ACCESS_BY_PRINCIPAL = f"""
WITH stored AS (
    SELECT 'bronze_customers' AS table_name, ssn, true AS is_open FROM customers_raw
    UNION ALL SELECT 'bronze_invoices', NULL, true FROM invoices_raw
    UNION ALL SELECT 'silver_customers', ssn, true FROM customer_versions
    UNION ALL SELECT 'silver_invoices', NULL, true FROM {LINES}
    UNION ALL SELECT 'gold_sales', ssn, country = 'United States' FROM ({GOLD_SALES})),
seen AS (
    SELECT table_name, is_admin, if(is_admin OR table_name LIKE '%invoices', ssn, '***-**-****') AS shown
    FROM (SELECT *, unnest([true, false]) AS is_admin FROM stored) WHERE is_admin OR is_open),
counts AS (
    SELECT table_name, is_admin, count(*) AS n, count(*) FILTER (shown = '***-**-****') AS masked,
           count(DISTINCT nullif(shown, '***-**-****')) AS clear
    FROM seen GROUP BY ALL),
everyone AS (
    SELECT DISTINCT principal, principal IN {_ADMINS} AS is_admin,
           unnest(['bronze_customers', 'bronze_invoices', 'silver_customers', 'silver_invoices', 'gold_sales'])
           AS table_name
    FROM group_members)
SELECT everyone.principal, table_name, coalesce(can_read, false) AS allowed,
       if(allowed, coalesce(n, 0), NULL) AS row_count, if(allowed, coalesce(masked, 0), NULL) AS masked_rows,
       if(allowed, coalesce(clear, 0), NULL) AS clear_ssns
FROM everyone LEFT JOIN counts USING (table_name, is_admin)
LEFT JOIN ({EFFECTIVE_PRIVILEGES}) held
ON held.principal = everyone.principal AND layer_name = split_part(table_name, '_', 1)"""

MASKED_BRONZE_CUSTOMERS = _secured_view_sql(
    "(SELECT * EXCLUDE (rescued_data) FROM customers_raw)"
)

MASKED_DIMENSION = _secured_view_sql("customer_versions")

MASKED_AND_FILTERED_GOLD = _secured_view_sql(
    f"({GOLD_SALES})", "country = 'United States'"
)

YEARLY_SALES_BY_READER = f"""
SELECT principal, invoice_year, count(*) AS lines, count(DISTINCT country) AS countries,
       count(DISTINCT customer_id) AS customers, {AMOUNT}::DOUBLE AS amount
FROM (SELECT unnest((SELECT list(DISTINCT principal) FROM group_members)) AS principal, * FROM {LINES})
WHERE principal IN {_ADMINS} OR country = 'United States'
GROUP BY ALL"""

_SSN_PATTERN = "'[0-9]{3}-[0-9]{2}-[0-9]{4}'"
_NORMALIZED_COLUMN_NAME = r"""regexp_replace(trim(regexp_replace(name, '[^a-z0-9]+', '_', 'g'), '_'),
    '^(rescued_data|file_name|modified_at|load_time)$', '\1_')"""
SSN_EXPOSURE = f"""
WITH cells AS (
    SELECT line_id, unnest([file_name] || fields) AS field,
           unnest(['file_name'] || [{_NORMALIZED_COLUMN_NAME} FOR name IN header]) AS name
    FROM (SELECT *, row_number() OVER () AS line_id FROM {DATA_LINES} WHERE feed = 'customers'))
SELECT coalesce(nullif(name, 'customerid'), 'rescued_data') AS column_name, count(DISTINCT line_id) AS ssn_rows,
       column_name NOT IN ('customername', 'email', 'ip_address', 'gender', 'file_name') AS masked
FROM cells WHERE regexp_matches(field, {_SSN_PATTERN}) GROUP BY column_name"""
