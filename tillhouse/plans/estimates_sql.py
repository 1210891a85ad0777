"""Exact reference values for the approximate metrics, in DuckDB SQL. Only ``HEAVY_KEYS`` must match exactly."""

from tillhouse.plans.inputs_sql import AMOUNT_OR_ZERO, DATED_LINES, LINES, PURCHASES

ACTIVE_CUSTOMERS = f"""
SELECT grouping(country, month_start)::INT AS level, country, month_start, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices
FROM {DATED_LINES} GROUP BY CUBE (country, month_start) HAVING count(*) > 0"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH visits AS (SELECT DISTINCT customer_id, invoice_date AS visit FROM {PURCHASES}),
calendar AS (SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS invoice_date FROM visits)
SELECT invoice_date, count(DISTINCT customer_id) FILTER (invoice_date - visit < 7) AS customers_7d,
       count(DISTINCT customer_id) FILTER (invoice_date - visit < 30) AS customers_30d,
       count(DISTINCT customer_id) AS customers_365d
FROM calendar LEFT JOIN visits ON visit BETWEEN invoice_date - 364 AND invoice_date
GROUP BY invoice_date"""

INVOICE_VALUES = f"""
SELECT country, invoice_year, list(value ORDER BY value) AS invoice_values
FROM (SELECT country, invoice_year, invoice_no, {AMOUNT_OR_ZERO}::DOUBLE AS value FROM {DATED_LINES} GROUP BY ALL)
GROUP BY ALL"""

HEAVY_KEYS = f"""
SELECT key_type, key_value, count(*) AS lines
FROM (SELECT unnest(['customer', 'product']) AS key_type, unnest([customer_id::VARCHAR, stock_code]) AS key_value
      FROM {LINES})
WHERE key_value IS NOT NULL
GROUP BY key_type, key_value
HAVING count(*) * 200 >= (SELECT count(*) FROM {LINES})"""
