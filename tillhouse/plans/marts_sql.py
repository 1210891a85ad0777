"""DuckDB SQL equivalents of the gold jobs."""

from tillhouse.plans.dimension_sql import VERSIONS_WITH_VALIDITY
from tillhouse.plans.inputs_sql import (
    AMOUNT,
    ATTRIBUTES,
    CURRENT_VERSIONS,
    DATED_LINES,
    ATTRIBUTES_DESC,
    INVOICE_ROWS,
    LATEST_RECORDS,
    LINES,
    LOAD_TIME_NTZ,
    CUSTOMER_RECORDS,
    gold_sql,
    invoice_rows_sql,
)
from tillhouse.plans.invoices_sql import (
    IMPUTED_DATE,
    LINE_COLUMNS,
    REPAIRED_ROWS,
    SILVER_INVOICES,
    country_names_sql,
)

GOLD_SALES = gold_sql(LINES, CURRENT_VERSIONS)

GOLD_SALES_AS_OF = f"""
WITH matched AS (
    SELECT l.*, {ATTRIBUTES}
    FROM (SELECT *, row_number() OVER () AS line_id FROM {LINES}) l
    LEFT JOIN {VERSIONS_WITH_VALIDITY} v ON l.customer_id = v.customer_id AND valid_from <= sold_at AND sold_at < valid_until
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY valid_from DESC, {ATTRIBUTES_DESC}) = 1)
SELECT country, customer_id, {ATTRIBUTES}, invoice_year, invoice_month, invoice_date,
       sum(quantity)::BIGINT AS TotalQuantity, {AMOUNT}::DOUBLE AS TotalAmount
FROM matched GROUP BY ALL"""

RANKED_DAILY_SALES = f"""
SELECT rank() OVER (ORDER BY customer_id NULLS FIRST, invoice_year NULLS FIRST, invoice_month) AS sort_rank, *
FROM (SELECT country, customer_id, invoice_year, invoice_month, invoice_date,
             sum(quantity)::BIGINT AS TotalQuantity, {AMOUNT}::DOUBLE AS TotalAmount
      FROM {LINES} GROUP BY ALL)"""

_IN_INITIAL_BUILD = "load_time < TIMESTAMPTZ '2022-12-01 00:00:00+00'"
_LINE_COUNTS_BY_LOAD_PERIOD = (
    f"count(*) FILTER ({_IN_INITIAL_BUILD}) AS early_lines",
    f"count(*) FILTER (NOT {_IN_INITIAL_BUILD}) AS later_lines",
)
REFRESHED_GOLD = f"""
WITH rebuilt AS ({gold_sql(LINES, f"(SELECT * EXCLUDE (load_time) FROM {LATEST_RECORDS})", *_LINE_COUNTS_BY_LOAD_PERIOD)}),
first_build AS (
    SELECT customer_id, [{ATTRIBUTES}] AS shown FROM {CUSTOMER_RECORDS} WHERE {_IN_INITIAL_BUILD}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_time DESC, {ATTRIBUTES_DESC}) = 1)
SELECT rebuilt.* EXCLUDE (early_lines, later_lines),
       CASE WHEN early_lines = 0 THEN 'new'
            WHEN later_lines > 0 OR coalesce(shown, [NULL, NULL, NULL, NULL, NULL]) IS DISTINCT FROM [{ATTRIBUTES}]
            THEN 'changed' ELSE 'kept' END AS status
FROM rebuilt LEFT JOIN first_build USING (customer_id)"""

LINES_WITH_CUSTOMERS = f"SELECT * FROM ({SILVER_INVOICES}) LEFT JOIN {CURRENT_VERSIONS} USING (customer_id)"

CUSTOMER_MISMATCHES = f"""
SELECT customer_id,
       CASE WHEN customer_id IS NULL THEN 'no_id'
            WHEN customer_id IN (SELECT customer_id FROM customer_versions) THEN 'closed'
            ELSE 'unknown' END AS mismatch,
       count(*) AS lines, {AMOUNT}::DOUBLE AS amount, max(invoice_date) AS last_invoice_date
FROM {LINES} ANTI JOIN {CURRENT_VERSIONS} USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT DISTINCT customer_id, 'no_sales', 0, NULL, NULL FROM {CURRENT_VERSIONS} ANTI JOIN {LINES} USING (customer_id)"""

LOAD_RECONCILIATION = f"""
SELECT load_time, count(*) AS bronze_rows, count(*) FILTER (invoiceno IS NULL) AS no_invoice_rows,
       count(*) FILTER (invoiceno IS NOT NULL AND NOT is_sale) AS bad_quantity_rows,
       count(*) FILTER (is_sale) AS silver_rows, count(*) FILTER (is_sale AND matches IS NULL) AS unmatched_rows,
       count(*) FILTER (is_sale AND matches > 1) AS multiplied_rows,
       coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS silver_quantity,
       coalesce(sum(quantity * coalesce(matches, 1)) FILTER (is_sale), 0)::BIGINT AS gold_quantity,
       silver_quantity = gold_quantity AS balanced
FROM {INVOICE_ROWS} LEFT JOIN (SELECT customer_id, count(*) AS matches FROM {CURRENT_VERSIONS} GROUP BY ALL)
USING (customer_id)
GROUP BY load_time"""

_DEDUPLICATED_LINES = f"""(
    SELECT *, {IMPUTED_DATE} AS likely_date FROM {invoice_rows_sql(REPAIRED_ROWS)} WHERE is_sale
    QUALIFY load_time = min(load_time) OVER (PARTITION BY {LINE_COLUMNS}))"""
_CORRECTED_LINES = f"""(
    SELECT l.* REPLACE (standard_name AS country, likely_date AS invoice_date,
                        year(likely_date)::INT AS invoice_year, month(likely_date)::INT AS invoice_month)
    FROM {_DEDUPLICATED_LINES} l LEFT JOIN ({country_names_sql(_DEDUPLICATED_LINES)}) n ON l.country = n.country)"""
CORRECTED_GOLD = gold_sql(_CORRECTED_LINES, CURRENT_VERSIONS)

RESTATEMENTS = f"""
WITH judged AS (SELECT *, {LOAD_TIME_NTZ}::DATE > last_day(invoice_date) + 3 AS late FROM {DATED_LINES}),
months AS (
    SELECT country, month_start, coalesce(round(sum(line_amount) FILTER (NOT late), 2), 0) AS at_close,
           coalesce({AMOUNT}, 0) AS by_now, count(DISTINCT (customer_id, invoice_date)) AS rows_now,
           count(DISTINCT (customer_id, invoice_date)) FILTER (NOT late) AS rows_at_close,
           count(DISTINCT (customer_id, invoice_date)) FILTER (late) AS rows_touched
    FROM judged GROUP BY country, month_start)
SELECT country, month_start, at_close::DOUBLE AS closed_amount, by_now::DOUBLE AS amount,
       (by_now - at_close)::DOUBLE AS restated_by, rows_now - rows_at_close AS rows_added,
       rows_touched - rows_added AS rows_changed
FROM months"""
