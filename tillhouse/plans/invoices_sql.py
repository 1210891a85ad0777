"""DuckDB SQL equivalents of the invoice jobs."""

from tillhouse.plans.inputs_sql import (
    AMOUNT,
    DATED_LINES,
    INVOICE_ROWS,
    LINES,
    LOAD_TIME_NTZ,
    invoice_rows_sql,
)

LINE_COLUMNS = "invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country"

SILVER_INVOICES = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       invoice_year, invoice_month, load_time
FROM {LINES}"""

QUARANTINED_LINES = f"""
SELECT {LINE_COLUMNS}, load_time,
       string_split(concat_ws(',', CASE WHEN invoiceno IS NULL THEN 'no_invoice_no' END,
                                   CASE WHEN quantity IS NULL THEN 'no_quantity' END,
                                   CASE WHEN quantity <= 0 THEN 'non_positive_quantity' END,
                                   CASE WHEN sold_at IS NULL THEN 'undated' END), ',') AS reasons,
       NOT is_sale AS dropped
FROM {INVOICE_ROWS} WHERE NOT is_sale OR sold_at IS NULL"""

INVOICE_TOTALS = f"""
SELECT invoice_no, min(customer_id) AS customer_id, min(country) AS country, min(invoice_date) AS invoice_date,
       count(*) AS lines, count(DISTINCT stock_code) AS products, sum(quantity)::BIGINT AS quantity,
       {AMOUNT}::DOUBLE AS amount, count(DISTINCT (customer_id, country, invoice_date)) = 1 AS consistent
FROM {LINES} GROUP BY invoice_no"""

REDELIVERIES = f"""
SELECT invoice_no, count(*) AS redelivered_rows, count(DISTINCT load_time) AS later_loads,
       max(load_time) AS last_load_time, sum(quantity)::BIGINT AS excess_quantity, {AMOUNT}::DOUBLE AS excess_amount
FROM (SELECT * FROM {LINES} QUALIFY load_time > min(load_time) OVER (PARTITION BY {LINE_COLUMNS}))
GROUP BY invoice_no"""

LATE_ARRIVALS = f"""
WITH delays AS (SELECT *, ({LOAD_TIME_NTZ}::DATE - invoice_date)::INT AS delay FROM {DATED_LINES}),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY month_start ORDER BY delay) AS covered,
           count(*) OVER (PARTITION BY month_start) AS total
    FROM delays)
SELECT invoice_year, invoice_month, count(*) AS lines, count(*) FILTER (delay > 1) AS late_lines,
       max(delay) AS max_delay,
       min(delay) FILTER (covered * 100 >= total * 99) AS p99_delay,
       coalesce(round(sum(line_amount) FILTER (delay > 1), 2), 0)::DOUBLE AS late_amount,
       max(load_time) AS last_load_time
FROM ranked GROUP BY ALL"""

LOAD_CHECKS = f"""
WITH loads AS (
    SELECT load_time, {LOAD_TIME_NTZ}::DATE AS load_day,
           unnest(['rows', 'dropped', 'undated', 'anonymous', 'unpriced']) AS measure,
           unnest([n, dropped / n, undated / n, anonymous / n, unpriced / n]::DOUBLE[]) AS observed
    FROM (SELECT load_time, count(*) AS n, count(*) FILTER (NOT is_sale) AS dropped,
                 count(*) FILTER (sold_at IS NULL) AS undated, count(*) FILTER (customer_id IS NULL) AS anonymous,
                 count(*) FILTER (unit_price IS NULL) AS unpriced
          FROM {INVOICE_ROWS} GROUP BY load_time)),
compared AS (
    SELECT l.load_time, l.measure, l.observed, quantile_disc(peer.observed, 0.5) AS expected
    FROM loads l LEFT JOIN loads peer ON peer.measure = l.measure AND l.load_day - peer.load_day BETWEEN 1 AND 28
        AND (l.measure <> 'rows' OR isodow(l.load_day) = isodow(peer.load_day))
    GROUP BY ALL)
SELECT *, coalesce(CASE WHEN measure = 'rows' THEN observed NOT BETWEEN expected / 2 AND expected * 2
                        ELSE observed > expected + 0.1 END, false) AS alert
FROM compared"""


def _rescued_number_sql(column: str, pattern: str, data_type: str) -> str:
    """Return an expression that extracts a number from a null column's rescued value if it matches ``pattern``."""
    extract_expr = (
        f"""regexp_extract(rescued_data, '"(?i:{column})": ?"{pattern}"', 1)"""
    )
    return f"CASE WHEN {column} IS NULL AND json_valid(rescued_data) THEN TRY_CAST({extract_expr} AS {data_type}) END"


REPAIRED_ROWS = f"""(
    SELECT * REPLACE (coalesce(invoiceno, found_no) AS invoiceno, coalesce(quantity, found_quantity) AS quantity)
    FROM (SELECT *, {_rescued_number_sql("invoiceno", "[A-Z]([0-9]+)", "BIGINT")} AS found_no,
                 {_rescued_number_sql("quantity", " *(-?[0-9]+) *(?:pcs)?", "INT")} AS found_quantity
          FROM invoices_raw))"""

REPAIR_LOG = f"""
SELECT {LINE_COLUMNS}, load_time,
       string_split(concat_ws(',', CASE WHEN found_no IS NOT NULL THEN 'invoiceno' END,
                                   CASE WHEN found_quantity IS NOT NULL THEN 'quantity' END), ',') AS repaired_columns,
       is_sale AS recovered_sale
FROM {invoice_rows_sql(REPAIRED_ROWS)} WHERE found_no IS NOT NULL OR found_quantity IS NOT NULL"""

_DATE_TOKEN = "split_part(invoicedate, ' ', 1)"
_PARSED_DATE = rf"""CASE
    WHEN regexp_full_match({_DATE_TOKEN}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({_DATE_TOKEN}, '%Y-%m-%d')
    WHEN regexp_full_match({_DATE_TOKEN}, '\d\d?[-/]\d\d?[-/]\d\d(\d\d)?')
    THEN try_strptime(regexp_replace(replace({_DATE_TOKEN}, '/', '-'), '-(\d\d)$', '-20\1'), '%d-%m-%Y') END::DATE"""
_VALID_PARSED_DATE = f"CASE WHEN {_PARSED_DATE} BETWEEN DATE '1900-01-01' AND {LOAD_TIME_NTZ}::DATE THEN {_PARSED_DATE} END"
IMPUTED_DATE = (
    f"coalesce(invoice_date, {_VALID_PARSED_DATE}, {LOAD_TIME_NTZ}::DATE - 1)"
)

DATE_IMPUTATION_LOG = f"""
SELECT {LINE_COLUMNS}, load_time, {IMPUTED_DATE} AS likely_date,
       CASE WHEN {_VALID_PARSED_DATE} IS NULL THEN 'load' ELSE 'text' END AS evidence
FROM {LINES} WHERE invoice_date IS NULL"""


def country_names_sql(lines_sql: str) -> str:
    """Return a query listing each country spelling in the sales lines with its total quantity and standard name."""
    return f"""
    SELECT country, quantity,
           CASE WHEN plain NOT IN ('', 'not given', 'unknown') THEN first(country) OVER (
               PARTITION BY CASE WHEN plain IN ('us', 'usa') THEN 'united states'
                                 WHEN plain = 'uk' THEN 'united kingdom' ELSE plain END
               ORDER BY quantity DESC, country) END AS standard_name
    FROM (SELECT country, sum(quantity)::BIGINT AS quantity,
                 lower(trim(regexp_replace(country, ' +', ' ', 'g'), ' ')) AS plain
          FROM {lines_sql} WHERE country IS NOT NULL GROUP BY country)"""


COUNTRY_SPELLINGS = country_names_sql(LINES)
