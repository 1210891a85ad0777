"""DuckDB SQL for the expected output of the workflow jobs."""

from tillhouse.plans.inputs_sql import (
    ATTRIBUTES,
    CUSTOMER_TYPES,
    ATTRIBUTES_DESC,
    INVOICE_TYPES,
    LANDED_CUSTOMERS,
    LANDED_INVOICES,
    bronze_rows_sql,
    gold_sql,
    invoice_rows_sql,
)


def _latest_customers_sql(
    arrival_filter: str = "true", landed: str = LANDED_CUSTOMERS
) -> str:
    return f"""(
    SELECT customer_id, {ATTRIBUTES}
    FROM (SELECT CustomerID AS customer_id, CustomerName AS customer_name, email, ip_address, gender, SSN AS ssn,
                 modified_at
          FROM {landed} WHERE CustomerID IS NOT NULL AND {arrival_filter})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC, {ATTRIBUTES_DESC}) = 1)"""


def _sales_lines_sql(landed: str) -> str:
    return f"(SELECT * EXCLUDE (Country), Country AS country FROM {invoice_rows_sql(landed)} WHERE is_sale)"


_LINES = _sales_lines_sql(LANDED_INVOICES)

GOLD_FROM_FILES = gold_sql(_LINES, _latest_customers_sql())

GOLD_WITH_TEXT_IDS = gold_sql(
    _sales_lines_sql(
        bronze_rows_sql(
            "invoices",
            INVOICE_TYPES | {"InvoiceNo": "VARCHAR", "CustomerID": "VARCHAR"},
        )
    ),
    _latest_customers_sql(
        landed=bronze_rows_sql("customers", CUSTOMER_TYPES | {"CustomerID": "VARCHAR"})
    ),
)


def _run_metrics_sql(run_number: int, previous_filter: str, current_filter: str) -> str:
    changed = f"(FROM {_latest_customers_sql(current_filter)} EXCEPT FROM {_latest_customers_sql(previous_filter)})"
    return f"""
SELECT {run_number} AS run, (SELECT count(*) FROM {changed}) AS versions_opened,
       (SELECT count(*) FROM {changed} SEMI JOIN {_latest_customers_sql(previous_filter)} USING (customer_id)) AS versions_closed,
       count(*) FILTER (NOT {previous_filter}) AS lines_added,
       count(DISTINCT (country, customer_id, invoice_date)) AS gold_rows,
       coalesce(sum(quantity), 0)::BIGINT AS gold_quantity
FROM {_LINES} WHERE {current_filter}"""


_ARRIVAL_FILTERS = [
    "false",
    *[f"modified_at < TIMESTAMPTZ '2023-0{month}-01 00:00:00+00'" for month in (2, 3)],
    "true",
    "true",
]
# Run times are excluded because they depend on the wall clock.
METRICS_PER_RUN = " UNION ALL ".join(
    _run_metrics_sql(number, *_ARRIVAL_FILTERS[number - 1 : number + 1])
    for number in range(1, 5)
)

DIMENSION_FROM_FILES = f"""
WITH runs AS (
    SELECT *, '2023-02-20 00:00:00' AS effective_date
    FROM {_latest_customers_sql("modified_at < TIMESTAMPTZ '2023-02-20 00:00:00+00'")}
    UNION ALL
    SELECT *, '2023-04-02 00:00:00' FROM {_latest_customers_sql()}),
versions AS (
    SELECT * FROM runs
    QUALIFY [{ATTRIBUTES}] IS DISTINCT FROM lag([{ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY effective_date))
SELECT *, lead(effective_date, 1, '9999-12-31 23:59:59') OVER chain AS expiration_date,
       lead(effective_date) OVER chain IS NULL AS is_current
FROM versions WINDOW chain AS (PARTITION BY customer_id ORDER BY effective_date)"""

TABLE_SIZES = f"""
SELECT 'bronze_customers' AS table_name, count(*) AS row_count, NULL::BIGINT AS total_quantity FROM {LANDED_CUSTOMERS}
UNION ALL SELECT 'bronze_invoices', count(*), coalesce(sum(quantity), 0)::BIGINT FROM {LANDED_INVOICES}
UNION ALL SELECT 'silver_customers', count(DISTINCT CustomerID), NULL FROM {LANDED_CUSTOMERS}
UNION ALL SELECT 'silver_invoices', count(*), coalesce(sum(quantity), 0)::BIGINT FROM {_LINES}
UNION ALL SELECT 'gold_sales', count(*), coalesce(sum(TotalQuantity), 0)::BIGINT FROM ({GOLD_FROM_FILES})"""

GOLD_BY_MONTH = f"""
SELECT invoice_year, invoice_month, count(*) AS gold_rows,
       count(*) FILTER (customer_id IN (SELECT CustomerID FROM {LANDED_CUSTOMERS})) AS matched_rows,
       sum(TotalQuantity)::BIGINT AS total_quantity
FROM ({GOLD_FROM_FILES})
GROUP BY invoice_year, invoice_month"""
