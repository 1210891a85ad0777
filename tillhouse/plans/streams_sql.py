"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from tillhouse.plans.dimension_sql import REPLAYED_DIMENSION
from tillhouse.plans.inputs_sql import (
    AMOUNT,
    CURRENT_VERSIONS,
    DATED_LINES,
    INVOICE_ROWS,
    LATEST_RECORDS,
    LINES,
    LOAD_TIME_NTZ,
    CUSTOMER_RECORDS,
    gold_sql,
)
from tillhouse.plans.invoices_sql import LINE_COLUMNS

ROUTED_LINES = f"""
SELECT CASE WHEN is_sale THEN 'silver' ELSE 'quarantine' END AS target, invoice_year, invoice_month,
       count(*) AS lines, sum(quantity)::BIGINT AS quantity, max(load_time) AS last_load_time
FROM {INVOICE_ROWS} GROUP BY ALL"""

UNIQUE_LINES = f"SELECT DISTINCT {LINE_COLUMNS} FROM {LINES}"

CURRENT_CUSTOMERS = f"""
SELECT * FROM {LATEST_RECORDS}
JOIN (SELECT customer_id, min(load_time) AS first_load_time, count(*) AS records FROM {CUSTOMER_RECORDS} GROUP BY ALL)
USING (customer_id)"""

CUSTOMER_HISTORY = f"SELECT * EXCLUDE (version_no) FROM ({REPLAYED_DIMENSION})"

GOLD_WITH_LATEST_RECORDS = gold_sql(LINES, LATEST_RECORDS)

MONTHLY_SALES_BY_SEGMENT = f"""
SELECT country, gender, invoice_year, invoice_month, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
       {AMOUNT}::DOUBLE AS amount
FROM {LINES}
LEFT JOIN (SELECT customer_id, max(gender) AS gender FROM {CURRENT_VERSIONS} GROUP BY ALL) USING (customer_id)
GROUP BY ALL"""

HOURLY_SALES_BY_COUNTRY = f"""
SELECT country, date_trunc('hour', sold_at) AS hour_start, count(*) FILTER (NOT late) AS lines,
       coalesce(sum(quantity) FILTER (NOT late), 0)::BIGINT AS quantity,
       coalesce(round(sum(line_amount) FILTER (NOT late), 2), 0)::DOUBLE AS amount, count(*) FILTER (late) AS late_lines
FROM (SELECT *, {LOAD_TIME_NTZ} > sold_at + INTERVAL 168 HOUR AS late FROM {DATED_LINES})
GROUP BY ALL"""
