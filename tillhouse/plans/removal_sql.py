"""DuckDB SQL equivalents of the erasure and rollback jobs."""

from tillhouse.plans.inputs_sql import (
    AMOUNT,
    ATTRIBUTES,
    ATTRIBUTES_DESC,
    LATEST_RECORDS,
    LINES,
    CUSTOMER_RECORDS,
)
from tillhouse.plans.marts_sql import GOLD_SALES

_REDACTED_ATTRIBUTES = ", ".join(
    f"CASE WHEN NOT erased THEN {name} END AS {name}" for name in ATTRIBUTES.split(", ")
)
LAYERS_AFTER_ERASURE = f"""
WITH layers AS (
    SELECT 'bronze' AS layer, * RENAME (customerid AS customer_id, customername AS customer_name) FROM customers_raw
    UNION ALL BY NAME SELECT 'silver' AS layer, * FROM customer_versions
    UNION ALL BY NAME SELECT 'gold' AS layer, * FROM ({GOLD_SALES})),
emails AS (SELECT email FROM layers SEMI JOIN erasure_requests USING (customer_id) WHERE email <> ''),
marked AS (
    SELECT *, coalesce(customer_id IN (SELECT customer_id FROM erasure_requests)
                       OR layer = 'bronze' AND customer_id IS NULL AND email IN (FROM emails), false) AS erased
    FROM layers)
SELECT layer, customer_id, {_REDACTED_ATTRIBUTES}, count(*) AS row_count, count(rescued_data) FILTER (NOT erased) AS rescued_rows,
       sum(TotalQuantity)::BIGINT AS quantity, sum(TotalAmount::DECIMAL(28, 2))::DOUBLE AS amount
FROM marked GROUP BY ALL"""

_IS_BAD_LOAD = "(load_time >= TIMESTAMPTZ '2022-11-07 00:00:00+00' AND load_time < TIMESTAMPTZ '2022-11-14 00:00:00+00')"
GOLD_AFTER_ROLLBACK = f"""
WITH totals AS (
    SELECT country, customer_id, invoice_date, sum(quantity)::BIGINT AS TotalQuantity,
           {AMOUNT}::DOUBLE AS TotalAmount, bool_or({_IS_BAD_LOAD}) AS lost_lines
    FROM (SELECT * REPLACE (if({_IS_BAD_LOAD}, NULL, quantity) AS quantity, if({_IS_BAD_LOAD}, NULL, line_amount) AS line_amount)
          FROM {LINES})
    GROUP BY ALL),
sound AS (
    SELECT * FROM {CUSTOMER_RECORDS} WHERE NOT {_IS_BAD_LOAD}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_time DESC, {ATTRIBUTES_DESC}) = 1),
first_build AS (SELECT customer_id, [{ATTRIBUTES}] AS shown FROM {LATEST_RECORDS})
SELECT country, totals.customer_id, {ATTRIBUTES}, invoice_date, TotalQuantity, TotalAmount,
       CASE WHEN TotalQuantity IS NULL THEN 'removed'
            WHEN lost_lines OR coalesce(shown, [NULL, NULL, NULL, NULL, NULL]) IS DISTINCT FROM [{ATTRIBUTES}]
            THEN 'changed' ELSE 'kept' END AS status
FROM totals LEFT JOIN first_build USING (customer_id)
LEFT JOIN sound ON sound.customer_id = if(TotalQuantity IS NULL, NULL, totals.customer_id)"""
