"""Expected results of the customer analytics reports, expressed in DuckDB SQL."""

from tillhouse.plans.inputs_sql import (
    AMOUNT_OR_ZERO,
    DATED_LINES,
    LATEST_RECORDS,
    LINES,
    PURCHASES,
)

TOP_CUSTOMERS = f"""
SELECT country, invoice_year,
       (row_number() OVER (PARTITION BY country, invoice_year ORDER BY amount DESC, customer_id))::INT AS position,
       customer_id, customer_name, gender, invoices, amount
FROM (SELECT country, invoice_year, customer_id, count(DISTINCT invoice_no) AS invoices,
             {AMOUNT_OR_ZERO}::DOUBLE AS amount
      FROM {PURCHASES} GROUP BY ALL)
LEFT JOIN {LATEST_RECORDS} USING (customer_id)
QUALIFY position <= 10"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
          (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT AS f_score,
          (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, (max(max(invoice_date)) OVER () - max(invoice_date))::INT AS recency_days,
             count(DISTINCT invoice_no) AS invoices, {AMOUNT_OR_ZERO}::DOUBLE AS amount
      FROM {PURCHASES} GROUP BY customer_id)"""

SALES_CONCENTRATION = f"""
SELECT customer_id, row_number() OVER biggest_first AS position, spend::DOUBLE AS amount,
       (sum(spend) OVER biggest_first)::DOUBLE / (sum(spend) OVER ())::DOUBLE AS running_share
FROM (SELECT customer_id, {AMOUNT_OR_ZERO} AS spend FROM {LINES} WHERE customer_id IS NOT NULL GROUP BY ALL)
WHERE spend > 0
WINDOW biggest_first AS (ORDER BY spend DESC, customer_id)"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM {PURCHASES} GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       {AMOUNT_OR_ZERO}::DOUBLE AS amount
FROM {PURCHASES} JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size"""

SALES_BY_STATUS = f"""
WITH active AS (SELECT DISTINCT customer_id, month_start FROM {PURCHASES}),
statuses AS (
    SELECT *, CASE WHEN lag(month_start) OVER visits IS NULL THEN 'new'
                   WHEN lag(month_start) OVER visits + INTERVAL 1 MONTH = month_start THEN 'continuing'
                   ELSE 'returning' END AS known_status
    FROM active WINDOW visits AS (PARTITION BY customer_id ORDER BY month_start))
SELECT country, month_start, coalesce(known_status, 'anonymous') AS status, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS quantity, {AMOUNT_OR_ZERO}::DOUBLE AS amount
FROM {DATED_LINES} LEFT JOIN statuses USING (customer_id, month_start)
GROUP BY ALL"""
