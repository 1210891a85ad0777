"""DuckDB SQL equivalents of the sales reports."""

from tillhouse.plans.inputs_sql import (
    AMOUNT,
    AMOUNT_OR_ZERO,
    DATED_LINES,
    GENDERS,
    LINES,
)

_SEGMENT_MONTHS = f"""
    SELECT country, gender, month_start, {AMOUNT_OR_ZERO}::DOUBLE AS amount
    FROM {DATED_LINES} LEFT JOIN {GENDERS} USING (customer_id) GROUP BY ALL"""

SALES_BY_COUNTRY_MONTH = f"""
SELECT * REPLACE (amount::DOUBLE AS amount),
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY invoice_year, invoice_month), 0)::DOUBLE AS month_share
FROM (SELECT country, invoice_year, invoice_month, count(DISTINCT invoice_no) AS invoices,
             count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS quantity, {AMOUNT} AS amount
      FROM {LINES} GROUP BY ALL)"""

DEMOGRAPHICS_CUBE = f"""
SELECT grouping(country, gender, invoice_year)::INT AS level, country, gender, invoice_year, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS quantity, {AMOUNT}::DOUBLE AS amount
FROM {LINES} LEFT JOIN {GENDERS} USING (customer_id)
GROUP BY CUBE (country, gender, invoice_year) HAVING count(*) > 0"""

COUNTRY_RANKING = f"""
WITH quarters AS (
    SELECT date_trunc('quarter', invoice_date)::DATE AS quarter_start, country, {AMOUNT_OR_ZERO}::DOUBLE AS amount
    FROM {DATED_LINES} WHERE country IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, (rank() OVER (PARTITION BY quarter_start ORDER BY amount DESC))::INT AS sales_rank FROM quarters)
SELECT ranked.*, earlier.sales_rank AS previous_rank, earlier.sales_rank - ranked.sales_rank AS places_gained
FROM ranked LEFT JOIN ranked earlier
ON earlier.country = ranked.country AND earlier.quarter_start + INTERVAL 3 MONTH = ranked.quarter_start"""

GROWTH_BY_SEGMENT = f"""
WITH months AS (SELECT *, [country, gender] AS segment FROM ({_SEGMENT_MONTHS}))
SELECT s.* EXCLUDE (segment), m.amount AS previous_month_amount, y.amount AS previous_year_amount,
       CASE WHEN m.amount > 0 THEN s.amount / m.amount END AS month_ratio,
       CASE WHEN y.amount > 0 THEN s.amount / y.amount END AS year_ratio
FROM months s
LEFT JOIN months m ON m.segment IS NOT DISTINCT FROM s.segment AND m.month_start + INTERVAL 1 MONTH = s.month_start
LEFT JOIN months y ON y.segment IS NOT DISTINCT FROM s.segment AND y.month_start + INTERVAL 1 YEAR = s.month_start"""

TREND_BY_SEGMENT = f"""
WITH months AS (SELECT *, date_diff('month', min(month_start) OVER (), month_start) AS x FROM ({_SEGMENT_MONTHS})),
grid AS (SELECT DISTINCT country, gender, unnest(generate_series(0, (SELECT max(x) FROM months))) AS x FROM months),
series AS (
    SELECT grid.*, amount, coalesce(amount, 0) AS y
    FROM grid LEFT JOIN months ON grid.x = months.x
        AND [grid.country, grid.gender] IS NOT DISTINCT FROM [months.country, months.gender])
SELECT country, gender, count(amount)::INT AS active_months, avg(y) AS mean_amount,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM series GROUP BY country, gender"""

DAILY_MOVING_TOTALS = f"""
WITH days AS (SELECT country, invoice_date, {AMOUNT_OR_ZERO} AS sold FROM {DATED_LINES} GROUP BY ALL),
calendar AS (
    SELECT country, unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS invoice_date
    FROM days GROUP BY country),
filled AS (
    SELECT country, invoice_date, sum(sold) AS sold
    FROM (SELECT * FROM days UNION ALL SELECT *, 0 FROM calendar) GROUP BY ALL)
SELECT country, invoice_date, sold::DOUBLE AS amount,
       (sum(sold) OVER (PARTITION BY country ORDER BY invoice_date ROWS 6 PRECEDING))::DOUBLE AS amount_7d,
       (sum(sold) OVER (PARTITION BY country ORDER BY invoice_date ROWS 27 PRECEDING))::DOUBLE AS amount_28d,
       (sum(sold) OVER (PARTITION BY country, year(invoice_date) ORDER BY invoice_date))::DOUBLE AS amount_ytd
FROM filled"""

CHANGE_BREAKDOWN = f"""
WITH sold AS (
    SELECT [country] AS place, stock_code, invoice_year, sum(quantity) AS pieces, ({AMOUNT} * 100)::HUGEINT AS cents
    FROM {DATED_LINES} WHERE stock_code IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, (pieces - past_pieces) * past_cents // past_pieces AS volume
    FROM sold FULL JOIN (
        SELECT place, stock_code, invoice_year + 1 AS invoice_year, pieces AS past_pieces, cents AS past_cents FROM sold
    ) USING (place, stock_code, invoice_year))
SELECT place[1] AS country, invoice_year, sum(past_cents) / 100 AS previous_amount, sum(cents) / 100 AS amount,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(cents - past_cents - volume), 0) / 100 AS price_effect,
       coalesce(sum(cents) FILTER (past_pieces IS NULL), 0) / 100 AS new_products,
       coalesce(-sum(past_cents) FILTER (pieces IS NULL), 0) / 100 AS lost_products
FROM compared GROUP BY place, invoice_year HAVING count(pieces) > 0 AND count(past_pieces) > 0"""
