"""DuckDB SQL equivalents of the product reports."""

from tillhouse.plans.inputs_sql import AMOUNT_OR_ZERO, GENDERS, INVOICE_ROWS, LINES

_PRODUCT_LINES = f"(SELECT * FROM {LINES} WHERE stock_code IS NOT NULL)"
_BASKET_ITEMS = f"SELECT DISTINCT invoice_no, stock_code FROM {_PRODUCT_LINES}"

TOP_PRODUCTS = f"""
WITH names AS (
    SELECT stock_code, description FROM {_PRODUCT_LINES} WHERE description IS NOT NULL GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1),
totals AS (
    SELECT country, gender, stock_code, sum(quantity)::BIGINT AS quantity, {AMOUNT_OR_ZERO}::DOUBLE AS amount
    FROM {_PRODUCT_LINES} LEFT JOIN {GENDERS} USING (customer_id) GROUP BY ALL)
SELECT country, gender,
       (row_number() OVER (PARTITION BY country, gender ORDER BY amount DESC, stock_code))::INT AS position,
       stock_code, description, quantity, amount
FROM totals LEFT JOIN names USING (stock_code)
QUALIFY position <= 5"""

PREFERENCE_BY_GENDER = f"""
WITH bought AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY gender) AS of_gender,
           count(*) OVER (PARTITION BY stock_code) AS of_product, count(DISTINCT customer_id) OVER () AS everyone
    FROM (SELECT DISTINCT customer_id, stock_code FROM {_PRODUCT_LINES} WHERE customer_id IS NOT NULL)
    LEFT JOIN {GENDERS} USING (customer_id))
SELECT stock_code, gender, count(*) AS buyers, count(*) / of_gender AS reach,
       (count(*) / of_gender) / (of_product / everyone) AS lift
FROM bought GROUP BY stock_code, gender, of_gender, of_product, everyone"""

RETURNS_BY_PRODUCT = f"""
SELECT stock_code, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_quantity,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_quantity,
       coalesce(round(sum(line_amount) FILTER (quantity > 0), 2), 0)::DOUBLE AS gross_amount,
       {AMOUNT_OR_ZERO}::DOUBLE AS net_amount, returned_quantity / nullif(sold_quantity, 0) AS return_rate
FROM {INVOICE_ROWS} WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity <> 0
GROUP BY stock_code"""

RETURNS_WITH_SALES = f"""
WITH returned AS (
    SELECT customer_id, stock_code, sold_at AS returned_at, -sum(quantity)::BIGINT AS returned_quantity,
           (-{AMOUNT_OR_ZERO})::DOUBLE AS refund
    FROM {INVOICE_ROWS} WHERE quantity < 0 GROUP BY ALL),
sold AS (SELECT customer_id, stock_code, sold_at, sum(quantity)::BIGINT AS sold_quantity FROM {LINES} GROUP BY ALL),
matched AS (
    SELECT r.*, sold_at, sold_quantity
    FROM returned r LEFT JOIN sold s
    ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND sold_at <= returned_at
    QUALIFY row_number() OVER (PARTITION BY r.customer_id, r.stock_code, returned_at ORDER BY sold_at DESC) = 1)
SELECT * REPLACE (returned_at::TIMESTAMPTZ AS returned_at, sold_at::TIMESTAMPTZ AS sold_at),
       (returned_at::DATE - sold_at::DATE)::INT AS days_kept,
       CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN stock_code IS NULL THEN 'no_product'
            WHEN returned_at IS NULL THEN 'undated' WHEN sold_at IS NULL THEN 'no_earlier_sale'
            WHEN sum(returned_quantity) OVER same_sale > sold_quantity THEN 'exceeds_sale' ELSE 'matched' END AS finding
FROM matched WINDOW same_sale AS (PARTITION BY customer_id, stock_code, sold_at ORDER BY returned_at)"""

BOUGHT_TOGETHER = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS held FROM ({_BASKET_ITEMS}))
SELECT a.stock_code,
       (row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) DESC, b.stock_code))::INT AS position,
       b.stock_code AS other_code, count(*) AS baskets, count(*) / a.held AS confidence,
       count(*) / a.held / (b.held / (SELECT count(DISTINCT invoice_no) FROM items)) AS lift
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.held, b.held
QUALIFY position <= 5"""

FREQUENT_SETS = f"""
WITH RECURSIVE items AS ({_BASKET_ITEMS}),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
holders(stock_codes, invoice_no) AS (
    SELECT DISTINCT []::VARCHAR[], invoice_no FROM items
    UNION ALL
    SELECT list_append(stock_codes, stock_code), invoice_no
    FROM holders JOIN items USING (invoice_no)
    WHERE len(stock_codes) = 0 OR stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= (SELECT greatest(5, ceil(n / 200)) FROM total))
SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM holders WHERE len(stock_codes) > 1
GROUP BY stock_codes"""

_CLEANED_LINES = f"""(
    SELECT upper(trim(stock_code, ' ')) AS stock_code, nullif(trim(description, ' '), '') AS description,
           CASE WHEN unit_price > 0 THEN unit_price END AS usual_price, invoice_date, month_start
    FROM {LINES} WHERE trim(stock_code, ' ') <> '')"""


def _mode_sql(column: str, group_keys: str) -> str:
    return f"""(
    SELECT {group_keys}, {column} FROM {_CLEANED_LINES} WHERE {column} IS NOT NULL GROUP BY {group_keys}, {column}
    QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY count(*) DESC, {column}) = 1)"""


PRODUCT_CATALOG = f"""
SELECT * FROM (SELECT stock_code, count(*) AS lines, min(invoice_date) AS first_sold, max(invoice_date) AS last_sold
               FROM {_CLEANED_LINES} GROUP BY stock_code)
LEFT JOIN {_mode_sql("description", "stock_code")} USING (stock_code)
LEFT JOIN {_mode_sql("usual_price", "stock_code")} USING (stock_code)"""

PRICE_VERSIONS = f"""
SELECT stock_code, usual_price, month_start || ' 00:00:00.000' AS effective_date,
       coalesce(lead(month_start) OVER chain || ' 00:00:00.000', '9999-12-31 23:59:59.000') AS expiration_date,
       lead(month_start) OVER chain IS NULL AS is_current, (row_number() OVER chain)::INT AS version_no
FROM (SELECT * FROM {_mode_sql("usual_price", "stock_code, month_start")} WHERE month_start IS NOT NULL
      QUALIFY usual_price IS DISTINCT FROM lag(usual_price) OVER (PARTITION BY stock_code ORDER BY month_start))
WINDOW chain AS (PARTITION BY stock_code ORDER BY month_start)"""
