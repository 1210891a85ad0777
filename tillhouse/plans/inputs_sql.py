"""Shared DuckDB subqueries and expressions over views named after the input tables."""

ATTRIBUTES = "customer_name, email, ip_address, gender, ssn"
ATTRIBUTES_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in ATTRIBUTES.split(", ")
)

LINE_AMOUNT = "quantity * TRY_CAST(unitprice AS DECIMAL(24, 8))"
AMOUNT = "round(sum(line_amount), 2)"
AMOUNT_OR_ZERO = "coalesce(round(sum(line_amount), 2), 0)"

SOLD_AT = r"""CASE WHEN regexp_full_match(invoicedate, '\d\d?-\d\d?-(19|[2-9]\d)\d\d \d\d?\.\d\d?')
    THEN try_strptime(invoicedate, '%d-%m-%Y %H.%M') END"""
LOAD_TIME_NTZ = "make_timestamp(epoch_us(load_time))"


def invoice_rows_sql(bronze_table: str) -> str:
    """Return a subquery that adds silver column names, dates and ``line_amount`` to all bronze invoice rows."""
    return f"""(
    SELECT *, invoiceno AS invoice_no, stockcode AS stock_code, unitprice AS unit_price, customerid AS customer_id,
           sold_at::DATE AS invoice_date, year(sold_at)::INT AS invoice_year, month(sold_at)::INT AS invoice_month,
           date_trunc('month', sold_at)::DATE AS month_start, {LINE_AMOUNT} AS line_amount,
           coalesce(invoiceno IS NOT NULL AND quantity > 0, false) AS is_sale
    FROM (SELECT *, {SOLD_AT} AS sold_at FROM {bronze_table}))"""


INVOICE_ROWS = invoice_rows_sql("invoices_raw")
LINES = f"(SELECT * FROM {INVOICE_ROWS} WHERE is_sale)"
DATED_LINES = f"(SELECT * FROM {LINES} WHERE sold_at IS NOT NULL)"
PURCHASES = f"(SELECT * FROM {DATED_LINES} WHERE customer_id IS NOT NULL)"

CUSTOMER_RECORDS = """(
    SELECT customerid AS customer_id, customername AS customer_name, email, ip_address, gender, ssn, load_time
    FROM customers_raw WHERE customerid IS NOT NULL)"""
LATEST_RECORDS = f"""(
    SELECT * FROM {CUSTOMER_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_time DESC, {ATTRIBUTES_DESC}) = 1)"""
RECORD_PER_LOAD = f"""(
    SELECT * FROM {CUSTOMER_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_time ORDER BY {ATTRIBUTES_DESC}) = 1)"""
GENDERS = f"""(
    SELECT customer_id, gender FROM {CUSTOMER_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_time DESC, gender DESC NULLS LAST) = 1)"""
CURRENT_VERSIONS = (
    f"(SELECT customer_id, {ATTRIBUTES} FROM customer_versions WHERE is_current)"
)


def gold_sql(lines_sql: str, customers_sql: str, *extra_aggregates: str) -> str:
    """Return a query that joins sales lines to customers and aggregates to the gold grain, with any extra aggregates."""
    aggregates = ", ".join(
        [
            "sum(quantity)::BIGINT AS TotalQuantity",
            f"{AMOUNT}::DOUBLE AS TotalAmount",
            *extra_aggregates,
        ]
    )
    return f"""
    SELECT country, customer_id, {ATTRIBUTES}, invoice_year, invoice_month, invoice_date, {aggregates}
    FROM {lines_sql} LEFT JOIN {customers_sql} USING (customer_id)
    GROUP BY ALL"""


INTEGER_PATTERN = "'[+-]?[0-9]+'"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

BASE_COLUMNS = """CASE feed
    WHEN 'customers' THEN ['customerid', 'customername', 'email', 'ip_address', 'gender', 'ssn']
    ELSE ['invoiceno', 'stockcode', 'description', 'quantity', 'invoicedate', 'unitprice', 'customerid', 'country']
    END"""

_FIELDS = """[
    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""
PARSED_FILES = rf"""(
    SELECT * EXCLUDE (parsed), coalesce([lower(name) FOR name IN parsed[1]], []) AS header, parsed[2:] AS body
    FROM (SELECT *, [{_FIELDS} FOR line IN regexp_split_to_array(content, '\r?\n') IF trim(line, ' ') <> ''] AS parsed
          FROM (SELECT 'customers' AS feed, * FROM customer_files
                UNION ALL SELECT 'invoices', * FROM invoice_files)))"""
DATA_LINES = f"(SELECT feed, file_name, modified_at, header, unnest(body) AS fields FROM {PARSED_FILES})"


def bronze_rows_sql(feed: str, column_types: dict[str, str]) -> str:
    """Return a subquery that casts a feed's CSV rows to typed columns and flags rows with ``rescued`` fields."""
    select_exprs = []
    rescue_conditions = [
        "len([field FOR field IN fields[len(header) + 1:] IF field <> '']) > 0"
    ]
    for name, data_type in column_types.items():
        value_expr = raw_expr = (
            f"nullif(fields[list_position(header, '{name.lower()}')], '')"
        )
        if data_type != "VARCHAR":
            pattern = NUMBER_PATTERN if data_type == "DOUBLE" else INTEGER_PATTERN
            value_expr = f"CASE WHEN regexp_full_match({raw_expr}, {pattern}) THEN TRY_CAST({raw_expr} AS {data_type}) END"
            rescue_conditions.append(
                f"({raw_expr} IS NOT NULL AND {value_expr} IS NULL)"
            )
        select_exprs.append(f"{value_expr} AS {name}")
    return f"""(
    SELECT file_name, modified_at, {", ".join(select_exprs)}, {" OR ".join(rescue_conditions)} AS rescued
    FROM {DATA_LINES} WHERE feed = '{feed}')"""


INVOICE_TYPES = {
    "InvoiceNo": "BIGINT",
    "StockCode": "VARCHAR",
    "Description": "VARCHAR",
    "Quantity": "INT",
    "InvoiceDate": "VARCHAR",
    "UnitPrice": "DOUBLE",
    "CustomerID": "BIGINT",
    "Country": "VARCHAR",
}
CUSTOMER_TYPES = {
    "CustomerID": "BIGINT",
    **dict.fromkeys(
        ["CustomerName", "email", "ip_address", "gender", "SSN"], "VARCHAR"
    ),
}
LANDED_INVOICES = bronze_rows_sql("invoices", INVOICE_TYPES)
LANDED_CUSTOMERS = bronze_rows_sql("customers", CUSTOMER_TYPES)
