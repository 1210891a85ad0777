"""Expected results of the ingestion jobs, expressed in DuckDB SQL."""

from tillhouse.plans.inputs_sql import (
    BASE_COLUMNS,
    CUSTOMER_TYPES,
    DATA_LINES,
    PARSED_FILES,
    INVOICE_TYPES,
    LANDED_CUSTOMERS,
    LANDED_INVOICES,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    bronze_rows_sql,
)

_CELLS = f"""(
    SELECT *, CASE WHEN regexp_full_match(value, {INTEGER_PATTERN}) AND TRY_CAST(value AS INT) IS NOT NULL THEN 1
                   WHEN regexp_full_match(value, {INTEGER_PATTERN}) AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 2
                   WHEN regexp_full_match(value, {NUMBER_PATTERN}) THEN 3 ELSE 4 END AS width,
              CASE WHEN column_name = 'customerid' THEN 2 WHEN feed = 'customers' THEN 4
                   WHEN column_name = 'quantity' THEN 1 WHEN column_name = 'invoiceno' THEN 2
                   WHEN column_name = 'unitprice' THEN 3 ELSE 4 END AS width_allowed
    FROM (SELECT feed, file_name, place, header[place] AS column_name, fields[place] AS value
          FROM (SELECT *, generate_subscripts(fields, 1) AS place FROM {DATA_LINES}))
    WHERE value <> '')"""
_HEADER_NAMES = f"(SELECT feed, file_name, modified_at, unnest(list_distinct(header)) AS column_name FROM {PARSED_FILES})"

BRONZE_CUSTOMERS = f"SELECT * EXCLUDE (modified_at) FROM {LANDED_CUSTOMERS}"

BRONZE_INVOICES = f"SELECT * EXCLUDE (modified_at) FROM {LANDED_INVOICES}"

BRONZE_INVOICES_WITH_TEXT_IDS = f"""
SELECT * EXCLUDE (modified_at)
FROM {bronze_rows_sql("invoices", INVOICE_TYPES | {"InvoiceNo": "VARCHAR", "CustomerID": "VARCHAR"})}"""

RESCUED_VALUES = f"""
SELECT feed, file_name, column_name, 'unfit' AS reason, value AS raw_value FROM {_CELLS} WHERE width > width_allowed
UNION ALL
SELECT feed, file_name, '_c' || (place - 1), 'surplus', value FROM {_CELLS} WHERE column_name IS NULL"""

ROWS_ADDED_PER_RUN = f"""
WITH lines AS (
    SELECT feed, file_name, CASE WHEN modified_at < TIMESTAMPTZ '2023-02-01 00:00:00+00' THEN 1
                                 WHEN modified_at < TIMESTAMPTZ '2023-03-01 00:00:00+00' THEN 2 ELSE 3 END AS taken_in
    FROM {DATA_LINES}),
runs AS (SELECT feed, unnest([1, 2, 3, 4]) AS run FROM (VALUES ('customers'), ('invoices')) feeds(feed))
SELECT feed, run, count(DISTINCT file_name) FILTER (taken_in = run) AS files_added,
       count(*) FILTER (taken_in = run) AS rows_added, count(*) FILTER (taken_in <= run) AS rows_total
FROM runs LEFT JOIN lines USING (feed)
GROUP BY feed, run"""

INFERRED_TYPES = f"""
WITH votes AS (SELECT feed, file_name, column_name, max(width) AS width FROM {_CELLS} GROUP BY ALL)
SELECT feed, column_name, ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type,
       count(*) AS files, count(*) FILTER (width <= 2) AS whole_files,
       count(*) FILTER (width = 3) AS double_files, count(*) FILTER (width = 4) AS string_files
FROM {_HEADER_NAMES} LEFT JOIN votes USING (feed, file_name, column_name)
GROUP BY feed, column_name"""

EVOLVED_COLUMNS = f"""
WITH base AS (SELECT feed, unnest({BASE_COLUMNS}) AS column_name FROM (VALUES ('customers'), ('invoices')) feeds(feed)),
seen AS (SELECT feed, column_name, min(modified_at) AS first_seen FROM {_HEADER_NAMES} GROUP BY ALL),
filled AS (SELECT feed, column_name, count(*) AS cells FROM {_CELLS} WHERE width <= width_allowed GROUP BY ALL),
sizes AS (SELECT feed, count(*) AS lines FROM {DATA_LINES} GROUP BY ALL)
SELECT feed, column_name, NOT list_contains({BASE_COLUMNS}, column_name) AS added, first_seen,
       coalesce(cells, 0) AS filled_rows, coalesce(lines, 0) - coalesce(cells, 0) AS null_rows
FROM base FULL JOIN seen USING (feed, column_name)
LEFT JOIN filled USING (feed, column_name) LEFT JOIN sizes USING (feed)"""

FILE_AUDIT = f"""
SELECT feed, file_name, len(body) AS data_lines,
       len([fields FOR fields IN body IF len(fields) <> len(header)]) AS ragged_lines,
       list_sort([name FOR name IN base IF NOT list_contains(header, name)]) AS missing_columns,
       list_sort(list_distinct([name FOR name IN header IF NOT list_contains(base, name)])) AS extra_columns,
       [name FOR name IN header IF list_contains(base, name)]
           <> [name FOR name IN base IF list_contains(header, name)] AS reordered,
       CASE WHEN len(body) > 0 THEN nullif(first(file_name) OVER copies, file_name) END AS duplicate_of
FROM (SELECT *, {BASE_COLUMNS} AS base FROM {PARSED_FILES})
WINDOW copies AS (PARTITION BY feed, content ORDER BY modified_at, file_name)"""


def _column_profile_sql(table: str, column: str, is_string: bool) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_rows,
       count(DISTINCT {column}) AS distinct_values,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_rows,
       {f"max(length({column}))" if is_string else "NULL"}::INT AS max_length,
       count(*) FILTER (CASE WHEN json_valid(rescued_data)
           THEN list_contains([lower(key) FOR key IN json_keys(rescued_data)], '{column}') END) AS rescued_rows
FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column.lower(), data_type == "VARCHAR")
    for table, column_types in {
        "invoices_raw": INVOICE_TYPES,
        "customers_raw": CUSTOMER_TYPES,
    }.items()
    for column, data_type in column_types.items()
)
