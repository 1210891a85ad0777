"""Expected results of the customer dimension jobs, expressed in DuckDB SQL."""

from tillhouse.plans.inputs_sql import (
    ATTRIBUTES,
    CURRENT_VERSIONS,
    ATTRIBUTES_DESC,
    LATEST_RECORDS,
    LINES,
    LOAD_TIME_NTZ,
    RECORD_PER_LOAD,
    CUSTOMER_RECORDS,
)

_ATTRIBUTE_NAMES = ATTRIBUTES.split(", ")
_SECONDS_FORMAT = "'%Y-%m-%d %H:%M:%S'"
_MILLIS_FORMAT = "'%Y-%m-%d %H:%M:%S.%g'"
_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'"
VERSIONS_WITH_VALIDITY = f"""(
    SELECT *, CASE WHEN regexp_full_match(effective_date, {_TIMESTAMP_PATTERN})
                   THEN TRY_CAST(effective_date AS TIMESTAMP) END AS valid_from,
              CASE WHEN regexp_full_match(expiration_date, {_TIMESTAMP_PATTERN})
                   THEN TRY_CAST(expiration_date AS TIMESTAMP) END AS valid_until
    FROM customer_versions)"""


def _scd2_versions_sql(records_sql: str, timestamp_format: str = _MILLIS_FORMAT) -> str:
    """Build SQL that derives SCD2 versions from records that are unique by customer and ``valid_from``."""
    return f"""
SELECT customer_id, {ATTRIBUTES}, load_time, strftime(valid_from, {timestamp_format}) AS effective_date,
       strftime(lead(valid_from, 1, TIMESTAMP '9999-12-31 23:59:59') OVER chain, {timestamp_format}) AS expiration_date,
       lead(valid_from) OVER chain IS NULL AS is_current, (row_number() OVER chain)::INT AS version_no
FROM (SELECT * FROM {records_sql}
      QUALIFY [{ATTRIBUTES}] IS DISTINCT FROM lag([{ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY valid_from))
WINDOW chain AS (PARTITION BY customer_id ORDER BY valid_from)"""


SOURCE_ROWS = """
SELECT customerid AS customer_id, customername AS customer_name, email, ip_address, gender, ssn, load_time
FROM (SELECT DISTINCT * FROM customers_raw) WHERE customerid IS NOT NULL"""

INITIAL_DIMENSION = f"""
SELECT *, '2023-01-02 00:00:00.000' AS effective_date, '9999-12-31 23:59:59.000' AS expiration_date, true AS is_current
FROM {LATEST_RECORDS}"""

_CHANGED_ATTRIBUTES = ", ".join(
    f"CASE WHEN bool_or(s.{name} IS DISTINCT FROM t.{name}) THEN '{name}' END"
    for name in _ATTRIBUTE_NAMES
)
CHANGED_CUSTOMERS = f"""
SELECT s.*, CASE WHEN count(t.customer_id) = 0 THEN 'new' ELSE 'changed' END AS change_type,
       CASE WHEN count(t.customer_id) = 0 THEN []
            ELSE string_split(concat_ws(',', {_CHANGED_ATTRIBUTES}), ',') END AS changed_columns,
       count(t.customer_id) AS current_rows
FROM {LATEST_RECORDS} s LEFT JOIN {CURRENT_VERSIONS} t ON s.customer_id = t.customer_id
GROUP BY ALL
HAVING changed_columns <> ['']"""

MERGE_SOURCE = f"""
WITH changes AS ({CHANGED_CUSTOMERS})
SELECT customer_id AS merge_key, CASE change_type WHEN 'new' THEN 'insert' ELSE 'close' END AS action,
       customer_id, {ATTRIBUTES}, load_time
FROM changes
UNION ALL
SELECT NULL, 'insert', customer_id, {ATTRIBUTES}, load_time FROM changes WHERE change_type = 'changed'"""


def _merge_versions_sql(new_versions_sql: str) -> str:
    """Build SQL that merges new versions, each with an ``effective_date``, into the existing dimension."""
    return f"""
WITH starts AS ({new_versions_sql}),
closing AS (SELECT customer_id, min(effective_date) AS closed_at FROM starts GROUP BY ALL)
SELECT customer_id, {ATTRIBUTES}, load_time, effective_date,
       CASE WHEN is_current AND closed_at IS NOT NULL THEN closed_at ELSE expiration_date END AS expiration_date,
       is_current AND closed_at IS NULL AS is_current
FROM customer_versions LEFT JOIN closing USING (customer_id)
UNION ALL
SELECT customer_id, {ATTRIBUTES}, load_time, effective_date,
       lead(effective_date, 1, '9999-12-31 23:59:59') OVER chain, lead(effective_date) OVER chain IS NULL
FROM starts WINDOW chain AS (PARTITION BY customer_id ORDER BY load_time)"""


MERGED_DIMENSION = _merge_versions_sql(
    f"SELECT *, '2023-01-02 00:00:00' AS effective_date FROM ({CHANGED_CUSTOMERS})"
)

_SNAPSHOT_CUSTOMER_IDS = f"""(
    SELECT customer_id FROM {CUSTOMER_RECORDS} WHERE load_time >= (
        SELECT max(load_time) FROM (
            SELECT load_time, count(DISTINCT customer_id) AS customers FROM {CUSTOMER_RECORDS} GROUP BY load_time
            QUALIFY 2 * customers > max(customers) OVER ())))"""
_SNAPSHOT_CHANGES = f"""
SELECT *, '2023-01-02 00:00:00' AS effective_date FROM ({CHANGED_CUSTOMERS}) WHERE customer_id IN {_SNAPSHOT_CUSTOMER_IDS}"""
SYNCHRONIZED_DIMENSION = f"""
SELECT * EXCLUDE (has_left) REPLACE (
    CASE WHEN has_left THEN '2023-01-02 00:00:00' ELSE expiration_date END AS expiration_date,
    is_current AND NOT has_left AS is_current)
FROM (SELECT *, is_current AND customer_id NOT IN {_SNAPSHOT_CUSTOMER_IDS} AS has_left FROM ({_merge_versions_sql(_SNAPSHOT_CHANGES)}))"""

BACKFILLED_DIMENSION = _merge_versions_sql(
    f"""
    SELECT *, strftime({LOAD_TIME_NTZ}, {_MILLIS_FORMAT}) AS effective_date
    FROM (SELECT *, lag([{ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY load_time) AS previous
          FROM {RECORD_PER_LOAD})
    LEFT JOIN (SELECT customer_id, list(DISTINCT [{ATTRIBUTES}]) AS standing FROM {CURRENT_VERSIONS} GROUP BY ALL)
    USING (customer_id)
    WHERE [[{ATTRIBUTES}]] IS DISTINCT FROM CASE WHEN previous IS NULL THEN standing ELSE [previous] END"""
)

DIMENSION_WITH_PLACEHOLDERS = f"""
SELECT * FROM customer_versions
UNION ALL BY NAME
SELECT customer_id, min(load_time) AS load_time, strftime(min(bought_at), {_MILLIS_FORMAT}) AS effective_date,
       '9999-12-31 23:59:59' AS expiration_date, true AS is_current
FROM (SELECT *, coalesce(sold_at, {LOAD_TIME_NTZ}) AS bought_at FROM {LINES}) sale
WHERE customer_id IS NOT NULL AND NOT EXISTS (
    FROM {VERSIONS_WITH_VALIDITY} known WHERE known.customer_id = sale.customer_id AND (is_current OR bought_at < valid_until))
GROUP BY customer_id"""

_RECORD_PER_RUN = f"""(
    SELECT * FROM (SELECT *, unnest(['2022-09-01', '2022-11-01', '2023-01-02'])::TIMESTAMP AS valid_from FROM {CUSTOMER_RECORDS})
    WHERE {LOAD_TIME_NTZ} < valid_from OR valid_from = '2023-01-02'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY load_time DESC, {ATTRIBUTES_DESC}) = 1)"""
DIMENSION_AFTER_THREE_RUNS = f"SELECT * EXCLUDE (version_no) FROM ({_scd2_versions_sql(_RECORD_PER_RUN, _SECONDS_FORMAT)})"

REPLAYED_DIMENSION = _scd2_versions_sql(
    f"(SELECT *, {LOAD_TIME_NTZ} AS valid_from FROM {RECORD_PER_LOAD})"
)

REPAIRED_DIMENSION = _scd2_versions_sql(
    f"""(
    SELECT * FROM {VERSIONS_WITH_VALIDITY} WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY load_time DESC, {ATTRIBUTES_DESC}) = 1)"""
)

SNAPSHOTS = f"""
SELECT snapshot, customer_id, {ATTRIBUTES},
       strftime(valid_from, {_MILLIS_FORMAT}) AS effective_date, strftime(valid_until, {_MILLIS_FORMAT}) AS expiration_date
FROM (SELECT *, unnest(['2021-07-01', '2022-01-01', 'current']) AS snapshot FROM {VERSIONS_WITH_VALIDITY})
WHERE CASE WHEN snapshot = 'current' THEN is_current
           ELSE valid_from <= TRY_CAST(snapshot AS TIMESTAMP) AND TRY_CAST(snapshot AS TIMESTAMP) < valid_until END"""

INTEGRITY_VIOLATIONS = f"""
WITH judged AS (SELECT *, coalesce(valid_from < valid_until, false) AS sound FROM {VERSIONS_WITH_VALIDITY}),
compared AS (
    SELECT *, lag(valid_until) OVER chain AS previous_end, lag([{ATTRIBUTES}]) OVER chain AS previous
    FROM judged
    WINDOW chain AS (PARTITION BY customer_id, sound
                     ORDER BY valid_from, valid_until, {", ".join(f"{name} NULLS FIRST" for name in _ATTRIBUTE_NAMES)}))
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (NOT sound) AS bad_intervals,
       count(*) FILTER (sound AND valid_from > previous_end) AS gaps,
       count(*) FILTER (sound AND valid_from < previous_end) AS "overlaps",
       count(*) FILTER (sound AND previous IS NOT DISTINCT FROM [{ATTRIBUTES}]) AS unchanged
FROM compared
GROUP BY customer_id
HAVING current_rows <> 1 OR bad_intervals + gaps + "overlaps" + unchanged > 0"""

ATTRIBUTE_CHANGES = f"""
WITH steps AS (
    SELECT *, lag([{ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY load_time) AS previous
    FROM {RECORD_PER_LOAD}),
pairs AS (
    SELECT customer_id, date_trunc('month', {LOAD_TIME_NTZ})::DATE AS load_month, unnest({_ATTRIBUTE_NAMES}) AS attribute,
           unnest(previous) AS old_value, unnest([{ATTRIBUTES}]) AS new_value
    FROM steps WHERE previous IS NOT NULL)
SELECT load_month, attribute,
       count(*) FILTER (old_value IS NULL) AS filled, count(*) FILTER (new_value IS NULL) AS cleared,
       count(*) FILTER (old_value <> new_value) AS replaced, count(DISTINCT customer_id) AS customers
FROM pairs WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE marks AS (
    SELECT customer_id, 'ssn' AS kind, nullif(ssn, '000-00-0000') AS mark FROM {CUSTOMER_RECORDS}
    UNION
    SELECT customer_id, 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM {CUSTOMER_RECORDS}),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM marks a JOIN marks b USING (kind, mark) WHERE mark <> ''),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM marks
    UNION
    SELECT customer_id, other FROM reach JOIN links ON reached = one)
SELECT customer_id, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach GROUP BY customer_id"""

_LATEST_NON_EMPTY_ATTRIBUTES = ", ".join(
    f"first({name} ORDER BY load_time DESC, {name} DESC) FILTER ({name} NOT IN ('', '000-00-0000')) AS {name}"
    for name in _ATTRIBUTE_NAMES
)
GOLDEN_RECORDS = f"""
SELECT group_id, group_size, {_LATEST_NON_EMPTY_ATTRIBUTES}, max(load_time) AS load_time
FROM {CUSTOMER_RECORDS} JOIN ({IDENTITY_GROUPS}) USING (customer_id) GROUP BY group_id, group_size"""
