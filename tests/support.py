"""Helpers for test setup and result comparison."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa

from tillhouse.sources.dataset import SCHEMAS

# Disable automatic broadcast joins so that joins are planned as they would be for large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, name: str, call: int = 1):
    """Temporarily patch a function to raise ``Stopped`` instead of running, from call number ``call`` onward."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) >= call:
            raise Stopped("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper):
        yield


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def _column_values(column: pa.ChunkedArray) -> list:
    tz_naive_column = (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )
    return [_lists_to_tuples(value) for value in tz_naive_column.to_pylist()]


def _lists_to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows into the same order as ``collect_rows``."""
    return sorted(rows, key=_sort_key)


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples in a deterministic order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*map(_column_values, table.columns)))


def _column_types(table: pa.Table) -> list[tuple]:
    def format_type(data_type):
        if pa.types.is_timestamp(data_type):
            return "timestamp"
        return (
            f"array<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(column.name, format_type(column.type)) for column in table.schema]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal regardless of order, allowing only for floating-point rounding error."""

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, query: str, input_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query's result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(query, input_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    return len(actual)
