"""The streams end with the same tables however their rows are batched, ordered and interrupted."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import (
    append_rows,
    generate_edge_case_rows,
    make_invoice_row,
    make_customer_row,
    write_tables,
)
from tests.support import Stopped, assert_matches_sql, collect_rows
from tillhouse.operators import skew
from tillhouse.plans import streams, streams_sql
from tillhouse.sources import files

SQL_BY_JOB = {
    streams.stream_silver_invoices: streams_sql.ROUTED_LINES,
    streams.stream_invoice_dedup: streams_sql.UNIQUE_LINES,
    streams.stream_customers_upsert: streams_sql.CURRENT_CUSTOMERS,
    streams.stream_scd2_customers: streams_sql.CUSTOMER_HISTORY,
    streams.stream_gold_sales: streams_sql.GOLD_WITH_LATEST_RECORDS,
    streams.stream_sales_by_segment: streams_sql.MONTHLY_SALES_BY_SEGMENT,
    streams.stream_hourly_country_sales: streams_sql.HOURLY_SALES_BY_COUNTRY,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_batches_in_random_order_with_a_crash_after_a_commit(
    spark, warehouse, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_rows(6)
    folder = write_tables(tmp_path, customer_versions=tables["customer_versions"])
    rename = files.rename

    def deliver(part):
        for name in ("invoices_raw", "customers_raw"):
            append_rows(folder, name, tables[name][part::3])

    def rename_and_crash(*arguments):
        rename(*arguments)
        raise Stopped("stopped on purpose")

    deliver(0)
    assert_matches_sql(job(spark, folder, warehouse), SQL_BY_JOB[job], folder)
    deliver(1)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patched.setattr(files, "rename", rename_and_crash)
        job(spark, folder, warehouse)
    deliver(2)
    assert_matches_sql(job(spark, folder, warehouse), SQL_BY_JOB[job], folder)

    monkeypatch.setattr(
        files, "rename", lambda *_: pytest.fail("a run without new rows wrote a table")
    )
    assert_matches_sql(job(spark, folder, warehouse), SQL_BY_JOB[job], folder)


def test_a_late_record_splits_a_version(spark, warehouse, tmp_path):
    # A customer made up for the test.
    july, august, september = (datetime(2022, month, 1) for month in (7, 8, 9))
    folder = write_tables(
        tmp_path,
        customers_raw=[
            make_customer_row(1, "Ana", july),
            make_customer_row(1, "Ana", september),
        ],
    )
    assert streams.stream_scd2_customers(spark, folder, warehouse).count() == 1
    append_rows(folder, "customers_raw", [make_customer_row(1, "Anna", august)])
    history = streams.stream_scd2_customers(spark, folder, warehouse)
    assert collect_rows(
        history.select("effective_date", "customer_name", "is_current")
    ) == [
        ("2022-07-01 00:00:00.000", "Ana", False),
        ("2022-08-01 00:00:00.000", "Anna", False),
        ("2022-09-01 00:00:00.000", "Ana", True),
    ]


def test_gold_can_start_before_any_customer_has_arrived(spark, warehouse, tmp_path):
    append_rows(tmp_path, "invoices_raw", [make_invoice_row()])
    (tmp_path / "customers_raw.parquet").mkdir()
    assert collect_rows(
        streams.stream_gold_sales(spark, str(tmp_path), warehouse).select(
            "customer_name"
        )
    ) == [(None,)]
    append_rows(tmp_path, "customers_raw", [make_customer_row(1, "Ana")])
    assert collect_rows(
        streams.stream_gold_sales(spark, str(tmp_path), warehouse).select(
            "customer_name"
        )
    ) == [("Ana",)]


def test_a_file_is_read_however_much_older_it_is_than_those_seen(
    spark, warehouse, tmp_path
):
    folder = write_tables(tmp_path, invoices_raw=[make_invoice_row()])
    streams.stream_invoice_dedup(spark, folder, warehouse)
    append_rows(folder, "invoices_raw", [make_invoice_row(invoiceno=2)])
    os.utime(
        tmp_path / "invoices_raw.parquet" / "part-1.parquet",
        (0, datetime(2020, 1, 1).timestamp()),
    )
    assert streams.stream_invoice_dedup(spark, folder, warehouse).count() == 2


def test_a_larger_batch_is_deduplicated_by_more_tasks_not_by_larger_ones(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    folder = write_tables(tmp_path)
    for size in (2000, 4000):
        lines = [
            make_invoice_row(stockcode=f"A{n // 2}", unitprice=None if n % 2 else 1.0)
            for n in range(size)
        ]
        append_rows(folder, "invoices_raw", lines + lines[-50:])
        unique = streams.stream_invoice_dedup(spark, folder, warehouse)
        assert assert_matches_sql(unique, streams_sql.UNIQUE_LINES, folder) == size
        assert (
            max(
                written
                for _, written in unique.groupBy(F.input_file_name()).count().collect()
            )
            < 150
        )
