"""Tests for silver invoices and gold tables across multiple runs. All customers and sales are synthetic."""

import re
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    append_rows,
    make_arrow_table,
    generate_edge_case_rows,
    make_invoice_row,
    make_customer_row,
    version,
    write_tables,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_rows,
    settings,
    stopping_at,
)
from tillhouse.layers.feeds import FEEDS
from tillhouse.layers.gold import SORT_COLUMNS
from tillhouse.layers.gold_incremental import IncrementalGold
from tillhouse.plans import invoices, invoices_sql, marts, marts_sql, streams_sql
from tillhouse.plans.inputs import Inputs
from tillhouse.sources import files

DECEMBER = datetime(2022, 12, 5)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (invoices.silver_invoices_load, invoices_sql.SILVER_INVOICES),
        (invoices.invoices_quarantine, invoices_sql.QUARANTINED_LINES),
        (marts.gold_sales, marts_sql.GOLD_SALES),
        (marts.gold_sales_as_of, marts_sql.GOLD_SALES_AS_OF),
        (marts.gold_sales_sorted_export, marts_sql.RANKED_DAILY_SALES),
    ],
    ids=["silver", "quarantine", "gold", "as of", "export"],
)
def test_incremental_runs_count_each_row_once_regardless_of_load_time(
    spark, warehouse, tmp_path, job, statement
):
    tables = generate_edge_case_rows(5)
    folder = write_tables(tmp_path, customer_versions=tables["customer_versions"])
    for batch_index in (0, 1):
        append_rows(folder, "invoices_raw", tables["invoices_raw"][batch_index::2])
        job(spark, folder, warehouse)
    assert_matches_sql(job(spark, folder, warehouse), statement, folder)


def test_rejects_bronze_file_modified_after_load(spark, warehouse, tmp_path):
    folder = write_tables(tmp_path, invoices_raw=[make_invoice_row()])
    invoices.silver_invoices_load(spark, folder, warehouse)
    modified_table = make_arrow_table(
        "invoices_raw", [make_invoice_row(), make_invoice_row(quantity=2)]
    )
    pq.write_table(modified_table, f"{folder}/invoices_raw.parquet/part-0.parquet")
    with pytest.raises(ValueError, match="has changed"):
        invoices.silver_invoices_load(spark, folder, warehouse)


def test_gold_keeps_unmatched_customers_and_counts_sales_once_per_current_version(
    spark, tmp_path
):
    sales = [
        make_invoice_row(unitprice=0.0025),
        make_invoice_row(customerid=2),
        make_invoice_row(customerid=None, unitprice=None),
        make_invoice_row(quantity=0),
    ]
    customer_versions = [
        version(1, "Ana"),
        version(1, "Ana"),
        version(2, "Bo", expiration="2021-06-01 00:00:00"),
    ]
    gold_df = marts.gold_sales(
        spark,
        write_tables(tmp_path, invoices_raw=sales, customer_versions=customer_versions),
    )
    assert collect_rows(
        gold_df.select("customer_id", "customer_name", "TotalQuantity", "TotalAmount")
    ) == [
        (1, "Ana", 2, 0.01),
        (2, None, 1, 1.0),
        (None, None, 1, None),
    ]


def test_as_of_join_selects_valid_version_with_latest_effective_date(spark, tmp_path):
    time_by_quantity = {1: "9.29", 2: "9.30", 4: "9.59", 8: "10.00"}
    sales = [
        make_invoice_row(quantity=quantity, invoicedate=f"1-7-2022 {sale_time}")
        for quantity, sale_time in time_by_quantity.items()
    ]
    sales += [
        make_invoice_row(quantity=16, invoicedate="1-1-2020 0.0"),
        make_invoice_row(quantity=32, invoicedate="pending"),
    ]
    customer_versions = [
        version(1, "Long"),
        version(1, "Brief", "2022-07-01 09:30:00", "2022-07-01 10:00:00.000"),
    ]
    gold_df = marts.gold_sales_as_of(
        spark,
        write_tables(tmp_path, invoices_raw=sales, customer_versions=customer_versions),
    )
    assert collect_rows(
        gold_df.select("customer_name", "invoice_date", "TotalQuantity")
    ) == [
        ("Brief", date(2022, 7, 1), 6),
        ("Long", date(2022, 7, 1), 9),
        (None, None, 32),
        (None, date(2020, 1, 1), 16),
    ]


@pytest.mark.parametrize("job", [marts.gold_sales, marts.gold_sales_sorted_export])
def test_rows_are_sorted_within_and_across_files(spark, typical_tables, job):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output_files = sorted(job(spark, typical_tables).inputFiles())
    sort_keys = [
        [(value is not None, value or 0) for value in row.values()]
        for file in output_files
        for row in pq.read_table(urlparse(file).path, columns=SORT_COLUMNS).to_pylist()
    ]
    assert len(output_files) > 4
    assert sort_keys == sorted(sort_keys)


@pytest.fixture
def two_periods(tmp_path):
    sales = [make_invoice_row(customerid=key, unitprice=0.004) for key in (1, 2, 3, 4)]
    sales += [
        make_invoice_row(unitprice=0.001, load_time=DECEMBER),
        make_invoice_row(customerid=None, load_time=DECEMBER),
    ]
    customers = [
        make_customer_row(1, "Ana"),
        make_customer_row(2, "Bo"),
        make_customer_row(3, "Cy"),
    ]
    customers += [
        make_customer_row(2, "Bob", DECEMBER),
        make_customer_row(3, "Cy", DECEMBER),
        make_customer_row(4, "Di", DECEMBER),
    ]
    return write_tables(tmp_path, invoices_raw=sales, customers_raw=customers)


def test_refresh_flags_only_new_and_changed_rows(spark, warehouse, two_periods):
    refreshed_df = marts.gold_incremental_refresh(spark, two_periods, warehouse)
    assert collect_rows(
        refreshed_df.select("customer_id", "customer_name", "TotalAmount", "status")
    ) == [
        (1, "Ana", 0.01, "changed"),
        (2, "Bob", 0.0, "changed"),
        (3, "Cy", 0.0, "kept"),
        (4, "Di", 0.0, "changed"),
        (None, None, 1.0, "new"),
    ]
    table = warehouse.open("gold_sales", "sales_refreshed")
    version_before = table.version

    rerun_df = marts.gold_incremental_refresh(spark, two_periods, warehouse)
    assert collect_rows(rerun_df.drop("status")) == collect_rows(
        refreshed_df.drop("status")
    )
    assert table.version == version_before


def test_refresh_reads_and_writes_only_changed_partitions(spark, warehouse, tmp_path):
    sales = [
        make_invoice_row(customerid=month, invoicedate=f"1-{month}-2022 9.30")
        for month in (1, 2, 3, 4)
    ]
    folder = write_tables(
        tmp_path,
        invoices_raw=sales,
        customers_raw=[make_customer_row(key, "Ana") for key in (1, 2, 3, 4)],
    )
    marts.gold_incremental_refresh(spark, folder, warehouse, buckets=64)
    table = warehouse.open("gold_sales", "sales_refreshed")
    files_before = set(table.read().inputFiles())
    unaffected_files = {
        Path(urlparse(file).path)
        for file in files_before
        if re.search("month=20220[34]", file)
    }
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    for file in unaffected_files:
        # Deliberately corrupt the file so that the refresh fails if it reads it.
        file.write_text("unreadable")
    append_rows(folder, "invoices_raw", sales[:1])
    append_rows(
        folder,
        "customers_raw",
        [make_customer_row(2, "Bo"), make_customer_row(3, "Ana", DECEMBER)],
    )
    marts.gold_incremental_refresh(spark, folder, warehouse)
    for file, content in original_contents.items():
        file.write_bytes(content)
    new_files = set(table.read().inputFiles()) - files_before
    assert sorted(re.search(r"month=(\d+)", file)[1] for file in new_files) == [
        "202201",
        "202202",
    ]
    expected = [(1, "Ana", 2), (2, "Bo", 1), (3, "Ana", 1), (4, "Ana", 1)]
    assert (
        collect_rows(table.read().select("customer_id", "customer_name", "quantity"))
        == expected
    )


def test_refresh_with_late_arriving_files_matches_full_rebuild(
    spark, warehouse, tmp_path
):
    tables = generate_edge_case_rows(7)
    folder = write_tables(tmp_path)
    for batch_index in range(3):
        for name in ("invoices_raw", "customers_raw"):
            append_rows(folder, name, tables[name][batch_index::3])
        refreshed_df = marts.gold_incremental_refresh(spark, folder, warehouse)
    assert_matches_sql(
        refreshed_df.drop("status"), streams_sql.GOLD_WITH_LATEST_RECORDS, folder
    )


def test_refresh_with_crash_after_each_commit_matches_full_rebuild(
    spark, warehouse, two_periods
):
    incremental_gold = IncrementalGold(warehouse, "sales_refreshed")
    for feed in FEEDS:
        Inputs(spark, two_periods).bronze_loads(feed, warehouse)
    for expected_versions in [(1, 0), (1, 1), (2, 1)]:
        with stopping_at(files, "rename", call=2), pytest.raises(Stopped):
            marts.gold_incremental_refresh(spark, two_periods, warehouse)
        assert (
            incremental_gold.customers.version,
            incremental_gold.table.version,
        ) == expected_versions
    refreshed_df = marts.gold_incremental_refresh(spark, two_periods, warehouse)
    assert (incremental_gold.customers.version, incremental_gold.table.version) == (
        2,
        2,
    )
    assert_matches_sql(
        refreshed_df.drop("status"), streams_sql.GOLD_WITH_LATEST_RECORDS, two_periods
    )
