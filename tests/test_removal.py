"""Tests for customer erasure and load rollback. All customer data is synthetic."""

from datetime import datetime
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    generate_edge_case_rows,
    make_landing_file,
    make_invoice_row,
    make_customer_row,
    version,
    write_tables,
)
from tests.support import Stopped, assert_matches_sql, collect_rows, stopping_at
from tillhouse.layers import silver_invoices
from tillhouse.layers.workflow import Workflow
from tillhouse.plans import dimension, invoices, marts, removal, removal_sql, workflow
from tillhouse.plans.inputs import Inputs
from tillhouse.session import TIMESTAMP_STATS_CONF
from tillhouse.sources import files, table
from tillhouse.sources.warehouse import Warehouse

BAD_LOAD_TIME = datetime(2022, 11, 8)


@pytest.fixture
def with_request(tmp_path):
    pii = {"email": "secret@mail.example", "ssn": "900-00-0001"}
    return write_tables(
        tmp_path,
        customers_raw=[
            make_customer_row(1, "Secret", **pii),
            make_customer_row(None, "Secret", **pii),
            make_customer_row(2, "Bo"),
        ],
        customer_versions=[
            version(1, "Secret", expiration="2021-06-01 00:00:00"),
            version(1, "Secret too"),
        ],
        invoices_raw=[make_invoice_row(quantity=3)],
        customer_files=[
            make_landing_file(
                "a.csv",
                "CustomerID,CustomerName,Note\n1,Secret,secret,secret\n2,Bo,kept",
            )
        ],
        invoice_files=[
            make_landing_file("a.csv", "InvoiceNo,Quantity,CustomerID\n5,3,1")
        ],
        erasure_requests=[{"customer_id": 1}],
    )


def dump_parquet_values(warehouse) -> str:
    """Return the contents of all warehouse Parquet files as lowercase text, including unreferenced files."""
    parquet_files = Path(urlparse(warehouse.root).path).rglob("*.parquet")
    return repr(
        [pq.ParquetFile(file).read().to_pylist() for file in parquet_files]
    ).lower()


def versions(warehouse):
    return [tbl.version for tbl in warehouse.stored_tables()]


def run_with_crash_after_each_commit(job):
    for crash_count in count():
        try:
            with stopping_at(files, "rename", call=2):
                job()
            return crash_count
        except Stopped:
            assert crash_count < 20


def test_erasure_resumes_after_crashes_removes_all_copies_and_is_idempotent(
    spark, warehouse, with_request
):
    assert (
        run_with_crash_after_each_commit(
            lambda: removal.customer_erasure(spark, with_request, warehouse)
        )
        == 6
    )
    assert "secret" not in dump_parquet_values(
        warehouse
    ) and "'bo'" in dump_parquet_values(warehouse)
    versions_before = versions(warehouse)
    rerun_df = removal.customer_erasure(spark, with_request, warehouse)
    assert_matches_sql(rerun_df, removal_sql.LAYERS_AFTER_ERASURE, with_request)
    assert versions(warehouse) == versions_before


def test_merge_and_rebuild_from_external_inputs_do_not_restore_erased_values(
    spark, warehouse, with_request
):
    removal.customer_erasure(spark, with_request, warehouse)
    assert (
        dimension.silver_customers_merge(spark, with_request, warehouse)
        .filter("customer_id = 1")
        .count()
        == 2
    )
    gold_df = marts.gold_sales(spark, with_request, warehouse)
    assert collect_rows(gold_df.select("customer_name", "TotalQuantity")) == [(None, 3)]
    assert "secret" not in dump_parquet_values(warehouse)


def test_erasure_persists_after_full_refresh_from_landing_files(
    spark, warehouse, with_request
):
    workflow.landing_to_gold(spark, with_request, warehouse)
    removal.customer_erasure(spark, with_request, warehouse)
    pipeline = Workflow(warehouse, f"{warehouse.root}/landing")
    for run in (pipeline.run, pipeline.full_refresh):
        run()
        assert [tbl.read().count() for tbl in warehouse.layer_tables] == [2, 1, 2, 1, 1]
    assert "secret" not in dump_parquet_values(
        warehouse
    ) and "kept" in dump_parquet_values(warehouse)


def test_erasure_reports_but_does_not_delete_copies_from_other_processes(
    spark, warehouse, with_request, monkeypatch
):
    marts.gold_sales(spark, with_request, warehouse)
    monkeypatch.setattr(table, "_own_folders", set())
    with pytest.warns(UserWarning, match=f"{warehouse.gold_sales.location}/00000001"):
        removal.customer_erasure(spark, with_request, warehouse)
    assert warehouse.obsolete_folders() == [f"{warehouse.gold_sales.location}/00000001"]


@pytest.fixture
def with_and_without_faulty_loads(tmp_path):
    clean_tables = {
        name: generate_edge_case_rows(9)[name]
        for name in ("invoices_raw", "customers_raw")
    }
    faulty_tables = {
        name: [
            row | {"load_time": BAD_LOAD_TIME}
            for row in generate_edge_case_rows(10)[name][:80]
        ]
        for name in clean_tables
    }
    faulty_tables["invoices_raw"] += [
        make_invoice_row(invoicedate="1-1-1999 0.0", load_time=BAD_LOAD_TIME)
    ]
    faulty_tables["customers_raw"] += [
        make_customer_row(99, "Only in the faulty load", BAD_LOAD_TIME)
    ]
    combined_tables = {
        name: clean_tables[name] + faulty_tables[name] for name in clean_tables
    }
    return write_tables(tmp_path / "with", **combined_tables), write_tables(
        tmp_path / "without", **clean_tables
    )


def snapshot_layers(spark, data_dir, warehouse):
    gold_df = (
        removal.faulty_loads_rollback(spark, data_dir, warehouse)
        .filter("status <> 'removed'")
        .drop("status")
    )
    return [
        collect_rows(gold_df),
        *[collect_rows(tbl.read()) for tbl in warehouse.layer_tables[:4]],
    ]


def test_rollback_reports_all_row_statuses_and_is_idempotent(
    spark, warehouse, with_and_without_faulty_loads
):
    data_dir, _ = with_and_without_faulty_loads
    result_df = removal.faulty_loads_rollback(spark, data_dir, warehouse)
    assert_matches_sql(result_df, removal_sql.GOLD_AFTER_ROLLBACK, data_dir)
    assert collect_rows(result_df.select("status").distinct()) == [
        ("changed",),
        ("kept",),
        ("removed",),
    ]
    versions_before = versions(warehouse)
    removal.faulty_loads_rollback(spark, data_dir, warehouse)
    assert versions(warehouse) == versions_before


def test_resumed_rollback_matches_build_without_faulty_loads(
    spark, warehouse, with_and_without_faulty_loads
):
    faulty_dir, clean_dir = with_and_without_faulty_loads
    removal.faulty_loads_rollback(
        spark, faulty_dir, warehouse, since=BAD_LOAD_TIME, before=BAD_LOAD_TIME
    )
    for call_number in (3, 5):
        with stopping_at(files, "rename", call_number), pytest.raises(Stopped):
            removal.faulty_loads_rollback(spark, faulty_dir, warehouse)
    assert snapshot_layers(spark, faulty_dir, warehouse) == snapshot_layers(
        spark, clean_dir, warehouse.scratch(spark)
    )


def test_rollback_parses_invoice_dates_once_and_reports_without_shuffling_gold(
    spark, warehouse, with_and_without_faulty_loads, monkeypatch, capsys
):
    written_from_bronze = []
    original_commit = table.Table._commit

    def commit_spy(self, state, df, *args, **kwargs):
        if not state.has_reached(args[0]) and any(
            "/bronze_invoices/" in file for file in df.inputFiles()
        ):
            written_from_bronze.append(self.name)
        original_commit(self, state, df, *args, **kwargs)

    monkeypatch.setattr(table.Table, "_commit", commit_spy)
    removal.faulty_loads_rollback(
        spark, with_and_without_faulty_loads[0], warehouse
    ).explain()
    assert written_from_bronze == [
        warehouse.silver_invoices.name,
        warehouse.bronze_invoices.name,
    ]
    assert "LeftOuter" not in capsys.readouterr().out


def test_new_layers_have_timestamp_stats_and_join_free_reads_in_any_session(
    spark, with_and_without_faulty_loads, capsys
):
    session = spark.newSession()
    for conf_key in TIMESTAMP_STATS_CONF:
        session.conf.unset(conf_key)
    warehouse = Warehouse.scratch(session)
    removal.faulty_loads_rollback(session, with_and_without_faulty_loads[1], warehouse)
    metadata = pq.read_metadata(
        urlparse(warehouse.silver_invoices.read().inputFiles()[0]).path
    )
    assert (
        metadata.row_group(0)
        .column(metadata.schema.names.index("load_time"))
        .statistics.has_min_max
    )
    warehouse.silver_customers.read().explain()
    assert "Join" not in capsys.readouterr().out


NULL_KEYS = {"customerid": None, "country": None, "invoicedate": None}


@pytest.mark.parametrize(
    "faulty_lines",
    [
        [make_invoice_row(quantity=-1), make_invoice_row(invoiceno=None)],
        [
            make_invoice_row(),
            make_invoice_row(),
            make_invoice_row(**NULL_KEYS),
            make_invoice_row(customerid=None),
        ],
    ],
    ids=["no sales", "null keys and repeats"],
)
def test_rollback_removes_edge_case_rows_from_all_layers(
    spark, warehouse, tmp_path, faulty_lines
):
    retained_lines = [
        make_invoice_row(unitprice=None),
        make_invoice_row(unitprice=None),
        make_invoice_row(customerid=None),
        make_invoice_row(country=None),
    ]
    data_dir = write_tables(
        tmp_path,
        invoices_raw=retained_lines
        + [row | {"load_time": BAD_LOAD_TIME} for row in faulty_lines],
        customers_raw=[
            make_customer_row(1, "Al"),
            make_customer_row(None, "No id", BAD_LOAD_TIME),
        ],
    )
    result_df = removal.faulty_loads_rollback(spark, data_dir, warehouse)
    assert_matches_sql(result_df, removal_sql.GOLD_AFTER_ROLLBACK, data_dir)
    assert [tbl.read().count() for tbl in warehouse.layer_tables[:4]] == [1, 4, 1, 4]


@pytest.mark.parametrize("foreign_lines_first", [True, False])
def test_rollback_rebuilds_from_bronze_when_silver_has_external_rows(
    spark, warehouse, tmp_path, foreign_lines_first
):
    data_dir = write_tables(
        tmp_path,
        invoices_raw=[
            make_invoice_row(),
            make_invoice_row(customerid=2, load_time=BAD_LOAD_TIME),
        ],
    )
    inputs = Inputs(spark, data_dir)
    warehouse.bronze_invoices.create(inputs.bronze_invoices)
    warehouse.bronze_customers.create(inputs.bronze_customers)
    if foreign_lines_first:
        warehouse.silver_invoices.create(inputs.lines)
    else:
        Workflow(warehouse, f"{warehouse.root}/landing").load_invoices()
        invoices.silver_invoices_load(spark, data_dir, warehouse)
    result_df = removal.faulty_loads_rollback(spark, data_dir, warehouse)
    assert_matches_sql(result_df, removal_sql.GOLD_AFTER_ROLLBACK, data_dir)
    assert collect_rows(warehouse.silver_invoices.read()) == collect_rows(
        silver_invoices.sales_lines(warehouse.bronze_invoices.read())
    )
