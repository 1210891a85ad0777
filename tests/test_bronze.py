"""Tests for bronze ingestion from real directories. All file contents, including corrupt ones, are synthetic."""

import bz2
import gzip
import json
import os
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import make_landing_file, write_tables
from tests.support import (
    assert_matches_sql,
    sort_rows,
    collect_rows,
    settings,
    stopping_at,
)
from tillhouse.layers import bronze, bronze_schema
from tillhouse.layers.feeds import Feed
from tillhouse.plans.ingestion import bronze_invoices_ingest, landing_file_audit
from tillhouse.plans.ingestion_sql import BRONZE_INVOICES
from tillhouse.sources import files
from tillhouse.sources.landing import CsvFiles
from tillhouse.sources.table import Table

STOCK_FEED = Feed("stock", {"id": "bigint", "name": "string"})


class LandingZone:
    def __init__(self, warehouse, folder):
        self.folder = folder
        self.table = warehouse.bronze("stock")
        self.checkpoint = warehouse.checkpoint("stock")

    def put(self, name, content, modified_at=datetime(2023, 1, 1)):
        (self.folder / name).parent.mkdir(parents=True, exist_ok=True)
        (self.folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        os.utime(self.folder / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))

    def ingest(self, feed=STOCK_FEED, **options):
        bronze.ingest(feed, str(self.folder), self.checkpoint, self.table, **options)

    def stored(self, *columns):
        return collect_rows(self.table.read().select(*columns))


@pytest.fixture
def landing(warehouse, tmp_path):
    return LandingZone(warehouse, tmp_path / "landing zone")


@pytest.fixture(params=["128m", "5"], ids=["whole", "in pieces"])
def either_way(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.usefixtures("either_way")
def test_parses_each_file_with_its_own_header(landing):
    landing.put("a b+%41.csv", '\ufeffID,Name\r\n1," Cup, ""big"" "\r\n\r\n2')
    landing.put(
        "b.csv.gz",
        gzip.compress(b"\n  \nname,id\nBowl,3\nname,id\n"),
        datetime(2023, 2, 1),
    )
    landing.put("empty.csv", "")
    landing.ingest()
    assert landing.stored("file_name", "modified_at", "id", "name") == [
        ("a b+%41.csv", datetime(2023, 1, 1), 1, ' Cup, "big" '),
        ("a b+%41.csv", datetime(2023, 1, 1), 2, None),
        ("b.csv.gz", datetime(2023, 2, 1), 3, "Bowl"),
        ("b.csv.gz", datetime(2023, 2, 1), None, "name"),
    ]


@pytest.mark.usefixtures("either_way")
def test_glob_characters_in_file_names_do_not_cause_duplicates(landing):
    names = ["a.csv", "a[1].csv", "*.csv", "{a,b}.cs?", "back\\slash.csv"]
    for index, name in enumerate(names):
        landing.put(name, f"id\n{index}")
    landing.put("empty[2].csv", "")
    landing.ingest()
    assert landing.stored("id", "file_name") == list(enumerate(names))


@pytest.mark.usefixtures("either_way")
def test_nested_files_are_identified_by_relative_path(landing):
    contents = {
        "a.csv": "id,name\n0,x",
        "2023/01/a.csv": "name,id\nx,1",
        "day=2/a.csv": "id\n2",
    }
    for name, content in contents.items():
        landing.put(name, content)
    landing.put("_uploading/a.csv", "id\n9")
    landing.ingest()
    assert landing.stored("id", "file_name") == list(enumerate(contents))


def test_preserves_archived_file_names_of_any_length(spark, tmp_path):
    names = ["", "_" * 200, "." * 401, "Ж" * 127]
    archive = [
        make_landing_file(name, f"InvoiceNo\n{index}")
        for index, name in enumerate(names)
    ]
    ingested_df = bronze_invoices_ingest(
        spark, write_tables(tmp_path, invoice_files=archive)
    )
    assert collect_rows(ingested_df.select("InvoiceNo", "file_name")) == list(
        enumerate(names)
    )


def test_edge_case_files_match_sql_when_split(spark, awkward_tables):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert (
            assert_matches_sql(
                bronze_invoices_ingest(spark, awkward_tables),
                BRONZE_INVOICES,
                awkward_tables,
            )
            > 0
        )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_small_large_and_compressed_files_yield_same_rows(landing, ending):
    lines = ["name,id", "in\rside,1", "\ufeffmarked,2", "last,7\r"]
    small, large = (
        ending.join([lines[0], *padding, *lines[1:]]).encode()
        for padding in ([], [" " * 999] * 9500)
    )
    copies = {"small.csv": small, "large.csv": large}
    copies |= {"a.csv.gz": gzip.compress(large), "b.csv.bz2": bz2.compress(small)}
    copies |= {
        "c.csv.zst": pa.compress(small, "zstd", asbytes=True),
        "d.csv.deflate": zlib.compress(small),
    }
    for name, content in copies.items():
        landing.put(name, content)
    landing.ingest()
    expected = [
        ("in\rside", 1, None),
        ("\ufeffmarked", 2, None),
        ("last", None, '{"id":"7\\r"}'),
    ]
    assert landing.stored("name", "id", "rescued_data") == sort_rows(
        expected * len(copies)
    )


def test_reads_header_without_scanning_entire_file(spark, landing):
    # The gzip stream is truncated, so reading the entire file would fail.
    landing.put("cut.csv.gz", gzip.compress(b"id,name\n" + os.urandom(2**21))[: 2**20])
    listing = [(f"file:{landing.folder}/cut.csv.gz", 2**20, 0)]
    columns_df = CsvFiles(spark, f"file:{landing.folder}", listing).columns()
    assert collect_rows(columns_df.select("column_name")) == [("id",), ("name",)]


def test_ingests_only_unprocessed_files_regardless_of_age(landing):
    landing.ingest()
    assert landing.stored("id") == []
    landing.put("new.csv", "id\n1", datetime(2023, 6, 1))
    landing.ingest()
    landing.put("old.csv", "id\n1", datetime(2020, 1, 1))
    landing.ingest()
    version = landing.table.version
    landing.ingest()
    assert landing.table.version == version
    (_, first_load_time), (_, second_load_time) = landing.stored(
        "file_name", "load_time"
    )
    assert first_load_time < second_load_time


def test_large_file_is_split_across_tasks_with_shared_header(spark, landing):
    landing.put(
        "large.csv",
        "\n" * 3000 + "name,id\n" + "".join(f"item {n},{n}\n" for n in range(3000)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        landing.ingest()
    assert sorted(landing.stored("id", "name")) == [
        (n, f"item {n}") for n in range(3000)
    ]
    assert len(landing.table.read().inputFiles()) > 10


def test_rescues_type_mismatches_and_extra_fields(landing):
    landing.put("a.csv", 'id,name\nx7,Cup,,"late, sorry"\n8,Bowl,,\n')
    landing.ingest()
    (_, _, valid_row_rescued), (key, name, rescued) = landing.stored(
        "id", "name", "rescued_data"
    )
    assert (valid_row_rescued, key, name, json.loads(rescued)) == (
        None,
        None,
        "Cup",
        {"id": "x7", "_c3": "late, sorry"},
    )
    assert collect_rows(bronze.explode_rescued_values(landing.table.read())) == [
        ("a.csv", "_c3", "surplus", "late, sorry"),
        ("a.csv", "id", "unfit", "x7"),
    ]


def test_schema_evolves_when_later_files_add_columns(spark, landing):
    landing.put("a.csv", "id\n1")
    landing.ingest()
    landing.put("b.csv", "id,Colour,file_name\n2,red,mine", datetime(2023, 3, 1))
    landing.put("header only.csv", "COLOUR", datetime(2023, 2, 1))
    landing.ingest(files_per_batch=1)
    assert collect_rows(
        spark.table(landing.table.name).select(
            "id", "colour", "file_name_", "file_name"
        )
    ) == [
        (1, None, None, "a.csv"),
        (2, "red", "mine", "b.csv"),
    ]
    assert collect_rows(bronze.column_history(STOCK_FEED, landing.table)) == [
        ("colour", True, datetime(2023, 2, 1), 1, 1),
        ("file_name", True, datetime(2023, 3, 1), 1, 1),
        ("id", False, datetime(2023, 1, 1), 2, 0),
        ("name", False, None, 0, 2),
    ]


def test_schema_hints_persist_and_cannot_be_changed(landing):
    landing.put("a.csv", "id,due\n007,2023-05-01")
    landing.ingest(hints="ID string, due date")
    landing.put("b.csv", "id,due\nC-9,soon")
    landing.ingest()
    assert landing.stored("id", "rescued_data") == [
        ("007", None),
        ("C-9", '{"due":"soon"}'),
    ]
    with pytest.raises(ValueError, match="full refresh"):
        landing.ingest(hints="id int")


def test_infers_schema_once_when_feed_declares_no_columns(landing):
    landing.put("a.csv", "id,price,code\n1,2.5,7\n3000000000,3,7A")
    landing.ingest(Feed("stock"))
    landing.put("b.csv", "id,price\n2,free")
    landing.ingest(Feed("stock"))
    assert landing.table.read().dtypes[:3] == [
        ("code", "string"),
        ("id", "bigint"),
        ("price", "double"),
    ]
    assert (2, '{"price":"free"}') in landing.stored("id", "rescued_data")


def test_inferred_schema_is_persisted_for_later_runs(spark, landing):
    for name, content in {
        "a.csv": "id,name\n1,",
        "b.csv": "id\n1.5",
        "c.csv": "id\n",
    }.items():
        landing.put(name, content)
    inferred_types_df = bronze_schema.infer_folder_types(
        spark, str(landing.folder), files_per_batch=2
    )
    assert collect_rows(inferred_types_df) == [
        ("id", "double", 3, 1, 1, 0),
        ("name", "string", 1, 0, 0, 0),
    ]
    bronze.declare_schema(
        landing.table, bronze_schema.collect_inferred_types(inferred_types_df)
    )
    landing.ingest()
    assert landing.stored("id") == [(1.0,), (1.5,)]


@pytest.mark.parametrize(
    "step",
    [(files, "rename"), (Table, "register")],
    ids=["before commit", "after commit"],
)
def test_ingests_files_exactly_once_across_restart(landing, step):
    for n in range(3):
        landing.put(f"{n}.csv", f"id\n{n}")
    with stopping_at(*step, call=2), pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        landing.ingest(files_per_batch=1)
    landing.ingest(files_per_batch=1)
    assert landing.stored("id") == [(0,), (1,), (2,)]


def test_very_wide_file_does_not_fail_ingestion(landing):
    landing.put(
        "wide.csv", ",".join(f"c{n}" for n in range(2100)) + "\n" + "," * 2099 + "x"
    )
    landing.put("good.csv", "id\n1")
    landing.ingest()
    assert landing.stored("id", "c2099") == [(1, None), (None, "x")]


def test_audit_reports_schema_drift_and_duplicate_files(spark, tmp_path):
    drifted_csv = "SSN,CustomerID,email,ip_address,gender,Tier\n,1,,,,\n,2\n"
    archive = [
        make_landing_file("b", drifted_csv),
        make_landing_file("a", drifted_csv, datetime(2023, 2, 1)),
        make_landing_file("c", ""),
        make_landing_file("d", ""),
    ]
    all_columns = ("customerid", "customername", "email", "gender", "ip_address", "ssn")
    assert collect_rows(
        landing_file_audit(spark, write_tables(tmp_path, customer_files=archive)).drop(
            "feed"
        )
    ) == [
        ("a", 2, 1, ("customername",), ("tier",), True, "b"),
        ("b", 2, 1, ("customername",), ("tier",), True, None),
        ("c", 0, 0, all_columns, (), False, None),
        ("d", 0, 0, all_columns, (), False, None),
    ]
