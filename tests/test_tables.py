"""Tests for atomic, idempotent table writes and warehouse management."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import Stopped, sort_rows, collect_rows, stopping_at
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.scratch import CHECKPOINT_DIR_KEY, materialize, working_space
from tillhouse.sources.table import KeyedTable, drop_from_catalog
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.drain import process_available_batches


def collect_sorted_values(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_catalog_reads_reflect_appends_and_replacements(spark, warehouse):
    table = warehouse.gold_sales
    assert not table.exists()
    table.append(spark.range(2))
    assert collect_sorted_values(spark.table(table.name)) == [0, 1]
    table.append(spark.range(2, 3))
    assert (
        collect_sorted_values(spark.table(table.name))
        == collect_sorted_values(table.read())
        == [0, 1, 2]
    )
    table.replace(table.read().filter("id > 0"))
    assert (
        collect_sorted_values(spark.table(table.name))
        == collect_sorted_values(table.read())
        == [1, 2]
    )


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.gold_sales
    table.create(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(5))
    table.replace(spark.range(9))
    assert collect_sorted_values(snapshot_df) == [0, 1]


def test_create_never_overwrites(spark, warehouse):
    warehouse.gold_sales.create(spark.range(1))
    with pytest.raises(FileExistsError):
        warehouse.gold_sales.create(spark.range(5))
    assert collect_sorted_values(warehouse.gold_sales.read()) == [0]


def test_append_skips_already_committed_offsets(spark, warehouse):
    table = warehouse.silver_invoices
    for offsets in ({"a": 0}, {"a": 0}, {"b": 0}, {"a": 1}, {"a": 0}, {"b": 0}):
        table.append(spark.range(1), offsets)
    assert (table.read().count(), table.position("a"), table.position("c")) == (
        3,
        1,
        None,
    )


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.silver_invoices
    table.create(spark.range(1))
    failing_df = spark.range(0, 80, 1, 8).selectExpr(
        "if(id < 79, id, raise_error('disk full'))"
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(table, write)(failing_df.toDF("id"), {"feed": 1})
    with stopping_at(files, "rename"), pytest.raises(Stopped):
        getattr(table, write)(spark.range(9), {"feed": 1})
    spark.catalog.refreshTable(table.name)
    assert (
        collect_sorted_values(table.read())
        == collect_sorted_values(spark.table(table.name))
        == [0]
    )
    assert table.position("feed") is None


def test_append_allows_new_columns_but_rejects_missing_columns_and_type_changes(
    spark, warehouse
):
    table = warehouse.bronze_invoices
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("channel", F.lit("web")))
    assert (
        collect_rows(table.read())
        == collect_rows(spark.table(table.name))
        == [(0, None), (1, "web")]
    )
    for incompatible_df in (
        spark.range(1),
        spark.range(1).withColumn("channel", F.lit(1)),
    ):
        with pytest.raises(ValueError, match="channel"):
            table.append(incompatible_df)


def test_appends_can_be_read_by_version_and_as_a_stream(spark, warehouse):
    source = warehouse.bronze_invoices
    target = warehouse.silver_invoices
    for start in (0, 2):
        source.append(spark.range(start, start + 2))
        process_available_batches(
            source.stream(), warehouse.checkpoint("copy"), target.append
        )
    assert collect_sorted_values(target.read()) == [0, 1, 2, 3]
    assert [
        collect_sorted_values(source.appended_since(version)[0])
        for version in (0, 1, 2)
    ] == [[0, 1, 2, 3], [2, 3], []]


def test_upserts_keep_latest_rows_per_key_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_UPSERTS", 3)
    table = warehouse.keyed_table("gold_sales", "pairs", ["a", "b"])
    expected = {}
    rng = random.Random(2)
    for batch_id in range(6):
        batch = [
            (rng.choice([1, 2, None]), rng.choice(["x", None]), batch_id)
            for _ in range(3)
        ]
        table.upsert(
            spark.createDataFrame(batch, "a int, b string, step int").coalesce(1),
            {"feed": batch_id},
        )
        expected |= {
            row[:2]: [other for other in batch if other[:2] == row[:2]] for row in batch
        }
        assert (
            collect_rows(table.read())
            == collect_rows(spark.table(table.name))
            == sort_rows(sum(expected.values(), []))
        )
    assert table.position("feed") == 5


def test_upsert_writes_only_incoming_rows(spark, warehouse):
    table = warehouse.keyed_table("gold_sales", "ids", ["id"])
    table.create(spark.range(1000))
    table.upsert(spark.range(999, 1001))
    assert (table.appended_since(1)[0].count(), table.read().count()) == (2, 1001)


def test_reset_drops_layer_tables_but_preserves_group_members_and_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"), "reset_")
    warehouse.reset()
    for table in warehouse.layer_tables:
        table.create(spark.range(1).toDF("customer_id"))
    warehouse.group_members.create(
        spark.sql("SELECT 'ops' AS principal, 'admin' AS group_name")
    )
    warehouse.gold_sales.replace(spark.range(2).toDF("customer_id"))
    assert spark.table(warehouse.gold_sales.name).count() == 2
    checkpoint_before = warehouse.checkpoint("feed")
    paths_before = set(tmp_path.rglob("*"))
    warehouse.reset()
    assert not any(
        table.exists() or spark.catalog.tableExists(table.name)
        for table in warehouse.layer_tables
    )
    assert warehouse.checkpoint("feed") != checkpoint_before
    assert warehouse.group_members.exists()
    assert paths_before <= set(tmp_path.rglob("*"))


def test_managed_table_with_same_name_is_preserved(spark, warehouse):
    table = warehouse.gold_sales
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="managed"):
        table.create(spark.range(1))
    warehouse.reset()
    assert spark.table(table.name).count() == 3


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = materialize(spark.range(3))
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    assert collect_sorted_values(materialized_df) == [0, 1, 2]
    assert all(
        Path(urlparse(file).path).is_relative_to(urlparse(shared_dir).path)
        for file in materialized_df.inputFiles()
    )


def get_data_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_working_space_cleans_up_only_its_own_resources(spark):
    existing_df = materialize(spark.range(1))
    with pytest.raises(Stopped), working_space():
        with working_space():
            inner_dir = get_data_dir(materialize(spark.range(1)))
        (thread_dir,) = run_concurrently(
            spark, lambda: get_data_dir(materialize(spark.range(1)))
        )
        scratch_warehouse = Warehouse.scratch(spark)
        scratch_warehouse.gold_sales.create(existing_df)
        table_dir = get_data_dir(scratch_warehouse.gold_sales.read())
        assert (inner_dir.exists(), thread_dir.exists(), table_dir.exists()) == (
            False,
            True,
            True,
        )
        raise Stopped
    assert not thread_dir.exists() and not table_dir.exists()
    assert spark.catalog.listDatabases(f"{scratch_warehouse.prefix}*") == []
    assert collect_sorted_values(existing_df) == [0]


def test_stream_cleans_up_staging_directories(spark, warehouse):
    source = warehouse.bronze_invoices
    staging_dirs = []
    source.create(spark.range(3))
    process_available_batches(
        source.stream(),
        warehouse.checkpoint("copy"),
        lambda batch_df, _: staging_dirs.append(get_data_dir(materialize(batch_df))),
    )
    assert [path.exists() for path in staging_dirs] == [False]


def test_reregistered_keyed_table_preserves_upsert_semantics(spark, warehouse):
    table = warehouse.keyed_table("gold_sales", "ids", ["id"])
    for _ in range(2):
        table.upsert(spark.range(2))
    drop_from_catalog(spark, table.name)
    Warehouse(spark, warehouse.root, warehouse.prefix).register_tables()
    assert collect_sorted_values(spark.table(table.name)) == [0, 1]


def test_incremental_read_rejects_replaced_source_table(spark, warehouse):
    source = warehouse.bronze_invoices
    source.create(spark.range(1))
    source.replace(spark.range(2))
    with pytest.raises(ValueError, match="replaced"):
        source.appended_since(1)


def test_only_replaced_abandoned_and_failed_writes_are_obsolete(spark, warehouse):
    warehouse.gold_sales.create(spark.range(1))
    assert warehouse.obsolete_folders() == []
    warehouse.reset()
    table = warehouse.gold_sales
    for write in (table.create, table.replace, table.append):
        write(spark.range(1))
    with stopping_at(files, "rename"), pytest.raises(Stopped):
        table.append(spark.range(1))
    build_dir, generation_dir, pending_dir = warehouse.obsolete_folders()
    assert (build_dir, generation_dir) == (
        f"{warehouse.root}/builds/0001",
        f"{table.location}/00000001",
    )
    assert pending_dir.startswith(f"{table.location}/_pending-")


@pytest.mark.parametrize("root", ["s3a://bucket/warehouse", "gs://bucket/warehouse"])
def test_warehouse_rejects_storage_without_atomic_renames(spark, root):
    with pytest.raises(ValueError, match="atomically"):
        Warehouse(spark, root)


def test_replace_partitions_overwrites_or_clears_listed_partitions(spark, warehouse):
    table = warehouse.partitioned_table("gold_sales", "parts", ["part"])
    table.replace(spark.range(0).selectExpr("id", "int(id) AS part"))
    assert collect_rows(table.read()) == collect_rows(spark.table(table.name)) == []
    table.replace(spark.range(6).selectExpr("id", "int(id % 3) AS part"))
    table.replace_partitions(
        spark.range(9, 10).selectExpr("id", "0 AS part"), [(0,), (1,)], {}
    )
    reopened_table = warehouse.open("gold_sales", "parts")
    assert (
        collect_rows(reopened_table.read())
        == collect_rows(spark.table(table.name))
        == [(2, 2), (5, 2), (9, 0)]
    )
    assert [path.rpartition("/")[2] for path in table.obsolete_folders()] == [
        "00000001",
        "part=0",
        "part=1",
    ]


def test_stream_rejects_replaced_source_table(spark, warehouse):
    source = warehouse.bronze_invoices
    bookmark_path = warehouse.checkpoint("bookmark")
    source.create(spark.range(1))
    source.stream(bookmark_path)
    source.replace(spark.range(2))
    with pytest.raises(ValueError, match="replaced"):
        source.stream(bookmark_path)
