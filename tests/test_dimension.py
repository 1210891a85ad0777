"""Tests for the SCD Type 2 customer dimension. All customers are synthetic."""

import struct
from collections import Counter
from datetime import datetime

import pytest
import xxhash

from tests.samples import (
    OPEN_END,
    append_rows,
    generate_edge_case_rows,
    make_invoice_row,
    make_customer_row,
    version,
    write_tables,
)
from tests.support import sort_rows, collect_rows
from tillhouse.layers import silver_customers
from tillhouse.layers.silver_customers import ATTRIBUTES, CUSTOMER_DIMENSION
from tillhouse.plans import dimension
from tillhouse.plans.inputs import Inputs

RAW_ATTRIBUTES = ["customername", *ATTRIBUTES[1:]]


def reference_scd2_merge(
    existing_rows: list[dict], source_rows: list[dict]
) -> list[tuple]:
    table = [dict(row) for row in existing_rows]
    for load_time, key in sorted(
        {(row["load_time"], row["customerid"]) for row in source_rows}
    ):
        candidates = [
            row
            for row in source_rows
            if (row["load_time"], row["customerid"]) == (load_time, key)
        ]
        selected_row = max(
            candidates,
            key=lambda row: [
                (row[name] is not None, row[name] or "") for name in RAW_ATTRIBUTES
            ],
        )
        values = {
            name: selected_row[raw_name]
            for name, raw_name in zip(ATTRIBUTES, RAW_ATTRIBUTES)
        }
        current_rows = [
            row for row in table if row["customer_id"] == key and row["is_current"]
        ]
        if not current_rows or any(row | values != row for row in current_rows):
            run_time = load_time.isoformat(" ", "milliseconds")
            for row in current_rows:
                row.update(is_current=False, expiration_date=run_time)
            table.append(
                version(key, effective=run_time, load_time=load_time, **values)
            )
    return sort_rows(
        tuple(row[name] for name in CUSTOMER_DIMENSION.version_columns) for row in table
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_catch_up_matches_sequential_merges(spark, warehouse, tmp_path, seed):
    tables = generate_edge_case_rows(seed)
    source_rows = [
        row for row in tables["customers_raw"] if row["customerid"] is not None
    ]
    folder = write_tables(tmp_path, customer_versions=tables["customer_versions"])
    for before_cutoff in (True, False):
        batch_rows = [
            row
            for row in source_rows
            if (row["load_time"] < datetime(2022, 10, 1)) == before_cutoff
        ]
        append_rows(folder, "customers_raw", batch_rows)
        result_df = dimension.scd2_catch_up(spark, folder, warehouse)
    assert collect_rows(result_df) == reference_scd2_merge(
        tables["customer_versions"], source_rows
    )


def test_catch_up_applies_late_arriving_files_in_load_time_order(
    spark, warehouse, tmp_path
):
    tables = generate_edge_case_rows(8)
    source_rows = [
        row for row in tables["customers_raw"] if row["customerid"] is not None
    ]
    folder = write_tables(tmp_path, customer_versions=tables["customer_versions"])
    for batch_index in range(3):
        append_rows(folder, "customers_raw", source_rows[batch_index::3])
        result_df = dimension.scd2_catch_up(spark, folder, warehouse)
    assert collect_rows(result_df) == reference_scd2_merge(
        tables["customer_versions"], source_rows
    )


def test_merges_late_arriving_file_without_overwriting_newer_records(
    spark, warehouse, tmp_path
):
    folder = write_tables(
        tmp_path,
        customers_raw=[make_customer_row(1, "Ana"), make_customer_row(2, "Bo")],
    )
    dimension.silver_customers_merge(spark, folder, warehouse)
    backfill_time = datetime(2022, 1, 1)
    append_rows(
        folder,
        "customers_raw",
        [
            make_customer_row(1, "Outdated", backfill_time),
            make_customer_row(2, "Bob"),
            make_customer_row(3, "Cy", backfill_time),
        ],
    )
    with pytest.raises(ValueError, match="before that of the last run"):
        dimension.silver_customers_merge(spark, folder, warehouse, datetime(2023, 1, 1))
    merged_df = dimension.silver_customers_merge(
        spark, folder, warehouse, datetime(2023, 1, 9)
    )
    assert collect_rows(merged_df.filter("is_current").select("customer_name")) == [
        ("Ana",),
        ("Bob",),
        ("Cy",),
    ]


@pytest.mark.parametrize(
    "job",
    [
        dimension.silver_customers_merge,
        dimension.scd2_catch_up,
        dimension.scd2_full_sync,
        dimension.scd2_inferred_members,
    ],
)
def test_rerun_is_noop(spark, warehouse, awkward_tables, job):
    rows_before = collect_rows(job(spark, awkward_tables, warehouse))
    version_before = warehouse.silver_customers.version
    assert collect_rows(job(spark, awkward_tables, warehouse)) == rows_before
    assert warehouse.silver_customers.version == version_before


def test_merging_unchanged_source_is_noop_without_checkpoint(
    spark, warehouse, awkward_tables
):
    source_df = Inputs(spark, awkward_tables).customers
    table = warehouse.silver_customers
    for day in (1, 2):
        silver_customers.load(source_df, table, datetime(2023, 1, day))
    assert table.version == 1


def test_merge_detects_value_moved_between_columns_and_rewrites_only_changed_customers(
    spark, warehouse, tmp_path
):
    existing_rows = [
        version(1, "Ana"),
        version(2, "Bo"),
        version(3, "Cy"),
        version(3, "Cy"),
    ]
    source_rows = [
        make_customer_row(1, None, email="Ana"),
        make_customer_row(2, "Bo"),
        make_customer_row(2, "Outdated", datetime(2022, 1, 1)),
    ]
    folder = write_tables(
        tmp_path, customer_versions=existing_rows, customers_raw=source_rows
    )
    assert dimension.silver_customers_merge(spark, folder, warehouse).count() == 5
    appended_df, _ = warehouse.silver_customers.appended_since(1)
    assert collect_rows(
        appended_df.select(
            "customer_id", "customer_name", "email", "expiration_date", "is_current"
        )
    ) == [
        (1, "Ana", None, "2023-01-02 00:00:00", False),
        (1, None, "Ana", OPEN_END, True),
    ]


def test_full_sync_expires_deleted_customer_and_reinserts_on_return(
    spark, warehouse, tmp_path
):
    existing_rows = [version(1, "Ana"), version(2, "Bo")]
    folder = write_tables(
        tmp_path,
        customer_versions=existing_rows,
        customers_raw=[make_customer_row(1, "Ana")],
    )
    dimension.scd2_full_sync(spark, folder, warehouse, datetime(2023, 1, 2))
    append_rows(folder, "customers_raw", [make_customer_row(2, "Bo")])
    result_df = dimension.scd2_full_sync(spark, folder, warehouse, datetime(2023, 2, 6))
    assert collect_rows(
        result_df.select("customer_name", "effective_date", "expiration_date")
    ) == [
        ("Ana", "2021-01-01 00:00:00", OPEN_END),
        ("Bo", "2021-01-01 00:00:00", "2023-01-02 00:00:00"),
        ("Bo", "2023-02-06 00:00:00", OPEN_END),
    ]


@pytest.mark.parametrize(
    "export_time, staying", [(None, [1, 2, 4]), (datetime(2022, 12, 12), [4])]
)
def test_full_sync_expires_customer_missing_from_latest_export(
    spark, tmp_path, export_time, staying
):
    exports = {
        datetime(2022, 7, 4): [1, 2, 3],
        datetime(2022, 12, 5): [1, 2],
        datetime(2022, 12, 12): [4],
    }
    source_rows = [
        make_customer_row(key, "Ana", load_time)
        for load_time, keys in exports.items()
        for key in keys
    ]
    existing_rows = [version(key, "Ana") for key in (1, 2, 3)]
    folder = write_tables(
        tmp_path, customer_versions=existing_rows, customers_raw=source_rows
    )
    result_df = dimension.scd2_full_sync(spark, folder, export_time=export_time)
    assert collect_rows(result_df.filter("is_current").select("customer_id")) == list(
        zip(staying)
    )


def test_inferred_member_for_expired_customer_starts_only_at_later_sale(
    spark, tmp_path
):
    existing_rows = [
        version(key, "Ana", expiration="2022-06-01 00:00:00") for key in (1, 2)
    ]
    sales = [
        make_invoice_row(customerid=key, invoicedate="1-5-2022 8.00") for key in (1, 2)
    ]
    sales += [make_invoice_row(), make_invoice_row(customerid=3, invoicedate="?")]
    folder = write_tables(tmp_path, customer_versions=existing_rows, invoices_raw=sales)
    result_df = dimension.scd2_inferred_members(spark, folder)
    assert result_df.filter("NOT is_current").count() == 2
    assert collect_rows(
        result_df.filter("is_current").select("customer_id", "effective_date")
    ) == [
        (1, "2022-07-01 09:30:00.000"),
        (3, "2022-07-04 01:00:00.000"),
    ]


def test_inferred_member_expires_when_customer_record_arrives(
    spark, warehouse, tmp_path
):
    folder = write_tables(
        tmp_path,
        invoices_raw=[make_invoice_row(), make_invoice_row(customerid=None)],
        customers_raw=[make_customer_row(1, "Ana")],
    )
    dimension.scd2_inferred_members(spark, folder, warehouse)
    merged_df = dimension.silver_customers_merge(spark, folder, warehouse)
    assert collect_rows(
        merged_df.select("effective_date", "customer_id", "customer_name", "is_current")
    ) == [
        ("2022-07-01 09:30:00.000", 1, None, False),
        ("2023-01-02 00:00:00", 1, "Ana", True),
    ]


def test_golden_record_uses_latest_populated_value_per_attribute(spark, tmp_path):
    source_rows = [
        make_customer_row(
            5, "Ana", email="ana@mail.example", ssn="900-00-0001", gender="F"
        ),
        make_customer_row(
            3,
            "Ana Lind",
            datetime(2022, 8, 1),
            email="Ana@mail.example",
            ssn="000-00-0000",
            gender="",
        ),
        make_customer_row(9, "Bo", ssn="000-00-0000"),
    ]
    golden_df = dimension.customer_golden_records(
        spark, write_tables(tmp_path, customers_raw=source_rows)
    )
    assert collect_rows(golden_df.drop("load_time", "ip_address")) == [
        (3, 2, "Ana Lind", "Ana@mail.example", "F", "900-00-0001"),
        (9, 1, "Bo", None, None, None),
    ]


def test_initial_load_raises_if_table_exists(spark, warehouse, awkward_tables):
    dimension.silver_customers_initial_load(spark, awkward_tables, warehouse)
    with pytest.raises(FileExistsError):
        dimension.silver_customers_initial_load(spark, awkward_tables, warehouse)


@pytest.mark.parametrize(
    "job",
    [
        dimension.scd2_repair,
        dimension.scd2_history_replay,
        dimension.silver_customers_successive_runs,
    ],
)
def test_built_dimensions_pass_audit(spark, small_tables, job):
    assert CUSTOMER_DIMENSION.audit(job(spark, small_tables)).isEmpty()


def test_fingerprints_match_reference_xxh64(spark, tmp_path):
    source_rows = [
        *generate_edge_case_rows(4)["customers_raw"],
        make_customer_row(500, "Ana"),
        make_customer_row(500, None, email="Ana"),
    ]

    def compute_hashes(key, *values):
        key_hash = row_hash = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        for value in values:
            row_hash = (
                row_hash
                if value is None
                else xxhash.xxh64_intdigest(value.encode(), row_hash)
            )
        return struct.unpack("2q", struct.pack("2Q", key_hash, row_hash))

    distinct_rows = {
        (row["customerid"], *map(row.get, RAW_ATTRIBUTES)) for row in source_rows
    }
    hashes_by_row = {
        values: compute_hashes(*values)
        for values in distinct_rows
        if values[0] is not None
    }
    hash_counts = Counter(hashes_by_row.values())
    result = collect_rows(
        dimension.customer_fingerprints(
            spark, write_tables(tmp_path, customers_raw=source_rows)
        )
    )
    assert result == sort_rows(
        (*values, *hashes, hash_counts[hashes] > 1)
        for values, hashes in hashes_by_row.items()
    )
    assert [row[-1] for row in result if row[0] == 500] == [True, True]
