"""End-to-end workflow tests on a small landing zone. All customer data is synthetic."""

import os
import re
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import assert_matches_sql, collect_rows, stopping_at
from tillhouse.__main__ import main, discover_jobs
from tillhouse.layers import governance
from tillhouse.layers.feeds import FEEDS
from tillhouse.layers.workflow import Workflow
from tillhouse.plans import dimension, invoices, workflow_sql
from tillhouse.plans.buyers import top_customers_by_country
from tillhouse.plans.ingestion import bronze_schema_inference
from tillhouse.plans.sales import country_ranking
from tillhouse.plans.streams import stream_gold_sales
from tillhouse.plans.workflow import landing_to_gold, scheduled_workflow_runs
from tillhouse.sources import files
from tillhouse.sources.table import drop_from_catalog

HEADERS = {
    "customers": "CustomerID,CustomerName,SSN",
    "invoices": "InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
}
FIRST_LOAD = {
    "customers": ["1,Ana,900-00-0001", "2,Bo,900-00-0002", ",Nobody,"],
    "invoices": [
        "10,2,1-1-2023 8.26,1.25,1,France",
        "10,-2,1-1-2023 8.26,1.25,1,France",
        "11,1,2-1-2023 9.0,4,3,Peru",
    ],
}
SECOND_LOAD = {
    "customers": ["1,Ana Lind,900-00-0001", "2,Bo,900-00-0002", "3,Cy,900-00-0003"],
    "invoices": [
        "12,3,1-1-2023 18.00,0.335,1,France",
        "13,1,pending,2,2,United States",
        "C14,1,,1,K-9,Peru",
    ],
}
EXPECTED_GOLD = [
    ("France", 1, "Ana Lind", date(2023, 1, 1), 5, 3.51),
    ("Peru", 3, "Cy", date(2023, 1, 2), 1, 4.0),
    ("United States", 2, "Bo", None, 1, 2.0),
]


@pytest.fixture
def deliver(tmp_path):
    def write_landing_files(batch, day):
        for feed, lines in batch.items():
            file = tmp_path / feed / f"{day}.csv"
            file.parent.mkdir(exist_ok=True)
            file.write_text("\n".join([HEADERS[feed], *lines]))
            os.utime(file, (0, datetime(2023, 1, day).timestamp()))

    return write_landing_files


@pytest.fixture
def workflow(warehouse, tmp_path):
    return Workflow(warehouse, str(tmp_path))


def collect_gold_rows(df):
    return collect_rows(
        df.select(
            "country",
            "customer_id",
            "customer_name",
            "invoice_date",
            "TotalQuantity",
            "TotalAmount",
        )
    )


def sizes(warehouse):
    return [table.read().count() for table in warehouse.layer_tables]


def versions(warehouse):
    return [table.version for table in warehouse.layer_tables]


def test_workflow_loads_incrementally_and_is_idempotent(
    spark, warehouse, workflow, deliver
):
    deliver(FIRST_LOAD, 1)
    workflow.run(datetime(2023, 1, 5))
    assert sizes(warehouse) == [3, 3, 2, 2, 2]
    deliver(SECOND_LOAD, 6)
    workflow.run(datetime(2023, 1, 9))
    assert collect_gold_rows(warehouse.gold_sales.read()) == EXPECTED_GOLD
    assert collect_rows(
        warehouse.silver_customers.read().select(
            "customer_name", "effective_date", "expiration_date"
        )
    ) == [
        ("Ana Lind", "2023-01-09 00:00:00", "9999-12-31 23:59:59"),
        ("Ana", "2023-01-05 00:00:00.000", "2023-01-09 00:00:00"),
        ("Bo", "2023-01-05 00:00:00.000", "9999-12-31 23:59:59.000"),
        ("Cy", "2023-01-09 00:00:00", "9999-12-31 23:59:59"),
    ]

    versions_before = versions(warehouse)
    drop_from_catalog(spark, warehouse.gold_sales.name)
    workflow.run()
    assert versions(warehouse) == versions_before
    assert collect_gold_rows(spark.table(warehouse.gold_sales.name)) == EXPECTED_GOLD


def test_late_arriving_older_file_does_not_update_customers(
    warehouse, workflow, deliver
):
    for batch, day in [(SECOND_LOAD, 6), (FIRST_LOAD, 1)]:
        deliver(batch, day)
        workflow.run()
    assert collect_gold_rows(warehouse.gold_sales.read()) == EXPECTED_GOLD
    assert warehouse.silver_customers.read().count() == 3


def test_workflow_recovers_from_repeated_crashes(warehouse, workflow, deliver):
    deliver(FIRST_LOAD, 1)
    workflow.run()
    initial_gold_rows = collect_gold_rows(warehouse.gold_sales.read())
    deliver(SECOND_LOAD, 6)
    for commit_count in range(1, 7):
        with stopping_at(files, "rename", call=2), pytest.raises(
            Exception, match="stopped on purpose"
        ):
            workflow.run()
        assert collect_gold_rows(warehouse.gold_sales.read()) == initial_gold_rows
        assert (
            sum(table.version for table in warehouse.stored_tables())
            == 7 + commit_count
        )
    workflow.run()
    assert sizes(warehouse) == [6, 6, 4, 4, 3]
    assert collect_gold_rows(warehouse.gold_sales.read()) == EXPECTED_GOLD


def test_full_refresh_rebuilds_all_layers_and_preserves_access_controls(
    spark, warehouse, workflow, deliver, tmp_path
):
    governance.store_members(
        warehouse,
        spark.createDataFrame([("ops", "admin")], ["principal", "group_name"]),
    )
    deliver(FIRST_LOAD, 1)
    workflow.run()
    deliver(SECOND_LOAD, 6)
    workflow.full_refresh()
    assert (sizes(warehouse), versions(warehouse)) == ([6, 6, 3, 4, 3], [1] * 5)
    assert len(list(tmp_path.rglob("*.csv"))) == 4
    visible_df = spark.table(warehouse.gold_sales.name).select("country", "ssn")
    assert collect_rows(visible_df) == [("United States", "***-**-****")]


def test_cli_runs_workflow_with_schema_hints(spark, deliver, tmp_path, capsys):
    deliver(SECOND_LOAD, 6)
    location_args = [
        "--landing",
        str(tmp_path),
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        "shop_",
    ]
    main(
        [
            "run",
            *location_args,
            "--invoices-hints",
            "InvoiceNo string, CustomerID string",
        ]
    )
    assert "shop_gold_sales.sales: version 1" in capsys.readouterr().out
    customers_df = spark.table("shop_gold_sales.sales").select(
        "customer_id", "customer_name"
    )
    assert collect_rows(customers_df) == [("1", "Ana Lind"), ("2", "Bo"), ("K-9", None)]


def test_cli_lists_and_runs_jobs(spark, small_tables, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    main(
        [
            "job",
            "country_ranking",
            "--data",
            small_tables,
            "--output",
            str(tmp_path / "ranking"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "ranking"))) == collect_rows(
        country_ranking(spark, small_tables)
    )


def test_cli_queries_warehouse_and_lists_obsolete_folders(
    spark, warehouse, tmp_path, capsys
):
    for row_count in (1, 3):
        warehouse.gold_sales.replace(spark.range(row_count))
    location_args = ["--warehouse", warehouse.root, "--prefix", "visitor_"]
    main(
        [
            "sql",
            "SELECT count(*) FROM visitor_gold_sales.sales",
            *location_args,
            "--output",
            str(tmp_path / "count"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "count"))) == [(3,)]
    main(["obsolete", *location_args])
    assert capsys.readouterr().out.splitlines() == [
        f"{warehouse.gold_sales.location}/00000001"
    ]


def test_incremental_run_builds_gold_without_rereading_old_bronze_and_silver_files(
    warehouse, workflow, deliver
):
    deliver(FIRST_LOAD, 1)
    workflow.run()
    upstream_tables = [
        warehouse.bronze_customers,
        warehouse.bronze_invoices,
        warehouse.silver_invoices,
    ]
    for file in (
        file for table in upstream_tables for file in table.read().inputFiles()
    ):
        # Corrupt the file so that any attempt to reread it fails.
        Path(urlparse(file).path).write_text("unreadable")
    deliver(SECOND_LOAD, 6)
    workflow.run()
    assert collect_gold_rows(warehouse.gold_sales.read()) == EXPECTED_GOLD


def test_reports_and_streams_can_read_the_warehouse(
    spark, warehouse, workflow, deliver
):
    for batch, day in [(FIRST_LOAD, 1), (SECOND_LOAD, 6)]:
        deliver(batch, day)
        workflow.run()
        streamed_gold_df = stream_gold_sales(spark, warehouse.root, warehouse)
    assert collect_gold_rows(streamed_gold_df) == EXPECTED_GOLD
    top_customers_df = top_customers_by_country(spark, warehouse.root).select(
        "country", "customer_name", "amount"
    )
    assert collect_rows(top_customers_df) == [
        ("France", "Ana Lind", 3.51),
        ("Peru", "Cy", 4.0),
    ]


@pytest.mark.parametrize(
    "customer_job", [dimension.silver_customers_merge, dimension.scd2_catch_up]
)
def test_workflow_and_silver_jobs_share_committed_offsets(
    spark, warehouse, workflow, deliver, customer_job
):
    def run_silver_jobs():
        for job in (customer_job, invoices.silver_invoices_load):
            location_args = [
                "--data",
                warehouse.root,
                "--warehouse",
                warehouse.root,
                "--prefix",
                warehouse.prefix,
            ]
            main(["job", job.__name__, *location_args])

    deliver(FIRST_LOAD, 1)
    workflow.run()
    run_silver_jobs()
    assert versions(warehouse) == [1] * 5
    deliver(SECOND_LOAD, 6)
    workflow.ingest(*FEEDS)
    run_silver_jobs()
    workflow.run()
    assert (sizes(warehouse), versions(warehouse)) == ([6, 6, 4, 4, 3], [2] * 5)
    assert collect_gold_rows(warehouse.gold_sales.read()) == EXPECTED_GOLD
    assert dimension.scd2_integrity_audit(spark, warehouse.root).isEmpty()


def test_pending_bronze_batch_is_previewed_and_merged_at_given_run_time(
    spark, warehouse, workflow, deliver
):
    deliver(FIRST_LOAD, 1)
    workflow.run(datetime(2023, 1, 5))
    deliver(
        {
            "customers": [
                "1,Ana Lind,900-00-0001",
                "2,Bob,900-00-0002",
                "3,Cy,900-00-0003",
            ]
        },
        6,
    )
    workflow.ingest(*FEEDS)
    assert dimension.scd2_change_detection(spark, warehouse.root).count() == 3
    assert dimension.scd2_staged_changes(spark, warehouse.root).count() == 5
    location_args = [
        "--data",
        warehouse.root,
        "--warehouse",
        warehouse.root,
        "--prefix",
        warehouse.prefix,
    ]
    main(
        [
            "job",
            "silver_customers_merge",
            *location_args,
            "--run-time",
            "2023-03-04 05:06",
        ]
    )
    assert (
        warehouse.silver_customers.read()
        .filter("effective_date = '2023-03-04 05:06:00'")
        .count()
        == 3
    )


def test_cli_passes_arguments_to_job(spark, small_tables, tmp_path):
    output_dir = str(tmp_path / "snapshots")
    snapshot_dates = ["2021-05-01", "2022-02-01"]
    main(
        [
            "job",
            "scd2_snapshot_as_of",
            "--data",
            small_tables,
            "--set",
            f"days={','.join(snapshot_dates)}",
            "--output",
            output_dir,
        ]
    )
    assert collect_rows(
        spark.read.parquet(output_dir).select("snapshot").distinct()
    ) == list(zip([*snapshot_dates, "current"]))


def test_gold_built_from_stored_inferred_schema_matches_fresh_run(
    spark, warehouse, awkward_tables
):
    bronze_schema_inference(spark, awkward_tables, warehouse)
    assert dict(warehouse.bronze_invoices.read().dtypes)["quantity"] == "string"
    assert_matches_sql(
        landing_to_gold(spark, awkward_tables, warehouse),
        workflow_sql.GOLD_FROM_FILES,
        awkward_tables,
    )


def test_decimal_quantities_are_rejected_even_when_inferred_as_double(
    warehouse, deliver, tmp_path
):
    deliver(
        {"invoices": [f"1,{quantity},,2,7,Peru" for quantity in ("3", "7.0", "1.5")]}, 1
    )
    Workflow(warehouse, str(tmp_path), infer=True).run()
    assert dict(warehouse.bronze_invoices.read().dtypes)["quantity"] == "double"
    assert collect_gold_rows(warehouse.gold_sales.read()) == [
        ("Peru", 7, None, None, 3, 6.0)
    ]


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_scheduled_runs_use_wall_clock_timestamps(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    start_time = datetime.now(UTC)
    runs_df = scheduled_workflow_runs(spark, data_dir)
    assert (
        assert_matches_sql(
            runs_df.drop("run_time"), workflow_sql.METRICS_PER_RUN, data_dir
        )
        == 4
    )
    timestamps = [
        start_time,
        *runs_df.orderBy("run").toArrow()["run_time"].to_pylist(),
        datetime.now(UTC),
    ]
    assert timestamps == sorted(set(timestamps))


def test_all_jobs_are_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(discover_jobs())
