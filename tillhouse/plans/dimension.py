"""Jobs that build, merge, audit and repair the SCD Type 2 customer dimension."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.layers import latest_customers, silver_customers
from tillhouse.layers.bronze import get_bronze_loads
from tillhouse.layers.feeds import CUSTOMERS_FEED
from tillhouse.layers.silver_customers import CUSTOMER_DIMENSION
from tillhouse.layers.silver_invoices import sales_lines_with_timestamp
from tillhouse.operators.scd2 import format_validity_as_seconds
from tillhouse.plans.inputs import Inputs
from tillhouse.reports import customer_records
from tillhouse.session import run_concurrently
from tillhouse.sources.loads import Loads
from tillhouse.sources.table import KeyedTable
from tillhouse.sources.warehouse import Warehouse

RUN_TIME = datetime(2023, 1, 2)
EARLIER_RUNS = (datetime(2022, 9, 1), datetime(2022, 11, 1))
SNAPSHOT_DAYS = (date(2021, 7, 1), date(2022, 1, 1))


def customers_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct bronze customer rows with a non-null ID, using the silver column names."""
    return silver_customers.records(Inputs(spark, data_dir).bronze_customers.distinct())


def silver_customers_initial_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Create the dimension from each customer's latest record, failing if it already exists."""
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze_loads = Inputs(spark, data_dir).bronze_loads(CUSTOMERS_FEED, warehouse)
    dimension = warehouse.silver_customers
    silver_customers.create(
        silver_customers.latest_records(bronze_loads.since(0)),
        dimension,
        run_time,
        bronze_loads.progress,
    )
    return dimension.read()


def silver_customers_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge each customer's latest record into the dimension, expiring changed versions and inserting new ones."""
    inputs, warehouse = Inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)

    def upsert_latest_customers() -> Loads:
        bronze_loads = inputs.bronze_loads(CUSTOMERS_FEED, warehouse)
        latest_customers.upsert_new_records(
            warehouse.latest_customers, bronze_loads.map(silver_customers.deliveries)
        )
        return bronze_loads

    dimension, bronze_loads = run_concurrently(
        spark,
        lambda: _get_or_create_dimension(inputs, warehouse),
        upsert_latest_customers,
    )
    silver_customers.load_new(bronze_loads, warehouse, run_time)
    return dimension.read()


def silver_customers_successive_runs(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replay incremental customer loads. Earlier runs see rows loaded before their run time; the last sees all rows."""
    bronze_df = Inputs(spark, data_dir).bronze_customers
    warehouse = Warehouse.scratch(spark)
    for (since, before), batch_time in zip(
        pairwise([datetime.min, *earlier_runs, datetime.max]), [*earlier_runs, run_time]
    ):
        in_batch = (F.col("load_time") >= timestamp_literal(since)) & (
            F.col("load_time") < timestamp_literal(before)
        )
        warehouse.bronze_customers.append(bronze_df.filter(in_batch))
        silver_customers.load_new(
            get_bronze_loads(warehouse, CUSTOMERS_FEED), warehouse, batch_time
        )
    return format_validity_as_seconds(warehouse.silver_customers.read())


def scd2_full_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
    export_time: datetime | None = None,
) -> DataFrame:
    """Merge the latest full export and subsequent loads, expiring customers that appear in neither.

    ``export_time`` is the export's load time. It defaults to that of the latest load over half the size of the largest.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    dimension = _get_or_create_dimension(inputs, warehouse)
    silver_customers.synchronize(
        inputs.bronze_loads(CUSTOMERS_FEED, warehouse), warehouse, run_time, export_time
    )
    return dimension.read()


def scd2_catch_up(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the existing dimension from unprocessed loads, preserving intermediate versions."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    dimension = _get_or_create_dimension(inputs, warehouse)
    silver_customers.catch_up(inputs.bronze_loads(CUSTOMERS_FEED, warehouse), dimension)
    return dimension.read()


def scd2_inferred_members(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert inferred members for missing or expired customers, effective from their first unmatched sale."""
    inputs = Inputs(spark, data_dir)
    dimension = _get_or_create_dimension(inputs, warehouse or Warehouse.scratch(spark))
    silver_customers.add_unknown_buyers(
        sales_lines_with_timestamp(inputs.bronze_invoices), dimension
    )
    return dimension.read()


def scd2_history_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the full dimension history from bronze and write it to ``customers_replayed``."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "silver_customers", "customers_replayed"
    )
    table.replace(CUSTOMER_DIMENSION.replay(Inputs(spark, data_dir).records))
    return table.read()


def scd2_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the existing dimension to ``customers_repaired`` with contiguous validity intervals per customer."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "silver_customers", "customers_repaired"
    )
    table.replace(CUSTOMER_DIMENSION.repair(Inputs(spark, data_dir).versions))
    return table.read()


def scd2_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by listing new and changed customers and the attributes that differ."""
    inputs = Inputs(spark, data_dir)
    return CUSTOMER_DIMENSION.changes(inputs.latest_records, inputs.versions)


def scd2_staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the source rows for a single SQL MERGE that expires old versions and inserts new ones."""
    return CUSTOMER_DIMENSION.merge_source(scd2_change_detection(spark, data_dir))


def scd2_snapshot_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = SNAPSHOT_DAYS
) -> DataFrame:
    """Return dimension snapshots as of the start of each given day, plus the current snapshot."""
    return CUSTOMER_DIMENSION.snapshots(Inputs(spark, data_dir).versions, days)


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with validity gaps, overlaps, redundant versions or a current row count other than one."""
    return CUSTOMER_DIMENSION.audit(Inputs(spark, data_dir).versions)


def customer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key and row hashes for all customer records, flagging changes that a row hash would miss."""
    return customer_records.fingerprints(Inputs(spark, data_dir).records)


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, cleared and replaced values per attribute and month to show what causes new versions."""
    return customer_records.attribute_changes(Inputs(spark, data_dir).records)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked directly or transitively by a shared SSN or email."""
    return customer_records.identity_groups(Inputs(spark, data_dir).records)


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person from the latest non-empty attributes across their customer IDs."""
    return customer_records.golden_records(Inputs(spark, data_dir).records)


def _get_or_create_dimension(inputs: Inputs, warehouse: Warehouse) -> KeyedTable:
    """Return the warehouse's customer dimension, seeding it from the input dimension if it does not exist."""
    dimension = warehouse.silver_customers
    if not dimension.exists():
        dimension.create(inputs.versions)
    return dimension
