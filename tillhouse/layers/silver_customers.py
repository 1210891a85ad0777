"""Silver customers: the SCD Type 2 dimension and the operations that maintain it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    to_epoch_micros,
    format_timestamp_millis,
    timestamp_literal,
    to_utc_ntz,
)
from tillhouse.layers import latest_customers
from tillhouse.layers.feeds import CUSTOMERS_FEED
from tillhouse.layers.latest_customers import ATTRIBUTES
from tillhouse.operators.ordering import max_row_per_key
from tillhouse.operators.scd2 import Type2Dimension
from tillhouse.operators.skew import skew_join
from tillhouse.sources.loads import Loads
from tillhouse.sources.scratch import materialize, working_space
from tillhouse.sources.table import KeyedTable, Progress
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_DIMENSION = Type2Dimension("customer_id", ATTRIBUTES)
# Progress metadata keys: the last merge time, the first and last load times used as effective dates (all in epoch
# microseconds), and the last merged version of the latest-customers table.
MERGED_AT = "merged at"
FIRST_LOAD = "first load"
LAST_LOAD = "last load"
LATEST_RECORDS = "latest records"


def records(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the bronze rows that have a customer ID, with silver column names and any ``extra_columns``."""
    valid_rows = bronze.filter(F.col("customerid").isNotNull()).select(
        *CUSTOMERS_FEED.columns, "load_time", *extra_columns
    )
    return valid_rows.withColumnsRenamed(
        {"customerid": "customer_id", "customername": "customer_name"}
    )


def deliveries(bronze: DataFrame) -> DataFrame:
    """Return the records with ``arrived_at``: the landing file's modification time if available, else the load time."""
    arrival_column = "modified_at" if "modified_at" in bronze.columns else "load_time"
    return records(bronze.withColumn("arrived_at", F.col(arrival_column)), "arrived_at")


def latest_records(bronze: DataFrame) -> DataFrame:
    """Return the latest record for each customer. Merging older records as well would reopen closed versions."""
    return CUSTOMER_DIMENSION.latest(deliveries(bronze), by="arrived_at")


def filter_since_full_export(
    bronze: DataFrame, export_time: datetime | None = None
) -> DataFrame:
    """Return the rows of the full export loaded at ``export_time`` and of all later loads.

    The export defaults to the latest load with more than half as many customers as the largest load.
    """
    if export_time:
        return bronze.filter(F.col("load_time") >= timestamp_literal(export_time))
    load_sizes = bronze.groupBy("load_time").agg(
        F.count_distinct("customerid").alias("customers")
    )
    full_exports = load_sizes.filter(
        2 * F.col("customers") > load_sizes.agg(F.max("customers")).scalar()
    )
    start_micros = full_exports.agg(F.unix_micros(F.max("load_time"))).first()[0]
    return bronze.filter(
        F.col("load_time") >= F.timestamp_micros(F.lit(start_micros).cast("bigint"))
    )


def latest_genders(bronze: DataFrame) -> DataFrame:
    """Return the gender from each customer's latest load without reading the other PII columns."""
    return max_row_per_key(
        records(bronze), ["customer_id"], ["load_time", "gender"]
    ).drop("load_time")


def create(
    source: DataFrame,
    dimension: KeyedTable,
    run_time: datetime,
    progress: Progress | None = None,
) -> None:
    """Create the dimension, which must not exist yet, from a source with one record per customer."""
    dimension.create(
        CUSTOMER_DIMENSION.first_versions(source, run_time),
        _build_run_progress(dimension, run_time) | (progress or {}),
    )


@working_space()
def load(
    source: DataFrame,
    dimension: KeyedTable,
    run_time: datetime,
    progress: Progress | None = None,
) -> None:
    """Merge a source with one record per customer into the dimension, creating the dimension if needed.

    Old versions are closed and new ones inserted in a single commit that rewrites only the affected customers.
    """
    if not dimension.exists():
        return create(source, dimension, run_time, progress)
    run_progress = _build_run_progress(dimension, run_time)
    versions = dimension.read()
    new_versions = materialize(
        CUSTOMER_DIMENSION.next_versions(source, versions, run_time)
    )
    if progress or not new_versions.isEmpty():
        dimension.upsert(
            CUSTOMER_DIMENSION.continued(versions, new_versions),
            run_progress | (progress or {}),
        )


@working_space()
def load_new(bronze: Loads, warehouse: Warehouse, run_time: datetime) -> None:
    """Run ``load`` with the latest record of each customer that appears in an unprocessed load.

    Earlier loads are not reread, but a late-arriving older record still cannot overwrite a newer one.
    """
    dimension = warehouse.silver_customers
    latest_table = warehouse.latest_customers
    if dimension.has_reached(bronze.progress):
        return
    latest_customers.upsert_new_records(latest_table, bronze.map(deliveries))
    source = latest_table.read()
    if merged_version := dimension.position(LATEST_RECORDS):
        source = materialize(source.filter(F.col("delivered_in") > merged_version))
    load(
        source,
        dimension,
        run_time,
        bronze.progress | {LATEST_RECORDS: latest_table.version},
    )


@working_space()
def synchronize(
    bronze: Loads,
    warehouse: Warehouse,
    run_time: datetime,
    export_time: datetime | None = None,
) -> None:
    """Merge the customers returned by ``filter_since_full_export`` and close all others in the same commit.

    All existing loads are then marked as merged, so only a new record can reactivate a closed customer.
    """
    dimension = warehouse.silver_customers
    latest_table = warehouse.latest_customers
    latest_customers.upsert_new_records(latest_table, bronze.map(deliveries))
    active_ids = (
        records(filter_since_full_export(bronze.since(0), export_time))
        .select("customer_id")
        .distinct()
    )
    source = materialize(
        latest_table.read().join(active_ids, "customer_id", "left_semi")
    )
    versions = dimension.read()
    new_versions = materialize(
        CUSTOMER_DIMENSION.next_versions(source, versions, run_time)
    )
    retired_versions = materialize(
        CUSTOMER_DIMENSION.retired(versions, source, run_time)
    )
    progress = bronze.progress | {LATEST_RECORDS: latest_table.version}
    if new_versions.isEmpty() and retired_versions.isEmpty():
        dimension.note(progress)
    else:
        updates = CUSTOMER_DIMENSION.continued(versions, new_versions).unionByName(
            retired_versions
        )
        dimension.upsert(updates, progress | _build_run_progress(dimension, run_time))


@working_space()
def catch_up(bronze: Loads, dimension: KeyedTable) -> None:
    """Backfill all unprocessed loads as if each had been merged at its own load time.

    If any load is not newer than all applied loads, the history of the backlog's customers is rebuilt from that point.
    """
    if dimension.has_reached(bronze.progress):
        return
    backlog = _latest_records_per_load(bronze.unread_by(dimension), dimension)
    if is_new := not dimension.exists():
        dimension.create(
            CUSTOMER_DIMENSION.first_versions(backlog.limit(0), datetime.min)
        )
    min_load_time, max_load_time = backlog.agg(
        F.unix_micros(F.min("load_time")), F.unix_micros(F.max("load_time"))
    ).first()
    if min_load_time is None:
        return dimension.note(bronze.progress)
    if uses_run_timestamps(dimension) and (
        min_load_time < dimension.position(MERGED_AT) or bronze.rewritten_for(dimension)
    ):
        raise ValueError(
            "these loads are older than the dimension's last merge and can only be merged too"
        )

    applied_times = [
        time
        for time in map(dimension.position, (FIRST_LOAD, LAST_LOAD))
        if time is not None
    ]
    versions = dimension.read()
    if applied_times and min_load_time <= applied_times[-1]:
        customers = materialize(backlog.select("customer_id").distinct())
        load_time = F.col("load_time")
        replay_records = _latest_records_per_load(
            bronze.since(0).filter(
                load_time >= F.timestamp_micros(F.lit(min_load_time))
            ),
            dimension,
        )
        starts_at_load_time = F.col("effective_date") == format_timestamp_millis(
            to_utc_ntz(load_time)
        )
        updates = _rebuild_versions(
            customers,
            versions,
            starts_at_load_time
            & (F.unix_micros(load_time) >= max(min_load_time, applied_times[0])),
            replay_records,
        )
    else:
        updates = CUSTOMER_DIMENSION.continued(
            versions,
            materialize(CUSTOMER_DIMENSION.backlog_versions(backlog, versions)),
        )
    # Overwrite on the initial load: if upserted, the whole dimension would be scanned twice and self-joined on every read.
    write = dimension.replace if is_new else dimension.upsert
    write(
        updates,
        bronze.progress
        | {
            FIRST_LOAD: min([min_load_time, *applied_times]),
            LAST_LOAD: max([max_load_time, *applied_times]),
        },
    )


@working_space()
def withdraw(
    bronze: DataFrame,
    customers: DataFrame,
    dimension: KeyedTable,
    since: datetime,
    before: datetime,
) -> None:
    """Rebuild the history of ``customers``, discarding the loads in [``since``, ``before``) and replaying later ones."""
    should_roll_back = F.col("load_time") >= timestamp_literal(since)
    should_replay = F.col("load_time") >= timestamp_literal(before)
    if not customers.isEmpty():
        versions = dimension.read()
        rebuilt = _rebuild_versions(
            customers,
            versions,
            should_roll_back,
            _latest_records_per_load(bronze.filter(should_replay), dimension),
        )
        dimension.replace(
            skew_join(versions, customers, "customer_id", "left_anti").unionByName(
                rebuilt
            )
        )


def uses_run_timestamps(dimension: KeyedTable) -> bool:
    """Return whether any version's effective date may be a run time rather than a load time."""
    return dimension.position(MERGED_AT) is not None


@working_space()
def add_unknown_buyers(lines: DataFrame, dimension: KeyedTable) -> None:
    """Insert placeholders for unknown customers, effective from their first ``sold_at`` (load time for undated lines).

    A closed customer gets a placeholder only if they have a sale after being closed, effective from that sale.
    """
    timestamped_lines = lines.withColumn(
        "sold_at", F.coalesce("sold_at", to_utc_ntz(F.col("load_time")))
    )
    placeholders = materialize(
        CUSTOMER_DIMENSION.placeholders(timestamped_lines, "sold_at", dimension.read())
    )
    if not placeholders.isEmpty():
        history = skew_join(
            dimension.read(),
            placeholders.select("customer_id"),
            "customer_id",
            "left_semi",
        )
        dimension.upsert(history.unionByName(placeholders))


@working_space()
def upsert_current(
    table: KeyedTable, new_records: DataFrame, progress: Progress
) -> None:
    """Upsert records into a table of each customer's latest attributes, first load time and record count."""
    if table.has_reached(progress):
        return

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("load_time", *ATTRIBUTES))
        return df.groupBy("customer_id").agg(
            *[latest[name].alias(name) for name in (*ATTRIBUTES, "load_time")],
            F.min("first_load_time").alias("first_load_time"),
            F.sum("records").alias("records"),
        )

    updates = aggregate_by_customer(
        new_records.withColumns(
            {"first_load_time": F.col("load_time"), "records": F.lit(1)}
        )
    )
    if table.exists():
        updates = materialize(updates)
        updates = aggregate_by_customer(
            updates.unionByName(table.read().join(updates, "customer_id", "left_semi"))
        )
    table.upsert(updates, progress)


def _build_run_progress(dimension: KeyedTable, run_time: datetime) -> Progress:
    """Build a merge's progress metadata. Rejects times before the last run, as versions would end before they start."""
    if any(
        time is not None and to_epoch_micros(run_time) < time
        for time in map(dimension.position, (MERGED_AT, LAST_LOAD))
    ):
        raise ValueError(
            f"the run time {run_time} is before that of the last run on {dimension.name}"
        )
    return {MERGED_AT: to_epoch_micros(run_time), "writes": dimension.version + 1}


def _latest_records_per_load(bronze: DataFrame, dimension: KeyedTable) -> DataFrame:
    """Return the latest record per customer and load, with the dimension's write rules applied."""
    latest = max_row_per_key(
        deliveries(bronze), ["customer_id", "load_time"], ["arrived_at", *ATTRIBUTES]
    )
    return dimension.rules.screened(latest.drop("arrived_at"))


def _rebuild_versions(
    customers: DataFrame,
    versions: DataFrame,
    should_roll_back: Column,
    replay_records: DataFrame,
) -> DataFrame:
    affected_versions, affected_records = (
        skew_join(df, customers, "customer_id", "left_semi")
        for df in (versions, replay_records)
    )
    return CUSTOMER_DIMENSION.rewritten(
        materialize(affected_versions), should_roll_back, affected_records
    )
