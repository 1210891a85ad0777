"""Jobs that ingest archived landing files into bronze and run data quality checks."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.layers import bronze, bronze_quality, bronze_schema
from tillhouse.layers.feeds import CUSTOMERS_FEED, FEEDS, INVOICES_FEED, Feed
from tillhouse.plans.inputs import Inputs, Replay, union_with_labels
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import small_file_conf
from tillhouse.sources.warehouse import Warehouse

# Base column names as they appear in the source file headers.
CUSTOMER_HEADER = "CustomerID,CustomerName,email,ip_address,gender,SSN"
INVOICE_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
TEXT_ID_SCHEMA_HINTS = "InvoiceNo string, CustomerID string"

FEBRUARY = datetime(2023, 2, 1)
MARCH = datetime(2023, 3, 1)


def bronze_customers_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each customer file into bronze exactly once."""
    return _read_bronze(
        Replay(Inputs(spark, data_dir), warehouse), CUSTOMERS_FEED, CUSTOMER_HEADER
    )


def bronze_invoices_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each invoice file into bronze exactly once."""
    return _read_bronze(
        Replay(Inputs(spark, data_dir), warehouse), INVOICES_FEED, INVOICE_HEADER
    )


def bronze_schema_hints(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    hints: str = TEXT_ID_SCHEMA_HINTS,
) -> DataFrame:
    """Ingest invoice files with schema hints overriding column types. The defaults preserve alphanumeric IDs."""
    return _read_bronze(
        Replay(Inputs(spark, data_dir), warehouse, {INVOICES_FEED.name: hints}),
        INVOICES_FEED,
        INVOICE_HEADER,
    )


def bronze_rescued_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest both feeds and list each rescued value with its source file and column so it can be corrected."""
    replay = Replay(Inputs(spark, data_dir), warehouse)
    replay.deliver(*FEEDS).ingest(*FEEDS)
    return _run_for_each_feed(
        spark,
        lambda feed: bronze.explode_rescued_values(
            replay.warehouse.bronze(feed.name).read()
        ),
    )


def bronze_feeds_incremental_runs(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = (FEBRUARY, MARCH)
) -> DataFrame:
    """Replay both feeds with one run per period plus a final no-op run, and report files and rows added per run."""
    replay = Replay(Inputs(spark, data_dir))

    def ingest_batch(feed: Feed, run_number: int) -> DataFrame:
        table = replay.warehouse.bronze(feed.name)
        previous_version = table.version
        replay.ingest(feed)
        return table.appended_since(previous_version)[0].agg(
            F.lit(run_number).alias("run"),
            F.count_distinct("file_name").alias("files_added"),
            F.count("*").alias("rows_added"),
        )

    def ingest_incrementally(feed: Feed) -> DataFrame:
        run_metrics = []
        for since, before in pairwise([None, *cuts, None]):
            replay.deliver(feed, since=since, before=before)
            run_metrics.append(ingest_batch(feed, len(run_metrics) + 1))
        return reduce(
            DataFrame.unionByName,
            [*run_metrics, ingest_batch(feed, len(run_metrics) + 1)],
        )

    cumulative_window = Window.partitionBy("feed").orderBy("run")
    return _run_for_each_feed(spark, ingest_incrementally).withColumn(
        "rows_total", F.sum("rows_added").over(cumulative_window)
    )


def bronze_schema_inference(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Infer each feed's schema from its files and save it if the bronze table does not exist yet."""
    replay = Replay(Inputs(spark, data_dir), warehouse)

    def infer_schema(feed: Feed) -> DataFrame:
        inferred_types_df = bronze_schema.infer_folder_types(
            spark, replay.deliver(feed).folder(feed)
        )
        table = replay.warehouse.bronze(feed.name)
        if not table.exists():
            bronze.declare_schema(
                table, bronze_schema.collect_inferred_types(inferred_types_df)
            )
        return inferred_types_df

    return _run_for_each_feed(spark, infer_schema)


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, cut: datetime = FEBRUARY
) -> DataFrame:
    """Replay both feeds in two runs and report the evolved bronze columns with their null and non-null counts."""
    replay = Replay(Inputs(spark, data_dir))

    def evolve_schema(feed: Feed) -> DataFrame:
        replay.deliver(feed, before=cut).ingest(feed)
        replay.deliver(feed, since=cut).ingest(feed)
        return bronze.column_history(feed, replay.warehouse.bronze(feed.name))

    return _run_for_each_feed(spark, evolve_schema)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for empty files, header drift, mismatched field counts and duplicate files before ingestion."""
    return _run_for_each_feed(
        spark,
        lambda feed: bronze_quality.audit_files(
            feed, Inputs(spark, data_dir).files(feed)
        ),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the business columns of both bronze tables: nulls, distinct values, skew and rescued values."""
    inputs = Inputs(spark, data_dir)
    columns_by_table = {f"{feed.name}_raw": list(feed.columns) for feed in FEEDS}
    profiles = {
        name: bronze_quality.profile_columns(inputs.read(name), columns)
        for name, columns in columns_by_table.items()
    }
    return union_with_labels("table_name", profiles)


def _read_bronze(replay: Replay, feed: Feed, header: str) -> DataFrame:
    replay.deliver(feed).ingest(feed)
    columns = [F.col(name.lower()).alias(name) for name in header.split(",")]
    has_rescued_data = F.col("rescued_data").isNotNull().alias("rescued")
    return (
        replay.warehouse.bronze(feed.name)
        .read()
        .select("file_name", *columns, has_rescued_data)
    )


def _run_for_each_feed(
    spark: SparkSession, job: Callable[[Feed], DataFrame]
) -> DataFrame:
    with small_file_conf(spark):
        results = run_concurrently(spark, *[partial(job, feed) for feed in FEEDS])
    return union_with_labels(
        "feed", {feed.name: result for feed, result in zip(FEEDS, results)}
    )
