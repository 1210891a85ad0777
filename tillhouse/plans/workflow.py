"""End-to-end jobs that process the archived landing files through all layers."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal, to_utc_ntz
from tillhouse.layers.bronze_schema import parse_hints
from tillhouse.layers.feeds import CUSTOMERS_FEED, FEEDS
from tillhouse.layers.workflow import Workflow
from tillhouse.operators.scd2 import format_validity_as_seconds, with_validity
from tillhouse.plans.ingestion import FEBRUARY, MARCH, TEXT_ID_SCHEMA_HINTS
from tillhouse.plans.inputs import Inputs, Replay, union_with_labels
from tillhouse.sources.warehouse import Warehouse

FIRST_RUN = datetime(2023, 2, 20)
SECOND_RUN = datetime(2023, 4, 2)


def landing_to_gold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the full workflow once over the files of both feeds and return the gold table."""
    replay = Replay(Inputs(spark, data_dir), warehouse)
    replay.deliver(*FEEDS).run()
    return replay.warehouse.gold_sales.read()


def inferred_schema_to_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    hints: str = TEXT_ID_SCHEMA_HINTS,
) -> DataFrame:
    """Run the workflow with bronze schema inference; the default schema hints keep IDs as strings in all layers."""
    parsed_hints = parse_hints(hints).items()
    hints_by_feed = {
        feed.name: ", ".join(
            " ".join(hint) for hint in parsed_hints if hint[0] in feed.columns
        )
        for feed in FEEDS
    }
    replay = Replay(Inputs(spark, data_dir), warehouse, hints_by_feed, infer=True)
    replay.deliver(*FEEDS).run()
    return replay.warehouse.gold_sales.read()


def scheduled_workflow_runs(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = (FEBRUARY, MARCH)
) -> DataFrame:
    """Run the workflow at wall-clock time, once per period and again with no new data; return metrics per run."""
    replay = Replay(Inputs(spark, data_dir))
    warehouse, metric_dfs = replay.warehouse, []

    def run_and_record_metrics(run_number: int) -> None:
        previous_silver_version = warehouse.silver_invoices.version
        run_time = timestamp_literal(replay.run())
        run_cols = [F.lit(run_number).alias("run"), run_time.alias("run_time")]
        opened, closed = (
            F.count_if(F.col(name) == to_utc_ntz(run_time))
            for name in ("valid_from", "valid_until")
        )
        quantity = F.coalesce(F.sum("TotalQuantity"), F.lit(0))
        versions = with_validity(warehouse.silver_customers.read())
        gold = warehouse.gold_sales.read()
        metric_dfs.append(
            versions.agg(
                *run_cols,
                opened.alias("versions_opened"),
                closed.alias("versions_closed")
            )
        )
        new_lines, _ = warehouse.silver_invoices.appended_since(previous_silver_version)
        metric_dfs.append(new_lines.agg(*run_cols, F.count("*").alias("lines_added")))
        metric_dfs.append(
            gold.agg(
                *run_cols,
                F.count("*").alias("gold_rows"),
                quantity.alias("gold_quantity")
            )
        )

    for run_number, (since, before) in enumerate(pairwise([None, *cuts, None]), 1):
        replay.deliver(*FEEDS, since=since, before=before)
        run_and_record_metrics(run_number)
    run_and_record_metrics(len(cuts) + 2)
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return metrics.groupBy("run", "run_time").agg(
        *[F.max(name).alias(name) for name in metrics.columns[2:]]
    )


def landing_to_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN,
    second_run: datetime = SECOND_RUN,
) -> DataFrame:
    """Replay the customer feed in two batches: an initial load of the dimension, then an incremental merge."""
    replay = Replay(Inputs(spark, data_dir))
    replay.deliver(CUSTOMERS_FEED, before=first_run).ingest(CUSTOMERS_FEED)
    replay.load_customers(first_run)
    replay.deliver(CUSTOMERS_FEED, since=first_run).ingest(CUSTOMERS_FEED)
    replay.load_customers(second_run)
    return format_validity_as_seconds(replay.warehouse.silver_customers.read()).drop(
        "load_time"
    )


def workflow_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN,
    second_run: datetime = SECOND_RUN,
) -> DataFrame:
    """Simulate a failure between the second run's silver writes, restart, and return totals for all five tables."""
    replay = Replay(Inputs(spark, data_dir))
    replay.deliver(*FEEDS, before=first_run).run(first_run)
    replay.deliver(*FEEDS, since=first_run).ingest(*FEEDS)
    replay.load_invoices()

    warehouse = Warehouse(spark, replay.warehouse.root, replay.warehouse.prefix)
    Workflow(warehouse, replay.landing).run(second_run)

    def summarize_table(df: DataFrame, quantity_col: str | None = None) -> DataFrame:
        total = (
            F.coalesce(F.sum(quantity_col), F.lit(0))
            if quantity_col
            else F.lit(None).cast("bigint")
        )
        return df.agg(F.count("*").alias("row_count"), total.alias("total_quantity"))

    summaries = {
        "bronze_customers": summarize_table(warehouse.bronze_customers.read()),
        "bronze_invoices": summarize_table(
            warehouse.bronze_invoices.read(), "quantity"
        ),
        "silver_customers": summarize_table(
            warehouse.silver_customers.read().filter("is_current")
        ),
        "silver_invoices": summarize_table(
            warehouse.silver_invoices.read(), "quantity"
        ),
        "gold_sales": summarize_table(warehouse.gold_sales.read(), "TotalQuantity"),
    }
    return union_with_labels("table_name", summaries)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a full refresh: load all data, reset the warehouse, reload, and aggregate the rebuilt gold by month."""
    replay = Replay(Inputs(spark, data_dir))
    replay.deliver(*FEEDS).run()
    replay.full_refresh()
    customers = (
        replay.warehouse.silver_customers.read()
        .filter("is_current")
        .select("customer_id", "is_current")
    )
    return (
        replay.warehouse.gold_sales.read()
        .join(customers, "customer_id", "left")
        .groupBy("invoice_year", "invoice_month")
        .agg(
            F.count("*").alias("gold_rows"),
            F.count("is_current").alias("matched_rows"),
            F.sum("TotalQuantity").alias("total_quantity"),
        )
    )
