"""Streaming jobs that process all available bronze data. Reruns on the same warehouse read only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count
from tillhouse.functions.money import round_to_cents
from tillhouse.layers.feeds import CUSTOMERS_FEED, INVOICES_FEED
from tillhouse.layers.gold_incremental import DEFAULT_BUCKETS, IncrementalGold
from tillhouse.layers.silver_invoices import to_silver_columns
from tillhouse.plans.inputs import Inputs, union_with_labels
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import customers, invoices, sales


def stream_silver_invoices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Route each bronze invoice row to silver or to quarantine, and aggregate both tables by month."""
    warehouse = warehouse or Warehouse.scratch(spark)
    silver, quarantine = (
        warehouse.table("silver_invoices", name)
        for name in ("invoices_live", "quarantine_live")
    )
    checkpoint = warehouse.checkpoint("invoices_live")
    bronze = Inputs(spark, data_dir).bronze_stream(INVOICES_FEED, checkpoint)
    invoices.route_invoices(bronze, silver, quarantine, checkpoint)
    columns = ["invoice_year", "invoice_month", "quantity", "load_time"]
    targets = {
        "silver": silver.read(),
        "quarantine": to_silver_columns(quarantine.read()),
    }
    combined = union_with_labels(
        "target", {target: df.select(columns) for target, df in targets.items()}
    )
    return combined.groupBy("target", "invoice_year", "invoice_month").agg(
        line_count(),
        F.sum("quantity").alias("quantity"),
        F.max("load_time").alias("last_load_time"),
    )


def stream_invoice_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate sales lines, regardless of how often or how late they are redelivered."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("silver_invoices", "unique_lines")
    checkpoint = warehouse.checkpoint("unique_lines")
    invoices.deduplicate(
        Inputs(spark, data_dir).bronze_stream(INVOICES_FEED, checkpoint),
        target,
        checkpoint,
    )
    return target.read()


def stream_customers_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest attributes into a table with one row per customer."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.keyed_table(
        "silver_customers", "customers_current", ["customer_id"]
    )
    checkpoint = warehouse.checkpoint("customers_current")
    bronze = Inputs(spark, data_dir).bronze_stream(CUSTOMERS_FEED, checkpoint)
    customers.upsert_current_customers(bronze, target, checkpoint)
    return target.read()


def stream_scd2_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the SCD2 customer dimension, correcting its history for late-arriving records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dimension = warehouse.keyed_table(
        "silver_customers", "customers_live", ["customer_id"]
    )
    deliveries = warehouse.table("silver_customers", "customers_live_deliveries")
    checkpoint = warehouse.checkpoint("customers_live")
    bronze = Inputs(spark, data_dir).bronze_stream(CUSTOMERS_FEED, checkpoint)
    customers.update_customer_history(bronze, dimension, deliveries, checkpoint)
    return dimension.read()


def stream_gold_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update gold incrementally from both streams, restating rows whose customer changes or arrives late."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    gold = IncrementalGold(warehouse, "sales_live", buckets)
    checkpoint = warehouse.checkpoint("sales_live")
    sales.update_gold_sales(
        *[
            inputs.bronze_stream(feed, checkpoint)
            for feed in (INVOICES_FEED, CUSTOMERS_FEED)
        ],
        gold,
        checkpoint
    )
    return gold.read()


def stream_sales_by_segment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain monthly sales totals per country and gender for a live dashboard."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    totals = warehouse.table("gold_sales", "segment_months")
    checkpoint = warehouse.checkpoint("segment_months")
    bronze = inputs.bronze_stream(INVOICES_FEED, checkpoint)
    sales.update_segment_totals(bronze, inputs.versions, totals, checkpoint)
    return totals.read().withColumn("amount", round_to_cents("amount").cast("double"))


def stream_hourly_country_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain hourly sales totals per country, counting lines that arrive over a week late separately."""
    warehouse = warehouse or Warehouse.scratch(spark)
    totals = warehouse.keyed_table(
        "gold_sales", "country_hours", sales.COUNTRY_HOUR_KEYS
    )
    checkpoint = warehouse.checkpoint("country_hours")
    bronze = Inputs(spark, data_dir).bronze_stream(INVOICES_FEED, checkpoint)
    sales.update_hourly_totals(bronze, totals, checkpoint)
    return totals.read()
