"""Jobs that build the gold tables and reconcile them with the upstream layers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import corrections, gold
from tillhouse.layers.feeds import CUSTOMERS_FEED, INVOICES_FEED
from tillhouse.layers.gold_incremental import DEFAULT_BUCKETS, IncrementalGold
from tillhouse.layers.silver_invoices import sales_lines_with_timestamp
from tillhouse.plans.inputs import Inputs
from tillhouse.reports import reconciliation
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

INITIAL_BUILD_TIME = datetime(2022, 12, 1)


def gold_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild gold: quantity and amount per country, customer and day, with the customer's current attributes."""
    inputs = Inputs(spark, data_dir)
    table = (warehouse or Warehouse.scratch(spark)).gold_sales
    gold.overwrite(table, gold.build_sales(inputs.lines, inputs.versions))
    return table.read()


def gold_sales_as_of(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild ``sales_as_of``: gold sales with point-in-time customer attributes as of each sale."""
    inputs = Inputs(spark, data_dir)
    table = (warehouse or Warehouse.scratch(spark)).table("gold_sales", "sales_as_of")
    table.replace(
        gold.build_sales_as_of(
            sales_lines_with_timestamp(inputs.bronze_invoices), inputs.versions
        )
    )
    return table.read()


def gold_sales_corrected(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild ``sales_corrected`` with repaired values, imputed dates, standardized countries and no redeliveries."""
    inputs = Inputs(spark, data_dir)
    table = (warehouse or Warehouse.scratch(spark)).table(
        "gold_sales", "sales_corrected"
    )
    table.replace(
        gold.with_current_attributes(
            corrections.corrected_daily_totals(inputs.bronze_invoices), inputs.versions
        )
    )
    return table.read()


def gold_sales_sorted_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``sales_export`` with daily sales, globally sorted across files to support customer range scans."""
    table = (warehouse or Warehouse.scratch(spark)).table("gold_sales", "sales_export")
    table.replace(gold.sorted_export(Inputs(spark, data_dir).lines))
    return table.read()


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_build: datetime = INITIAL_BUILD_TIME,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally refresh ``sales_refreshed`` and return its rows with status ``new``, ``changed`` or ``kept``.

    If the table is missing, it is first built from the loads before ``first_build``, with ``buckets`` buckets per month.
    """
    inputs, warehouse = Inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)
    sales = IncrementalGold(warehouse, "sales_refreshed", buckets)
    bronze_loads = run_concurrently(
        spark,
        *[
            partial(inputs.bronze_loads, feed, warehouse)
            for feed in (INVOICES_FEED, CUSTOMERS_FEED)
        ]
    )
    if not sales.table.exists():
        sales.build_before(*bronze_loads, first_build)
    previous_version = sales.table.version
    sales.refresh(*bronze_loads)
    return sales.read(sales.status_since(previous_version))


def invoices_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales lines to current customer attributes, keeping lines without a matching customer."""
    inputs = Inputs(spark, data_dir)
    return gold.join_current_customers(inputs.lines, inputs.versions)


def customer_sales_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers without a current customer record and current customers without sales."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_customer_mismatches(inputs.lines, inputs.versions)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's row counts and quantities from bronze through to gold."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.loads(inputs.bronze_invoices, inputs.versions)


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to each country's monthly sales since month-end close."""
    return reconciliation.restatements(Inputs(spark, data_dir).lines)
