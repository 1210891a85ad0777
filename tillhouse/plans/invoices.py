"""Jobs that load silver invoices and monitor invoice ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import corrections, silver_invoices
from tillhouse.layers.feeds import INVOICES_FEED
from tillhouse.plans.inputs import Inputs
from tillhouse.reports import invoices, load_monitor
from tillhouse.sources.warehouse import Warehouse


def silver_invoices_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append sales lines from new bronze loads to silver, renaming columns and parsing dates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    silver_invoices.load(
        Inputs(spark, data_dir).bronze_loads(INVOICES_FEED, warehouse),
        warehouse.silver_invoices,
    )
    return warehouse.silver_invoices.read()


def invoices_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine new bronze rows that silver drops or that have no valid date, recording the reasons."""
    warehouse = warehouse or Warehouse.scratch(spark)
    quarantine = warehouse.table("silver_invoices", "quarantine")
    silver_invoices.quarantine_invalid_lines(
        Inputs(spark, data_dir).bronze_loads(INVOICES_FEED, warehouse), quarantine
    )
    return quarantine.read()


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per invoice, flagging invoices whose lines have inconsistent customers, countries or dates."""
    return invoices.totals(Inputs(spark, data_dir).lines)


def invoice_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices with lines duplicated in a later load, and how much the duplicates inflate sales."""
    return invoices.redeliveries(Inputs(spark, data_dir).bronze_invoices)


def invoice_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze ingestion delays by invoice month to show how long monthly sales keep changing."""
    return invoices.late_arrivals(Inputs(spark, data_dir).lines)


def invoice_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's row count and data quality metrics with the previous four weeks and flag outliers."""
    return load_monitor.check_load_quality(Inputs(spark, data_dir).bronze_invoices)


def invoices_rescued_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with repairable rescued values, such as '6 pcs', and whether the repair recovers a sale."""
    return corrections.repair_log(Inputs(spark, data_dir).bronze_invoices)


def invoices_date_recovery(
    spark: SparkSession, data_dir: str, max_days_to_load: int | None = None
) -> DataFrame:
    """Impute missing sales dates by parsing alternative date formats, falling back to the load's timing."""
    return corrections.date_imputation_log(
        Inputs(spark, data_dir).bronze_invoices, max_days_to_load
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each country spelling in the sales lines to its standard name."""
    return corrections.standardize_country_names(Inputs(spark, data_dir).lines)
