"""Approximate metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import Inputs
from tillhouse.reports import estimates


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and invoice counts per country and month, with subtotals and a grand total."""
    return estimates.active_customers(Inputs(spark, data_dir).lines)


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers for each day over rolling 7-, 30- and 365-day windows."""
    return estimates.rolling_active_customers(Inputs(spark, data_dir).lines)


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice value per country and year."""
    return estimates.invoice_value_quantiles(Inputs(spark, data_dir).lines)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that appear in at least 0.5% of all sales lines."""
    return estimates.find_heavy_hitters(Inputs(spark, data_dir).lines)
