"""Customer analytics reports for targeted marketing."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import Inputs
from tillhouse.reports import buyers


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend for each country and year."""
    inputs = Inputs(spark, data_dir)
    return buyers.top_by_country(inputs.lines, inputs.customers)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.rfm_scores(Inputs(spark, data_dir).lines)


def customer_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute their cumulative share of sales for Pareto analysis."""
    return buyers.sales_concentration(Inputs(spark, data_dir).lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return buyers.cohort_retention(Inputs(spark, data_dir).lines)


def sales_by_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by country and customer status: new, continuing, returning or anonymous."""
    return buyers.sales_by_status(Inputs(spark, data_dir).lines)
