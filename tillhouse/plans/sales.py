"""Reports on sales by region, demographics and time."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import Inputs
from tillhouse.reports import sales


def sales_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per country, with invoice counts, customer counts and share of the monthly total."""
    return sales.by_country_month(Inputs(spark, data_dir).lines)


def sales_demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over country, gender and year, including all subtotals."""
    inputs = Inputs(spark, data_dir)
    return sales.demographics_cube(inputs.lines, inputs.genders)


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by quarterly sales, with the change in rank from the previous quarter."""
    return sales.country_ranking(Inputs(spark, data_dir).lines)


def sales_growth_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly sales per country and gender."""
    inputs = Inputs(spark, data_dir)
    return sales.growth_by_segment(inputs.lines, inputs.genders)


def sales_trend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to monthly sales per country and gender to identify growing and declining segments."""
    inputs = Inputs(spark, data_dir)
    return sales.trend_by_segment(inputs.lines, inputs.genders)


def sales_daily_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per country, with rolling 7-day, rolling 28-day and year-to-date totals."""
    return sales.daily_moving_totals(Inputs(spark, data_dir).lines)


def sales_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's year-over-year sales change into volume, price, new product and lost product effects."""
    return sales.price_volume_breakdown(Inputs(spark, data_dir).lines)
