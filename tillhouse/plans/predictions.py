"""Machine learning jobs on sales data. Jobs that take a date use only earlier sales, so they can be backtested."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast, recommendations, repeat_purchase, segments
from tillhouse.plans.inputs import Inputs

QUARTER_START = date(2022, 10, 1)
SEASON_START = date(2022, 10, 31)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Inputs(spark, data_dir).lines)


def product_recommendations(
    spark: SparkSession, data_dir: str, today: date = QUARTER_START
) -> DataFrame:
    """Recommend ten products per customer, excluding products they have already purchased."""
    return recommendations.recommend(Inputs(spark, data_dir).lines, today)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, today: date = QUARTER_START
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in the next quarter."""
    return repeat_purchase.predict_repeat_purchases(
        Inputs(spark, data_dir).lines, today
    )


def sales_forecast_by_country(
    spark: SparkSession, data_dir: str, today: date = SEASON_START
) -> DataFrame:
    """Forecast weekly sales per country for the next eight weeks."""
    return forecast.forecast_weekly_sales(Inputs(spark, data_dir).lines, today)
