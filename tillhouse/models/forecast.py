"""Weekly sales forecasts per country: last year's sales scaled by seasonality and year-over-year growth.

Seasonality and growth are estimated from invoice counts, which unlike amounts are robust to a few
large orders. For countries with few invoices, both shrink toward the pooled estimate for all countries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import invoice_count
from tillhouse.functions.money import sales_total
from tillhouse.layers.silver_invoices import filter_dated_lines
from tillhouse.sources.scratch import materialize

WEEKS_PER_YEAR = 52
BASELINE_WEEKS = 8
GROWTH_WEEKS = 39
# Invoice count at which a country's own estimate and the pooled estimate have equal weight.
POOLING_INVOICES = 5000


def forecast_weekly_sales(
    lines: DataFrame, first_week: date, horizon_weeks: int = 8
) -> DataFrame:
    """Return ``forecast`` and a naive ``baseline`` per country and ``week_start``.

    Uses only lines before ``first_week``. The baseline is the mean of the last eight weeks. The
    forecast falls back to it when there isn't a year of history to estimate seasonality from.
    """
    if not 0 < horizon_weeks < WEEKS_PER_YEAR:
        raise ValueError(f"can forecast 1 to {WEEKS_PER_YEAR - 1} weeks")
    past_lines = filter_dated_lines(lines.filter(F.col("country").isNotNull())).filter(
        F.col("invoice_date") < first_week
    )
    week = F.floor(F.datediff("invoice_date", F.lit(first_week)) / 7).alias("week")
    history = materialize(
        past_lines.groupBy("country", week).agg(
            sales_total().alias("amount"), invoice_count()
        )
    )
    pooled = dict(
        history.filter(F.col("week") >= -2 * WEEKS_PER_YEAR)
        .groupBy("week")
        .sum("invoices")
        .collect()
    )

    def sum_weeks(measure: str, weeks: Sequence[int]) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("week").isin(list(weeks)), F.col(measure))).cast(
                "double"
            ),
            F.lit(0.0),
        )

    def invoice_ratio(weeks: Sequence[int], base_weeks: Sequence[int]) -> Column:
        pooled_ratio = sum(pooled.get(n, 0) for n in weeks) / sum(
            pooled.get(n, 0) for n in base_weeks
        )
        return (sum_weeks("invoices", weeks) + POOLING_INVOICES * pooled_ratio) / (
            sum_weeks("invoices", base_weeks) + POOLING_INVOICES
        )

    baseline = sum_weeks("amount", range(-BASELINE_WEEKS, 0)) / BASELINE_WEEKS
    last_year = range(-WEEKS_PER_YEAR, 0)
    forecasts = [baseline] * horizon_weeks
    if pooled and min(pooled) < -WEEKS_PER_YEAR <= max(pooled):
        yoy_weeks = [
            n
            for n in range(-GROWTH_WEEKS, 0)
            if n in pooled and n - WEEKS_PER_YEAR in pooled
        ]
        growth = (
            invoice_ratio(yoy_weeks, [n - WEEKS_PER_YEAR for n in yoy_weeks])
            if yoy_weeks
            else 1
        )
        annual_sales = sum_weeks("amount", last_year) * growth
        # Smooth seasonality over the same week last year and the two adjacent weeks.
        forecasts = [
            annual_sales * invoice_ratio([n - 1, n, n + 1], last_year) / 3
            for n in last_year[:horizon_weeks]
        ]
    forecast_df = history.groupBy("country").agg(
        baseline.alias("baseline"), F.array(*forecasts).alias("forecasts")
    )
    return forecast_df.select(
        "country", "baseline", F.posexplode("forecasts").alias("ahead", "forecast")
    ).select(
        "country",
        F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start"),
        "baseline",
        F.greatest("forecast", F.lit(0.0)).alias("forecast"),
    )
