"""Anomaly detection for nightly invoice loads, using recent loads as the baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import sale_date, to_utc_date
from tillhouse.layers.silver_invoices import is_sale

LOOKBACK_DAYS = 28


def check_load_quality(
    bronze: DataFrame, volume_factor: float = 2, rate_tolerance: float = 0.1
) -> DataFrame:
    """Return the ``observed`` value, ``expected`` value and ``alert`` flag per load and ``measure``.

    The measures are the row count and the failure rate of each quality check. The expected value is the median
    over the previous four weeks of loads, or null if there are none. Volume has weekly seasonality, so it is
    compared with the same weekday only. Volume alerts when it is off by more than ``volume_factor`` in either
    direction, and a rate when it is more than ``rate_tolerance`` above expected. The windows hold one row per load.
    """
    failure_conditions = {
        "dropped": ~is_sale(),
        "undated": sale_date(F.col("invoicedate")).isNull(),
        "anonymous": F.isnull("customerid"),
        "unpriced": F.isnull("unitprice"),
    }
    failure_rates = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in failure_conditions.items()
    ]
    load_metrics = bronze.groupBy("load_time").agg(
        F.count("*").cast("double").alias("rows"), *failure_rates
    )

    load_date = to_utc_date("load_time")
    is_volume = F.col("measure") == "rows"
    window = Window.partitionBy(
        "measure", F.when(is_volume, F.weekday(load_date))
    ).orderBy(F.unix_date(load_date))
    observed = F.col("observed")
    expected = F.col("expected")
    is_volume_anomaly = (observed > expected * volume_factor) | (
        observed * volume_factor < expected
    )
    alert = F.when(is_volume, is_volume_anomaly).otherwise(
        observed > expected + rate_tolerance
    )
    return (
        load_metrics.unpivot(
            "load_time", ["rows", *failure_conditions], "measure", "observed"
        )
        .withColumn(
            "earlier",
            F.sort_array(
                F.collect_list(observed).over(window.rangeBetween(-LOOKBACK_DAYS, -1))
            ),
        )
        .withColumn(
            "expected",
            F.get("earlier", F.floor((F.size("earlier") - 1) / 2).cast("int")),
        )
        .withColumn("alert", F.coalesce(alert, F.lit(False)))
        .drop("earlier")
    )
