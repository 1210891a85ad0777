"""Approximate dashboard metrics that trade a small, bounded error for a much smaller shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count, rounded_amount
from tillhouse.layers.silver_invoices import filter_dated_lines
from tillhouse.operators.sketches import (
    estimate_union_count,
    build_sketch,
    materialize_sketches,
    estimate_rolling_distinct,
)
from tillhouse.reports.buyers import filter_purchases


def active_customers(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers and invoices.

    The grouping levels are country and month (0), country (1), month (2) and grand total (3).
    """
    monthly = filter_dated_lines(lines).groupBy(
        "country", F.trunc("invoice_date", "month").alias("month_start")
    )
    monthly = monthly.agg(
        line_count(),
        build_sketch("customer_id").alias("customers"),
        build_sketch("invoice_no").alias("invoices"),
    )
    cube = (
        materialize_sketches(monthly)
        .cube("country", "month_start")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("lines").alias("lines"),
            estimate_union_count("customers").alias("customers"),
            estimate_union_count("invoices").alias("invoices"),
        )
    )
    return cube.select(
        "level", "country", "month_start", "lines", "customers", "invoices"
    )


def rolling_active_customers(
    lines: DataFrame, window_days: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Estimate, for each day, the distinct customers who made a purchase in each trailing window."""
    estimates = estimate_rolling_distinct(
        filter_purchases(lines), "invoice_date", "customer_id", window_days
    )
    pivoted = (
        estimates.groupBy("invoice_date")
        .pivot("span", list(window_days))
        .max("estimate")
    )
    return pivoted.toDF("invoice_date", *[f"customers_{days}d" for days in window_days])


def invoice_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate invoice value quantiles per country and year; each is an actual value with at most 0.05% rank error."""
    value = rounded_amount().cast("double").alias("value")
    invoice_values = (
        filter_dated_lines(lines)
        .groupBy("country", "invoice_year", "invoice_no")
        .agg(value)
    )
    quantiles = F.percentile_approx("value", [pct / 100 for pct in percentiles], 2000)
    return invoice_values.groupBy("country", "invoice_year").agg(
        F.count("*").alias("invoices"),
        *[quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)],
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the customers and products that appear on at least ``min_share`` of all lines, with their line counts.

    The first pass uses a fixed number of counters to find a few candidates, with no false negatives, and
    the second pass counts only those. Neither pass has a shuffle that grows with the number of customers.
    """
    key_cols = {"customer": "customer_id", "product": "stock_code"}
    candidates = lines.freqItems(list(key_cols.values()), min_share / 2).first()
    key_structs = [
        F.struct(
            F.lit(key_type).alias("key_type"),
            F.when(
                F.col(name).isin(candidate_values), F.col(name).cast("string")
            ).alias("key_value"),
        )
        for (key_type, name), candidate_values in zip(key_cols.items(), candidates)
    ]
    counts = (
        lines.select(F.inline(F.array(*key_structs)))
        .groupBy("key_type", "key_value")
        .agg(line_count())
    )
    shares = counts.withColumn(
        "share", F.col("lines") / F.sum("lines").over(Window.partitionBy("key_type"))
    )
    return shares.filter(
        F.col("key_value").isNotNull() & (F.col("share") >= min_share)
    ).drop("share")
