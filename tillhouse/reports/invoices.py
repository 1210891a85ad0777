"""Invoice reports: totals and consistency, redeliveries and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count, line_aggregates
from tillhouse.functions.money import (
    round_to_cents,
    round_to_cents_or_zero,
    sales_total,
)
from tillhouse.functions.times import to_utc_date
from tillhouse.layers.corrections import find_redelivered_lines
from tillhouse.layers.silver_invoices import filter_dated_lines


def totals(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per invoice; ``consistent`` is true if its lines agree on customer, country and date.

    Distinct products are counted separately, so that only two narrow columns are shuffled at line grain.
    """
    header_cols = ["customer_id", "country", "invoice_date"]
    header_totals = lines.groupBy("invoice_no", *header_cols).agg(
        line_count(), *line_aggregates()
    )
    invoices = header_totals.groupBy("invoice_no").agg(
        *[F.min(name).alias(name) for name in header_cols],
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        round_to_cents(F.sum("amount")).cast("double").alias("amount"),
        (F.count("*") == 1).alias("consistent"),
    )
    product_counts = lines.groupBy("invoice_no").agg(
        F.count_distinct("stock_code").alias("products")
    )
    return invoices.join(product_counts, "invoice_no").select(
        "invoice_no",
        *header_cols,
        "lines",
        "products",
        "quantity",
        "amount",
        "consistent",
    )


def redeliveries(bronze: DataFrame) -> DataFrame:
    """Summarize, per invoice, the rows that duplicate a line from an earlier load and how much they inflate sales."""
    excess_quantity = F.col("quantity") * F.col("rows")
    per_invoice = find_redelivered_lines(bronze).groupBy(
        F.col("invoiceno").alias("invoice_no")
    )
    return per_invoice.agg(
        F.sum("rows").alias("redelivered_rows"),
        F.count_distinct("load_time").alias("later_loads"),
        F.max("load_time").alias("last_load_time"),
        F.sum(excess_quantity).alias("excess_quantity"),
        round_to_cents(sales_total(excess_quantity, "unitprice"))
        .cast("double")
        .alias("excess_amount"),
    )


def late_arrivals(lines: DataFrame, allowed_delay_days: int = 1) -> DataFrame:
    """Report the bronze ingestion delay in days and the late-arriving lines and amount per month of sale.

    Delays are whole days, so their histogram is small and gives the exact 99th percentile.
    """
    month_cols = ["invoice_year", "invoice_month"]
    delay = F.col("delay")
    days_to_load = F.datediff(to_utc_date("load_time"), "invoice_date")
    histogram = filter_dated_lines(lines).groupBy(
        *month_cols, days_to_load.alias("delay")
    )
    histogram = histogram.agg(
        line_count(),
        sales_total().alias("amount"),
        F.max("load_time").alias("load_time"),
    )
    month_window = Window.partitionBy(*month_cols)
    reaches_p99 = (
        F.sum("lines").over(month_window.orderBy(delay)) * 100
        >= F.sum("lines").over(month_window) * 99
    )
    is_late = delay > allowed_delay_days
    return (
        histogram.withColumn("covers_99", reaches_p99)
        .groupBy(*month_cols)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(is_late, F.col("lines")).otherwise(0)).alias("late_lines"),
            F.max(delay).alias("max_delay"),
            F.min(F.when(F.col("covers_99"), delay)).alias("p99_delay"),
            round_to_cents_or_zero(F.sum(F.when(is_late, F.col("amount"))))
            .cast("double")
            .alias("late_amount"),
            F.max("load_time").alias("last_load_time"),
        )
    )
