"""Reconciliation checks across the bronze, silver and gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count
from tillhouse.functions.money import (
    round_to_cents,
    round_to_cents_or_zero,
    sales_total,
)
from tillhouse.functions.times import to_utc_date
from tillhouse.layers.gold import GRAIN
from tillhouse.layers.silver_invoices import filter_dated_lines, is_sale


def find_customer_mismatches(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Find mismatches between sales and the customer dimension.

    Reports sales with no customer ID ('no_id'), no dimension record ('unknown') or no current
    version ('closed'), and current customers without sales ('no_sales').
    """
    customer_sales = lines.groupBy("customer_id").agg(
        line_count(),
        round_to_cents(sales_total()).cast("double").alias("amount"),
        F.max("invoice_date").alias("last_invoice_date"),
    )
    has_sales = F.col("lines").isNotNull()
    current_rows = F.col("current_rows")
    mismatch = (
        F.when(F.col("customer_id").isNull(), "no_id")
        .when(current_rows.isNull(), "unknown")
        .when(has_sales & (current_rows == 0), "closed")
        .when(~has_sales & (current_rows > 0), "no_sales")
    )
    joined = customer_sales.join(_count_current_rows(versions), "customer_id", "full")
    return joined.filter(mismatch.isNotNull()).select(
        "customer_id",
        mismatch.alias("mismatch"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
        "amount",
        "last_invoice_date",
    )


def loads(bronze: DataFrame, versions: DataFrame) -> DataFrame:
    """Reconcile each bronze load: count rows dropped by silver, retained, or duplicated in gold by join fan-out."""
    customer_totals = bronze.groupBy(
        "load_time", F.col("customerid").alias("customer_id")
    ).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(F.col("invoiceno").isNull()).alias("no_invoice_rows"),
        F.count_if(F.col("invoiceno").isNotNull() & ~is_sale()).alias(
            "bad_quantity_rows"
        ),
        F.count_if(is_sale()).alias("silver_rows"),
        F.sum(F.when(is_sale(), F.col("quantity")).otherwise(0)).alias("quantity"),
    )
    match_count = F.coalesce("current_rows", F.lit(0))

    def count_silver_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("silver_rows")).otherwise(0))

    return (
        customer_totals.join(_count_current_rows(versions), "customer_id", "left")
        .groupBy("load_time")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in customer_totals.columns
                if name.endswith("_rows")
            ],
            count_silver_rows_if(match_count == 0).alias("unmatched_rows"),
            count_silver_rows_if(match_count > 1).alias("multiplied_rows"),
            F.sum("quantity").alias("silver_quantity"),
            F.sum(F.col("quantity") * F.greatest(match_count, F.lit(1))).alias(
                "gold_quantity"
            ),
        )
        .withColumn("balanced", F.col("silver_quantity") == F.col("gold_quantity"))
    )


def restatements(lines: DataFrame, days_to_close: int = 3) -> DataFrame:
    """Report how much sales were restated by lines arriving after month-end close, per country and month.

    A month is closed once ``days_to_close`` days of the next month have passed. ``rows_added`` and
    ``rows_changed`` count the gold rows inserted or updated after the close.
    """
    month_start = F.trunc("invoice_date", "month").alias("month_start")
    is_late = (
        F.datediff(to_utc_date("load_time"), F.last_day("invoice_date")) > days_to_close
    )
    gold_rows = filter_dated_lines(lines).groupBy(*GRAIN)
    gold_rows = gold_rows.agg(
        sales_total(F.when(~is_late, F.col("quantity"))).alias("closed_amount"),
        sales_total().alias("amount"),
        F.bool_and(is_late).alias("added"),
        F.bool_or(is_late).alias("touched"),
    )
    closed_amount = round_to_cents_or_zero(F.sum("closed_amount"))
    final_amount = round_to_cents_or_zero(F.sum("amount"))
    return gold_rows.groupBy("country", month_start).agg(
        closed_amount.cast("double").alias("closed_amount"),
        final_amount.cast("double").alias("amount"),
        (final_amount - closed_amount).cast("double").alias("restated_by"),
        F.count_if("added").alias("rows_added"),
        F.count_if(F.col("touched") & ~F.col("added")).alias("rows_changed"),
    )


def _count_current_rows(versions: DataFrame) -> DataFrame:
    return versions.groupBy("customer_id").agg(
        F.count_if("is_current").alias("current_rows")
    )
