"""Sales aggregates updated incrementally from the bronze streams. Late-arriving lines are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import rollup_aggregates, line_count, line_aggregates
from tillhouse.functions.money import round_to_cents_or_zero, sales_total
from tillhouse.functions.times import to_utc_ntz, from_utc_ntz
from tillhouse.layers.gold_incremental import IncrementalGold
from tillhouse.layers.silver_invoices import (
    filter_dated_lines,
    sales_lines,
    sales_lines_with_timestamp,
)
from tillhouse.sources.table import KeyedTable, Progress, Table
from tillhouse.streaming.drain import process_available_batches

SEGMENT_MONTH_KEYS = ["country", "gender", "invoice_year", "invoice_month"]
COUNTRY_HOUR_KEYS = ["country", "hour_start"]


def update_gold_sales(
    bronze_invoices_df: DataFrame,
    bronze_customers_df: DataFrame,
    gold: IncrementalGold,
    checkpoint: str,
) -> None:
    """Update gold from both streams. They run sequentially because a table supports one writer at a time."""
    process_available_batches(
        bronze_customers_df, f"{checkpoint}/customers", gold.add_records
    )
    lines_df = sales_lines(bronze_invoices_df).select(
        "country", "customer_id", "invoice_date", "quantity", "unit_price"
    )
    process_available_batches(lines_df, f"{checkpoint}/invoices", gold.add_lines)


def update_segment_totals(
    bronze_df: DataFrame, dimension_df: DataFrame, table: Table, checkpoint: str
) -> None:
    """Maintain the line count, quantity and unrounded amount per country, gender and month.

    Each batch is pre-aggregated per customer before the gender lookup in the dimension to avoid a skewed
    join. The table stays small regardless of input volume, so it is fully overwritten.
    """
    genders_df = (
        dimension_df.filter("is_current")
        .groupBy("customer_id")
        .agg(F.max("gender").alias("gender"))
    )

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        by_customer = batch_df.groupBy(
            "customer_id", "country", "invoice_year", "invoice_month"
        )
        totals_df = (
            by_customer.agg(line_count(), *line_aggregates())
            .join(genders_df, "customer_id", "left")
            .drop("customer_id")
        )
        if table.exists():
            totals_df = totals_df.unionByName(table.read())
        table.replace(
            totals_df.groupBy(*SEGMENT_MONTH_KEYS).agg(
                F.sum("lines").alias("lines"), *rollup_aggregates()
            ),
            progress,
        )

    process_available_batches(
        sales_lines(bronze_df).drop(
            "stock_code", "description", "invoice_no", "load_time"
        ),
        checkpoint,
        write_batch,
    )


def update_hourly_totals(
    bronze_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    allowed_lateness_hours: int = 168,
) -> None:
    """Maintain totals per country and hour of sale. Lines past the allowed lateness count only in ``late_lines``.

    Lateness is based on each row's load time rather than a watermark, so it doesn't depend on batch
    boundaries. Streaming state is one row per country and hour, regardless of input volume.
    """
    sold_at = F.col("sold_at")
    is_late = to_utc_ntz(F.col("load_time")) > F.timestamp_add(
        "HOUR", F.lit(allowed_lateness_hours), sold_at
    )
    hour_start = F.timestamp_add("MINUTE", -F.minute(sold_at), sold_at)
    on_time_quantity = F.when(~is_late, F.col("quantity")).alias("quantity")
    lines_df = filter_dated_lines(sales_lines_with_timestamp(bronze_df), "sold_at")
    lines_df = lines_df.select(
        "country", hour_start.alias("hour"), on_time_quantity, "unit_price"
    )
    totals_df = lines_df.groupBy("country", "hour").agg(
        F.count("quantity").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        round_to_cents_or_zero(sales_total()).cast("double").alias("amount"),
        F.count_if(F.col("quantity").isNull()).alias("late_lines"),
    )
    totals_df = totals_df.withColumn(
        "hour", from_utc_ntz(F.col("hour"))
    ).withColumnRenamed("hour", "hour_start")
    # Each batch contains full totals rather than increments, so the upsert is idempotent.
    process_available_batches(
        totals_df, checkpoint, lambda batch_df, _: table.upsert(batch_df), mode="update"
    )
