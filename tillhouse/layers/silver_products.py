"""Silver products, derived from the sales lines because there is no product feed.

In point-of-sale data, stock codes vary in case, descriptions contain notes and prices include discounts.
Products are therefore keyed by uppercase stock code and use their most frequent description and price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count
from tillhouse.functions.times import from_utc_ntz
from tillhouse.layers.silver_invoices import filter_dated_lines
from tillhouse.operators.ordering import mode_per_key
from tillhouse.operators.scd2 import Type2Dimension
from tillhouse.sources.scratch import materialize

PRICE_DIMENSION = Type2Dimension("stock_code", ("usual_price",))


def catalog(lines: DataFrame) -> DataFrame:
    """Return each product's line count, first and last sale dates, and most frequent description and price."""
    date_aggregates = [
        F.min("invoice_date").alias("first_sold"),
        F.max("invoice_date").alias("last_sold"),
    ]
    variants = materialize(
        _clean_product_lines(lines)
        .groupBy("stock_code", "description", "usual_price")
        .agg(line_count(), *date_aggregates)
    )
    products = variants.groupBy("stock_code").agg(
        F.sum("lines").alias("lines"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )
    for attribute in ("description", "usual_price"):
        products = products.join(
            mode_per_key(variants, ["stock_code"], attribute, F.col("lines")),
            "stock_code",
            "left",
        )
    return products


def price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's most frequent price per month, skipping months without sales."""
    lines_with_month = filter_dated_lines(_clean_product_lines(lines)).withColumn(
        "month", F.trunc("invoice_date", "month")
    )
    monthly_prices = mode_per_key(
        lines_with_month, ["stock_code", "month"], "usual_price"
    )
    month_start = from_utc_ntz(F.col("month").cast("timestamp_ntz"))
    return PRICE_DIMENSION.replay(
        monthly_prices.withColumn("load_time", month_start)
    ).drop("load_time")


def _clean_product_lines(lines: DataFrame) -> DataFrame:
    """Normalize stock codes, drop lines without one, and set blank descriptions and non-positive prices to null."""
    products = lines.select(
        F.upper(F.trim("stock_code")).alias("stock_code"),
        F.nullif(F.trim("description"), F.lit("")).alias("description"),
        F.when(F.col("unit_price") > 0, F.col("unit_price")).alias("usual_price"),
        "invoice_date",
    )
    return products.filter(F.col("stock_code") != "")
