"""Gold layer: quantity and amount per country, customer and day, enriched with customer attributes.

Lines are aggregated before the customer join. The shuffle then carries three keys instead of
ten, and even the largest account contributes at most one row per country and day to the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import rollup_aggregates, line_aggregates
from tillhouse.functions.money import round_to_cents
from tillhouse.layers.silver_customers import ATTRIBUTES, CUSTOMER_DIMENSION
from tillhouse.layers.silver_invoices import with_year_and_month
from tillhouse.operators.asof import join_attributes_as_of
from tillhouse.operators.ordering import with_exclusive_prefix_sums
from tillhouse.operators.skew import skew_join
from tillhouse.sources.loads import Loads
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Progress, Table

GRAIN = ["country", "customer_id", "invoice_date"]
SORT_COLUMNS = ["customer_id", "invoice_year", "invoice_month"]
# Shuffle data is compressed in row format, so keeping correlated columns adjacent reduces its size:
# invoice header columns go first and product columns last.
INVOICE_HEADER_COLUMNS = [
    "invoice_no",
    "customer_id",
    "invoice_date",
    "invoice_year",
    "invoice_month",
    "load_time",
    "country",
]
SHUFFLE_COLUMN_ORDER = [
    *INVOICE_HEADER_COLUMNS,
    "stock_code",
    "quantity",
    "unit_price",
    "description",
]


def daily_totals(lines: DataFrame) -> DataFrame:
    """Compute ``line_aggregates`` per country, customer and day."""
    return lines.groupBy(*GRAIN).agg(*line_aggregates())


def incremental_daily_totals(silver: Loads, totals_table: Table) -> DataFrame:
    """Return ``daily_totals`` for a whole silver table, reading only the lines added since the last call.

    ``totals_table`` stores the unrounded sums and has about a tenth as many rows as silver.
    """
    totals = daily_totals(silver.unread_by(totals_table))
    if totals_table.exists() and not silver.rewritten_for(totals_table):
        totals = (
            totals.unionByName(totals_table.read())
            .groupBy(*GRAIN)
            .agg(*rollup_aggregates())
        )
    totals_table.replace(totals, silver.progress)
    return totals_table.read()


def to_gold_schema(
    totals: DataFrame,
    *extra_columns: Column | str,
    attributes: tuple[str, ...] = ATTRIBUTES
) -> DataFrame:
    """Project totals to the public gold schema. This is the only place where they are rounded."""
    return with_year_and_month(totals).select(
        "country",
        "customer_id",
        *attributes,
        "invoice_year",
        "invoice_month",
        "invoice_date",
        F.col("quantity").alias("TotalQuantity"),
        round_to_cents("amount").cast("double").alias("TotalAmount"),
        *extra_columns,
    )


def join_current_customers(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Left-join each line to every current version of its customer. Unmatched lines get null attributes."""
    current_customers = versions.filter("is_current").select("customer_id", *ATTRIBUTES)
    ordered_columns = [name for name in SHUFFLE_COLUMN_ORDER if name in lines.columns]
    reordered = lines.select(*ordered_columns, *lines.drop(*ordered_columns).columns)
    return skew_join(
        reordered, current_customers, "customer_id", "left", hashed=True
    ).select(*lines.columns, *ATTRIBUTES)


def build_sales(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Build gold sales with current customer attributes. Equivalent to aggregating ``join_current_customers``."""
    return with_current_attributes(daily_totals(lines), versions)


def with_current_attributes(totals: DataFrame, versions: DataFrame) -> DataFrame:
    """Build gold sales by joining current customer attributes to ``daily_totals``.

    A customer with multiple current versions is counted once per version, so that corruption in the
    dimension surfaces in gold rather than being hidden.
    """
    current_customers = (
        versions.filter("is_current")
        .groupBy("customer_id", *ATTRIBUTES)
        .agg(F.count("*").alias("copies"))
    )
    version_count = F.coalesce("copies", F.lit(1))
    joined = totals.join(current_customers, "customer_id", "left")
    # Limit the operands' precision so that the product retains all eight decimal places.
    amount = F.col("amount").try_cast("decimal(25,8)") * version_count.cast(
        "decimal(12,0)"
    )
    return to_gold_schema(
        joined.withColumns(
            {"quantity": F.col("quantity") * version_count, "amount": amount}
        )
    )


def build_sales_as_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Build gold sales with customer attributes as of each line's ``sold_at``. Each line is counted exactly once."""
    minute_totals = materialize(
        lines.groupBy("country", "customer_id", "sold_at").agg(*line_aggregates())
    )
    joined = join_attributes_as_of(
        minute_totals, "sold_at", ["country"], versions, CUSTOMER_DIMENSION
    )
    grouped_by_day = joined.withColumnRenamed("day", "invoice_date").groupBy(
        *GRAIN, *ATTRIBUTES
    )
    return to_gold_schema(grouped_by_day.agg(*rollup_aggregates()))


def overwrite(table: Table, df: DataFrame, progress: Progress | None = None) -> None:
    """Overwrite a gold table, sorted so that queries for a few customers can skip most files."""
    table.replace(df, progress, SORT_COLUMNS)


def sorted_export(lines: DataFrame) -> DataFrame:
    """Return globally sorted daily totals with a ``sort_rank`` column and no PII."""
    totals = to_gold_schema(daily_totals(lines), attributes=())
    ranked = with_exclusive_prefix_sums(totals, SORT_COLUMNS, earlier=F.lit(1))
    sort_rank = (F.col("earlier") + 1).alias("sort_rank")
    return ranked.select(sort_rank, *totals.columns).sortWithinPartitions(*SORT_COLUMNS)
