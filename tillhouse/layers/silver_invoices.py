"""Silver invoices: bronze lines filtered to sales, with renamed columns and parsed dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import sale_clock, sale_date
from tillhouse.layers.feeds import INVOICES_FEED
from tillhouse.sources.loads import Loads
from tillhouse.sources.table import Table

# The bronze columns sent by the source system. Together they identify a line, which has no other key.
LINE_COLUMNS = list(INVOICES_FEED.columns)
SILVER_COLUMN_MAPPING = {
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "unitprice": "unit_price",
    "customerid": "customer_id",
}
SILVER_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "invoice_year",
    "invoice_month",
    "load_time",
]


def is_sale() -> Column:
    """Return a predicate for bronze rows with an invoice number and a positive quantity. It never evaluates to null."""
    return (
        F.col("invoiceno").isNotNull()
        & F.col("quantity").isNotNull()
        & (F.col("quantity") > 0)
    )


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Add ``invoice_year`` and ``invoice_month``, derived from ``invoice_date``."""
    return df.withColumns(
        {
            "invoice_year": F.year("invoice_date"),
            "invoice_month": F.month("invoice_date"),
        }
    )


def to_silver_columns(bronze: DataFrame) -> DataFrame:
    """Rename bronze columns to their silver names and add the date columns and ``sold_at``, without filtering rows."""
    raw_date = F.col("invoicedate")
    renamed = bronze.select(*LINE_COLUMNS, "load_time").withColumnsRenamed(
        SILVER_COLUMN_MAPPING
    )
    return with_year_and_month(
        renamed.withColumns(
            {"invoice_date": sale_date(raw_date), "sold_at": sale_clock(raw_date)}
        )
    )


def sales_lines(bronze: DataFrame) -> DataFrame:
    """Return the sales lines in the silver schema. Lines with an unparseable date are kept with a null date."""
    return to_silver_columns(bronze.filter(is_sale())).select(SILVER_COLUMNS)


def sales_lines_with_timestamp(bronze: DataFrame) -> DataFrame:
    """Return the silver sales lines with the ``sold_at`` timestamp, which the silver table omits."""
    return to_silver_columns(bronze.filter(is_sale())).select(
        *SILVER_COLUMNS, "sold_at"
    )


def filter_dated_lines(
    lines: DataFrame, date_column: str = "invoice_date"
) -> DataFrame:
    """Return the silver lines with a non-null date."""
    # The explode blocks predicate pushdown, which would inline the date expression into the filter and parse it twice.
    return lines.withColumn(date_column, F.explode(F.array(date_column))).filter(
        F.col(date_column).isNotNull()
    )


def load(bronze: Loads, silver: Table) -> None:
    """Append the sales lines from unprocessed bronze loads to the silver table."""
    bronze.map(sales_lines).copy_to(silver)


def faulty_lines(bronze: DataFrame) -> DataFrame:
    """Return the raw bronze rows that silver drops or that lack a valid date, with ``reasons`` and a ``dropped`` flag."""
    failure_conditions = {
        "no_invoice_no": F.col("invoiceno").isNull(),
        "no_quantity": F.col("quantity").isNull(),
        "non_positive_quantity": F.col("quantity") <= 0,
        "undated": sale_date(F.col("invoicedate")).isNull(),
    }
    reasons = F.array_compact(
        F.array(
            *[
                F.when(condition, reason)
                for reason, condition in failure_conditions.items()
            ]
        )
    )
    invalid_rows = bronze.filter(~is_sale() | failure_conditions["undated"])
    return invalid_rows.select(
        *LINE_COLUMNS,
        "load_time",
        reasons.alias("reasons"),
        (~is_sale()).alias("dropped")
    )


def quarantine_invalid_lines(bronze: Loads, quarantine: Table) -> None:
    """Append the invalid lines from unprocessed bronze loads to the quarantine table."""
    bronze.map(faulty_lines).copy_to(quarantine)
