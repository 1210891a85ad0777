"""Aggregates over silver invoice lines, with standard aliases, shared by the gold layer and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import round_to_cents_or_zero, sales_total


def line_count() -> Column:
    return F.count("*").alias("lines")


def invoice_count() -> Column:
    return F.count_distinct("invoice_no").alias("invoices")


def line_aggregates() -> list[Column]:
    """Return the aggregates for total ``quantity`` and unrounded ``amount``."""
    return [F.sum("quantity").alias("quantity"), sales_total().alias("amount")]


def rollup_aggregates() -> list[Column]:
    """Sum ``quantity`` and ``amount`` over rows pre-aggregated with ``line_aggregates``."""
    return [F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")]


def rounded_amount() -> Column:
    """Return the total ``amount`` as a decimal rounded to cents, treating null prices as zero."""
    return round_to_cents_or_zero(sales_total()).alias("amount")
