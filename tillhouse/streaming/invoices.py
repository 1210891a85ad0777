"""Streaming jobs for bronze invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layers.silver_invoices import LINE_COLUMNS, is_sale, sales_lines
from tillhouse.operators.pruning import build_pruning_predicate
from tillhouse.operators.skew import fits_broadcast, estimate_num_partitions
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Progress, Table
from tillhouse.streaming.drain import process_available_batches


def route_invoices(
    bronze_df: DataFrame, silver_table: Table, rejected_table: Table, checkpoint: str
) -> None:
    """Append new sales to silver with renamed columns and parsed dates, and other rows as is to ``rejected_table``."""

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: silver_table.append(sales_lines(batch_df), progress),
            lambda: rejected_table.append(batch_df.filter(~is_sale()), progress),
        )

    process_available_batches(bronze_df, checkpoint, write_batch)


def deduplicate(bronze_df: DataFrame, table: Table, checkpoint: str) -> None:
    """Append only the first occurrence of each sales line, no matter how late its duplicates arrive.

    The target table serves as the deduplication state. A watermark would let late duplicates through,
    and without one, Spark's state store would hold a second copy of the table.
    """

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        lines_df = (
            _filter_new_lines(batch_df, table.read())
            if table.exists()
            else _repartition_for_dedup(batch_df).distinct()
        )
        table.append(lines_df, progress)

    process_available_batches(
        bronze_df.filter(is_sale()).select(LINE_COLUMNS), checkpoint, write_batch
    )


def _filter_new_lines(lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct lines not in ``existing_df``, which is first pruned by the incoming invoice numbers."""
    invoice_keys_df = materialize(lines_df.select("invoiceno").distinct())
    existing_df = existing_df.filter(
        build_pruning_predicate("invoiceno", invoice_keys_df)
    )
    if fits_broadcast(invoice_keys_df):
        existing_df = existing_df.join(invoice_keys_df, "invoiceno", "left_semi")
    combined_df = lines_df.withColumn("new", F.lit(True)).unionByName(
        existing_df.select(*LINE_COLUMNS, F.lit(False).alias("new"))
    )
    return (
        _repartition_for_dedup(combined_df)
        .groupBy(LINE_COLUMNS)
        .agg(F.every("new").alias("new"))
        .filter("new")
        .drop("new")
    )


def _repartition_for_dedup(lines_df: DataFrame) -> DataFrame:
    """Repartition to co-locate duplicate lines, keeping partition size independent of batch size.

    Nearly all lines are unique, so partial aggregation before the shuffle would only buffer each input split in memory.
    """
    # Exclude unitprice: Spark normalizes floating-point grouping keys, which could trigger a second shuffle.
    return lines_df.repartition(
        estimate_num_partitions(lines_df),
        *[name for name in LINE_COLUMNS if name != "unitprice"]
    )
