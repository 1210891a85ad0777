"""Streaming jobs for bronze customer records. Results are independent of arrival order."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.layers.silver_customers import (
    CUSTOMER_DIMENSION,
    records,
    upsert_current,
)
from tillhouse.sources.table import KeyedTable, Progress, Table
from tillhouse.streaming.drain import process_available_batches


def upsert_current_customers(
    bronze_df: DataFrame, current_table: KeyedTable, checkpoint: str
) -> None:
    """Maintain one row per customer with the latest attributes, first load time and record count."""
    process_available_batches(
        records(bronze_df), checkpoint, partial(upsert_current, current_table)
    )


def update_customer_history(
    bronze_df: DataFrame, dimension: KeyedTable, record_log: Table, checkpoint: str
) -> None:
    """Maintain an SCD Type 2 dimension, rebuilding the versions of the customers in each batch.

    A late-arriving record can split a version, so a record that was originally a no-op may later start
    a new version. ``record_log`` therefore retains one record per customer and load.
    """

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        record_log.append(CUSTOMER_DIMENSION.one_per_load(batch_df), progress)
        history_df, version = record_log.appended_since(
            dimension.position("deliveries") or 0
        )
        if dimension.exists():
            history_df = record_log.read().join(
                history_df.select("customer_id"), "customer_id", "left_semi"
            )
        dimension.upsert(
            CUSTOMER_DIMENSION.replay(history_df).drop("version_no"),
            {"deliveries": version},
        )

    process_available_batches(records(bronze_df), checkpoint, write_batch)
