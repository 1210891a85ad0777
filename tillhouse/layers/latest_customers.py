"""Table of the latest record per customer, so incoming records are compared with one row instead of the full history.

``delivered_in`` is the table version in which a customer last received a record, and ``changed_in`` is the version in
which their attributes last changed. Downstream consumers use these columns for incremental reads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import max_row_per_key
from tillhouse.sources.loads import Loads
from tillhouse.sources.table import KeyedTable, Progress

ATTRIBUTES = ("customer_name", "email", "ip_address", "gender", "ssn")
# The record that sorts highest by these columns is the latest.
PRECEDENCE_COLUMNS = ("arrived_at", *ATTRIBUTES, "load_time")


def upsert_new_records(table: KeyedTable, deliveries: Loads) -> None:
    """Upsert unprocessed records, or rebuild the table if the source was rewritten."""
    if not table.has_reached(deliveries.progress):
        write = rebuild if deliveries.rewritten_for(table) else add
        write(table, deliveries.unread_by(table), deliveries.progress)


def rebuild(
    table: KeyedTable, deliveries: DataFrame, progress: Progress | None = None
) -> None:
    """Overwrite the table with the latest record per customer in ``deliveries``."""
    version_columns = dict.fromkeys(
        ["delivered_in", "changed_in"], F.lit(table.version + 1)
    )
    table.replace(
        max_row_per_key(deliveries, ["customer_id"], PRECEDENCE_COLUMNS).withColumns(
            version_columns
        ),
        progress,
    )


def add(table: KeyedTable, deliveries: DataFrame, progress: Progress) -> None:
    """Upsert records that may arrive out of order. A record older than the stored one changes no attributes."""
    if table.exists():
        _upsert(table, deliveries, F.greatest("offered", "stored"), progress)
    else:
        rebuild(table, deliveries, progress)


def replace_customer_records(
    table: KeyedTable, customers: DataFrame, deliveries: DataFrame
) -> None:
    """Recompute the given customers from ``deliveries`` alone. Customers with no records get null attributes."""
    _upsert(
        table,
        deliveries.unionByName(customers, allowMissingColumns=True),
        F.col("offered"),
        None,
    )


def _upsert(
    table: KeyedTable,
    deliveries: DataFrame,
    resolved_record: Column,
    progress: Progress | None,
) -> None:
    record = F.struct(*PRECEDENCE_COLUMNS)
    next_version = F.lit(table.version + 1)
    incoming = deliveries.groupBy("customer_id").agg(F.max(record).alias("offered"))
    existing = table.read().join(incoming, "customer_id", "left_semi")
    joined = incoming.join(
        existing.select("customer_id", record.alias("stored"), "changed_in"),
        "customer_id",
        "left",
    )
    is_unchanged = F.struct(
        *[resolved_record[name] for name in ATTRIBUTES]
    ) == F.struct(*[f"stored.{name}" for name in ATTRIBUTES])
    changed_in = F.coalesce(F.when(is_unchanged, F.col("changed_in")), next_version)
    columns = [resolved_record[name].alias(name) for name in PRECEDENCE_COLUMNS]
    table.upsert(
        joined.select(
            "customer_id",
            *columns,
            next_version.alias("delivered_in"),
            changed_in.alias("changed_in"),
        ),
        progress,
    )
