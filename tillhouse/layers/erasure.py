"""Permanent erasure of customer PII from all layers, preserving sales totals.

Erased customers are recorded in a table that survives a full refresh, and every write to the layers is checked
against it. Erasure therefore consists of recording the customers and rewriting the tables that contain PII; no later
load or rebuild can restore their values.
"""

import warnings
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.loads import Loads
from tillhouse.sources.policies import find_customer_id_column, hash_email
from tillhouse.sources.scratch import materialize, working_space
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import LAYER_DATABASES, Warehouse


@working_space()
def erase(warehouse: Warehouse, requests: DataFrame) -> None:
    """Erase PII for each requested ``customer_id``, including bronze rows with no ID but a matching email.

    No rows are merged or deleted. The next run completes an interrupted one, and a repeated run writes nothing.
    Obsolete table versions written by this process are removed. Data written by other runs is never deleted here, so
    any remaining copies are listed in a warning; the erasure is complete once their owner has removed them.
    """
    tables = [
        table
        for table in warehouse.stored_tables(*LAYER_DATABASES)
        if find_customer_id_column(table.schema.names)
    ]
    _record_erasures(warehouse.erased_customers, requests, tables)
    progress = {"erasures": warehouse.erased_customers.version}
    for table in tables:
        if not table.has_reached(progress):
            bronze_loads = Loads.of_table(warehouse.bronze_customers, warehouse)
            table.replace(table.read(), progress | bronze_loads.carried_over(table))
        table.remove_own_obsolete_folders()
    if (
        remaining_folders := [
            folder for table in tables for folder in table.obsolete_folders()
        ]
        + warehouse.abandoned_builds()
    ):
        warnings.warn(
            f"erased values remain until these folders are removed: {', '.join(remaining_folders)}"
        )


def _record_erasures(
    erasure_table: Table, requests: DataFrame, tables: list[Table]
) -> None:
    """Record the customer IDs and hashes of all their emails in a single commit, before any email is erased."""
    customer_ids_df = materialize(
        requests.select(F.col("customer_id").cast("string")).dropna().distinct()
    )

    def get_email_hashes(table: Table) -> DataFrame:
        emails_df = table.read().select(
            F.col(find_customer_id_column(table.schema.names))
            .cast("string")
            .alias("customer_id"),
            "email",
        )
        matched_df = (
            emails_df.filter(F.col("email") != "")
            .distinct()
            .join(customer_ids_df, "customer_id", "left_semi")
        )
        return matched_df.select(F.lit(None).cast("string"), hash_email("email"))

    entries = [
        get_email_hashes(table) for table in tables if "email" in table.schema.names
    ]
    entries = reduce(
        DataFrame.union,
        entries,
        customer_ids_df.withColumn("email_digest", F.lit(None).cast("string")),
    )
    if not erasure_table.exists():
        erasure_table.create(entries.distinct())
    elif not (
        new_entries_df := materialize(entries.subtract(erasure_table.read()))
    ).isEmpty():
        erasure_table.append(new_entries_df)
