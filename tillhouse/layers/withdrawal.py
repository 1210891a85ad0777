"""Rolls back bad loads across all layers while preserving earlier and later loads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.layers import silver_customers, silver_invoices
from tillhouse.layers.bronze import get_bronze_loads
from tillhouse.layers.feeds import CUSTOMERS_FEED, INVOICES_FEED
from tillhouse.layers.gold import GRAIN
from tillhouse.layers.gold_incremental import (
    IncrementalGold,
    recompute_totals_excluding,
)
from tillhouse.session import TIMESTAMP_STATS_CONF, defaults, run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def update_layers(warehouse: Warehouse, sales: IncrementalGold) -> None:
    """Update the customer dimension, silver invoices and gold from the warehouse's bronze tables."""
    invoices = get_bronze_loads(warehouse, INVOICES_FEED)
    customers = get_bronze_loads(warehouse, CUSTOMERS_FEED)

    def update_dimension() -> None:
        if silver_customers.uses_run_timestamps(warehouse.silver_customers):
            silver_customers.load_new(customers, warehouse, datetime.now(UTC))
        else:
            silver_customers.catch_up(customers, warehouse.silver_customers)

    def update_sales() -> None:
        silver = warehouse.silver_invoices
        silver_invoices.load(invoices, silver)
        sales.refresh(
            invoices, customers, silver.read() if invoices.alone_feeds(silver) else None
        )

    with defaults(warehouse.spark, TIMESTAMP_STATS_CONF):
        run_concurrently(warehouse.spark, update_dimension, update_sales)


def roll_back_loads(
    warehouse: Warehouse, sales: IncrementalGold, since: datetime, before: datetime
) -> DataFrame:
    """Roll back the rows with a ``load_time`` in ``[since, before)`` from all layers.

    Gold and the dimension are corrected first, for the affected keys only. Bronze is rewritten afterwards, so an
    interrupted run can be retried and rerunning a completed one is a no-op. Any other table downstream of bronze
    detects the rewrite on its next run and is fully rebuilt.

    Returns the keys of gold rows with no remaining invoice lines, staged in the caller's ``working_space``.
    """
    is_bad_load = (F.col("load_time") >= timestamp_literal(since)) & (
        F.col("load_time") < timestamp_literal(before)
    )
    dimension = warehouse.silver_customers
    silver = warehouse.silver_invoices
    update_layers(warehouse, sales)
    customers_df = get_bronze_loads(warehouse, CUSTOMERS_FEED).since(0)
    totals_df, affected_ids_df = run_concurrently(
        warehouse.spark,
        lambda: recompute_totals_excluding(silver.read(), is_bad_load),
        lambda: materialize(
            silver_customers.records(customers_df.filter(is_bad_load))
            .select("customer_id")
            .distinct()
        ),
    )
    empty_keys_df = totals_df.filter(F.isnull("quantity")).select(GRAIN)
    # Scan bronze only if no affected rows were found above: it also holds rows that silver drops, such as returns.
    checks = [
        (warehouse.bronze_invoices, totals_df),
        (warehouse.bronze_customers, affected_ids_df),
    ]
    affected_tables = [
        table
        for table, df in checks
        if not (df.isEmpty() and table.read().filter(is_bad_load).isEmpty())
    ]
    if not affected_tables:
        return empty_keys_df
    with defaults(warehouse.spark, TIMESTAMP_STATS_CONF):
        run_concurrently(
            warehouse.spark,
            lambda: sales.withdraw(
                totals_df, affected_ids_df, customers_df.filter(~is_bad_load)
            ),
            lambda: silver_customers.withdraw(
                customers_df, affected_ids_df, dimension, since, before
            ),
        )
        for table in affected_tables:
            table.replace(table.read().filter(~is_bad_load))
        invoices = get_bronze_loads(warehouse, INVOICES_FEED)
        customers = get_bronze_loads(warehouse, CUSTOMERS_FEED)
        for corrected_table in (sales.customers, sales.table, dimension):
            corrected_table.note(
                invoices.carried_over(corrected_table)
                | customers.carried_over(corrected_table)
            )
        # Filter silver where possible to avoid recomputing every line's date; otherwise the load rebuilds it from bronze.
        if (progress := invoices.carried_over(silver)) and invoices.alone_feeds(silver):
            silver.replace(silver.read().filter(~is_bad_load), progress)
        silver_invoices.load(invoices, silver)
    return empty_keys_df
