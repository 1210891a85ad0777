"""The nightly pipeline: landing files to bronze, bronze to silver, silver to gold.

Every table tracks its progress against its upstream tables, so the pipeline itself is stateless: it can
be restarted after a failure at any point, and it writes nothing when there are no new files.
"""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from tillhouse.layers import bronze, gold, governance, silver_customers, silver_invoices
from tillhouse.layers.feeds import CUSTOMERS_FEED, FEEDS, INVOICES_FEED, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import small_file_conf
from tillhouse.sources.loads import Loads
from tillhouse.sources.warehouse import Warehouse


class Workflow:
    """Pipeline steps for a landing zone with one folder per feed, ``<landing>/<feed>``.

    ``hints`` maps feed names to schema hints, such as ``{"invoices": "InvoiceNo string"}``. With ``infer``, the other
    bronze column types are inferred from a feed's first files instead of taken from its declared schema.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        hints: dict[str, str] | None = None,
        infer: bool = False,
    ):
        self.warehouse = warehouse
        self.landing = landing
        self.hints = hints or {}
        self.infer = infer

    def run(self, run_time: datetime | None = None) -> datetime:
        """Update all layers and return the effective timestamp of new customer versions.

        ``run_time`` defaults to the time bronze ingestion finishes, so no version takes effect before it was loaded.
        """
        spark = self.warehouse.spark
        self.warehouse.register_tables()
        self.ingest(*FEEDS)
        run_time = run_time or _now()
        run_concurrently(
            spark, lambda: self.load_customers(run_time), self.load_invoices
        )
        self.build_gold()
        governance.create_functions(self.warehouse)
        return run_time

    def full_refresh(self, run_time: datetime | None = None) -> None:
        """Reset all tables, schemas and progress, then reload everything from the landing files."""
        self.warehouse.reset()
        self.run(run_time)

    def folder(self, feed: Feed) -> str:
        return f"{self.landing}/{feed.name}"

    def ingest(self, *feeds: Feed) -> None:
        """Ingest each feed's pending landing files into its bronze table, and wait for all feeds to finish."""

        def ingest_feed(feed: Feed) -> None:
            checkpoint = self.warehouse.checkpoint(f"landing_{feed.name}")
            table = self.warehouse.bronze(feed.name)
            bronze.ingest(
                feed,
                self.folder(feed),
                checkpoint,
                table,
                self.hints.get(feed.name, ""),
                infer=self.infer,
            )

        with small_file_conf(self.warehouse.spark):
            run_concurrently(
                self.warehouse.spark, *[partial(ingest_feed, feed) for feed in feeds]
            )

    def load_customers(self, run_time: datetime | None = None) -> None:
        """Merge customers with new bronze rows into the dimension, using each one's record from the latest file."""
        silver_customers.load_new(
            bronze.get_bronze_loads(self.warehouse, CUSTOMERS_FEED),
            self.warehouse,
            run_time or _now(),
        )

    def load_invoices(self) -> None:
        """Append new sales rows from bronze to silver."""
        silver_invoices.load(
            bronze.get_bronze_loads(self.warehouse, INVOICES_FEED),
            self.warehouse.silver_invoices,
        )

    def build_gold(self) -> None:
        """Rebuild gold if either silver table has changed, reading silver invoice lines incrementally."""
        invoices = self.warehouse.silver_invoices
        customers = self.warehouse.silver_customers
        progress = {
            "silver_invoices": invoices.version,
            "silver_customers": customers.version,
        }
        if self.warehouse.gold_sales.has_reached(progress):
            return
        invoice_loads = Loads.of_table(invoices, self.warehouse)
        totals_df = gold.incremental_daily_totals(
            invoice_loads, self.warehouse.table("gold_sales", "daily_totals")
        )
        # Align the join key types: a schema hint may have made the id a string in only one feed.
        join_key = F.col("customer_id").try_cast(
            totals_df.schema["customer_id"].dataType
        )
        sales_df = gold.with_current_attributes(
            totals_df, customers.read().withColumn("customer_id", join_key)
        )
        gold.overwrite(self.warehouse.gold_sales, sales_df, progress)


def _now() -> datetime:
    """Return the current UTC time, rounded up to the millisecond precision that a new dimension table stores."""
    now = datetime.now(UTC)
    return now + timedelta(microseconds=-now.microsecond % 1000)
