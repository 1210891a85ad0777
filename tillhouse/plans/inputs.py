"""Read and prepare the input tables used by the jobs."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.layers import silver_customers, silver_invoices
from tillhouse.layers.feeds import CUSTOMERS_FEED, INVOICES_FEED, Feed
from tillhouse.layers.silver_customers import CUSTOMER_DIMENSION
from tillhouse.layers.workflow import Workflow
from tillhouse.session import run_concurrently
from tillhouse.sources import archive
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.loads import Loads
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import LAYER_DATABASES, Warehouse

ARCHIVES = {"customers": "customer_files", "invoices": "invoice_files"}


class Inputs(Dataset):
    """Job inputs. Silver data is read directly from a warehouse, or derived from bronze for a plain data directory."""

    @property
    def bronze_invoices(self) -> DataFrame:
        return _select_base_columns(INVOICES_FEED, self.read("invoices_raw"))

    @property
    def bronze_customers(self) -> DataFrame:
        return _select_base_columns(CUSTOMERS_FEED, self.read("customers_raw"))

    @property
    def versions(self) -> DataFrame:
        """The existing SCD2 customer dimension."""
        return self.read("customer_versions")

    @property
    def lines(self) -> DataFrame:
        """Invoice lines in the silver schema."""
        if self.warehouse:
            return self.warehouse.open("silver_invoices", "invoices").read()
        return silver_invoices.sales_lines(self.bronze_invoices)

    @property
    def records(self) -> DataFrame:
        """Customer records from all bronze loads."""
        return silver_customers.records(self.bronze_customers)

    @property
    def latest_records(self) -> DataFrame:
        """The latest bronze record for each customer, whether or not it has been merged into the dimension."""
        return silver_customers.latest_records(
            CUSTOMERS_FEED.conformed(self.read("customers_raw"))
        )

    @property
    def customers(self) -> DataFrame:
        """The current record for each customer, as used in reports."""
        return (
            CUSTOMER_DIMENSION.latest(self.versions.filter("is_current"))
            if self.warehouse
            else self.latest_records
        )

    @property
    def genders(self) -> DataFrame:
        """The latest gender value for each customer."""
        if self.warehouse:
            return self.customers.select("customer_id", "gender")
        return silver_customers.latest_genders(self.bronze_customers)

    def bronze_loads(self, feed: Feed, target_warehouse: Warehouse) -> Loads:
        """Return a feed's bronze loads for incremental processing into the target warehouse."""
        return self.loads(f"{feed.name}_raw", target_warehouse).map(feed.conformed)

    def bronze_stream(self, feed: Feed, checkpoint: str) -> DataFrame:
        """Read a feed's bronze table as the source for the streaming query that uses ``checkpoint``."""
        return _select_base_columns(feed, self.stream(f"{feed.name}_raw", checkpoint))

    def files(self, feed: Feed) -> DataFrame:
        """Read a feed's archived landing files."""
        return self.read(ARCHIVES[feed.name])


class Replay(Workflow):
    """Workflow that replays archived files through a dedicated landing zone."""

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse | None = None,
        hints: dict[str, str] | None = None,
        infer: bool = False,
    ):
        warehouse = warehouse or Warehouse.scratch(inputs.spark)
        super().__init__(warehouse, f"{warehouse.root}/landing", hints, infer)
        self.inputs = inputs

    def deliver(
        self,
        *feeds: Feed,
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> "Replay":
        """Restore the feeds' files modified in ``[since, before)`` to the landing zone. Defaults to all files."""
        modified_at = F.col("modified_at")

        def restore_files(feed: Feed) -> None:
            files_df = self.inputs.files(feed)
            if since:
                files_df = files_df.filter(modified_at >= timestamp_literal(since))
            if before:
                files_df = files_df.filter(modified_at < timestamp_literal(before))
            archive.restore_archive(files_df, self.folder(feed))

        run_concurrently(
            self.inputs.spark, *[partial(restore_files, feed) for feed in feeds]
        )
        return self


def union_with_labels(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending a column with each row's source label."""
    labeled_dfs = [
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def seed_if_empty(
    warehouse: Warehouse, seed_builders: dict[Table, Callable[[], DataFrame]]
) -> None:
    """Seed a job's missing tables, unless other layer tables show that the warehouse already has its own data."""
    table_names = {table.name for table in seed_builders}
    if all(
        table.name in table_names for table in warehouse.stored_tables(*LAYER_DATABASES)
    ):
        create_tasks = [
            partial(table.create, build_df())
            for table, build_df in seed_builders.items()
            if not table.exists()
        ]
        run_concurrently(warehouse.spark, *create_tasks)


def _select_base_columns(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    return feed.conformed(bronze_df).select(*feed.columns, "rescued_data", "load_time")
