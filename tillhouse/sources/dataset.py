"""Job input tables: bronze tables, the existing customer dimension, archived files and access control lists."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import MAX_FILE_AGE_OPTIONS
from tillhouse.sources.loads import Loads
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

_ARCHIVE_SCHEMA = "file_name string, modified_at timestamp, content string"
SCHEMAS = {
    "invoices_raw": """invoiceno bigint, stockcode string, description string, quantity int, invoicedate string,
        unitprice double, customerid bigint, country string, rescued_data string, load_time timestamp""",
    "customers_raw": """customerid bigint, customername string, email string, ip_address string, gender string,
        ssn string, rescued_data string, load_time timestamp""",
    "customer_versions": """customer_id bigint, customer_name string, email string, ip_address string,
        gender string, ssn string, load_time timestamp, effective_date string, expiration_date string,
        is_current boolean""",
    "invoice_files": _ARCHIVE_SCHEMA,
    "customer_files": _ARCHIVE_SCHEMA,
    "erasure_requests": "customer_id bigint, requested_at timestamp",
    "group_members": "principal string, group_name string",
    "layer_grants": "layer_name string, group_name string, privilege_name string",
}
# Maps each input table to its warehouse equivalent. File archives aren't stored in a warehouse.
WAREHOUSE_TABLES = {
    "invoices_raw": ("bronze_invoices", "invoices_raw"),
    "customers_raw": ("bronze_customers", "customers_raw"),
    "customer_versions": ("silver_customers", "customers_scd"),
    "group_members": ("access", "group_members"),
    "layer_grants": ("access", "layer_grants"),
}

# A backlog is processed in micro-batches of this size, which limits reprocessing after a restart.
BYTES_PER_BATCH = 2**40


@dataclass(frozen=True)
class Dataset:
    """Input tables under a warehouse root, or in a folder with one ``<name>.parquet`` file or subfolder per table."""

    spark: SparkSession
    folder: str

    @cached_property
    def warehouse(self) -> Warehouse | None:
        return Warehouse.found_at(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        """Read a table. Warehouse tables may have extra columns and types that differ from ``SCHEMAS``."""
        if self.warehouse:
            return self._stored(name).read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def loads(self, name: str, target_warehouse: Warehouse) -> Loads:
        """Return a bronze table as an incremental source for the tables in ``target_warehouse``."""
        if self.warehouse:
            return Loads.of_table(self._stored(name), target_warehouse)
        manifest_folder = target_warehouse.checkpoint(f"{name}_files")
        return Loads.of_folder(
            self.spark, f"{self.folder}/{name}.parquet", SCHEMAS[name], manifest_folder
        )

    def stream(self, name: str, checkpoint: str) -> DataFrame:
        """Read a bronze table as the streaming source for the query with the given checkpoint."""
        if self.warehouse:
            return self._stored(name).stream(
                f"{checkpoint}_{name}", maxBytesPerTrigger=BYTES_PER_BATCH
            )
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            maxBytesPerTrigger=BYTES_PER_BATCH, **MAX_FILE_AGE_OPTIONS
        )
        # The streaming file source only accepts a single file as a glob pattern, hence the braces.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _stored(self, name: str) -> Table:
        if name not in WAREHOUSE_TABLES:
            raise FileNotFoundError(
                f"{self.folder} is a warehouse, which has no table {name}"
            )
        return self.warehouse.open(*WAREHOUSE_TABLES[name])
