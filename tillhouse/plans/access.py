"""Jobs that set up access control and query the governed tables as specific principals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import gold, governance
from tillhouse.layers.feeds import CUSTOMERS_FEED
from tillhouse.plans.inputs import Inputs, Replay, seed_if_empty, union_with_labels
from tillhouse.sources import policies
from tillhouse.sources.policies import Policy
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

READERS = ("ops_admin", "analyst_01")


def layer_setup_and_grants(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the databases, store memberships and grants, and return each principal's effective privileges per layer."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.create_databases()
    governance.store_members(warehouse, inputs.read("group_members"))
    governance.store_grants(warehouse, inputs.read("layer_grants"))
    return governance.effective_privileges(
        warehouse.group_members.read(), warehouse.layer_grants.read()
    )


def warehouse_access_enforcement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enforce grants, masking and row filtering on all five tables' regular names, and report access per principal."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    seed_loaders = {
        warehouse.bronze_customers: lambda: inputs.bronze_customers,
        warehouse.bronze_invoices: lambda: inputs.bronze_invoices,
        warehouse.silver_customers: lambda: inputs.versions,
        warehouse.silver_invoices: lambda: inputs.lines,
        warehouse.gold_sales: lambda: gold.build_sales(inputs.lines, inputs.versions),
    }
    layer_setup_and_grants(spark, data_dir, warehouse)
    seed_if_empty(warehouse, seed_loaders)
    return governance.access_report(warehouse)


def governed_bronze_customers(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Return the bronze customers as seen by each reader, with the SSN masked for non-admins."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze_customers.create(inputs.bronze_customers)
    visible_rows = _read_as_principals(
        readers,
        policies.BRONZE_CUSTOMERS_POLICY,
        warehouse.bronze_customers,
        warehouse,
        inputs,
    )
    return visible_rows.drop("rescued_data")


def governed_silver_customers(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Return the customer dimension's full history as seen by each reader, with the SSN masked for non-admins."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.silver_customers.create(inputs.versions)
    return _read_as_principals(
        readers,
        policies.SILVER_CUSTOMERS_POLICY,
        warehouse.silver_customers,
        warehouse,
        inputs,
    )


def governed_gold_sales(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Gold as each reader sees it: only admins get the ssn and the rows outside the United States."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gold.overwrite(
        warehouse.gold_sales, gold.build_sales(inputs.lines, inputs.versions)
    )
    return _read_as_principals(
        readers, policies.GOLD_SALES_POLICY, warehouse.gold_sales, warehouse, inputs
    )


def governed_sales_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly sales visible to each principal, showing that aggregates don't leak filtered rows."""
    inputs = Inputs(spark, data_dir)
    return governance.yearly_sales_by_reader(inputs.lines, inputs.read("group_members"))


def ssn_exposure_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the customer files and find the columns that SSNs have leaked into, whether masked or not."""
    replay = Replay(Inputs(spark, data_dir), warehouse)
    replay.deliver(CUSTOMERS_FEED).ingest(CUSTOMERS_FEED)
    return governance.scan_ssn_exposure(
        replay.warehouse.bronze_customers.read(), policies.BRONZE_CUSTOMERS_POLICY
    )


def _read_as_principals(
    readers: Sequence[str],
    policy: Policy,
    table: Table,
    warehouse: Warehouse,
    inputs: Inputs,
) -> DataFrame:
    governance.store_members(warehouse, inputs.read("group_members"))
    views = {
        reader: governance.create_secure_view(
            policy, table, warehouse.group_members, reader
        )
        for reader in readers
    }
    return union_with_labels(
        "reader", {reader: inputs.spark.table(view) for reader, view in views.items()}
    )
