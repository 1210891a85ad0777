"""Bronze, silver and gold databases and tables under a single root folder."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files, policies
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.scratch import new_scratch_path, register_cleanup
from tillhouse.sources.table import (
    KeyedTable,
    TableRules,
    Table,
    drop_from_catalog,
    create_or_replace_view,
)

LAYER_DATABASES = (
    "bronze_customers",
    "bronze_invoices",
    "silver_customers",
    "silver_invoices",
    "gold_sales",
)
ACCESS_DATABASE = "access"
DATABASES = (*LAYER_DATABASES, ACCESS_DATABASE)
# Once governance is enabled, each layer table is exposed as a view over its base table in this database.
UNGOVERNED_DATABASE = "ungoverned"
# These object stores rename a folder file by file, so a reader could see a partial commit.
NON_ATOMIC_RENAME_SCHEMES = (
    "cos",
    "gs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
)


class Warehouse:
    """Manages catalog names and storage locations for tables and streaming checkpoints.

    Layer tables and checkpoints are stored in ``<root>/builds/<number>``; a reset starts the next build.
    Group memberships and grants are stored outside the builds and persist across resets. ``prefix`` is
    prepended to every database name so that several warehouses can share a catalog.

    Object stores without atomic folder renames are rejected unless ``trust_renames`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        trust_renames: bool = False,
    ):
        scheme = (root if "://" in root else files.make_folder(spark, root)).partition(
            ":"
        )[0]
        if scheme.lower() in NON_ATOMIC_RENAME_SCHEMES and not trust_renames:
            raise ValueError(
                f"a warehouse needs storage that renames folders atomically, which {scheme} doesn't"
            )
        self.spark = spark
        self.root = files.make_folder(spark, root)
        self.prefix = prefix

    @classmethod
    def found_at(cls, spark: SparkSession, root: str) -> "Warehouse | None":
        """Return the existing warehouse at ``root``, or None if there is none."""
        return (
            cls(spark, root, trust_renames=True)
            if files.list_folder(spark, f"{root}/builds")
            else None
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, for runs that must not touch a real one.

        If created inside a ``working_space``, it is cleaned up on exit. It has no other readers, so
        atomic renames aren't required.
        """
        prefix = f"scratch_{uuid4().hex[:12]}_"
        warehouse = cls(
            spark, new_scratch_path(spark, "warehouse"), prefix, trust_renames=True
        )
        for database in (*DATABASES, UNGOVERNED_DATABASE):
            register_cleanup(
                partial(
                    spark.sql, f"DROP DATABASE IF EXISTS {prefix}{database} CASCADE"
                )
            )
        return warehouse

    @property
    def bronze_customers(self) -> Table:
        return self.bronze("customers")

    @property
    def bronze_invoices(self) -> Table:
        return self.bronze("invoices")

    @property
    def silver_customers(self) -> KeyedTable:
        return self.keyed_table("silver_customers", "customers_scd", ["customer_id"])

    @property
    def latest_customers(self) -> KeyedTable:
        return self.keyed_table("silver_customers", "latest_records", ["customer_id"])

    @property
    def silver_invoices(self) -> Table:
        return self.table("silver_invoices", "invoices")

    @property
    def gold_sales(self) -> Table:
        return self.table("gold_sales", "sales")

    @property
    def layer_tables(self) -> list[Table]:
        """The five tables of the workflow."""
        bronze_tables = [self.bronze_customers, self.bronze_invoices]
        return [
            *bronze_tables,
            self.silver_customers,
            self.silver_invoices,
            self.gold_sales,
        ]

    @property
    def group_members(self) -> Table:
        return self.table(ACCESS_DATABASE, "group_members")

    @property
    def layer_grants(self) -> Table:
        return self.table(ACCESS_DATABASE, "layer_grants")

    @property
    def erased_customers(self) -> Table:
        return self.table(ACCESS_DATABASE, "erased_customers")

    def bronze(self, feed: str) -> Table:
        return self.table(f"bronze_{feed}", f"{feed}_raw")

    def table(self, database: str, name: str) -> Table:
        self.create_database(database)
        return Table(*self._place(database, name))

    def keyed_table(self, database: str, name: str, keys: list[str]) -> KeyedTable:
        self.create_database(database)
        return KeyedTable(*self._place(database, name), keys)

    def partitioned_table(
        self, database: str, name: str, partition_columns: list[str]
    ) -> PartitionedTable:
        self.create_database(database)
        return PartitionedTable(*self._place(database, name), partition_columns)

    def open(self, database: str, name: str) -> Table:
        """Open a table, choosing its class from the stored layout. Does not access the catalog."""
        table_args = self._place(database, name)
        keys, partition_columns = Table(*table_args).layout
        if partition_columns:
            return PartitionedTable(*table_args, partition_columns)
        return KeyedTable(*table_args, keys) if keys else Table(*table_args)

    def stored_tables(self, *databases: str) -> list[Table]:
        """List the existing tables in the given databases (default: all)."""
        return [
            table
            for table in self._begun_tables(databases or DATABASES)
            if table.exists()
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self._build_folder(self._build())}/checkpoints/{stream_name}"

    def create_databases(self) -> None:
        """Create any missing layer and access databases."""
        for database in DATABASES:
            self.create_database(database)

    def create_database(self, database: str) -> None:
        """Create a database if it doesn't exist."""
        if not self.spark.catalog.databaseExists(self.prefix + database):
            statement = f"CREATE DATABASE IF NOT EXISTS {self.prefix}{database} LOCATION {{folder}}"
            self.spark.sql(statement, folder=f"{self.root}/databases/{database}")

    def register_tables(self) -> None:
        """Register the databases and stored tables in the session catalog, which starts empty without a metastore."""
        self.create_databases()
        for table in self.stored_tables():
            table.register()

    def reset(self) -> None:
        """Drop all layer tables and reset their schemas and all streaming checkpoints.

        The reset is atomic because it takes effect by creating a single new build folder. The previous
        build's files remain until their owner deletes them; see ``obsolete_folders``.
        """
        files.make_folder(self.spark, self._build_folder(self._build() + 1))
        self.create_databases()
        self.create_database(UNGOVERNED_DATABASE)
        for database in (
            self.prefix + name for name in (*LAYER_DATABASES, UNGOVERNED_DATABASE)
        ):
            for row in (
                self.spark.sql(f"SHOW TABLES IN {database}")
                .filter("NOT isTemporary")
                .collect()
            ):
                drop_from_catalog(self.spark, f"{database}.{row.tableName}")

    def abandoned_builds(self) -> list[str]:
        """List the build folders that predate the last reset."""
        builds = [
            f"{self.root}/builds/{name}"
            for name in files.list_folder(self.spark, f"{self.root}/builds")
        ]
        return [
            build
            for build in map(self._build_folder, range(1, self._build()))
            if build in builds
        ]

    def obsolete_folders(self) -> list[str]:
        """List old builds, superseded generations and failed writes, safe to delete once no job or query is running."""
        tables = self._begun_tables(DATABASES)
        return self.abandoned_builds() + [
            folder for table in tables for folder in table.obsolete_folders()
        ]

    def _begun_tables(self, databases: Sequence[str]) -> list[Table]:
        folders = {
            database: files.list_folder(self.spark, self._database_folder(database))
            for database in databases
        }
        return [
            self.open(database, name)
            for database, names in folders.items()
            for name in names
        ]

    def _place(
        self, database: str, name: str
    ) -> tuple[SparkSession, str, str, TableRules]:
        rules = (
            LayerRules(self, database) if database in LAYER_DATABASES else TableRules()
        )
        return (
            self.spark,
            f"{self.prefix}{database}.{name}",
            f"{self._database_folder(database)}/{name}",
            rules,
        )

    def _database_folder(self, database: str) -> str:
        parent_folder = (
            self.root
            if database == ACCESS_DATABASE
            else self._build_folder(self._build())
        )
        return f"{parent_folder}/{database}"

    def _build(self) -> int:
        names = files.list_folder(self.spark, f"{self.root}/builds")
        return max((int(name) for name in names if name.isdigit()), default=1)

    def _build_folder(self, build_no: int) -> str:
        return f"{self.root}/builds/{build_no:04d}"


@dataclass(frozen=True)
class LayerRules(TableRules):
    """Redacts erased customers on write and, once group memberships exist, exposes tables through governed views."""

    warehouse: Warehouse
    database: str

    def screened(self, df: DataFrame) -> DataFrame:
        erasure_table = policies.find_customer_id_column(
            df.columns
        ) and self._access_table("erased_customers")
        return (
            policies.redact_erased_customers(df, erasure_table.read())
            if erasure_table
            else df
        )

    def stored_name(self, table: Table) -> str:
        if not self._access_table("group_members"):
            return table.name
        self.warehouse.create_database(UNGOVERNED_DATABASE)
        return f"{self.warehouse.prefix}{UNGOVERNED_DATABASE}.{self.database}__{table.name.partition('.')[2]}"

    def publish(self, table: Table) -> None:
        if self._access_table("group_members"):
            create_or_replace_view(table.spark, table.name, self.query(table))

    def query(self, table: Table, principal: str | None = None) -> str:
        """Build the governed view's SQL for a principal (default: the current user), enforcing any stored grants."""
        groups_sql = policies.build_groups_sql(
            principal, self._registered(self.warehouse.group_members)
        )
        access_check_sql = "true"
        if self._access_table("layer_grants"):
            layer = self.database.partition("_")[0]
            access_check_sql = policies.build_access_check_sql(
                layer, groups_sql, self._registered(self.warehouse.layer_grants)
            )
        columns = table.schema.names
        policy = policies.POLICIES[self.database].fitted_to(columns)
        return policy.query(
            self.stored_name(table), columns, groups_sql, access_check_sql
        )

    def _access_table(self, name: str) -> Table | None:
        table = self.warehouse.open(ACCESS_DATABASE, name)
        return table if table.exists() else None

    @staticmethod
    def _registered(table: Table) -> str:
        if not table.spark.catalog.tableExists(table.name):
            table.register()
        return table.name
