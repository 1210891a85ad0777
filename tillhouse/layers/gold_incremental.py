"""Incrementally maintained gold table. New lines and customer records rewrite only the affected partitions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import rollup_aggregates
from tillhouse.functions.times import to_epoch_micros
from tillhouse.layers import gold, latest_customers
from tillhouse.layers.gold import GRAIN
from tillhouse.layers.silver_customers import ATTRIBUTES, deliveries
from tillhouse.layers.silver_invoices import sales_lines
from tillhouse.operators.pruning import build_pruning_predicate
from tillhouse.operators.skew import skew_join
from tillhouse.session import run_concurrently
from tillhouse.sources.loads import Loads
from tillhouse.sources.scratch import materialize, working_space
from tillhouse.sources.table import Progress
from tillhouse.sources.warehouse import Warehouse

PARTITION_COLUMNS = ["month", "bucket"]
DEFAULT_BUCKETS = 1
FACT_COLUMNS = [*GRAIN, "quantity", "amount", "created_in"]
# Progress metadata keys: bucket count, customer table version, and the initial build's cutoff and source version.
BUCKETS = "buckets"
CUSTOMERS = "customers"
BUILT_BEFORE = "built before"
BUILT_FROM = "built from"


class IncrementalGold:
    """Gold sales with each customer's latest attributes. Lines and customer records may arrive out of order.

    The table is partitioned by month and customer hash bucket. The number of ``buckets`` is fixed at build time.
    Amounts are stored unrounded, so that any sequence of updates gives the same result as a full rebuild.
    ``created_in`` and ``changed_in`` are the table versions in which a row was inserted and last updated.
    """

    def __init__(self, warehouse: Warehouse, name: str, buckets: int = DEFAULT_BUCKETS):
        self.table = warehouse.partitioned_table("gold_sales", name, PARTITION_COLUMNS)
        self.customers = warehouse.keyed_table(
            "silver_customers", f"{name}_customers", ["customer_id"]
        )
        self.buckets = self.table.position(BUCKETS) or buckets

    def build_before(self, invoices: Loads, customers: Loads, cutoff: datetime) -> None:
        """Build the table from rows loaded before ``cutoff``. The next refresh processes the remaining rows."""
        is_before_cutoff = F.col("load_time") < F.timestamp_micros(
            F.lit(to_epoch_micros(cutoff))
        )
        progress = {BUILT_BEFORE: to_epoch_micros(cutoff), BUILT_FROM: invoices.version}
        latest_customers.rebuild(
            self.customers,
            deliveries(customers.since(0).filter(is_before_cutoff)),
            progress,
        )
        self._build(sales_lines(invoices.since(0).filter(is_before_cutoff)), progress)

    @working_space()
    def refresh(
        self, invoices: Loads, customers: Loads, silver_lines: DataFrame | None = None
    ) -> None:
        """Apply the loads added to both bronze tables since the last refresh, in a single commit.

        If given, ``silver_lines`` must cover all invoices. A full build then uses them instead of recomputing them.
        """
        progress = invoices.progress | customers.progress
        customer_records = customers.map(deliveries)
        if (
            not self.table.exists()
            or invoices.rewritten_for(self.table)
            or customers.rewritten_for(self.table)
        ):
            latest_customers.upsert_new_records(self.customers, customer_records)
            self._build(
                (
                    sales_lines(invoices.since(0))
                    if silver_lines is None
                    else silver_lines
                ),
                progress,
            )
        elif not self.table.has_reached(progress):

            def refresh_customers() -> DataFrame:
                latest_customers.upsert_new_records(self.customers, customer_records)
                return self._changed_customers()

            lines = sales_lines(self._unread(invoices))
            totals, changed_customers = run_concurrently(
                self.table.spark,
                lambda: materialize(gold.daily_totals(lines)),
                refresh_customers,
            )
            self._update(totals, changed_customers, progress)

    @working_space()
    def add_records(self, bronze_customers: DataFrame, progress: Progress) -> None:
        """Upsert customer records and restate the gold rows of customers whose attributes changed."""
        latest_customers.add(self.customers, deliveries(bronze_customers), progress)
        if (
            self.table.exists()
            and not (changed_customers := self._changed_customers()).isEmpty()
        ):
            self._update(
                self.table.read([]).select(*GRAIN, "quantity", "amount"),
                changed_customers,
                progress,
            )

    @working_space()
    def add_lines(self, lines: DataFrame, progress: Progress) -> None:
        """Add silver lines to the totals for their country, customer and day, however late they arrive."""
        if not self.table.exists():
            self._build(lines, progress)
        elif not self.table.has_reached(progress):
            self._update(
                materialize(gold.daily_totals(lines)),
                self._changed_customers(),
                progress,
            )

    @working_space()
    def withdraw(
        self, totals: DataFrame, affected_customers: DataFrame, valid_bronze: DataFrame
    ) -> None:
        """Apply totals from ``recompute_totals_excluding`` and keep only valid records for ``affected_customers``.

        This operation is idempotent.
        """
        valid_records = materialize(
            skew_join(
                deliveries(valid_bronze), affected_customers, "customer_id", "left_semi"
            )
        )
        latest_customers.replace_customer_records(
            self.customers, affected_customers, valid_records
        )
        self._update(totals, self._changed_customers(), {}, adding=False)

    def read(self, *extra_columns: Column) -> DataFrame:
        """Read the table in the gold schema."""
        return gold.to_gold_schema(self.table.read(), *extra_columns)

    @staticmethod
    def status_since(version: int) -> Column:
        """Return a status column for ``read`` that marks each row 'new', 'changed' or 'kept' relative to ``version``."""
        status = F.when(F.col("created_in") > version, "new").when(
            F.col("changed_in") > version, "changed"
        )
        return status.otherwise("kept").alias("status")

    def _unread(self, invoices: Loads) -> DataFrame:
        cutoff = self.table.position(BUILT_BEFORE)
        if cutoff is None or self.table.position(invoices.key) is not None:
            return invoices.unread_by(self.table)
        is_before_cutoff = F.col("load_time") < F.timestamp_micros(F.lit(cutoff))
        return (
            invoices.since(0)
            .filter(~is_before_cutoff)
            .union(
                invoices.since(self.table.position(BUILT_FROM)).filter(is_before_cutoff)
            )
        )

    def _build(self, lines: DataFrame, progress: Progress) -> None:
        totals = gold.daily_totals(lines).withColumn(
            "created_in", F.lit(self.table.version + 1)
        )
        self.table.replace(self._rows(totals, self._latest()), self._noted(progress))

    def _update(
        self,
        totals: DataFrame,
        changed_customers: DataFrame,
        progress: Progress,
        adding: bool = True,
    ) -> None:
        """Increment the stored totals (or replace them if ``adding`` is false) and update changed customer attributes."""
        stale_rows = self.table.read().join(
            changed_customers, "customer_id", "left_semi"
        )
        if self.buckets > 1:
            stale_rows = stale_rows.filter(
                build_pruning_predicate(
                    "bucket", changed_customers.select(self._bucket().alias("bucket"))
                )
            )
        affected_partitions = (
            self._placed(totals)
            .select(PARTITION_COLUMNS)
            .union(stale_rows.select(PARTITION_COLUMNS))
            .distinct()
        )
        partitions = [tuple(partition) for partition in affected_partitions.collect()]
        existing = self.table.read(partitions)
        next_version = F.lit(self.table.version + 1)

        matched = existing.join(
            totals.alias("totals"),
            _grain_join_condition(existing, "totals"),
            "left_semi",
        )
        matched = matched.select(FACT_COLUMNS if adding else [*GRAIN, "created_in"])
        facts = totals.withColumn("created_in", next_version).unionByName(
            matched, allowMissingColumns=True
        )
        facts = facts.groupBy(*GRAIN).agg(
            *rollup_aggregates(), F.min("created_in").alias("created_in")
        )
        customer_attributes = self._latest().join(totals, "customer_id", "left_semi")

        has_changed = F.col("latest") != F.struct(*ATTRIBUTES)
        updated_attributes = {
            name: F.when(has_changed, F.col("latest")[name]).otherwise(F.col(name))
            for name in ATTRIBUTES
        }
        unmatched = (
            existing.join(
                totals.alias("totals"),
                _grain_join_condition(existing, "totals"),
                "left_anti",
            )
            .join(changed_customers, "customer_id", "left")
            .withColumns(
                updated_attributes
                | {
                    "changed_in": F.when(has_changed, next_version).otherwise(
                        F.col("changed_in")
                    )
                }
            )
        )
        merged = self._rows(
            facts.filter(F.col("quantity").isNotNull()), customer_attributes
        ).unionByName(unmatched.drop("latest"))
        self.table.replace_partitions(merged, partitions, self._noted(progress))

    def _rows(self, facts: DataFrame, customer_attributes: DataFrame) -> DataFrame:
        changed_in = F.lit(self.table.version + 1).alias("changed_in")
        return self._placed(
            facts.join(customer_attributes, "customer_id", "left").select(
                *FACT_COLUMNS, changed_in, "latest.*"
            )
        )

    def _changed_customers(self) -> DataFrame:
        """Return the customers whose attributes have changed since the table was last written."""
        last_version = self.table.position(CUSTOMERS)
        return (
            materialize(self._latest(changed_after=last_version))
            if self.customers.version > last_version
            else self._latest().limit(0)
        )

    def _latest(self, changed_after: int = 0) -> DataFrame:
        if self.customers.exists():
            customers = self.customers.read().filter(
                F.col("changed_in") > changed_after
            )
        else:
            null_attributes = dict.fromkeys(ATTRIBUTES, F.lit(None).cast("string"))
            customers = self.table.spark.range(0).withColumns(
                null_attributes | {"customer_id": F.lit(None)}
            )
        return customers.select("customer_id", F.struct(*ATTRIBUTES).alias("latest"))

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition columns: ``month`` (e.g. 202207, or 0 for a null date) and the customer's ``bucket``."""
        month = F.coalesce(
            F.year("invoice_date") * 100 + F.month("invoice_date"), F.lit(0)
        )
        return df.withColumns({"month": month, "bucket": self._bucket()})

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")

    def _noted(self, progress: Progress) -> Progress:
        return progress | {
            BUCKETS: self.buckets,
            CUSTOMERS: self.customers.version,
            "writes": self.table.version + 1,
        }


def recompute_totals_excluding(lines: DataFrame, is_invalid: Column) -> DataFrame:
    """Recompute each gold row that has invalid lines from its valid lines. ``quantity`` is null if none remain."""
    affected_keys = materialize(lines.filter(is_invalid).select(GRAIN).distinct())
    valid_totals = gold.daily_totals(
        lines.filter(
            ~is_invalid & build_pruning_predicate("invoice_date", affected_keys)
        )
    ).alias("left")
    return materialize(
        affected_keys.join(
            valid_totals, _grain_join_condition(affected_keys, "left"), "left"
        ).select(affected_keys["*"], "quantity", "amount")
    )


def _grain_join_condition(df: DataFrame, other_alias: str) -> list[Column]:
    return [df[key].eqNullSafe(F.col(f"{other_alias}.{key}")) for key in GRAIN]
