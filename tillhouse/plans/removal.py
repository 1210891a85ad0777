"""Data erasure and rollback jobs. An empty warehouse is first seeded from the input tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layers import erasure, gold, withdrawal
from tillhouse.layers.gold import GRAIN
from tillhouse.layers.gold_incremental import IncrementalGold
from tillhouse.layers.silver_customers import ATTRIBUTES
from tillhouse.plans.inputs import Inputs, seed_if_empty, union_with_labels
from tillhouse.sources.warehouse import Warehouse

FAULTY_SINCE = datetime(2022, 11, 7)
FAULTY_BEFORE = datetime(2022, 11, 14)


def customer_erasure(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Erase PII from all layers for customers with an erasure request, then summarize each layer."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    seed_loaders = {
        warehouse.bronze_customers: lambda: inputs.bronze_customers,
        warehouse.silver_customers: lambda: inputs.versions,
        warehouse.gold_sales: lambda: gold.build_sales(inputs.lines, inputs.versions),
    }
    seed_if_empty(warehouse, seed_loaders)
    erasure.erase(warehouse, inputs.read("erasure_requests"))

    def summarize_layer(
        df: DataFrame, rescued_data: Column, quantity: Column, amount: Column
    ) -> DataFrame:
        return df.groupBy("customer_id", *ATTRIBUTES).agg(
            F.count("*").alias("row_count"),
            F.count(rescued_data).alias("rescued_rows"),
            F.sum(quantity.cast("bigint")).alias("quantity"),
            F.sum(amount.try_cast("decimal(28,2)")).cast("double").alias("amount"),
        )

    null_col = F.lit(None)
    column_renames = {"customerid": "customer_id", "customername": "customer_name"}
    bronze_df = warehouse.bronze_customers.read().withColumnsRenamed(column_renames)
    layer_summaries = {
        "bronze": summarize_layer(bronze_df, F.col("rescued_data"), null_col, null_col),
        "silver": summarize_layer(
            warehouse.silver_customers.read(), null_col, null_col, null_col
        ),
        "gold": summarize_layer(
            warehouse.gold_sales.read(),
            null_col,
            F.col("TotalQuantity"),
            F.col("TotalAmount"),
        ),
    }
    return union_with_labels("layer", layer_summaries)


def faulty_loads_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: datetime = FAULTY_SINCE,
    before: datetime = FAULTY_BEFORE,
) -> DataFrame:
    """Roll back a period's loads in all layers and return gold rows with status ``removed``, ``changed`` or ``kept``."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    seed_loaders = {
        warehouse.bronze_customers: lambda: inputs.bronze_customers,
        warehouse.bronze_invoices: lambda: inputs.bronze_invoices,
    }
    seed_if_empty(warehouse, seed_loaders)
    sales = IncrementalGold(warehouse, "sales_refreshed")
    withdrawal.update_layers(warehouse, sales)
    join_key = F.struct(*GRAIN).alias("row")
    previous_keys_df = sales.read().select(join_key)
    previous_version = sales.table.version
    emptied_groups_df = withdrawal.roll_back_loads(warehouse, sales, since, before)

    remaining_df = sales.read(sales.status_since(previous_version)).filter(
        F.col("status") != "new"
    )
    # An interrupted run may have already deleted the rows of some emptied groups.
    removed_df = previous_keys_df.join(
        emptied_groups_df.select(join_key), "row", "left_semi"
    ).select("row.*", F.lit("removed").alias("status"))
    return remaining_df.unionByName(removed_df, allowMissingColumns=True).select(
        "country",
        "customer_id",
        *ATTRIBUTES,
        "invoice_date",
        "TotalQuantity",
        "TotalAmount",
        "status"
    )
