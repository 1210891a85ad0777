"""Jobs that build the product tables and report on customer preferences and returns."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import silver_products
from tillhouse.plans.inputs import Inputs
from tillhouse.reports import products
from tillhouse.sources.warehouse import Warehouse


def silver_products_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild ``products``: one row per product, with its most frequent description and price."""
    table = (warehouse or Warehouse.scratch(spark)).table("silver_invoices", "products")
    table.replace(silver_products.catalog(Inputs(spark, data_dir).lines))
    return table.read()


def product_price_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild ``product_prices``: an SCD Type 2 dimension tracking each product's most frequent price per month."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "silver_invoices", "product_prices"
    )
    table.replace(silver_products.price_history(Inputs(spark, data_dir).lines))
    return table.read()


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per country and gender."""
    inputs = Inputs(spark, data_dir)
    return products.top_by_segment(inputs.lines, inputs.genders)


def product_preference_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's purchase lift by gender, relative to all buyers."""
    inputs = Inputs(spark, data_dir)
    return products.preference_by_gender(inputs.lines, inputs.genders)


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross sales, net sales and return rate per product."""
    return products.returns(Inputs(spark, data_dir).bronze_invoices)


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest prior purchase of the product, flagging unmatched refunds."""
    return products.match_returns_to_sales(Inputs(spark, data_dir).bronze_invoices)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products that most often appear on the same invoice."""
    return products.bought_together(Inputs(spark, data_dir).lines)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets, with no size limit and a minimum support of 0.5% of invoices."""
    return products.frequent_product_sets(Inputs(spark, data_dir).lines)
