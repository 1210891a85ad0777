"""Product reports: top sellers by segment, returns and market basket analysis."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import rounded_amount
from tillhouse.functions.money import round_to_cents_or_zero, sales_total
from tillhouse.functions.times import from_utc_ntz
from tillhouse.layers.silver_invoices import is_sale, to_silver_columns
from tillhouse.operators.baskets import (
    get_most_frequent_items,
    find_frequent_itemsets,
    count_items,
)
from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.operators.ordering import mode_per_key, top_n_per_group
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize


def top_by_segment(lines: DataFrame, customers: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the best-selling products per country and gender, each with its most common description."""
    lines = _filter_product_lines(lines)
    sales = lines.select(
        "customer_id", "country", "stock_code", "quantity", "unit_price"
    )
    sales = skew_join(sales, _stage_gender_lookup(customers), "customer_id", "left")
    totals = sales.groupBy("country", "gender", "stock_code").agg(
        F.sum("quantity").alias("quantity"), rounded_amount()
    )
    top_products = top_n_per_group(
        totals, ["country", "gender"], [F.desc("amount"), "stock_code"], top_n
    )
    return top_products.join(
        mode_per_key(lines, ["stock_code"], "description"), "stock_code", "left"
    ).select(
        "country",
        "gender",
        "position",
        "stock_code",
        "description",
        "quantity",
        F.col("amount").cast("double"),
    )


def preference_by_gender(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Count buyers per product and gender, with their share of that gender (``reach``) and ``lift`` over all buyers.

    Each customer's product set is bounded by the catalog size, and collecting the sets is the only large shuffle.
    """
    purchases = _filter_product_lines(lines).filter(F.col("customer_id").isNotNull())
    product_sets = purchases.groupBy("customer_id").agg(
        F.collect_set("stock_code").alias("products")
    )
    product_sets = product_sets.join(
        customers.select("customer_id", "gender"), "customer_id", "left"
    )
    # A null stock code is a sentinel for "any product", so its group counts all buyers of a gender.
    codes = F.explode(F.array_append("products", F.lit(None).cast("string"))).alias(
        "stock_code"
    )
    buyers = materialize(
        product_sets.select(codes, "gender")
        .groupBy("stock_code", "gender")
        .agg(F.count("*").alias("buyers"))
    )
    gender_totals = (
        buyers.filter(F.isnull("stock_code"))
        .select("gender", "buyers")
        .toDF("audience_gender", "audience")
    )
    reach = F.col("buyers") / F.col("audience")
    overall_reach = (
        F.sum("buyers").over(Window.partitionBy("stock_code"))
        / gender_totals.agg(F.sum("audience")).scalar()
    )
    joined = _filter_product_lines(buyers).join(
        gender_totals, F.col("gender").eqNullSafe(F.col("audience_gender"))
    )
    return joined.select(
        "stock_code",
        "gender",
        "buyers",
        reach.alias("reach"),
        (reach / overall_reach).alias("lift"),
    )


def returns(bronze: DataFrame) -> DataFrame:
    """Compare sales and returns per product. Reads bronze because silver filters out returns."""
    quantity = F.col("quantity")
    sold_quantity = F.greatest(quantity, F.lit(0))
    returned_quantity = -F.least(quantity, F.lit(0)).cast("bigint")
    transactions = _filter_product_lines(to_silver_columns(bronze)).filter(
        F.col("invoice_no").isNotNull() & (quantity != 0)
    )
    totals = transactions.groupBy("stock_code").agg(
        F.sum(sold_quantity).alias("sold_quantity"),
        F.sum(returned_quantity).alias("returned_quantity"),
        round_to_cents_or_zero(sales_total(F.when(quantity > 0, quantity)))
        .cast("double")
        .alias("gross_amount"),
        round_to_cents_or_zero(sales_total()).cast("double").alias("net_amount"),
    )
    return totals.withColumn(
        "return_rate", F.try_divide("returned_quantity", "sold_quantity")
    )


def match_returns_to_sales(bronze: DataFrame) -> DataFrame:
    """As-of join all returns, per customer, product and minute, to the latest sale at or before that minute.

    ``finding`` is 'matched', or 'exceeds_sale' once the cumulative returned quantity exceeds that sale's quantity.
    For unmatched returns it gives the reason: 'no_customer', 'no_product', 'undated' or 'no_earlier_sale'.
    Lines are pre-aggregated per minute before the window is applied.
    """
    join_keys = ["customer_id", "stock_code"]
    quantity = F.col("quantity")
    transactions = to_silver_columns(
        bronze.filter(is_sale() | (quantity < 0))
    ).withColumnRenamed("sold_at", "at")
    returned_quantity = -quantity.cast("bigint")
    refund = (
        round_to_cents_or_zero(sales_total(returned_quantity))
        .cast("double")
        .alias("refund")
    )
    returns = (
        transactions.filter(quantity < 0)
        .groupBy(*join_keys, "at")
        .agg(F.sum(returned_quantity).alias("returned_quantity"), refund)
    )
    returns = materialize(returns)
    sales = (
        transactions.filter(quantity > 0)
        .groupBy(*join_keys, "at")
        .agg(F.sum(quantity).alias("quantity"))
    )
    sales = sales.dropna().join(
        returns.select(join_keys).distinct(), join_keys, "left_semi"
    )

    null_checks = {
        "no_customer": "customer_id",
        "no_product": "stock_code",
        "undated": "at",
    }
    invalid_reason = F.coalesce(
        *[F.when(F.isnull(column), finding) for finding, column in null_checks.items()]
    )
    last_sale = F.max("sale").over(Window.partitionBy(join_keys).orderBy("at"))
    cumulative_returned = F.sum("returned_quantity").over(
        Window.partitionBy(*join_keys, "sale").orderBy("at")
    )
    finding = F.when(F.isnull("sale"), "no_earlier_sale").when(
        cumulative_returned > F.col("sale.quantity"), "exceeds_sale"
    )
    matched = (
        returns.filter(invalid_reason.isNull())
        .unionByName(
            sales.select(*join_keys, "at", F.struct("at", "quantity").alias("sale")),
            allowMissingColumns=True,
        )
        .withColumn("sale", last_sale)
        .filter(F.col("returned_quantity").isNotNull())
        .withColumn("finding", finding.otherwise("matched"))
    )
    invalid_returns = returns.filter(invalid_reason.isNotNull()).withColumn(
        "finding", invalid_reason
    )
    return matched.unionByName(invalid_returns, allowMissingColumns=True).select(
        *join_keys,
        from_utc_ntz(F.col("at")).alias("returned_at"),
        "returned_quantity",
        "refund",
        from_utc_ntz(F.col("sale.at")).alias("sold_at"),
        F.col("sale.quantity").alias("sold_quantity"),
        F.datediff("at", "sale.at").alias("days_kept"),
        "finding",
    )


def bought_together(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the products that most often co-occur with each product on an invoice, with confidence and lift."""
    baskets = _build_baskets(lines)
    item_counts = materialize(count_items(baskets))
    top_pairs = count_cooccurrences(
        baskets, top=top_n, common=get_most_frequent_items(item_counts)
    )
    confidence = F.col("baskets") / F.col("with_item")
    return (
        top_pairs.join(item_counts.toDF("item", "with_item"), "item")
        .join(item_counts.toDF("other", "with_other"), "other")
        .select(
            F.col("item").alias("stock_code"),
            "position",
            F.col("other").alias("other_code"),
            "baskets",
            confidence.alias("confidence"),
            (confidence * baskets.count() / F.col("with_other")).alias("lift"),
        )
    )


def frequent_product_sets(
    lines: DataFrame, support_divisor: int = 200, min_baskets: int = 5
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset must have a support of at least ``1 / support_divisor`` and appear on at least ``min_baskets`` invoices.
    """
    baskets = _build_baskets(lines)
    basket_count = baskets.count()
    return find_frequent_itemsets(
        baskets, max(min_baskets, ceil(basket_count / support_divisor))
    ).select(
        F.col("set").alias("stock_codes"),
        F.size("set").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _filter_product_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("stock_code").isNotNull())


def _stage_gender_lookup(customers: DataFrame) -> DataFrame:
    return materialize(customers.select("customer_id", "gender"))


def _build_baskets(lines: DataFrame) -> DataFrame:
    """Collect the distinct products per invoice; basket size is bounded by the catalog, regardless of line count."""
    items = F.sort_array(F.collect_set("stock_code")).alias("items")
    return materialize(
        _filter_product_lines(lines).groupBy("invoice_no").agg(items).select("items")
    )
