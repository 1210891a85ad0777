"""Customer reports: top customers, RFM scores and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import invoice_count, line_aggregates, rounded_amount
from tillhouse.functions.money import round_to_cents_or_zero, sales_total
from tillhouse.functions.times import month_index
from tillhouse.layers.silver_invoices import filter_dated_lines
from tillhouse.operators.ordering import top_n_per_group, with_exclusive_prefix_sums
from tillhouse.sources.scratch import materialize


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Return the lines that have both a customer ID and an invoice date."""
    return filter_dated_lines(lines.filter(F.col("customer_id").isNotNull()))


def top_by_country(
    lines: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by spend per country and year, with their name and gender."""
    spend = (
        filter_purchases(lines)
        .groupBy("country", "invoice_year", "customer_id")
        .agg(*_invoice_and_amount_aggs())
    )
    top_customers = top_n_per_group(
        spend, ["country", "invoice_year"], [F.desc("amount"), "customer_id"], top_n
    )
    return top_customers.join(customers, "customer_id", "left").select(
        "country",
        "invoice_year",
        "position",
        "customer_id",
        "customer_name",
        "gender",
        "invoices",
        "amount",
    )


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute ``recency_days`` (as of the latest purchase in the data), ``invoices`` and ``amount`` per customer."""
    last_day = F.max("invoice_date").alias("last_day")
    buyers = materialize(
        filter_purchases(lines)
        .groupBy("customer_id")
        .agg(last_day, *_invoice_and_amount_aggs())
    )
    as_of_day = F.lit(buyers.agg(F.max(F.unix_date("last_day"))).first()[0]).cast("int")
    return buyers.select(
        "customer_id",
        (as_of_day - F.unix_date("last_day")).alias("recency_days"),
        "invoices",
        "amount",
    )


def rfm_scores(lines: DataFrame, levels: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``levels`` by the share of customers ranked strictly lower; ties share a score.

    Only the distinct values are ranked, to find the minimum value for each score. Customers are then
    scored against those few thresholds, which avoids sorting or joining the customer rows.
    """
    rfm = rfm_metrics(lines)
    customer_count = rfm.count()
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("invoices"),
        "m_score": F.col("amount"),
    }
    unpivoted = rfm.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "value")
    )
    value_counts = unpivoted.groupBy("measure", "value").count()
    ranked = with_exclusive_prefix_sums(
        value_counts, ["measure", "value"], earlier=F.col("count")
    )
    level = F.expr(
        f"{levels} * (earlier - measure * {customer_count}L) DIV {max(customer_count, 1)}"
    )
    thresholds = (
        ranked.groupBy("measure", level.alias("level"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def score_metric(index: int, metric: Column) -> Column:
        candidate_scores = [
            F.when(metric >= row.least, row.level + 1)
            for row in thresholds
            if row.measure == index
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return rfm.withColumns(
        {
            name: score_metric(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def sales_concentration(lines: DataFrame) -> DataFrame:
    """Rank all customers with positive spend, highest first, and compute their cumulative share of sales."""
    spend = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(rounded_amount())
    )
    amount = F.col("amount")
    ranked = with_exclusive_prefix_sums(
        spend.filter(amount > 0),
        [amount.desc(), "customer_id"],
        ahead=F.lit(1),
        spent_ahead=amount,
    )
    total = ranked.agg(F.sum(amount).cast("double")).scalar()
    return ranked.select(
        "customer_id",
        (F.col("ahead") + 1).alias("position"),
        amount.cast("double"),
        ((F.col("spent_ahead") + amount).cast("double") / total).alias("running_share"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention and sales by first-purchase month and months since that month."""
    month = F.trunc("invoice_date", "month").alias("month")
    monthly_spend = (
        filter_purchases(lines)
        .groupBy("customer_id", month)
        .agg(sales_total().alias("amount"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    cohort_activity = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            round_to_cents_or_zero(F.sum("amount")).cast("double").alias("amount"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "amount",
    )


def sales_by_status(lines: DataFrame) -> DataFrame:
    """Aggregate monthly sales per country by customer status: new, continuing, returning or anonymous.

    A customer is new in their first month, continuing if they also bought in the previous month, in
    any country, and returning otherwise.
    """
    month_start = F.trunc("invoice_date", "month").alias("month_start")
    monthly_sales = (
        filter_dated_lines(lines)
        .groupBy("customer_id", "country", month_start)
        .agg(*line_aggregates())
    )
    month = month_index(F.col("month_start"))
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy(month)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_active_month = F.max(month).over(history_window)
    status = (
        F.when(F.col("customer_id").isNull(), "anonymous")
        .when(last_active_month.isNull(), "new")
        .when(last_active_month == month - 1, "continuing")
        .otherwise("returning")
    )
    return (
        monthly_sales.withColumn("status", status)
        .groupBy("country", "month_start", "status")
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("quantity").alias("quantity"),
            round_to_cents_or_zero(F.sum("amount")).cast("double").alias("amount"),
        )
    )


def _invoice_and_amount_aggs() -> list[Column]:
    return [invoice_count(), rounded_amount().cast("double").alias("amount")]
