"""Sales reports by country, gender and time.

All window functions here run over aggregates per country, gender and calendar period, so their
input row count doesn't grow with sales volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    invoice_count,
    line_count,
    line_aggregates,
    rounded_amount,
)
from tillhouse.functions.money import (
    round_to_cents,
    round_to_cents_or_zero,
    sales_total,
)
from tillhouse.functions.times import month_index
from tillhouse.layers.silver_invoices import filter_dated_lines
from tillhouse.sources.scratch import materialize

SEGMENT_COLUMNS = ["country", "gender"]


def by_country_month(lines: DataFrame) -> DataFrame:
    """Aggregate invoices, customers, quantity and amount by country and month, with the share of monthly sales."""
    month_columns = ["invoice_year", "invoice_month"]
    invoices = lines.groupBy(
        "country", *month_columns, "invoice_no", "customer_id"
    ).agg(*line_aggregates())
    totals = invoices.groupBy("country", *month_columns).agg(
        invoice_count(),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("quantity"),
        round_to_cents(F.sum("amount")).alias("amount"),
    )
    amount = F.col("amount").cast("double")
    month_total = F.sum("amount").over(Window.partitionBy(*month_columns))
    return totals.withColumns(
        {
            "amount": amount,
            "month_share": F.try_divide(amount, month_total.cast("double")),
        }
    )


def demographics_cube(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales over a cube of country, gender and year.

    ``level`` is the grouping ID: a bitmask of the rolled-up dimensions (country 4, gender 2, year 1).
    """
    dimensions = [*SEGMENT_COLUMNS, "invoice_year"]
    customer_totals = lines.groupBy("customer_id", "country", "invoice_year").agg(
        line_count(), *line_aggregates()
    )
    cube = (
        _with_gender(customer_totals, customers)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("lines").alias("lines"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("quantity").alias("quantity"),
            round_to_cents(F.sum("amount")).cast("double").alias("amount"),
        )
    )
    return cube.select("level", *dimensions, "lines", "customers", "quantity", "amount")


def country_ranking(lines: DataFrame) -> DataFrame:
    """Rank countries by quarterly sales and compute the rank change since the previous quarter."""
    valid_lines = filter_dated_lines(lines).filter(F.col("country").isNotNull())
    by_quarter = valid_lines.groupBy(
        F.trunc("invoice_date", "quarter").alias("quarter_start"), "country"
    )
    return (
        by_quarter.agg(rounded_amount())
        .withColumn(
            "sales_rank",
            F.rank().over(
                Window.partitionBy("quarter_start").orderBy(F.desc("amount"))
            ),
        )
        .withColumn(
            "previous_rank",
            F.max("sales_rank").over(
                _month_lag_window(["country"], "quarter_start", 3)
            ),
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("sales_rank"))
        .withColumn("amount", F.col("amount").cast("double"))
    )


def growth_by_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of monthly sales by country and gender."""

    def lagged_amount(months: int) -> Column:
        return F.max("amount").over(
            _month_lag_window(SEGMENT_COLUMNS, "month_start", months)
        )

    def ratio(divisor: str) -> Column:
        return F.when(F.col(divisor) > 0, F.try_divide("amount", divisor))

    return (
        _monthly_sales_by_segment(lines, customers)
        .withColumn("amount", F.col("amount").cast("double"))
        .withColumns(
            {
                "previous_month_amount": lagged_amount(1),
                "previous_year_amount": lagged_amount(12),
            }
        )
        .withColumns(
            {
                "month_ratio": ratio("previous_month_amount"),
                "year_ratio": ratio("previous_year_amount"),
            }
        )
    )


def trend_by_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each segment's monthly sales, over the month range of the whole dataset.

    Months without sales count as 0 and contribute nothing to the sums, so the series needs no
    gap filling. Month indexes are centered on the midpoint of the range, so they sum to 0.
    """
    monthly = materialize(
        _monthly_sales_by_segment(lines, customers).withColumn(
            "month", month_index(F.col("month_start"))
        )
    )
    first, last = monthly.agg(
        F.coalesce(F.min("month"), F.lit(0)), F.coalesce(F.max("month"), F.lit(0))
    ).first()
    num_months = last - first + 1
    amount = F.col("amount").cast("double")
    active_months = F.count("*")
    ss_month = F.lit(num_months * (num_months**2 - 1) / 12)
    ss_amount = active_months * (
        F.var_pop(amount)
        + F.avg(amount) ** 2 * (num_months - active_months) / num_months
    )
    cross_product_sum = (
        F.sum((2 * F.col("month") - first - last) * F.col("amount")).cast("double") / 2
    )
    return monthly.groupBy(*SEGMENT_COLUMNS).agg(
        active_months.cast("int").alias("active_months"),
        (F.sum("amount").cast("double") / num_months).alias("mean_amount"),
        F.try_divide(cross_product_sum, ss_month).alias("slope"),
        F.try_divide(cross_product_sum**2, ss_month * ss_amount).alias("r_squared"),
    )


def daily_moving_totals(lines: DataFrame) -> DataFrame:
    """Compute daily sales by country with rolling 7-day, 28-day and year-to-date totals.

    Missing dates between a country's first and last sale are filled with 0.
    """
    daily = (
        filter_dated_lines(lines)
        .groupBy("country", F.col("invoice_date").alias("sales_day"))
        .agg(rounded_amount())
    )
    day_before_next_sale = (
        F.lead("sales_day").over(Window.partitionBy("country").orderBy("sales_day")) - 1
    )
    gap_filled = (
        daily.withColumn("through", F.coalesce(day_before_next_sale, "sales_day"))
        .withColumn("invoice_date", F.explode(F.sequence("sales_day", "through")))
        .withColumn(
            "amount",
            F.when(
                F.col("invoice_date") == F.col("sales_day"), F.col("amount")
            ).otherwise(0),
        )
    )
    country_window = Window.partitionBy("country").orderBy("invoice_date")
    windows = {
        "amount_7d": country_window.rowsBetween(-6, 0),
        "amount_28d": country_window.rowsBetween(-27, 0),
        "amount_ytd": Window.partitionBy("country", F.year("invoice_date")).orderBy(
            "invoice_date"
        ),
    }
    totals = gap_filled.withColumns(
        {name: F.sum("amount").over(window) for name, window in windows.items()}
    )
    return totals.select(
        "country",
        "invoice_date",
        *[F.col(name).cast("double") for name in ("amount", *windows)],
    )


def price_volume_breakdown(lines: DataFrame) -> DataFrame:
    """Decompose each country's year-over-year sales change into volume, price, new products and lost products.

    The volume effect is a product's quantity change at the previous year's average price, truncated to cents.
    The price effect is the remainder of its change, so the four components sum exactly to the total. Only
    lines with a stock code and a unit price are included, and only countries with such lines in both years.
    """
    priced = filter_dated_lines(
        lines.filter(F.col("stock_code").isNotNull() & F.col("unit_price").isNotNull())
    )
    sales = F.struct(
        F.sum("quantity").alias("pieces"),
        (round_to_cents(sales_total()) * 100).cast("bigint").alias("cents"),
    )
    yearly = priced.groupBy("country", "stock_code", "invoice_year").agg(
        sales.alias("sold")
    )
    year, lag = F.col("invoice_year"), F.col("ago")
    year_over_year = (
        yearly.withColumn("ago", F.explode(F.lit([0, 1])))
        .groupBy("country", "stock_code", (year + lag).alias("invoice_year"))
        .agg(
            F.max(F.when(lag == 0, F.col("sold"))).alias("now"),
            F.max(F.when(lag == 1, F.col("sold"))).alias("past"),
        )
    )
    current_cents = F.col("now.cents")
    previous_cents = F.col("past.cents")
    volume_effect = F.expr(
        "CAST(now.pieces - past.pieces AS DECIMAL(19)) * past.cents DIV past.pieces"
    )
    measures = {
        "previous_amount": previous_cents,
        "amount": current_cents,
        "volume_effect": volume_effect,
        "price_effect": current_cents - previous_cents - volume_effect,
        "new_products": F.when(F.isnull("past"), current_cents),
        "lost_products": F.when(F.isnull("now"), -previous_cents),
    }
    totals = year_over_year.groupBy("country", "invoice_year").agg(
        *[
            (F.coalesce(F.sum(measure), F.lit(0)) / 100).alias(name)
            for name, measure in measures.items()
        ],
        ((F.count("now") > 0) & (F.count("past") > 0)).alias("comparable"),
    )
    return totals.filter("comparable").drop("comparable")


def _with_gender(sales: DataFrame, customers: DataFrame) -> DataFrame:
    return sales.join(customers.select("customer_id", "gender"), "customer_id", "left")


def _monthly_sales_by_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    month_start = F.trunc("invoice_date", "month").alias("month_start")
    sales = (
        filter_dated_lines(lines)
        .groupBy("customer_id", "country", month_start)
        .agg(sales_total().alias("amount"))
    )
    by_segment_month = _with_gender(sales, customers).groupBy(
        *SEGMENT_COLUMNS, "month_start"
    )
    return by_segment_month.agg(round_to_cents_or_zero(F.sum("amount")).alias("amount"))


def _month_lag_window(keys: list[str], date_column: str, months: int) -> WindowSpec:
    """Return a window over the row with the same keys exactly ``months`` calendar months earlier, if any."""
    return (
        Window.partitionBy(*keys)
        .orderBy(month_index(F.col(date_column)))
        .rangeBetween(-months, -months)
    )
