"""Corrections for known invoice feed issues: rescued values, malformed dates, redeliveries and country spellings.

The standard gold tables use uncorrected lines. These corrections are heuristic, so they feed a separate table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import rollup_aggregates
from tillhouse.functions.rescued import parse_rescued_data, get_rescued_value
from tillhouse.functions.times import sale_date, to_utc_date
from tillhouse.layers import gold
from tillhouse.layers.silver_invoices import LINE_COLUMNS, is_sale, to_silver_columns
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize

# Per-column patterns for safely recoverable rescued values; group 1 is the value. Credit notes have a letter prefix.
REPAIR_PATTERNS = {
    "invoiceno": r"^[A-Z]([0-9]+)\z",
    "quantity": r"^ *(-?[0-9]+) *(?:pcs)?\z",
}
# Alternative sale date formats used by tills, each mapped to a replacement that produces year-month-day.
FALLBACK_DATE_PATTERNS = {
    r"^((?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2})\z": "$1",
    r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]((?:19|[2-9][0-9])[0-9]{2})\z": "$3-$2-$1",
    r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{2})\z": "20$3-$2-$1",
}
# Lowercase country abbreviations, and placeholder values that indicate a missing country.
COUNTRY_ALIASES = {
    "us": "united states",
    "usa": "united states",
    "uk": "united kingdom",
}
COUNTRY_PLACEHOLDERS = ("", "not given", "unknown")


def repair_log(bronze_df: DataFrame) -> DataFrame:
    """Return the repaired rows with their ``repaired_columns`` and a ``recovered_sale`` flag."""
    repaired_df = _repair_rescued_rows(
        bronze_df.withColumn("was_sale", is_sale())
    ).filter(F.size("repaired_columns") > 0)
    is_recovered_sale = (is_sale() & ~F.col("was_sale")).alias("recovered_sale")
    return repaired_df.select(
        *LINE_COLUMNS, "load_time", "repaired_columns", is_recovered_sale
    )


def apply_repairs(bronze_df: DataFrame) -> DataFrame:
    """Return all bronze rows, filling nulls from rescued values that match ``REPAIR_PATTERNS``."""
    return bronze_df.filter(F.isnull("rescued_data")).unionByName(
        materialize(_repair_rescued_rows(bronze_df).select(bronze_df.columns))
    )


def date_imputation_log(
    bronze_df: DataFrame, max_days_to_load: int | None = None
) -> DataFrame:
    """Return undated sales lines with an imputed ``likely_date`` and its source in ``evidence`` ('text' or 'load').

    A parsed date is rejected if it is after the load date or more than ``max_days_to_load`` (if set) days before it.
    """
    undated_df = bronze_df.filter(is_sale() & sale_date(F.col("invoicedate")).isNull())
    evidence = (
        F.when(_parse_fallback_date(max_days_to_load).isNull(), "load")
        .otherwise("text")
        .alias("evidence")
    )
    return undated_df.select(
        *LINE_COLUMNS,
        "load_time",
        _impute_date(max_days_to_load).alias("likely_date"),
        evidence
    )


def find_redelivered_lines(bronze_df: DataFrame) -> DataFrame:
    """Return sales lines duplicated in later loads, with a ``rows`` count for each later ``load_time``."""
    sales_df = _filter_sales(bronze_df)
    return (
        _count_lines_per_load(sales_df, _find_multi_load_invoices(sales_df))
        .filter("is_later")
        .drop("is_later")
    )


def drop_redelivered_lines(bronze_df: DataFrame) -> DataFrame:
    """Keep each sales line from its first load only. ``rows`` is the number of identical lines a row represents."""
    sales_df = _filter_sales(bronze_df)
    multi_load_invoices_df = _find_multi_load_invoices(sales_df)
    single_load_lines_df = skew_join(
        sales_df, multi_load_invoices_df, "invoiceno", "left_anti"
    ).withColumn("rows", F.lit(1))
    return single_load_lines_df.unionByName(
        _count_lines_per_load(sales_df, multi_load_invoices_df)
        .filter("NOT is_later")
        .drop("is_later")
    )


def standardize_country_names(sales_df: DataFrame) -> DataFrame:
    """Return each ``country`` spelling with its total ``quantity`` and ``standard_name`` (null for placeholders).

    Spellings that differ only by case, spacing or alias are treated as the same country. The spelling
    with the highest quantity sold becomes the standard name.
    """
    normalized_name = F.lower(F.trim(F.regexp_replace("country", " +", " ")))
    country_window = Window.partitionBy(
        _resolve_country_alias(normalized_name)
    ).orderBy(F.desc("quantity"), "country")
    spellings_df = (
        sales_df.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("quantity").alias("quantity"))
    )
    standard_name = F.when(
        ~normalized_name.isin(*COUNTRY_PLACEHOLDERS),
        F.first("country").over(country_window),
    )
    return spellings_df.withColumn("standard_name", standard_name)


def corrected_daily_totals(
    bronze_df: DataFrame, max_days_to_load: int | None = None
) -> DataFrame:
    """Compute gold totals per country, customer and day after all four corrections.

    Missing dates are imputed as in ``date_imputation_log``.
    """
    lines_df = to_silver_columns(
        drop_redelivered_lines(apply_repairs(bronze_df)).withColumn(
            "quantity", F.col("rows") * F.col("quantity")
        )
    )
    invoice_date = F.coalesce("invoice_date", _impute_date(max_days_to_load))
    totals_df = materialize(
        gold.daily_totals(lines_df.withColumn("invoice_date", invoice_date))
    )
    country_lookup_df = materialize(
        standardize_country_names(totals_df).select("country", "standard_name")
    )
    standardized_df = skew_join(
        totals_df, country_lookup_df, "country", "left"
    ).withColumn("country", F.col("standard_name"))
    return standardized_df.groupBy(*gold.GRAIN).agg(*rollup_aggregates())


def _filter_sales(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.filter(is_sale()).select(*LINE_COLUMNS, "load_time")


def _find_multi_load_invoices(sales_df: DataFrame) -> DataFrame:
    """Find invoices that span multiple loads. Only their lines can be redeliveries and need a full comparison."""
    invoices_df = sales_df.groupBy("invoiceno").agg(
        (F.min("load_time") < F.max("load_time")).alias("several_loads")
    )
    return materialize(invoices_df.filter("several_loads").select("invoiceno"))


def _count_lines_per_load(sales_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Count ``rows`` per line and load for the given invoices. ``is_later`` flags loads after the line's first."""
    grouped_lines = skew_join(sales_df, invoices_df, "invoiceno", "left_semi").groupBy(
        *LINE_COLUMNS, "load_time"
    )
    is_later = F.col("load_time") > F.min("load_time").over(
        Window.partitionBy(*LINE_COLUMNS)
    )
    return grouped_lines.agg(F.count("*").alias("rows")).withColumn(
        "is_later", is_later
    )


def _repair_rescued_rows(bronze_df: DataFrame) -> DataFrame:
    """Return rows with rescued values, repaired where possible, listing the fixed columns in ``repaired_columns``."""

    def recover_value(name: str) -> Column:
        digits = F.regexp_extract(
            get_rescued_value(F.col("cells"), name), REPAIR_PATTERNS[name], 1
        )
        return F.when(
            F.isnull(name),
            F.nullif(digits, F.lit("")).try_cast(bronze_df.schema[name].dataType),
        ).alias(name)

    fixes = F.col("fixes")
    return (
        bronze_df.filter(F.col("rescued_data").isNotNull())
        .withColumn("cells", parse_rescued_data(F.col("rescued_data")))
        .withColumn("fixes", F.struct(*map(recover_value, REPAIR_PATTERNS)))
        .withColumns({name: F.coalesce(name, fixes[name]) for name in REPAIR_PATTERNS})
        .withColumn(
            "repaired_columns",
            F.array_compact(
                F.array(
                    *[F.when(fixes[name].isNotNull(), name) for name in REPAIR_PATTERNS]
                )
            ),
        )
        .drop("cells", "fixes")
    )


def _parse_fallback_date(max_days_to_load: int | None) -> Column:
    """Parse the first token of ``invoicedate`` with the fallback formats; null if invalid or out of range."""
    date_token = F.substring_index("invoicedate", " ", 1)
    candidates = [
        F.when(
            date_token.rlike(pattern),
            F.regexp_replace(date_token, pattern, replacement),
        )
        for pattern, replacement in FALLBACK_DATE_PATTERNS.items()
    ]
    parsed_date = F.coalesce(*candidates).try_cast("date")
    days_to_load = F.datediff(to_utc_date("load_time"), parsed_date)
    return F.when(
        (
            days_to_load >= 0
            if max_days_to_load is None
            else days_to_load.between(0, max_days_to_load)
        ),
        parsed_date,
    )


def _impute_date(max_days_to_load: int | None) -> Column:
    """Use the parsed fallback date, else the day before the load, as most lines load the night after the sale."""
    return F.coalesce(
        _parse_fallback_date(max_days_to_load), to_utc_date("load_time") - 1
    )


def _resolve_country_alias(name: Column) -> Column:
    return F.coalesce(
        *[
            F.when(name == alias, full_name)
            for alias, full_name in COUNTRY_ALIASES.items()
        ],
        name
    )
