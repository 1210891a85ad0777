"""Approximate distinct counts using mergeable HyperLogLog sketches, so raw rows are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import defaults
from tillhouse.sources.scratch import materialize

# 2^14 registers: a standard error of 0.8% in at most 16 kB.
SKETCH_LG_CONFIG_K = 14
# Groups that a task keeps in memory before falling back to sort-based aggregation. Spark's default is 128.
MAX_GROUPS_IN_MEMORY = 4096


def build_sketch(column: str) -> Column:
    """Return an aggregate expression that builds an HLL sketch of the column's distinct non-null values."""
    return F.hll_sketch_agg(column, SKETCH_LG_CONFIG_K)


def materialize_sketches(aggregated: DataFrame) -> DataFrame:
    """Materialize a ``build_sketch`` aggregation in one pass, avoiding the sort-based fallback."""
    conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            MAX_GROUPS_IN_MEMORY
        )
    }
    with defaults(aggregated.sparkSession, conf):
        return materialize(aggregated)


def estimate_union_count(sketches: Column | str) -> Column:
    """Return an aggregate expression that merges the sketches and estimates their distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches, True))


def estimate_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Return ``span``, the date and the distinct count ``estimate`` for the ``span``-day window ending on that date.

    Every date from the earliest to the latest in the input is returned. The calendar is split into blocks
    of the window size, so each window is a suffix of one block plus a prefix of the next. This takes
    two running unions per date instead of one union for every day in the window.
    """
    daily_sketches = materialize_sketches(
        df.groupBy(date_col).agg(build_sketch(value_col).alias("sketch"))
    )
    calendar = daily_sketches.agg(
        F.min(date_col).alias("first"), F.max(date_col).alias("last")
    ).select(
        "last", F.posexplode(F.sequence("first", "last")).alias("number", date_col)
    )
    days = calendar.join(daily_sketches, date_col, "left").withColumn(
        "span", F.explode(F.lit(list(window_sizes)))
    )
    block_window = Window.partitionBy("span", F.floor(F.col("number") / F.col("span")))
    sketch_union = F.hll_union_agg("sketch")
    prefix = F.struct(
        F.col(date_col),
        sketch_union.over(block_window.orderBy(date_col)).alias("sketch"),
    )
    window_end = F.date_add(date_col, F.col("span") - 1)
    suffix = F.struct(
        window_end.alias(date_col),
        sketch_union.over(block_window.orderBy(F.desc(date_col))).alias("sketch"),
    )
    partial_sketches = days.select(
        "span", "last", F.array(prefix, suffix).alias("parts")
    ).select("span", "last", F.inline("parts"))
    partial_sketches = partial_sketches.filter(F.col(date_col) <= F.col("last"))
    return partial_sketches.groupBy("span", date_col).agg(
        estimate_union_count("sketch").alias("estimate")
    )
