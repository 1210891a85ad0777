"""Deduplication, ranking and running totals that never sort a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import null_safe_isin
from tillhouse.sources.scratch import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing the ``order_by`` columns in turn with nulls lowest.

    Using an aggregate allows partial aggregation before the shuffle, however many rows a key has.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )


def mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return the non-null value with the highest count or total weight per key; ties go to the smallest value."""
    frequencies = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col)
    frequencies = frequencies.agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("_votes")
    )
    return frequencies.groupBy(*keys).agg(
        F.min_by(value_col, F.struct(-F.col("_votes"), value_col)).alias(value_col)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``; Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """For each non-null expression in ``values``, add a column with its sum over all strictly earlier rows.

    The data is range-partitioned by ``order_by``. Each partition computes its own running sum, offset by
    the total of the preceding partitions, so only per-partition totals are collected. The result keeps
    these range partitions, in order. Tied rows share a partition, so pre-aggregate large groups of ties.
    """
    partitioned = materialize(
        df.withColumns(values)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *[F.sum(name).alias(name) for name in values]
    )
    totals_by_partition = {row["_range"]: row for row in totals.collect()}
    num_partitions = max(totals_by_partition, default=0) + 1

    running_window = Window.partitionBy("_range").orderBy(*order_by)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)

    def build_prefix_sum(name: str) -> Column:
        offsets = accumulate(
            (
                totals_by_partition[i][name] if i in totals_by_partition else 0
                for i in range(num_partitions)
            ),
            initial=0,
        )
        offsets_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
            f"array<{dict(totals.dtypes)[name]}>"
        )
        return (
            offsets_array[F.col("_range")]
            + F.sum(name).over(running_window)
            - F.sum(name).over(ties_window)
        )

    return (
        partitioned.repartitionById(num_partitions, "_range")
        .withColumns({name: build_prefix_sum(name) for name in values})
        .drop("_range")
    )


def with_lag_and_lead(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    hot_keys: Sequence = (),
) -> DataFrame:
    """Add ``ordinal`` (1-based row number), ``previous`` (lag) and ``following`` (lead) within each key.

    The lag and lead are structs of ``value_cols``, null at either end. ``order_by`` must be unique
    within a key and start with a non-null timestamp. Rows of ``hot_keys`` are also partitioned by day
    to spread them across tasks, then corrected across day boundaries using one summary row per day.
    """
    value = F.struct(*value_cols)
    partition_cols = [key, "_day"] if hot_keys else [key]
    if hot_keys:
        df = df.withColumn(
            "_day", F.when(null_safe_isin(key, list(hot_keys)), F.to_date(order_by[0]))
        )
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    windowed = df.withColumns(
        {
            "ordinal": F.row_number().over(window),
            "previous": F.lag(value).over(window),
            "following": F.lead(value).over(window),
        }
    )
    if not hot_keys:
        return windowed

    sort_key = F.struct(*order_by)
    daily_summary = (
        df.filter(F.col("_day").isNotNull())
        .groupBy(*partition_cols)
        .agg(
            F.min_by(value, sort_key).alias("first"),
            F.max_by(value, sort_key).alias("last"),
            F.count("*").alias("rows"),
        )
    )
    day_window = Window.partitionBy(key).orderBy("_day")
    boundary = F.struct(
        (F.sum("rows").over(day_window) - F.col("rows")).alias("rows_before"),
        F.lag("last").over(day_window).alias("previous"),
        F.lead("first").over(day_window).alias("following"),
    )
    corrected = windowed.join(
        daily_summary.select(*partition_cols, boundary.alias("_seam")),
        partition_cols,
        "left",
    ).withColumns(
        {
            "ordinal": F.col("ordinal") + F.coalesce("_seam.rows_before", F.lit(0)),
            "previous": F.coalesce("previous", "_seam.previous"),
            "following": F.coalesce("following", "_seam.following"),
        }
    )
    return corrected.drop("_day", "_seam")
