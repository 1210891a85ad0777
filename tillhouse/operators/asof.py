"""Point-in-time lookups in an SCD Type 2 dimension whose versions may overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.scd2 import Type2Dimension, with_validity
from tillhouse.operators.skew import skew_join


def join_attributes_as_of(
    facts: DataFrame,
    ts_col: str,
    grain: list[str],
    versions: DataFrame,
    dimension: Type2Dimension,
) -> DataFrame:
    """Add ``day`` and the dimension attributes valid at ``ts_col`` to each fact, with nulls if no version matches.

    Facts must be unique by key, ``ts_col`` and ``grain``. If several versions are valid, the one with
    the latest ``valid_from`` is used, with ties broken by the highest attribute values.

    Validity intervals are clipped to the days on which their key has facts, and identical intervals
    are deduplicated by the same rule. Facts then join only to the few intervals for their key and
    day, so a hot key is spread across dates and never joined to its full history. The result is
    partitioned by key and day, so grouping by a superset of these needs no further shuffle.
    """
    key, day = dimension.key, F.col("day")
    facts = facts.withColumn("day", F.to_date(ts_col))
    day_bounds = {
        "day_start": day.cast("timestamp_ntz"),
        "day_end": (day + 1).cast("timestamp_ntz"),
    }
    fact_days = facts.select(key, day).distinct().withColumns(day_bounds)
    version = F.struct("valid_from", *dimension.attributes).alias("_version")
    daily_intervals = (
        skew_join(
            with_validity(versions).select(key, "valid_from", "valid_until", version),
            fact_days,
            key,
        )
        .withColumns(
            {
                "_from": F.greatest("valid_from", "day_start"),
                "_until": F.least("valid_until", "day_end"),
            }
        )
        .filter(
            (F.col("valid_from") < F.col("_until"))
            & (F.col("_from") < F.col("valid_until"))
        )
        .groupBy(F.col(key).alias("_key"), day.alias("_day"), "_from", "_until")
        .agg(F.max("_version").alias("_version"))
    )
    join_cond = [
        F.col(key) == F.col("_key"),
        day == F.col("_day"),
        F.expr(f"_from <= {ts_col} AND {ts_col} < _until"),
    ]
    latest_first = Window.partitionBy(key, day, ts_col, *grain).orderBy(
        F.desc("_version")
    )
    joined = facts.repartition(key, day).join(daily_intervals, join_cond, "left")
    deduplicated = joined.withColumn(
        "_choice", F.row_number().over(latest_first)
    ).filter(F.col("_choice") == 1)
    return deduplicated.select(*facts.columns, "_version.*").drop("valid_from")
