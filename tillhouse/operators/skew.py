"""Skew-aware joins that spread the rows of hot keys across tasks."""

from itertools import accumulate
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import get_conf_bytes
from tillhouse.sources import files

# Caps the number of hot keys. Keys with less than 1 / MAX_HOT_KEYS of the rows are left to adaptive query execution.
MAX_HOT_KEYS = 1000
# Maximum number of rows that a task holds in memory: about 100 MB of invoice lines or customers.
ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate how many partitions are needed for each to fit in memory. Triggers a count."""
    return max(
        get_shuffle_partitions(df.sparkSession), ceil(df.count() / ROWS_PER_TASK)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is read from files whose total size is within the session's broadcast threshold."""
    spark = df.sparkSession
    input_files = df.inputFiles()
    threshold = get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    cumulative_sizes = accumulate(
        files.get_size_bytes(spark, unquote(path)) for path in input_files
    )
    return bool(input_files) and all(size <= threshold for size in cumulative_sizes)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the key values, including null, that account for more than one partition's share of the rows."""
    num_partitions = min(max(get_shuffle_partitions(df.sparkSession), 16), MAX_HOT_KEYS)
    counts = df.groupBy(key).count()
    total = counts.agg(F.sum("count")).scalar()
    return [
        row[key]
        for row in counts.filter(F.col("count") > total / num_partitions).collect()
    ]


def null_safe_isin(key: str, values: list) -> Column:
    """Like ``isin``, but None in the list matches null."""
    in_values = F.col(key).isin([F.lit(value) for value in values if value is not None])
    return in_values | F.col(key).isNull() if None in values else in_values


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", hashed: bool = False
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed on the join key, to a lookup with few rows per key.

    A lookup within the broadcast threshold is left for Spark to broadcast. Otherwise, hot keys are
    salted across all shuffle partitions, and only their lookup rows are replicated for each salt value.

    Set ``hashed`` when ``df`` is much larger than the lookup. It requests a shuffle hash join, which
    avoids sorting or spilling ``df``, with enough partitions to keep each lookup hash table small.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    if fits_broadcast(lookup):
        return df.join(lookup, key, how)
    join_keys = [key]
    if hot_keys := find_hot_keys(df, key):
        num_salts = F.when(
            null_safe_isin(key, hot_keys), get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)
        # Hashing the partition id spreads duplicate rows; a retried task has the same id and so the same salts.
        df = df.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
        )
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys.append("_salt")
    if hashed:
        num_partitions = estimate_num_partitions(lookup)
        df = df.repartition(num_partitions, *join_keys)
        lookup = lookup.repartition(num_partitions, *join_keys).hint("shuffle_hash")
    joined = df.join(lookup, join_keys, how)
    return joined.drop("_salt") if hot_keys else joined
