"""Spark session setup and concurrent execution of independent steps."""

import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Unlike the default INT96, this type has Parquet statistics, so filters on load_time can skip old files.
TIMESTAMP_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# These settings only affect performance, never results.
DEFAULT_SPARK_CONF = TIMESTAMP_STATS_CONF | {
    # Pack many small files into one task, and split a single small file across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for these jobs. ``master`` defaults to the one passed to spark-submit.

    The Spark UI exposes literals in query plans, so it is disabled unless ``settings`` enables it.
    """
    settings = DEFAULT_SPARK_CONF | {"spark.ui.enabled": "false"} | (settings or {})
    builder = SparkSession.builder.appName("tillhouse").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def distribute_package(spark: SparkSession) -> None:
    """Add the repository root to the workers' PYTHONPATH so they can import this package from a source checkout."""
    environment = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a Spark config value such as '10MB', '256k' or '-1' into a number of bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that aren't already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order. Exceptions propagate to the caller."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
