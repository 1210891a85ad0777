"""Scratch space on storage shared by all executors."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@contextmanager
def working_space() -> Iterator[None]:
    """Delete the scratch folders created within a ``with`` block or decorated function when it exits.

    Folders created outside this context are kept, because a DataFrame returned to the caller may still read them.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the innermost ``working_space`` exits. Does nothing if none is active."""
    if stack := _cleanup_stack.get():
        stack.callback(callback)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder and register it for cleanup."""
    app_id = spark.sparkContext.applicationId
    path = f"{_get_scratch_root(spark).rstrip('/')}/tillhouse-{app_id}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    register_cleanup(lambda: file_system.delete(hadoop_path, True))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to scratch storage and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics
    for choosing between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. In local mode, fall back to a folder in ``spark.sql.warehouse.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
