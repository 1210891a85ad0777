"""Readers for the corpus tables."""

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import lengths_to_offsets, unique_column_name
from tillhouse.sources import files

# A Parquet file up to this size usually has a single row group, which can't be split across tasks.
ROW_GROUP_BYTES = 2**27


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning across all cores if it is a single small file."""
    df = read_table(spark, folder, name)
    if (
        len(df.inputFiles()) == 1
        and files.get_size_bytes(spark, f"{folder}/{name}.parquet") <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def with_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index to an unfiltered Parquet table, in write order.

    Spark orders input files by size rather than name, so write order is otherwise lost. Only per-file row counts are
    collected and broadcast. Rows not read directly from Parquet files have no stored order and get a null index.
    """
    file_col, row_col, offset_col = (
        unique_column_name(df, name) for name in ("_file", "_row", "_start")
    )
    try:
        metadata = df.metadataColumn("_metadata")
        with_metadata = df.withColumns(
            {file_col: metadata["file_path"], row_col: metadata["row_index"]}
        )
    except AnalysisException:
        return df.withColumn(index_col, F.lit(None).cast("long"))
    counts = dict(with_metadata.groupBy(file_col).count().collect())
    # Sort by length first, because part-file numbers gain a digit after 99999.
    paths = sorted(counts, key=lambda path: (len(path), path))
    offsets = pa.table(
        {
            file_col: pa.array(paths, pa.string()),
            offset_col: lengths_to_offsets([counts[path] for path in paths])[:-1],
        }
    )
    with_offsets = with_metadata.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), file_col
    )
    return with_offsets.withColumn(index_col, F.col(offset_col) + F.col(row_col)).drop(
        file_col, row_col, offset_col
    )
