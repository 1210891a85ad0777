"""Tables that tasks read directly from shared storage, avoiding a collect and broadcast."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame

from tillhouse.sources import files
from tillhouse.sources.scratch import new_scratch_path


def share_table(rows: DataFrame) -> tuple[DataFrame, str]:
    """Write rows to scratch storage and return the materialized DataFrame and its URI for ``read_shared_batches``."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "shared")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder), files.make_folder(
        spark, folder
    )


def read_shared_batches(uri: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Stream a table written by ``share_table`` from within a task, in batches of under ``2 * batch_size`` rows."""
    file_system, folder = files.resolve_arrow_path(uri)
    buffer = []
    for file in file_system.get_file_info(FileSelector(folder)):
        if file.base_name.endswith(".parquet"):
            with ParquetFile(
                file.path, filesystem=file_system, buffer_size=2**20
            ) as parquet_file:
                for batch in parquet_file.iter_batches(batch_size, use_threads=False):
                    buffer.append(batch)
                    if sum(map(len, buffer)) >= batch_size:
                        yield pa.concat_batches(buffer)
                        buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
