"""Read CSV files from a landing folder and its subfolders, parsing each with its own header.

A single reader handles all files. For each file split, a task reads the header from the start of the file and then
the lines that begin within the split. Hundreds of small files can therefore share a task, a large file is spread
over many, and no data line is read twice or needs a join to find its header.
"""

import io
import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from math import ceil, inf
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import csv
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.session import get_conf_bytes, defaults, distribute_package
from tillhouse.sources import archive
from tillhouse.sources.files import (
    MAX_FILE_AGE_OPTIONS,
    make_folder,
    resolve_arrow_path,
)
from tillhouse.sources.table import Progress
from tillhouse.streaming.drain import process_available_batches

# Limits the file listing used to plan a micro-batch, and the amount of reprocessing after a restart.
FILES_PER_BATCH = 100_000
# Approximate size of each chunk of complete lines that a task emits.
CHUNK_BYTES = 2**22
CODECS = {
    ".bz2": "bz2",
    ".deflate": "gzip",
    ".gz": "gzip",
    ".gzip": "gzip",
    ".lz4": "lz4",
    ".zst": "zstd",
    ".zstd": "zstd",
}
_SPLIT_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("modified", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_CHUNK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("modified", pa.int64()),
        ("header", pa.binary()),
        ("text", pa.binary()),
    ]
)


class CsvFiles:
    """Reads headers and data lines from CSV files, each listed as (path, size, modification time in microseconds)."""

    def __init__(
        self, spark: SparkSession, folder: str, listing: list[tuple[str, int, int]]
    ):
        self._spark = spark
        self._folder = folder
        self._listing = listing

    def columns(self) -> DataFrame:
        """Return one row per file and header name: file_name, modified_at, position (zero-based) and column_name."""
        headers = self._read(
            [(path, modified, 0, 0) for path, _, modified in self._listing]
        )
        names = headers.select(
            "*", F.explode_outer(F.array_distinct("header")).alias("column_name")
        )
        position = (
            (F.array_position("header", F.col("column_name")) - 1)
            .cast("int")
            .alias("position")
        )
        return names.filter(F.col("column_name").isNotNull()).select(
            "file_name", "modified_at", position, "column_name"
        )

    def records(self, **header_exprs: Column) -> DataFrame:
        """Return one row per data line: file_name, modified_at, fields and ``header_exprs`` evaluated on ``header``."""
        step = get_conf_bytes(self._spark, "spark.sql.files.maxPartitionBytes")
        splits = []
        for path, size, modified in self._listing:
            ranges = (
                [(0, None)]
                if _infer_codec(path)
                else [(start, start + step) for start in range(0, size, step)]
            )
            splits += [(path, modified, *byte_range) for byte_range in ranges]
        chunks = self._read(
            splits, tasks=ceil(sum(size for _, size, _ in self._listing) / step)
        )
        lines = chunks.withColumns(header_exprs).withColumn(
            "line", F.explode_outer(csv.split_lines(F.col("text")))
        )
        fields = csv.fields(F.col("line")).alias("fields")
        return lines.filter(~csv.is_blank(F.col("line"))).select(
            "file_name", "modified_at", fields, *header_exprs
        )

    def _read(self, splits: list[tuple], tasks: int = 1) -> DataFrame:
        """Read each split into one or more rows of file_name, modified_at, ``header`` and ``text`` (complete lines)."""
        distribute_package(self._spark)
        splits_df = self._spark.createDataFrame(
            pa.table(list(zip(*splits)), schema=_SPLIT_SCHEMA)
        )
        if tasks > self._spark.sparkContext.defaultParallelism:
            splits_df = splits_df.repartition(tasks)
        chunks = splits_df.mapInArrow(
            _read_splits, "path string, modified long, header binary, text binary"
        )
        return chunks.select(
            *_file_metadata_columns(
                self._folder, F.col("path"), F.timestamp_micros("modified")
            ),
            csv.header_names(F.col("header").cast("string")).alias("header"),
            F.col("text").cast("string"),
        )


def process_new_files(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    write: Callable[[CsvFiles, Progress], None],
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Pass the folder's files not yet recorded in the checkpoint to ``write``, in micro-batches of whole files."""
    folder = make_folder(spark, folder)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        # Deduplicate the listing: given a name like 'sales[1].csv', Spark's file stream repeats the other files.
        if listing := sorted({file for file in batch_df.collect() if file.length}):
            write(CsvFiles(batch_df.sparkSession, folder, listing), progress)

    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, **MAX_FILE_AGE_OPTIONS
    )
    reader = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    with small_file_conf(spark):
        files_df = reader.load(folder, recursiveFileLookup=True)
        process_available_batches(
            files_df.select("path", "length", F.unix_micros("modificationTime")),
            checkpoint,
            write_batch,
        )


def small_file_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes Spark for many small files.

    By default, Spark looks up each file in a separate task and lists at most 32 files per task.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return defaults(spark, settings)


def _file_metadata_columns(folder: str, path: Column, modified: Column) -> list[Column]:
    """Return ``file_name`` (relative to the folder) and ``modified_at``. Restored files keep their original values."""
    depth = len(re.findall("[^/]+", folder))
    relative_path = F.regexp_replace(path, f"^(?:[^/]+/+){{{depth}}}", "")
    return [
        F.coalesce(archive.parse_original_name(relative_path), relative_path).alias(
            "file_name"
        ),
        F.coalesce(archive.parse_original_arrival_time(relative_path), modified).alias(
            "modified_at"
        ),
    ]


def _infer_codec(path: str) -> str | None:
    return CODECS.get(PurePosixPath(path).suffix)


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for header, text in _read_chunks(split["path"], split["start"], split["end"]):
            rows.append(dict(split, header=header, text=text))
            buffered_bytes += len(text)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _read_chunks(
    uri: str, start: int, end: int | None
) -> Iterator[tuple[bytes | None, bytes]]:
    """Yield (header, chunk) pairs for the data lines that begin in the byte range [``start``, ``end``)."""
    fs, path = resolve_arrow_path(uri)
    source = (
        fs.open_input_stream(path, _infer_codec(path))
        if _infer_codec(path)
        else fs.open_input_file(path)
    )
    with io.BufferedReader(source) as file:
        header, offset = _read_header(file)
        if start > offset:
            offset = file.seek(start - 1) + len(file.readline())
        remaining_bytes = inf if end is None else end - offset
        while True:
            text = (
                file.read(min(CHUNK_BYTES, remaining_bytes - 1)) + file.readline()
                if remaining_bytes > 0
                else b""
            )
            yield header, text
            remaining_bytes -= len(text)
            if remaining_bytes <= 0 or not file.peek(1):
                return


def _read_header(file: io.BufferedReader) -> tuple[bytes | None, int]:
    """Return the first non-blank line, without its line ending or byte order mark, and the byte offset after it."""
    offset = 0
    for line in file:
        text = line.removeprefix(b"" if offset else csv.BYTE_ORDER_MARK.encode())
        text = text.removesuffix(b"\r\n").removesuffix(b"\n")
        offset += len(line)
        if text.strip(b" "):
            return text, offset
    return None, offset
