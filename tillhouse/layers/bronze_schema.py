"""Feed schemas: initially declared or inferred, overridden by hints, and evolved as later files add columns.

The schema is stored with every commit of the feed's bronze table, so a run can't leave data and schema
out of sync. Each column's metadata records its source ``header`` name, whether its type was ``hinted``,
and ``first_seen``, the arrival time in epoch microseconds of the earliest file containing the column.
"""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import csv
from tillhouse.sources.files import make_folder
from tillhouse.sources.landing import FILES_PER_BATCH, CsvFiles, process_new_files
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.table import Progress

METADATA_COLUMNS = {
    "rescued_data": "string",
    "file_name": "string",
    "modified_at": "timestamp",
    "load_time": "timestamp",
}


@dataclass(frozen=True)
class FeedColumn:
    name: str
    header: str
    data_type: str
    first_seen: int | None = None
    hinted: bool = False

    @property
    def metadata(self) -> dict:
        return {
            "header": self.header,
            "first_seen": self.first_seen,
            "hinted": self.hinted,
        }


def get_feed_columns(schema: StructType | None) -> list[FeedColumn]:
    """Return the feed columns of a bronze schema, excluding ingestion metadata columns."""
    return [
        FeedColumn(
            column.name, data_type=column.dataType.simpleString(), **column.metadata
        )
        for column in schema or []
        if "header" in column.metadata
    ]


def parse_hints(hints: str) -> dict[str, str]:
    """Types by header name from a text such as 'InvoiceNo string, CustomerID string'."""
    return (
        {
            hint.name.lower(): hint.dataType.simpleString()
            for hint in StructType.fromDDL(hints)
        }
        if hints
        else {}
    )


def add_missing_columns(
    columns: list[FeedColumn],
    types: dict[str, str],
    hints: dict[str, str] | None = None,
) -> list[FeedColumn]:
    """Return ``columns`` plus a new column for each header name in ``types`` or ``hints`` not already present."""
    columns, hints = list(columns), hints or {}
    existing_headers = {column.header for column in columns}
    used_names = {*METADATA_COLUMNS, *[column.name for column in columns]}
    for header, data_type in (types | hints).items():
        if header not in existing_headers:
            name = re.sub(r"[^a-z0-9]+", "_", header).strip("_") or "unnamed"
            while name in used_names or (name != header and name in types):
                name += "_"
            used_names.add(name)
            columns.append(FeedColumn(name, header, data_type, hinted=header in hints))
    return columns


def evolve_schema(columns: list[FeedColumn], files: CsvFiles) -> list[FeedColumn]:
    """Add new header names in ``files`` as string columns and update each column's ``first_seen``."""
    arrival_times_df = (
        files.columns().groupBy("column_name").agg(F.unix_micros(F.min("modified_at")))
    )
    arrival_times = dict(sorted(arrival_times_df.collect()))

    def update_first_seen(column: FeedColumn) -> FeedColumn:
        timestamps = [
            ts
            for ts in (column.first_seen, arrival_times.get(column.header))
            if ts is not None
        ]
        return replace(column, first_seen=min(timestamps, default=None))

    return [
        update_first_seen(column)
        for column in add_missing_columns(
            columns,
            dict.fromkeys(sorted(arrival_times, key=arrival_times.get), "string"),
        )
    ]


def infer_folder_types(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run ``infer_types`` over all values of all files in a landing folder."""
    file_types_path = make_folder(spark, new_scratch_path(spark, "votes"))

    def write_batch_types(batch: CsvFiles, _: Progress) -> None:
        infer_types_per_file(batch).write.mode("append").parquet(file_types_path)

    process_new_files(
        spark,
        folder,
        new_scratch_path(spark, "inference"),
        write_batch_types,
        files_per_batch,
    )
    return infer_types(
        spark.read.schema("column_name string, rung int").parquet(file_types_path)
    )


def infer_types_per_file(files: CsvFiles) -> DataFrame:
    """Return the inferred type rank (``rung``) per file and ``column_name``; null if the column has no values."""
    values_df = files.records().select(
        "file_name", F.posexplode("fields").alias("position", "value")
    )
    non_empty_df = values_df.filter(F.col("value") != "")
    type_ranks_df = non_empty_df.groupBy("file_name", "position").agg(
        F.max(csv.narrowest_type_rank(F.col("value"))).alias("rung")
    )
    return (
        files.columns()
        .join(type_ranks_df, ["file_name", "position"], "left")
        .select("column_name", "rung")
    )


def collect_inferred_types(inferred_types_df: DataFrame) -> dict[str, str]:
    """Collect the result of ``infer_types`` into a dict of types keyed by header name."""
    return dict(
        sorted(inferred_types_df.select("column_name", "inferred_type").collect())
    )


def infer_types(file_types_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each header name across all files, with file counts by per-file type."""
    widening_order = F.lit(list(csv.TYPE_WIDENING_ORDER))
    per_file_type = F.get(widening_order, "rung")
    return file_types_df.groupBy("column_name").agg(
        F.coalesce(F.get(widening_order, F.max("rung")), F.lit("string")).alias(
            "inferred_type"
        ),
        F.count("*").alias("files"),
        F.count_if(per_file_type.isin("int", "bigint")).alias("whole_files"),
        F.count_if(per_file_type == "double").alias("double_files"),
        F.count_if(per_file_type == "string").alias("string_files"),
    )
