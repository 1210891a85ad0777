"""Bronze layer: lossless, exactly-once ingestion of every data line in the landing files.

In addition to the feed's columns, each row has its source ``file_name`` and ``modified_at``, its batch's
``load_time``, and ``rescued_data``, a JSON object of the fields that didn't match the schema. Type
mismatches are keyed by column name, and fields beyond the header by ``_c`` plus their position.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions import csv
from tillhouse.functions.rescued import parse_rescued_data
from tillhouse.functions.times import timestamp_literal
from tillhouse.layers import bronze_schema
from tillhouse.layers.bronze_schema import METADATA_COLUMNS, FeedColumn
from tillhouse.layers.feeds import Feed
from tillhouse.sources import landing
from tillhouse.sources.loads import Loads
from tillhouse.sources.table import Progress, Table
from tillhouse.sources.warehouse import Warehouse

EXTRA_COLUMN_PREFIX = "_c"


def ingest(
    feed: Feed,
    folder: str,
    checkpoint: str,
    table: Table,
    hints: str = "",
    files_per_batch: int = landing.FILES_PER_BATCH,
    infer: bool = False,
) -> None:
    """Append the landing files not yet recorded in the checkpoint, blocking until all are ingested.

    ``hints``, such as 'InvoiceNo string', override the feed's types when the table is first written. With
    ``infer``, that first write infers the remaining types from the files instead of using the feed's.
    """
    type_hints = bronze_schema.parse_hints(hints)
    for column in bronze_schema.get_feed_columns(table.schema):
        if type_hints.get(column.header, column.data_type) != column.data_type:
            raise ValueError(
                f"{table.name} stores {column.name} as {column.data_type}; a full refresh can change that"
            )

    def append_batch(batch: landing.CsvFiles, progress: Progress) -> None:
        columns = bronze_schema.get_feed_columns(table.schema)
        types = feed.columns
        if not columns and (infer or not types):
            types = types | bronze_schema.collect_inferred_types(
                bronze_schema.infer_types(bronze_schema.infer_types_per_file(batch))
            )
        columns = bronze_schema.evolve_schema(
            bronze_schema.add_missing_columns(columns, types, type_hints), batch
        )
        table.append(
            _rows(feed, batch, columns).withColumn(
                "load_time", timestamp_literal(datetime.now(UTC))
            ),
            progress,
        )

    landing.process_new_files(
        table.spark, folder, checkpoint, append_batch, files_per_batch
    )
    if feed.columns and not table.exists():
        declare_schema(table, feed.columns, type_hints)


def declare_schema(
    table: Table, types: dict[str, str], hints: dict[str, str] | None = None
) -> None:
    """Create an empty bronze table that stores a feed's schema for later ingestion runs."""
    columns = bronze_schema.add_missing_columns([], types, hints)
    feed_cols = [
        F.lit(None).cast(column.data_type).alias(column.name, metadata=column.metadata)
        for column in columns
    ]
    metadata_cols = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in METADATA_COLUMNS.items()
    ]
    table.create(table.spark.range(0).select(*feed_cols, *metadata_cols))


def get_bronze_loads(warehouse: Warehouse, feed: Feed) -> Loads:
    """Return a feed's bronze loads, conformed to silver's types, for downstream tables in the same warehouse."""
    return Loads.of_table(warehouse.bronze(feed.name), warehouse).map(feed.conformed)


def explode_rescued_values(bronze_df: DataFrame) -> DataFrame:
    """Return one row per rescued field: file_name, column_name, reason ('unfit' or 'surplus') and raw_value."""
    entries = F.inline(parse_rescued_data(F.col("rescued_data")))
    reason = F.when(
        F.col("column_name").startswith(EXTRA_COLUMN_PREFIX), "surplus"
    ).otherwise("unfit")
    rescued_df = bronze_df.filter(F.col("rescued_data").isNotNull()).select(
        "file_name", entries
    )
    return rescued_df.select(
        "file_name", "column_name", reason.alias("reason"), "raw_value"
    )


def column_history(feed: Feed, table: Table) -> DataFrame:
    """Report each column's first-seen time, null and non-null counts, and whether schema evolution added it."""
    column_stats = [
        F.struct(
            F.lit(column.header).alias("column_name"),
            F.lit(column.header not in feed.columns).alias("added"),
            F.timestamp_micros(F.lit(column.first_seen).cast("bigint")).alias(
                "first_seen"
            ),
            F.count(column.name).alias("filled_rows"),
            (F.count("*") - F.count(column.name)).alias("null_rows"),
        )
        for column in bronze_schema.get_feed_columns(table.schema)
    ]
    return (
        table.read()
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def _rows(feed: Feed, batch: landing.CsvFiles, columns: list[FeedColumn]) -> DataFrame:
    headers = F.split(F.lit("\n".join(column.header for column in columns)), "\n")
    positions = F.transform(
        headers, lambda name: F.array_position("header", name).cast("int") - 1
    )
    records_df = batch.records(
        _places=positions, _width=F.size("header")
    ).withColumnRenamed("fields", "_fields")
    raw_values = {
        column: F.nullif(F.get("_fields", F.col("_places")[i]), F.lit(""))
        for i, column in enumerate(columns)
    }
    typed_cols = [
        _cast_field(feed, column, value).alias(column.name, metadata=column.metadata)
        for column, value in raw_values.items()
    ]
    rescued_data = _build_rescued_data(
        {
            column.name: value
            for column, value in raw_values.items()
            if column.data_type != "string"
        }
    )
    return records_df.select("*", *typed_cols).select(
        *[column.name for column in columns],
        rescued_data.alias("rescued_data"),
        "file_name",
        "modified_at",
    )


def _cast_field(feed: Feed, column: FeedColumn, raw_value: Column) -> Column:
    """Cast a raw field. An integer column inferred as double rejects '7.0', which would be mistaken for 7."""
    value = csv.try_cast_strict(raw_value, DataType.fromDDL(column.data_type))
    declared_type = feed.columns.get(column.header)
    if (
        column.data_type == "double"
        and declared_type in ("int", "bigint")
        and not column.hinted
    ):
        return F.when(
            raw_value.rlike(csv.INTEGER_PATTERN) | (value != F.rint(value)), value
        )
    return value


def _build_rescued_data(raw_values: dict[str, Column]) -> Column:
    """Return a JSON object of a line's type mismatches and extra fields, or null if it has none."""

    def make_entry(key: Column, value: Column) -> Column:
        return F.struct(key.alias("key"), value.alias("value"))

    header_width = F.col("_width")
    type_mismatches = {
        name: F.when(F.col(name).isNull(), raw_value)
        for name, raw_value in raw_values.items()
    }
    entries = F.transform(
        F.slice("_fields", header_width + 1, F.size("_fields")),
        lambda value, i: make_entry(
            F.concat(F.lit(EXTRA_COLUMN_PREFIX), header_width + i), value
        ),
    )
    if type_mismatches:
        entries = F.concat(
            F.array(
                *[
                    make_entry(F.lit(name), value)
                    for name, value in type_mismatches.items()
                ]
            ),
            entries,
        )
    rescued_json = F.to_json(
        F.map_from_entries(F.filter(entries, lambda entry: entry["value"] != ""))
    )
    # Nearly all lines are valid, so this cheap check avoids building the JSON object for them.
    needs_rescue = (F.size("_fields") > header_width) | F.coalesce(
        *type_mismatches.values(), F.lit(None)
    ).isNotNull()
    return F.when(needs_rescue, F.nullif(rescued_json, F.lit("{}")))
