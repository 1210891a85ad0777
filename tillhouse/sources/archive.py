"""Restore archived files to a landing folder to replay or backfill a feed.

An archive is a table of ``file_name``, ``modified_at`` and ``content``. Object stores can't set a
file's modification time, and Spark skips or decompresses files based on their name, so a restored file is
named ``restored@<arrival time in microseconds>@<escaped name>.csv``. The landing reader parses the original
name and arrival time from it. Names too long for one path segment are split across subfolders.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import distribute_package
from tillhouse.sources import files

RESTORED_PREFIX = "restored@"
RESTORED_SUFFIX = ".csv"
# Maximum characters of an escaped name per path segment; file systems allow about 255 bytes.
MAX_SEGMENT_LENGTH = 200

_RESTORED_NAME_PATTERN = rf"^{RESTORED_PREFIX}(-?\d+)@(.*)\{RESTORED_SUFFIX}\z"


def restore_archive(archive: DataFrame, folder: str) -> None:
    """Write the archived files to the folder in parallel. Each file becomes visible only once fully written."""
    folder_uri = files.make_folder(archive.sparkSession, folder)
    distribute_package(archive.sparkSession)

    def write_files(batches):
        file_system, base_path = files.resolve_arrow_path(folder_uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                temp_path = f"{base_path}/_{uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                if "/" in name:
                    file_system.create_dir(f"{base_path}/{name.rpartition('/')[0]}")
                file_system.move(temp_path, f"{base_path}/{name}")
            yield batch.select(["name"])

    escaped = F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A"))
    # The '@' prevents a path segment from starting with '_' or '.', which Spark treats as hidden.
    escaped = F.regexp_replace(escaped, f".{{{MAX_SEGMENT_LENGTH}}}", "$0/@")
    name = F.concat(
        F.lit(RESTORED_PREFIX),
        F.unix_micros("modified_at"),
        F.lit("@"),
        escaped,
        F.lit(RESTORED_SUFFIX),
    )
    restored = archive.select(name.alias("name"), "content").mapInArrow(
        write_files, "name string"
    )
    restored.write.format("noop").mode("append").save()


def parse_original_name(name: Column) -> Column:
    """Return the original name of a restored file, or null for any other file."""
    escaped = F.replace(F.regexp_extract(name, _RESTORED_NAME_PATTERN, 2), F.lit("/@"))
    return F.when(
        parse_original_arrival_time(name).isNotNull(), F.try_url_decode(escaped)
    )


def parse_original_arrival_time(name: Column) -> Column:
    """Return the original arrival time of a restored file, or null for any other file."""
    return F.timestamp_micros(
        F.nullif(F.regexp_extract(name, _RESTORED_NAME_PATTERN, 1), F.lit("")).try_cast(
            "bigint"
        )
    )
