"""Incremental reads of bronze, tracked by commit or file rather than ``load_time`` so late or old loads aren't missed.

All jobs that load a table from the same bronze source record their progress under the same key, so each row is
ingested exactly once, regardless of which job runs or how often.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.table import Progress, Table
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Loads:
    """A snapshot of an incremental source. ``since(n)`` returns the rows loaded after version n, up to ``version``.

    If the source has been rewritten, version ``first`` contains the data of all earlier loads.
    """

    key: str
    version: int
    since: Callable[[int], DataFrame]
    first: int = 1

    @classmethod
    def of_table(cls, table: Table, target_warehouse: Warehouse) -> "Loads":
        """Create an incremental source from a table's commits, for the tables in ``target_warehouse``."""
        version = table.version
        key = table.location.removeprefix(f"{target_warehouse.root}/")
        return cls(
            key,
            version,
            lambda offset: table.appended_since(offset, version)[0],
            table.first_version,
        )

    @classmethod
    def of_folder(
        cls, spark: SparkSession, path: str, schema: str, manifest_folder: str
    ) -> "Loads":
        """Create an incremental source from an external Parquet table. Files must appear atomically and be immutable.

        Files not yet listed in ``manifest_folder`` are recorded there as the next load.
        """
        manifest_names = [
            name for name in files.list_folder(spark, manifest_folder) if name.isdigit()
        ]
        loads = [
            json.loads(files.read_text(spark, f"{manifest_folder}/{name}"))
            for name in manifest_names
        ]
        known_files = {file: size for load in loads for file, size in load.items()}
        current_files = dict(
            spark.read.format("binaryFile")
            .load(path)
            .select("path", "length")
            .collect()
        )
        if changed_files := [
            file
            for file, size in current_files.items()
            if known_files.get(file, size) != size
        ]:
            raise ValueError(
                f"{changed_files[0]} has changed since it was loaded; new rows must come in new files"
            )
        if new_files := {
            file: size
            for file, size in current_files.items()
            if file not in known_files
        }:
            loads.append(new_files)
            files.write_text(
                spark,
                temp_path := f"{manifest_folder}/_{uuid4().hex}",
                json.dumps(new_files),
            )
            files.rename(spark, temp_path, f"{manifest_folder}/{len(loads):08d}")

        def read_since(offset: int) -> DataFrame:
            patterns = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
                for load in loads[offset:]
                for file in load
            ]
            is_partitioned = any("=" in name for name in files.list_folder(spark, path))
            return (
                spark.read.schema(schema)
                .options(**{"basePath": path} if is_partitioned else {})
                .parquet(*patterns)
            )

        return cls(manifest_folder.rpartition("/")[2], len(loads), read_since)

    @property
    def progress(self) -> Progress:
        """The progress that a target table commits along with the rows from ``unread_by``."""
        return {self.key: self.version}

    def unread_by(self, table: Table) -> DataFrame:
        """Return the rows that the table hasn't ingested yet, or all rows if ``rewritten_for(table)`` is true."""
        return self.since(
            0 if self.rewritten_for(table) else table.position(self.key) or 0
        )

    def rewritten_for(self, table: Table) -> bool:
        """Return whether rows that the table already ingested have since been rewritten, requiring a full reload."""
        return 0 < (table.position(self.key) or 0) < self.first

    def carried_over(self, table: Table) -> Progress:
        """Return the progress to commit when the table receives the same correction as the source's last rewrite.

        The result is empty unless the table was up to date before that rewrite.
        """
        return (
            {self.key: self.first}
            if self.first > 1 and table.position(self.key) == self.first - 1
            else {}
        )

    def alone_feeds(self, table: Table) -> bool:
        """Return whether this is the table's only source, i.e. every commit advanced its position in this source."""
        return all(
            previous < current
            for previous, current in pairwise([0, *table.positions(self.key)])
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Loads":
        """Return a copy of this source that applies ``transform`` to its rows."""
        return replace(self, since=lambda offset: transform(self.since(offset)))

    def copy_to(self, table: Table) -> None:
        """Sync a table that mirrors this source: append new rows, or overwrite it if the source was rewritten."""
        write = table.replace if self.rewritten_for(table) else table.append
        write(self.unread_by(table), self.progress)
