"""A table with Hive-style partitioning that supports overwriting individual partitions."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.sources import files
from tillhouse.sources.table import (
    COMMIT_COLUMN,
    Progress,
    TableRules,
    Table,
    create_or_replace_view,
)

Partition = tuple[int, ...]


class PartitionedTable(Table):
    """A table whose commits contain whole partitions. Each is read from the latest commit with a folder for it.

    Reads are therefore plain scans with partition filters. Partition columns must be non-null integers.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        rules: TableRules,
        partitioning: Sequence[str],
    ):
        super().__init__(spark, name, location, rules)
        self.partitioning = partitioning
        self._listings: dict[str, dict[Partition, str]] = {}

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition], progress: Progress
    ) -> None:
        """Overwrite the given partitions with ``df``. Every row must belong to one of them."""
        state = self._state()
        is_full_overwrite = set(self._folders()) <= set(partitions)
        self._commit(
            state,
            df,
            progress,
            is_full_overwrite,
            partial(self._write, partitions=partitions),
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        state = self._existing()
        schema = StructType([*state.schema, StructField(COMMIT_COLUMN, IntegerType())])
        df = (
            self.spark.read.schema(schema)
            .option("basePath", state.generation)
            .parquet(*state.folders())
        )
        return df.filter(self._is_live(partitions)).select(state.schema.names)

    def obsolete_folders(self) -> list[str]:
        superseded = [
            folder
            for folders in self._folders().values()
            for folder in list(folders.values())[:-1]
        ]
        return super().obsolete_folders() + superseded

    def _write(
        self, df: DataFrame, folder: str, partitions: Collection[Partition] = ()
    ) -> None:
        df.hint("rebalance", *self.partitioning).write.partitionBy(
            *self.partitioning
        ).parquet(folder)
        # A partition that is now empty still needs a folder to supersede its previous version.
        for partition in partitions:
            files.make_folder(
                self.spark,
                "/".join([folder, *map("{}={}".format, self.partitioning, partition)]),
            )

    def _register_as(self, name: str) -> None:
        state = self._existing()
        if any(
            files.list_folder(self.spark, folders[max(folders)])
            for folders in self._folders().values()
        ):
            query = f"SELECT * EXCEPT ({COMMIT_COLUMN}) FROM parquet.`{state.generation}` WHERE {self._is_live()}"
        else:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in state.schema
            ]
            query = f"SELECT {', '.join(null_exprs)} WHERE false"
        create_or_replace_view(self.spark, name, query)

    def _is_live(self, partitions: Collection[Partition] | None = None) -> str:
        folders = self._folders()
        selected = folders.keys() if partitions is None else folders.keys() & partitions
        live_keys = ", ".join(
            str((max(folders[partition]), *partition)) for partition in sorted(selected)
        )
        return (
            f"({', '.join([COMMIT_COLUMN, *self.partitioning])}) IN ({live_keys})"
            if live_keys
            else "false"
        )

    def _folders(self) -> dict[Partition, dict[int, str]]:
        """Return each partition's folders keyed by commit, in commit order."""
        state, folders_by_partition = self._state(), {}
        for commit, commit_folder in zip(state.commits, state.folders()):
            if commit_folder not in self._listings:
                self._listings[commit_folder] = self._list(commit_folder)
            for partition, folder in self._listings[commit_folder].items():
                folders_by_partition.setdefault(partition, {})[commit] = folder
        return folders_by_partition

    def _list(self, commit_folder: str) -> dict[Partition, str]:
        partition_folders = {(): commit_folder}
        for column in self.partitioning:
            partition_folders = {
                (*values, int(name.removeprefix(f"{column}="))): f"{folder}/{name}"
                for values, folder in partition_folders.items()
                for name in files.list_folder(self.spark, folder)
                if name.startswith(f"{column}=")
            }
        return partition_folders
