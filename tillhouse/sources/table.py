"""Named Parquet tables with atomic, idempotent writes.

Spark writes the rows to a hidden staging folder, which is then renamed to ``<location>/<generation>/commit_no=<n>``.
An append adds a commit to the latest generation and an overwrite starts a new generation, so active
readers never see files modified or deleted. Each commit includes a metadata file with the table's schema,
keys and source offsets, which keeps data and progress consistent.

A table supports one writer at a time and requires storage with atomic folder renames.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import files

COMMIT_COLUMN = "commit_no"
COMMIT_METADATA_FILE = "_commit.json"

Progress = dict[str, int]

# Folders written by this process. These are the only ones it is allowed to delete.
_own_folders: set[str] = set()


def _commit_folder_name(commit_no: int) -> str:
    return f"{COMMIT_COLUMN}={commit_no}"


@dataclass(frozen=True)
class _TableState:
    generation: str = ""
    commits: tuple[int, ...] = ()
    schema: StructType | None = None
    progress: Progress = field(default_factory=dict)
    keys: Sequence[str] = ()
    partitioning: Sequence[str] = ()

    @property
    def version(self) -> int:
        return self.commits[-1] if self.commits else 0

    def folders(self, after: int = 0) -> list[str]:
        return [
            f"{self.generation}/{_commit_folder_name(commit_no)}"
            for commit_no in self.commits
            if commit_no > after
        ]

    def has_reached(self, progress: Progress | None) -> bool:
        return bool(progress) and all(
            source in self.progress and self.progress[source] >= offset
            for source, offset in progress.items()
        )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def drop_from_catalog(spark: SparkSession, name: str) -> None:
    """Drop a view or external table. Managed tables are skipped, since dropping one would delete its files."""
    table_type = _get_table_type(spark, name)
    if table_type in ("VIEW", "EXTERNAL"):
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, replacing any view or external table with the same name."""
    table_type = _get_replaceable_table_type(spark, name)
    if table_type == "EXTERNAL":
        drop_from_catalog(spark, name)
    spark.sql(f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {name} AS {query}")


def _get_replaceable_table_type(spark: SparkSession, name: str) -> str | None:
    table_type = _get_table_type(spark, name)
    if table_type == "MANAGED":
        raise ValueError(f"the name {name} is taken by a managed table")
    return table_type


class TableRules:
    """Governance hooks for writing and registering a table. The defaults are no-ops."""

    def screened(self, df: DataFrame) -> DataFrame:
        """Return the rows sanitized for storage."""
        return df

    def stored_name(self, table: "Table") -> str:
        """Return the catalog name of the underlying stored data."""
        return table.name

    def publish(self, table: "Table") -> None:
        """Expose a governed view under the table's name if that differs from ``stored_name``."""


class Table:
    """A table that supports appends and full overwrites.

    Every write takes an optional ``progress`` mapping of source offsets, such as ``{"bronze": 12}``.
    A write is skipped if the table has already reached those offsets, which makes job restarts idempotent.
    """

    keys: Sequence[str] = ()
    partitioning: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        rules: TableRules = TableRules(),
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.rules = rules

    def exists(self) -> bool:
        return bool(self._generations())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state().version

    @property
    def first_version(self) -> int:
        """The version at which the table was created or last overwritten."""
        return min(self._state().commits, default=1)

    @property
    def layout(self) -> tuple[Sequence[str], Sequence[str]]:
        """The key columns and partition columns that the table was written with."""
        state = self._state()
        return state.keys, state.partitioning

    @property
    def schema(self) -> StructType | None:
        """The stored schema, or None before the first commit."""
        return self._state().schema

    def position(self, source: str) -> int | None:
        """Return the committed offset for a source, or None if there is none."""
        return self._state().progress.get(source)

    def positions(self, source: str) -> list[int]:
        """Return a source's offset at each commit since ``first_version``, defaulting to 0."""
        metadata_texts = [
            files.read_text(self.spark, f"{folder}/{COMMIT_METADATA_FILE}")
            for folder in self._state().folders()
        ]
        return [json.loads(text)["progress"].get(source, 0) for text in metadata_texts]

    def has_reached(self, progress: Progress | None) -> bool:
        """Return whether the table has already reached the given source offsets."""
        return self._state().has_reached(progress)

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        return self._scan(self._existing())

    def appended_since(
        self, version: int, end_version: int | None = None
    ) -> tuple[DataFrame, int]:
        """Return the rows committed in ``(version, end_version]`` (default: through latest) and the last version read."""
        state = self._existing()
        state = replace(
            state,
            commits=tuple(
                n for n in state.commits if end_version is None or n <= end_version
            ),
        )
        if not state.commits or 0 < version < state.commits[0]:
            raise ValueError(
                f"{self.name} was replaced after version {version}; rebuild the tables that follow it"
            )
        return self._scan(state, after=version), state.version

    def stream(self, marker_folder: str | None = None, **options) -> DataFrame:
        """Read the table's appends as a stream, passing ``options`` to Spark's file source.

        After an overwrite, a stream would reprocess every row. If ``marker_folder`` is given, the
        generation is recorded there and restarting after an overwrite raises an error instead.
        """
        state = self._existing()
        if marker_folder:
            if files.list_folder(self.spark, marker_folder) not in (
                [],
                [str(state.commits[0])],
            ):
                raise ValueError(
                    f"{self.name} was replaced after this stream began; a full refresh starts it anew"
                )
            files.make_folder(self.spark, f"{marker_folder}/{state.commits[0]}")
        reader = self.spark.readStream.schema(state.schema).options(
            **files.MAX_FILE_AGE_OPTIONS | options
        )
        return reader.parquet(f"{state.generation}/*")

    def create(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Create the table, failing if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.name} exists already")
        self._commit(_TableState(), df, progress, replacing=True)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows, creating the table if needed. New columns extend the schema and are null in existing rows."""
        state = self._state()
        incoming_types = dict(df.dtypes)
        mismatched_columns = [
            c.name
            for c in state.schema or []
            if incoming_types.get(c.name) != c.dataType.simpleString()
        ]
        if mismatched_columns:
            raise ValueError(
                f"the rows lack or retype these columns of {self.name}: {', '.join(mismatched_columns)}"
            )
        self._commit(state, df, progress, replacing=not state.commits)

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        write_fn = (
            (
                lambda sanitized_df, folder: self._write(
                    sanitized_df.orderBy(*order_by), folder
                )
            )
            if order_by
            else None
        )
        self._commit(self._state(), df, progress, True, write_fn)

    def note(self, progress: Progress) -> None:
        """Commit source offsets without changing any rows."""
        if progress:
            self.append(self.read().limit(0), progress)

    def register(self) -> None:
        """Register the table's current data in the catalog, applying its governance rules."""
        self._register_as(self.rules.stored_name(self))
        self.rules.publish(self)

    def obsolete_folders(self) -> list[str]:
        """List folders that new readers won't use: superseded generations and orphans from failed writes."""
        active = self._generations()[-1:]
        return [
            f"{self.location}/{name}"
            for name in files.list_folder(self.spark, self.location)
            if name not in active
        ]

    def remove_own_obsolete_folders(self) -> None:
        """Delete the data this process wrote under ``obsolete_folders``. Readers still using it will fail."""
        obsolete_prefixes = tuple(f"{folder}/" for folder in self.obsolete_folders())
        for folder in sorted(
            (
                path
                for path in list(_own_folders)
                if f"{path}/".startswith(obsolete_prefixes)
            ),
            reverse=True,
        ):
            # Another process may have added commits to a generation that this one created.
            if not (
                folder.rpartition("/")[2].isdigit()
                and files.list_folder(self.spark, folder)
            ):
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
                file_system.delete(hadoop_path, True)
                _own_folders.discard(folder)

    def _commit(
        self,
        state: _TableState,
        df: DataFrame,
        progress: Progress | None,
        replacing: bool,
        write_fn: Callable[[DataFrame, str], None] | None = None,
    ) -> None:
        if state.has_reached(progress):
            return
        commit_no = state.version + 1
        staging_folder = f"{self.location}/_pending-{uuid4().hex}"
        if replacing:
            folder = f"{staging_folder}/{_commit_folder_name(commit_no)}"
            target_folder = f"{self.location}/{commit_no:08d}"
        else:
            folder = staging_folder
            target_folder = f"{state.generation}/{_commit_folder_name(commit_no)}"
        metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "progress": state.progress | (progress or {}),
        }
        metadata |= {"keys": self.keys, "partitioning": self.partitioning}
        _own_folders.add(staging_folder)
        (write_fn or self._write)(self.rules.screened(df), folder)
        files.write_text(
            self.spark, f"{folder}/{COMMIT_METADATA_FILE}", json.dumps(metadata)
        )
        files.rename(self.spark, staging_folder, target_folder)
        _own_folders.update(
            [target_folder, folder.replace(staging_folder, target_folder)]
        )
        self.register()

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _register_as(self, name: str) -> None:
        state = self._existing()
        catalog = self.spark.catalog
        dtypes = [
            (column.name, column.dataType.simpleString()) for column in state.schema
        ]
        if (
            _get_replaceable_table_type(self.spark, name) == "EXTERNAL"
            and self.spark.table(name).dtypes == dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=state.generation
            )
            catalog.refreshTable(name)
        else:
            drop_from_catalog(self.spark, name)
            catalog.createTable(
                name,
                state.generation,
                "parquet",
                state.schema,
                recursiveFileLookup="true",
            )

    def _scan(self, state: _TableState, after: int = 0, **options) -> DataFrame:
        return (
            self.spark.read.schema(state.schema)
            .options(**options)
            .parquet(*state.folders(after))
        )

    def _generations(self) -> list[str]:
        return [
            name
            for name in files.list_folder(self.spark, self.location)
            if name.isdigit()
        ]

    def _state(self) -> _TableState:
        generations = self._generations()
        if not generations:
            return _TableState()
        generation = f"{self.location}/{generations[-1]}"
        suffixes = [
            name.removeprefix(f"{COMMIT_COLUMN}=")
            for name in files.list_folder(self.spark, generation)
        ]
        commits = tuple(sorted(int(suffix) for suffix in suffixes if suffix.isdigit()))
        metadata = json.loads(
            files.read_text(
                self.spark,
                f"{generation}/{_commit_folder_name(commits[-1])}/{COMMIT_METADATA_FILE}",
            )
        )
        return _TableState(
            generation, commits, StructType.fromJson(metadata.pop("schema")), **metadata
        )

    def _existing(self) -> _TableState:
        state = self._state()
        if not state.commits:
            raise FileNotFoundError(f"{self.name} has not been written yet")
        return state


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key without rewriting other rows.

    An upsert writes only the incoming rows. Reads resolve each key to its latest commit with a single
    anti join against the upserted keys. After ``MAX_UPSERTS`` upserts, the table is compacted into a new
    generation to keep that join small.
    """

    MAX_UPSERTS = 8

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        rules: TableRules,
        keys: Sequence[str],
    ):
        super().__init__(spark, name, location, rules)
        self.keys = keys

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys. Key comparison is null-safe."""
        state = self._state()
        columns = state.schema.names if state.commits else df.columns
        if set(df.columns) != set(columns):
            raise ValueError(
                f"an upsert needs exactly the columns of {self.name}: {', '.join(columns)}"
            )
        if not state.has_reached(progress):
            self.append(df.select(columns), progress)
            if len(state.commits) >= self.MAX_UPSERTS:
                self.replace(self.read())

    def read(self) -> DataFrame:
        state = self._existing()
        if len(state.commits) == 1:
            return self._scan(state)
        # Scan the upserts separately so they get their own size estimate and Spark can broadcast their keys.
        all_df, upserts_df = (
            self._scan(state, after, basePath=state.generation)
            for after in (0, state.commits[0])
        )
        return self.spark.sql(
            self._latest_per_key("{written}", "{upserts}", state),
            written=all_df,
            upserts=upserts_df,
        )

    def _register_as(self, name: str) -> None:
        state = self._existing()
        query = f"SELECT * FROM parquet.`{state.folders()[0]}`"
        generation = f"parquet.`{state.generation}`"
        create_or_replace_view(
            self.spark,
            name,
            (
                self._latest_per_key(generation, generation, state)
                if state.commits[1:]
                else query
            ),
        )

    def _latest_per_key(self, written: str, upserts: str, state: _TableState) -> str:
        """Build SQL that selects each key's rows from its latest commit in the generation."""
        keys = ", ".join(self.keys)
        join_condition = " AND ".join(
            f"written.{key} <=> upserted.{key}" for key in self.keys
        )
        return f"""
            WITH upserted AS (
                SELECT {keys}, max({COMMIT_COLUMN}) AS last_commit_no
                FROM {upserts} WHERE {COMMIT_COLUMN} > {state.commits[0]} GROUP BY {keys})
            SELECT * EXCEPT ({COMMIT_COLUMN})
            FROM {written} AS written LEFT ANTI JOIN upserted ON {join_condition} AND {COMMIT_COLUMN} < last_commit_no"""
