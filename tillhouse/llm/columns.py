"""Helpers for adding columns, whether they are computed by Spark or on Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.session import distribute_package

# Approximate number of text bytes or token ids that a task processes at a time; a larger row is never split.
SLICE_SIZE = 2**21


def sanitize_text(column: Column | str) -> Column:
    """Prepare text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_hash(columns: Sequence[Column]) -> Column:
    """Hash columns of any type, for use as a deterministic tiebreaker."""
    return F.xxhash64(*[column.cast("string") for column in columns])


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_arrow_columns(
    df: DataFrame, source: Column, schema: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of a non-null text or array column.

    Only ``source`` is sent from the JVM to Python, and no shuffle is required.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for row_slice in slice_by_size(sizes.to_numpy(), SLICE_SIZE):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(batch[row_slice]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    distribute_package(df.sparkSession)
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each filter.
    return expand_struct(
        df, F.arrow_udf(process_batches, return_type).asNondeterministic()(source)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each totalling at most ``limit`` plus the size of its last row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
