"""Near-duplicate detection by SimHash (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.columns import (
    row_hash,
    sanitize_text,
    unique_column_name,
    with_arrow_columns,
)
from tillhouse.llm.hamming import find_spanning_edges
from tillhouse.llm.pigeonhole import FINGERPRINT_BITS, bit_matrix
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize

SEED = 42
# Number of shingle hashes per batch when counting set bits.
SHINGLES_PER_STEP = 2**15


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each (``doc_id``, ``text``) row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    minimum id in the connected component. Null and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows are preserved. A row with a null id can connect other rows but never supplies the component id.
    Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        documents.select("doc_id", "text"), shingle_words, max_distance
    )
    component_ids = materialize(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return skew_join(grouped, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the lowest id is kept, with null ids ordered last. Ties between equal ids are broken by hash.
    """
    id_col, hash_col, row_num_col = (
        unique_column_name(documents, name) for name in ("_number", "_content", "_copy")
    )
    id_is_null = F.isnull("doc_id")
    keyed = documents.withColumns(
        {
            id_col: F.coalesce("doc_id", F.lit(0)),
            hash_col: F.xxhash64(id_is_null, "text"),
        }
    )
    sort_key = F.struct(id_is_null.alias("unnamed"), id_col, hash_col).alias("rank")
    grouped = _assign_duplicate_groups(
        keyed.select(sort_key, "text"), shingle_words, max_distance
    )
    min_keys = (
        grouped.groupBy("group")
        .agg(F.min("rank").alias("least"))
        .select(f"least.{id_col}", f"least.{hash_col}")
    )
    # The window and the join use the same keys, so the texts are shuffled only once.
    window = Window.partitionBy(id_col, hash_col).orderBy(
        row_hash([keyed[f"`{name}`"] for name in documents.columns])
    )
    deduplicated = keyed.withColumn(row_num_col, F.row_number().over(window)).filter(
        F.col(row_num_col) == 1
    )
    return deduplicated.join(min_keys, [id_col, hash_col], "left_semi").drop(
        id_col, hash_col, row_num_col
    )


def compute_simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute the SimHash of UTF-8 text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lower-cased and split on ASCII whitespace. A text shorter than a shingle forms a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bit_counts += bit_matrix(hashes[start : start + SHINGLES_PER_STEP]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> tuple[list[int]]:
    return (
        [
            compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
    )


def _assign_duplicate_groups(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``group``, the minimum fingerprint in the row's connected component.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    hashed = with_arrow_columns(
        texts,
        sanitize_text("text"),
        "fingerprint long",
        partial(_compute_simhash_batch, shingle_words),
    )
    hashed = materialize(hashed.drop("text"))
    edges = find_spanning_edges(
        materialize(hashed.select("fingerprint").distinct()), max_distance
    )
    components = find_connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    grouped = skew_join(hashed, components, "fingerprint", "left")
    return materialize(
        grouped.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")
    )
