"""Exact top-k BM25 search: every shard evaluates all queries using corpus-wide statistics.

The corpus is never shuffled: a shard is a contiguous range of rows in a partition. The queries and their IDF weights
may be too large to broadcast, so they are written to the shared folder and each shard streams them in batches.
If there are many more shards than cores, a sample is searched first. Each query's k-th best score in that sample is a
lower bound (``floor``) that the remaining shards use for pruning.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    SLICE_SIZE,
    lengths_to_offsets,
    slice_by_size,
    sanitize_text,
    with_arrow_columns,
)
from tillhouse.llm.shard_index import Bm25, Segment, ShardIndex, merge_vocabularies
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shared import share_table, read_shared_batches

QUERIES_PER_BLOCK, TERMS_PER_BLOCK = 2500, 400_000
DOCUMENTS_PER_SHARD = 2**18
# Merge fan-in: the approximate number of shards whose hits for a query are merged in one step.
MERGE_WIDTH = 1000
# At least one in this many shards is searched first to establish the score lower bounds.
INITIAL_SAMPLE_DIVISOR = 16
_HITS_SCHEMA = (
    "query long, query_id long, hits array<struct<cost: double, doc_id: long>>"
)


def search_top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = 100_000_000,
) -> DataFrame:
    """Find the top k ``documents`` (``doc_id``, ``text``) for each of the ``queries`` (``query_id``, ``text``).

    Returns ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``; ties are broken by ascending id. Terms are the
    lower-cased runs of letters and digits in the full text. Each distinct query term counts once, with IDF weight
    ln(1 + (N - df + 0.5) / (df + 0.5)).

    Only documents that share a term with the query are returned, so null and empty texts never match. Duplicate rows
    are treated as separate documents or queries. A document with a null id counts in the statistics but is never
    returned. Other columns are ignored. ``shard_bytes``, the text size per shard, bounds task memory and does not
    affect the result.
    """
    if k < 1 or not 0 <= k1 <= 50 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 from 0 to 50 and b from 0 to 1")
    corpus = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    query_df = with_arrow_columns(
        queries,
        sanitize_text("text"),
        "terms array<string>",
        lambda texts: [tokenize(texts)],
    )
    query_key = F.monotonically_increasing_id().alias("query")
    terms = F.array_distinct("terms").alias("terms")
    query_df = query_df.select(
        query_key, F.col("query_id").cast("long"), terms, F.lit(0.0).alias("floor")
    )
    query_df, query_folder = share_table(query_df)

    counts = corpus.mapInArrow(
        partial(_count_terms, shard_bytes),
        "term string, df long, words long, bytes long",
    )
    counts = materialize(
        counts.groupBy("term").agg(
            *[F.sum(name).alias(name) for name in counts.columns[1:]]
        )
    )
    num_docs, num_tokens, text_bytes = counts.filter(F.isnull("term")).drop(
        "term"
    ).first() or (0, 0, 0)
    idf = F.log1p((num_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    query_term_counts = counts.join(
        query_df.select(F.explode("terms").alias("term")).distinct(),
        "term",
        "left_semi",
    )
    _, idf_folder = share_table(query_term_counts.select("term", idf.alias("idf")))

    bm25 = Bm25(k1, b, num_tokens / num_docs if num_tokens else 1)

    def search_partitions(df: DataFrame, folder: str, num_groups: int) -> DataFrame:
        search = partial(_search_shards, folder, idf_folder, bm25, k, shard_bytes)
        hits = df.coalesce(num_groups).mapInArrow(search, _HITS_SCHEMA)
        while (num_groups := num_groups // MERGE_WIDTH) > 1:
            hits = _merge_top_hits(
                hits.withColumn("group", F.pmod(F.xxhash64("hits"), F.lit(num_groups))),
                k,
                "group",
            )
        return hits.drop("group")

    # Every shard evaluates every query, so coalesce small splits, with headroom to avoid overflowing into extra shards.
    num_shards = ceil(1.25 * text_bytes / shard_bytes)
    sample_shards = max(
        num_shards // INITIAL_SAMPLE_DIVISOR,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    corpus = corpus.filter(F.col("doc_id").isNotNull())
    # With only a few shards remaining, waiting for the lower bounds costs more time than the pruning saves.
    if num_shards < 1.5 * sample_shards:
        hits = search_partitions(corpus, query_folder, max(num_shards, sample_shards))
    else:
        in_sample = F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)) < sample_shards
        hits = materialize(
            _merge_top_hits(
                search_partitions(
                    corpus.filter(in_sample), query_folder, sample_shards
                ),
                k,
            )
        )
        min_scores = hits.select(
            "query", (-F.get("hits", k - 1)["cost"]).alias("floor")
        )
        _, query_folder = share_table(
            query_df.drop("floor")
            .join(min_scores, "query", "left")
            .fillna(0.0, "floor")
        )
        hits = hits.unionByName(
            search_partitions(
                corpus.filter(~in_sample), query_folder, num_shards - sample_shards
            )
        )
    ranked = _merge_top_hits(hits, k).select(
        "query_id", F.posexplode_outer("hits").alias("place", "hit")
    )
    rank = F.col("place") + 1
    score = -F.col("hit.cost")
    return ranked.select(
        "query_id", rank.alias("rank"), "hit.doc_id", score.alias("score")
    )


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lower-cased alphanumeric tokens."""
    cleaned = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " ")
    )
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(cleaned, ""), None, cleaned)
    ).fill_null([])


def _merge_top_hits(hits: DataFrame, k: int, *keys: str) -> DataFrame:
    """Keep the top k hits per query and ``keys``. ``cost`` is the negated score, so ascending order is rank order."""
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
    return hits.groupBy("query", "query_id", *keys).agg(top_hits.alias("hits"))


def _count_terms(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's document frequencies, plus a null-term row with its document, word and byte totals."""
    for segments, num_bytes in _iter_shards(batches, shard_bytes):
        vocabulary, doc_freqs, _ = merge_vocabularies(segments)
        lengths = np.concatenate([segment.lengths for segment in segments])
        nulls = pa.nulls(len(doc_freqs), pa.int64())
        counts = pa.record_batch(
            {"term": vocabulary, "df": doc_freqs, "words": nulls, "bytes": nulls}
        )
        yield counts
        yield pa.record_batch(
            [[None], [len(lengths)], [lengths.sum()], [num_bytes]], counts.schema
        )


def _search_shards(
    query_folder: str,
    idf_folder: str,
    bm25: Bm25,
    k: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segments, _ in _iter_shards(batches, shard_bytes):
        index = ShardIndex(segments, bm25, partial(_load_idf, idf_folder))
        segments.clear()
        for query_batch in read_shared_batches(query_folder, QUERIES_PER_BLOCK):
            yield _search_query_batch(index, query_batch, k)
        del index
        pa.default_memory_pool().release_unused()


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[list[Segment], int]]:
    """Yield each shard's segments and text size in bytes. Empty texts use memory too, so a minimum size applies."""
    segments = []
    num_bytes = 0
    min_doc_bytes = ceil(shard_bytes / DOCUMENTS_PER_SHARD)
    for batch in batches:
        doc_bytes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), min_doc_bytes
        )
        for row_slice in slice_by_size(doc_bytes, min(shard_bytes, SLICE_SIZE)):
            segments.append(
                Segment(
                    pa.concat_arrays([batch["doc_id"][row_slice]]),
                    tokenize(batch["text"][row_slice]),
                )
            )
            num_bytes += doc_bytes[row_slice].sum()
            if num_bytes >= shard_bytes:
                yield segments, num_bytes
                segments, num_bytes = [], 0
    if segments:
        yield segments, num_bytes


def _load_idf(folder: str, vocabulary: pa.Array) -> np.ndarray:
    """Load the global IDF weights of a shard's terms. Terms that appear in no query are unused and stay at zero."""
    idf = np.zeros(len(vocabulary))
    for batch in read_shared_batches(folder, TERMS_PER_BLOCK):
        term_ids = pc.index_in(batch["term"], vocabulary)
        idf[term_ids.drop_null().to_numpy()] = (
            batch["idf"].filter(term_ids.is_valid()).to_numpy()
        )
    return idf


def _search_query_batch(
    index: ShardIndex, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    term_ids = pc.index_in(queries["terms"].flatten(), index.vocabulary)
    offsets = lengths_to_offsets(term_ids.is_valid().to_numpy(False))[
        lengths_to_offsets(queries["terms"].value_lengths().to_numpy())
    ]
    pa.default_memory_pool().release_unused()
    ids, scores = zip(
        *index.search(
            term_ids.drop_null().to_numpy(), offsets, k, queries["floor"].to_numpy()
        )
    )
    hit_counts = np.array([len(hits) for hits in ids])
    hits = pa.StructArray.from_arrays(
        [-np.concatenate(scores), np.concatenate(ids)], ["cost", "doc_id"]
    )
    hits = pa.ListArray.from_arrays(lengths_to_offsets(hit_counts), hits)
    return (
        queries.select(["query", "query_id"])
        .append_column("hits", hits)
        .filter(hit_counts > 0)
    )
