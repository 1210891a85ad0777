"""Tests for BM25 search against a brute-force reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, prose, stored, table
from tests.support import collect_rows
from tillhouse.llm import jobs, search, shard_index
from tillhouse.llm.columns import lengths_to_offsets
from tillhouse.llm.shard_index import Bm25, Segment, ShardIndex

QUERY_SCHEMA = "query_id long, text string"


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_bm25(corpus, queries, k):
    term_counts = [Counter(tokenize(text)) for _, text in corpus]
    mean_length = np.mean([counts.total() for counts in term_counts])
    postings = defaultdict(list)
    for doc_idx, counts in enumerate(term_counts):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        for term, tf in counts.items():
            postings[term].append((doc_idx, tf * 2.2 / (tf + length_norm)))
    for query_id, text in queries:
        scores = Counter()
        for term in set(tokenize(text)):
            idf = math.log(
                1
                + (len(corpus) - len(postings[term]) + 0.5)
                / (len(postings[term]) + 0.5)
            )
            for doc_idx, weight in postings[term]:
                scores[doc_idx] += idf * weight
        hits = sorted(
            (-round(score, 9), corpus[n][0])
            for n, score in scores.items()
            if corpus[n][0] is not None
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(hits[:k], 1)
        )


def assert_same_hits(result_df, expected):
    actual, expected = (
        sorted(hits, key=lambda hit: repr(hit[:2]))
        for hits in (collect_rows(result_df), expected)
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-6
    )


def make_multilingual_texts(count):
    """Generate synthetic (doc_id, text) pairs of widely varying length. The languages share every tenth term."""
    rng = random.Random(0)

    def make_text(language):
        ranks = [
            int(5000 ** rng.random()) for _ in range(int(rng.lognormvariate(4, 1)))
        ]
        return " ".join(f"{language if rank % 10 else 'all'}{rank}" for rank in ranks)

    return [(doc_id, make_text("abc"[doc_id % 3])) for doc_id in range(count)]


def build_test_index(corpus, queries):
    """Index the corpus as a single shard. Return the index, the flattened query term ids and per-query offsets."""
    terms = pa.array([tokenize(text) for _, text in corpus])
    doc_freqs = Counter(
        term for document in terms.to_pylist() for term in set(document)
    )

    def compute_idf(vocabulary):
        freqs = np.array([doc_freqs[term] for term in vocabulary.to_pylist()])
        return np.log1p((len(corpus) - freqs + 0.5) / (freqs + 0.5))

    segment = Segment(pa.array([doc_id for doc_id, _ in corpus]), terms)
    index = ShardIndex(
        [segment], Bm25(1.2, 0.75, len(terms.values) / len(terms)), compute_idf
    )
    term_to_id = {
        term: term_id for term_id, term in enumerate(index.vocabulary.to_pylist())
    }
    query_term_ids = [
        np.array([term_to_id[term] for term in set(tokenize(text))], int)
        for _, text in queries
    ]
    return (
        index,
        np.concatenate(query_term_ids),
        lengths_to_offsets([len(query) for query in query_term_ids]),
    )


def test_job_matches_brute_force_on_sample_corpus(spark, typical_tables):
    corpus = [
        (row["doc_id"], row["text"]) for row in stored(typical_tables, "documents")
    ]
    assert_same_hits(
        jobs.similar_documents(spark, typical_tables),
        brute_force_bm25(corpus, corpus[::20], 10),
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "k, shard_bytes, partitions",
    [(1, 10**6, 1), (10, 10**6, 1), (10, 5000, 3), (700, 90_000, 2)],
)
def test_sharding_and_pruning_preserve_results_including_ties(
    spark, monkeypatch, k, shard_bytes, partitions
):
    monkeypatch.setattr(search, "MERGE_WIDTH", 4)
    corpus = [
        (600 - n, prose(n if n % 3 else 0, 5 + n % 90 if n % 3 else 30))
        for n in range(600)
    ]
    queries = [*corpus[:40], (-1, "the"), (-2, "kalo unheard"), (-3, "of and to")]
    docs_df = table(spark, corpus).coalesce(partitions)
    result_df = search.search_top_k(
        docs_df, table(spark, queries, QUERY_SCHEMA), k, shard_bytes=shard_bytes
    )
    assert_same_hits(result_df, brute_force_bm25(corpus, queries, k))


def test_pruning_limits_fully_scored_documents(large_tables):
    terms = pa.array(
        [tokenize(row["text"]) for row in stored(large_tables, "documents")[:4000]]
    )
    doc_freqs = Counter(
        term for document in terms.to_pylist() for term in set(document)
    )

    def compute_idf(vocabulary):
        return np.log(
            len(terms) / np.array([doc_freqs[term] for term in vocabulary.to_pylist()])
        )

    segment = Segment(pa.array(range(len(terms))), terms)
    index = ShardIndex(
        [segment], Bm25(1.2, 0.75, len(terms.values) / len(terms)), compute_idf
    )
    term_to_id = {
        term: term_id for term_id, term in enumerate(index.vocabulary.to_pylist())
    }
    for query in map(set, terms[:100].to_pylist()):
        ((ids, _),) = index.search(
            np.array([term_to_id[term] for term in query], int),
            np.array([0, len(query)]),
            10,
        )
        assert len(ids) > 0
    assert 0 < index.fully_scored < 0.1 * 100 * len(terms)


@pytest.mark.parametrize(
    "limits",
    [{}, {"MOST_LAGGING": 5, "MOST_ZONES": 2}, {"FAR_SHARE": 0.9, "BLOCK_WEIGHT": 9}],
)
def test_zone_and_block_settings_do_not_affect_results(monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(shard_index, name, value)
    corpus = make_multilingual_texts(900)
    queries = [
        *corpus[:60],
        (-1, "a1"),
        (-2, "all10"),
        (-3, "a1 b1 c2"),
        (-4, " ".join(t for _, t in corpus[:30])),
    ]
    index, term_ids, offsets = build_test_index(corpus, queries)
    ids, scores = map(np.concatenate, zip(*index.search(term_ids, offsets, 10)))
    expected = list(brute_force_bm25(corpus, queries, 10))
    assert ids.tolist() == [hit[2] for hit in expected]
    assert scores == pytest.approx([hit[3] for hit in expected], abs=1e-6)


def test_skips_posting_lists_for_terms_common_in_one_language():
    corpus = make_multilingual_texts(3000)
    index, term_ids, offsets = build_test_index(corpus, corpus[:100])
    index.search(term_ids, offsets, 10)
    doc_freqs = Counter(term for _, text in corpus for term in set(tokenize(text)))
    assert (
        0
        < index.postings_read
        < 0.15
        * sum(doc_freqs[term] for term in index.vocabulary.take(term_ids).to_pylist())
    )


def test_score_threshold_prunes_candidates_and_keeps_ties():
    corpus = make_multilingual_texts(1500)
    corpus += [(-doc_id, text) for doc_id, text in corpus]
    index, term_ids, offsets = build_test_index(corpus, corpus[:100])
    baseline_hits = index.search(term_ids, offsets, 10)
    baseline_scored_count = index.fully_scored
    thresholded_hits = index.search(
        term_ids, offsets, 10, np.array([scores[2] for _, scores in baseline_hits])
    )
    for (ids, scores), (actual_ids, _) in zip(baseline_hits, thresholded_hits):
        expected_ids = ids[scores >= scores[2]].tolist()
        assert (
            len(expected_ids) >= 4
            and actual_ids[: len(expected_ids)].tolist() == expected_ids
        )
    assert index.fully_scored - baseline_scored_count < 0.6 * baseline_scored_count


def test_later_shards_use_kth_score_of_initial_shards_as_threshold(spark, monkeypatch):
    shared_tables = []
    original_share_table = search.share_table

    def share_table_spy(df):
        shared_tables.append(original_share_table(df))
        return shared_tables[-1]

    monkeypatch.setattr(search, "share_table", share_table_spy)
    corpus = [*make_multilingual_texts(600), (600, "needle")]
    queries = [*corpus[:20], corpus[-1]]
    shard_bytes = sum(len(text) for _, text in corpus) // (
        2 * spark.sparkContext.defaultParallelism
    )
    result_df = search.search_top_k(
        table(spark, corpus),
        table(spark, queries, QUERY_SCHEMA),
        3,
        shard_bytes=shard_bytes,
    )
    expected = list(brute_force_bm25(corpus, queries, 3))
    assert_same_hits(result_df, expected)
    thresholds = dict(shared_tables[-1][0].select("query_id", "floor").collect())
    assert thresholds[600] == 0
    assert all(
        0 < thresholds[query_id] <= score + 1e-6
        for query_id, rank, _, score in expected
        if rank == 3
    )


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    corpus = [
        (1, None),
        (2, ""),
        (None, "Größe"),
        (3, "größe 42"),
        (3, "größe 42"),
        (4, "pad " * 500_000 + "needle"),
    ]
    queries = [
        (1, None),
        (2, " ?! "),
        (None, "GRÖßE"),
        (5, "needle"),
        (5, "needle"),
        (6, corpus[-1][1] + " 42"),
    ]
    docs_df = table(
        spark,
        [(*row, "x", "y") for row in corpus],
        "doc_id long, text string, terms string, score string",
    )
    assert_same_hits(
        search.search_top_k(docs_df, table(spark, queries, QUERY_SCHEMA)),
        brute_force_bm25(corpus, queries, 10),
    )


@pytest.mark.parametrize(
    "texts, queries", [([], [(1, "a")]), (["a"], []), ([None, ""], [(1, "a")])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, texts, queries):
    assert (
        search.search_top_k(
            documents(spark, texts), table(spark, queries, QUERY_SCHEMA)
        ).collect()
        == []
    )
