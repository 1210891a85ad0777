"""Test consistent weighted sampling against a reference implementation and exact similarities."""

import math
import re
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_query_plan,
    prose,
    table,
)
from tests.support import collect_rows
from tillhouse.llm.weighted_fingerprints import fingerprints, estimate_similarity


def xxhash64_longs(*values):
    """Compute Spark's xxhash64 over long values, as an unsigned integer."""
    seed = 42
    for value in values:
        seed = xxh64_intdigest(struct.pack("<Q", value % 2**64), seed)
    return seed


def reference_fingerprint(text, num_samples):
    """Compute a fingerprint using the paper's formulas, evaluating every term for every sample."""

    def sample_term(word, weight, sample_index):
        term_hash = xxh64_intdigest(word.encode(), 42)
        halves = [
            *divmod(xxhash64_longs(term_hash ^ sample_index), 2**32),
            *divmod(xxhash64_longs(~(term_hash ^ sample_index)), 2**32),
        ]
        e1, e2, e3, e4 = (-math.log((half + 0.5) / 2**32) for half in halves)
        r, c, beta = e1 + e2, e3 + e4, e1 / (e1 + e2)
        t = math.floor(math.log(weight) / r + beta)
        return (
            c / (math.exp(r * (t - beta)) * math.exp(r)),
            f"{xxhash64_longs(term_hash, t) % 2**16:04x}",
        )

    weights = Counter(text.lower().split() or [""])
    return "".join(
        min(sample_term(*term, sample_index) for term in weights.items())[1]
        for sample_index in range(num_samples)
    )


def generalised_jaccard(left, right):
    left = Counter(left.lower().split())
    right = Counter(right.lower().split())
    return (left & right).total() / (left | right).total()


def compute_similarities(spark, pairs, num_samples):
    documents_df = documents(spark, [text for pair in pairs for text in pair])
    signatures = collect_by_id(
        fingerprints(documents_df, samples=num_samples), "fingerprint"
    )
    pairs_df = table(
        spark,
        zip(range(len(pairs)), signatures[::2], signatures[1::2]),
        "doc_id long, one string, other string",
    )
    return collect_by_id(
        pairs_df.withColumn(
            "likeness", estimate_similarity(F.col("one"), F.col("other"))
        ),
        "likeness",
    )


def test_candidate_pruning_does_not_change_fingerprints(spark):
    texts = [
        "",
        "One",
        "a a a b",
        "x " * 5000 + "y",
        *[prose(num_words, num_words) for num_words in (30, 300, 20_000)],
    ]
    assert collect_by_id(fingerprints(documents(spark, texts)), "fingerprint") == [
        reference_fingerprint(t, 64) for t in texts
    ]


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    pairs = [
        ("a", "a a"),
        ("a " * 10, "a " * 100),
        ("a a a b", "a b b b"),
        ("a b", "c d"),
        ("A  b", "b\na"),
    ]
    pairs += [
        (prose(1, 200), prose(1, 150) + " " + prose(2, 50)),
        (prose(3, 200), prose(4, 200)),
    ]
    assert compute_similarities(spark, pairs, 4096) == pytest.approx(
        [generalised_jaccard(*pair) for pair in pairs], abs=0.03
    )


def test_estimate_is_unbiased_at_default_sample_count(spark):
    pairs = [(f"a{n} " * 3 + f"b{n} c{n}", f"a{n} b{n} b{n} d{n}") for n in range(300)]
    assert np.mean(compute_similarities(spark, pairs, 64)) == pytest.approx(
        2 / 7, abs=0.012
    )


def test_edge_case_and_long_texts_have_full_length_fingerprints(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    signatures = collect_by_id(
        fingerprints(
            documents(
                spark, [*EDGE_CASE_TEXTS, long_text, long_text + " tail" * 200_000]
            )
        ),
        "fingerprint",
    )
    assert len(signatures) == len(EDGE_CASE_TEXTS) + 2 and all(
        re.fullmatch("[0-9a-f]{256}", signature) for signature in signatures
    )
    assert (
        len(set(signatures[:4])) == 1
        and signatures[5] == signatures[6]
        and signatures[-1] != signatures[-2]
    )


def test_handles_null_keys_duplicates_and_column_name_collisions_without_udfs_or_joins(
    spark, capsys
):
    input_df = table(
        spark,
        [(None, "a", 1), (1, "a", 1), (1, "a", 2), (1, "b", 1)],
        "sample long, text string, term int",
    )
    result_df = fingerprints(input_df, ["sample"], samples=2)
    fingerprint_a = reference_fingerprint("a", 2)
    fingerprint_b = reference_fingerprint("b", 2)
    assert Counter(collect_rows(result_df)) == Counter(
        [(None, fingerprint_a), (1, fingerprint_a), (1, fingerprint_b)]
    )
    assert not re.search("Python|Pandas|Arrow|Join", get_query_plan(result_df, capsys))
    assert fingerprints(documents(spark, [])).collect() == []
