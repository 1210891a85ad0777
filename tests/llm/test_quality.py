"""Tests for the nearest-neighbour quality classifier. The high- and low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_query_plan,
    prose,
    stored,
    table,
)
from tests.support import collect_rows
from tillhouse.llm import jobs, quality

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed):
    words = prose(seed).split()
    return [" $$$ ".join(words), "!! ".join(words).upper(), " ".join([words[1]] * 50)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def examples(spark):
    texts = [*map(prose, range(90)), *map(junk, range(60))]
    return documents(spark, texts), table(
        spark, [(n, int(n < 90)) for n in range(150)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return quality.fit(*examples)


def test_held_out_recall_meets_per_class_thresholds(spark, large_tables):
    labels = {row["doc_id"]: row["quality"] for row in stored(large_tables, "labels")}
    scored = jobs.quality_scores(spark, large_tables).collect()
    assert len(scored) == 10_000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    for label, min_recall in [(0, 0.95), (1, 0.995)]:
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    spark.read.parquet(f"{small_tables}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.read.parquet(f"{small_tables}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(jobs.held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_rows(jobs.quality_scores(spark, str(tmp_path))) == collect_rows(
        jobs.quality_scores(spark, small_tables)
    )


def test_blockwise_scores_match_brute_force_knn(model, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_CELLS", 7 * quality.NUM_TERMS)
    texts = [
        f"{prose(seed, seed - 190)} {junk(seed)[: 6 * (260 - seed)]}"
        for seed in range(200, 260)
    ]
    expected = []
    for vector in quality.term_matrix(texts) @ model.projection:
        similarities = [
            vector @ example / np.linalg.norm(vector) for example in model.examples
        ]
        min_similarity = sorted(similarities)[-model.neighbours] - quality.EPSILON
        weights, labels = zip(
            *[
                vote
                for vote in zip(similarities, model.labels)
                if vote[0] >= min_similarity
            ]
        )
        expected.append(np.average(labels, weights=weights))
    assert model.scores(texts) == pytest.approx(expected)
    assert any(0 < score < 1 for score in expected)


def test_scores_edge_case_and_very_long_texts(spark, model):
    scores = collect_by_id(
        quality.score(documents(spark, [*EDGE_CASE_TEXTS, prose(1, 300_000)]), model),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:4] == [0.6] * 4


def test_end_of_long_text_affects_score(model):
    assert model.scores(
        [prose(1, 2000), prose(1, 2000) + " $$$ x" * 50_000]
    ).round().tolist() == [1, 0]


def test_vote_includes_all_tied_neighbours(spark):
    labels_df = table(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)
    tied_model = quality.fit(
        documents(spark, ["same text"] * 4), labels_df, neighbours=1
    )
    scored_df = quality.score(
        documents(spark, ["same text"]), tied_model, threshold=0.25
    )
    assert collect_rows(scored_df.select("score", "predicted")) == [(0.25, 1)]


def test_fit_caps_sample_size_and_skips_invalid_rows(spark, examples):
    assert len(quality.fit(*examples, max_examples=20).labels) == 20
    docs_df = table(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "e")]
    )
    labels_df = table(
        spark,
        [(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (5, 7), (6, 1)],
        LABEL_SCHEMA,
    )
    assert sorted(quality.fit(docs_df, labels_df).labels) == [0, 1]


def test_untrained_model_accepts_all_and_empty_input_returns_no_rows(spark, model):
    untrained = quality.fit(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        collect_rows(
            quality.score(documents(spark, ["a", None]), untrained).select(
                "score", "predicted"
            )
        )
        == [(0.5, 1)] * 2
    )
    assert quality.score(documents(spark, []), model).collect() == []


def test_scoring_overwrites_conflicting_columns_and_runs_udf_once_without_shuffle(
    spark, model, capsys
):
    schema = "doc_id long, text string, score string, predicted string, label int"
    input_df = table(spark, [(None, junk(999), "old", "old", 1)] * 2, schema)
    rejected_df = quality.score(input_df, model).filter("predicted = 0")
    assert collect_rows(rejected_df.drop("text")) == [(None, 0.0, 0, 1)] * 2
    plan = get_query_plan(rejected_df, capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
