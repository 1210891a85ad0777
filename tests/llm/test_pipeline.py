"""Tests for each stage of the corpus pipeline. The edge-case documents are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, prose, stored, table
from tests.support import collect_rows, settings
from tillhouse.llm import jobs, mixing, simhash
from tillhouse.llm.storage import with_row_index
from tillhouse.llm.vocabulary import vocabulary_path
from tillhouse.sources.scratch import materialize

CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "row",
    "fingerprint",
    "component_id",
    "position",
    "block",
    "number",
]


def ids(df):
    return [doc_id for (doc_id,) in df.select("doc_id").collect()]


def test_each_stage_processes_previous_stage_output(spark, typical_tables):
    stage_dfs = [spark.read.parquet(f"{typical_tables}/documents.parquet")]
    for _, stage_fn in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage_fn(spark, stage_dfs[-1], typical_tables)))
    input_df, filtered_df, deduped_df, mixed_df, encoded_df = stage_dfs
    assert (
        input_df.schema
        == filtered_df.schema.toNullable()
        == deduped_df.schema.toNullable()
        == mixed_df.schema.toNullable()
    )
    assert (
        input_df.count()
        > filtered_df.count()
        > deduped_df.count()
        > mixed_df.count()
        == encoded_df.count()
    )

    assert sorted(ids(filtered_df)) == sorted(
        ids(jobs.quality_scores(spark, typical_tables).filter("predicted = 1"))
    )
    assert sorted(ids(deduped_df)) == sorted(
        {
            row.component_id
            for row in simhash.find_near_duplicates(filtered_df).collect()
        }
    )
    weights = Counter(mixing.damped_weights(deduped_df))
    sizes = Counter(row.source for row in mixed_df.collect())
    assert all(
        abs(sizes[source] - sizes.total() * weights[source] / weights.total()) < 1
        for source in weights
    )
    assert mixed_df.exceptAll(deduped_df).isEmpty()
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(jobs.ENCODING_VOCABULARY))
    texts = [row["text"] for row in stored(typical_tables, "documents")]
    assert all(
        row.token_ids == reference_tokenizer.encode(texts[row.doc_id]).ids
        for row in encoded_df.collect()
    )
    training_order = sorted(encoded_df.select("training_position", "doc_id").collect())
    assert (
        training_order
        == mixing.mix_documents(deduped_df, weights)
        .select("position", "doc_id")
        .collect()
    )
    assert collect_rows(corpus_pipeline.run(spark, typical_tables)) == collect_rows(
        encoded_df
    )


def test_row_index_preserves_write_order_across_uneven_and_split_files(spark, tmp_path):
    range_df = (
        spark.range(0, 10, 1, 1)
        .union(spark.range(10, 40_000, 1, 1))
        .union(spark.range(40_000, 40_002, 1, 4))
    )
    range_df.selectExpr("id", "'own' AS _metadata").write.option(
        "parquet.block.size", 2**14
    ).parquet(f"{tmp_path}/a b")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        indexed_df = with_row_index(spark.read.parquet(f"{tmp_path}/a b"), "position")
        assert sorted(indexed_df.collect()) == [(i, "own", i) for i in range(40_002)]
    assert with_row_index(spark.range(1), "position").collect() == [(0, None)]


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_tables, name, apply
):
    input_rows = [
        (n, text, "en", ["a", "b", None][n % 3], 1)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000)])
    ]
    input_rows += [input_rows[5], (None,) * 5]
    extra_fields = ", ".join(f"{column} string" for column in CONFLICTING_COLUMNS)
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {extra_fields}"
    docs_df = table(spark, [(*row, *CONFLICTING_COLUMNS) for row in input_rows], schema)
    result_df = materialize(apply(spark, docs_df, small_tables))
    assert set(collect_rows(result_df.select(CONFLICTING_COLUMNS))) == {
        tuple(CONFLICTING_COLUMNS)
    }
    if name != corpus_pipeline.STAGES[-1][0]:
        assert (
            result_df.columns == docs_df.columns
            and result_df.exceptAll(docs_df).isEmpty()
        )
    assert (
        materialize(apply(spark, materialize(docs_df.limit(0)), small_tables)).collect()
        == []
    )
