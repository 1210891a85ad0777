"""Pipeline from raw documents to training tokens: quality filtering, near-deduplication, source mixing, tokenization.

Each stage takes (spark, docs, sf_dir). Its output is written as Parquet to shared storage and read back as the next
stage's input, so losing an executor recomputes at most part of one stage. Null text is treated as empty, extra
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, jobs, mixing, quality, simhash
from tillhouse.llm.storage import read_repartitioned, with_row_index
from tillhouse.llm.vocabulary import Vocabulary, vocabulary_path
from tillhouse.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. With no labels, keep all rows."""
    scored_df = quality.score(
        docs.select("text", F.struct("*").alias("row")),
        jobs.quality_model(spark, sf_dir),
    )
    return scored_df.filter(F.col("predicted") == 1).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and SimHash near-duplicates, keeping the lowest id in each connected component."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave documents by source and downsample oversized sources. Null counts as its own source."""
    packed_df = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return mixing.mix_documents(packed_df, mixing.damped_weights(docs)).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names.

    ``training_position`` is the document's row index in the materialized mixture, or null if it isn't file-backed.
    """
    vocabulary = Vocabulary(vocabulary_path(jobs.ENCODING_VOCABULARY))
    encoded_df = bpe.encode(with_row_index(docs, "training_position"), vocabulary)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
