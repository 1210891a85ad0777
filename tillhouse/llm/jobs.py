"""Jobs that run the operators with production settings on the tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, mixing, quality, search, simhash, warc
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.storage import read_repartitioned, read_table
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabulary import Vocabulary, vocabulary_path
from tillhouse.sources.scratch import new_scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
NUM_FOLDS = 5
# Documents whose id is a multiple of this are used as search queries.
QUERY_STRIDE = 20

# DuckDB SQL equivalent of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    placed AS (
        SELECT *, nullif(CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END, page_id)
            AS refers_to
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM placed"""


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary = Vocabulary(vocabulary_path(COUNTING_VOCABULARY, tokenizer_folder))
    return count_tokens(
        read_repartitioned(spark, folder, "documents"), vocabulary
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_shortcut_tokens",
    )


def held_out() -> Column:
    """Return a predicate for documents in the holdout fold used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Fit the quality classifier on the labelled documents outside the holdout fold."""
    return quality.fit(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels").filter(~held_out()),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored_df = quality.score(
        read_repartitioned(spark, folder, "documents"), quality_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(
        read_repartitioned(spark, folder, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives in the shared scratch folder, then read back the record metadata."""
    archive_path = new_scratch_path(spark, "warc")
    warc.write_archives(read_repartitioned(spark, folder, "pages"), archive_path)
    records_df = warc.read_archives(spark, archive_path, payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents for training so that every contiguous range follows the weights, downweighting large sources."""
    documents_df = read_table(spark, folder, "documents")
    return mixing.mix_documents(documents_df, mixing.damped_weights(documents_df))


def encoding_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return checksums of each document's token ids and decoded text, for comparing output across encoders."""
    vocabulary = Vocabulary(vocabulary_path(ENCODING_VOCABULARY, tokenizer_folder))
    encoded_df = bpe.encode(
        read_repartitioned(spark, folder, "documents"), vocabulary, packed=True
    )
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read_repartitioned(spark, folder, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 20th document, including self-matches."""
    documents_df = read_repartitioned(spark, folder, "documents")
    queries_df = documents_df.filter(F.col("doc_id") % QUERY_STRIDE == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search_top_k(documents_df, queries_df)
