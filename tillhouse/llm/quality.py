"""A k-nearest-neighbours classifier for document quality.

Each text is converted to a weighted bag of terms, which latent semantic analysis (Deerwester et al., 1990) reduces to
a low-dimensional vector. The vectors of a bounded number of labelled examples are broadcast, and documents are
compared with all of them in batches using exact cosine similarity.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import sanitize_text, with_arrow_columns

# There are three feature groups: hashed words, character-class trigrams, and the log2-bucketed distance to the
# previous occurrence of a word or word trigram.
WORD_TERMS = 1024
CHARACTER_KINDS = 8
DISTANCE_TERMS = 12
NUM_TERMS = WORD_TERMS + CHARACTER_KINDS**3 + 2 * DISTANCE_TERMS
# Maximum number of cosine similarities that a task holds in memory at once.
BLOCK_CELLS = 2**21
# Similarities within this tolerance are tied, so that rounding in a matrix product can't affect neighbour selection.
EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The projection from terms to the latent space, and the labelled examples as unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the quality score of each text, computed in batches."""
        batch_size = max(1, BLOCK_CELLS // max(len(self.labels), NUM_TERMS))
        batches = (
            term_matrix(texts[start : start + batch_size])
            for start in range(0, len(texts), batch_size)
        )
        return np.concatenate(
            [
                self._vote(_l2_normalize(features @ self.projection))
                for features in batches
            ]
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth_idx = max(len(self.labels) - self.neighbours, 0)
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx]
        doc_idx, example_idx = np.nonzero(
            similarities >= np.maximum(kth_similarity - EPSILON, EPSILON)[:, None]
        )
        weights = similarities[doc_idx, example_idx]
        total = np.bincount(doc_idx, weights, len(vectors))
        positive = np.bincount(
            doc_idx, weights * self.labels[example_idx], len(vectors)
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(vectors), self.labels.mean()),
            where=total > 0,
        ).round(9)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on the ``documents`` (``doc_id``, ``text``) whose ``label_col`` in ``labels`` is 0 or 1.

    At most ``max_examples`` documents are sampled by id hash, which bounds the data that is collected and
    broadcast. Null ids and other label values are ignored. Duplicate ids are reduced to one example, using the
    minimum label and the lexicographically greatest text.
    """
    valid = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    matched_labels = valid.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = with_arrow_columns(
        sample, sanitize_text("text"), "terms binary", _packed_terms
    )
    rows = sorted(sample.select("terms", "label").collect())

    features = np.empty((len(rows), NUM_TERMS), np.float32)
    for i, row in enumerate(rows):
        features[i] = np.frombuffer(row.terms, np.float16)
    projection = _latent_projection(features, dimensions)
    examples = _l2_normalize((features @ projection).astype(np.float64))
    return QualityModel(
        projection.astype(np.float64),
        examples,
        np.array([row.label for row in rows]),
        neighbours,
    )


def score(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    The score depends only on the full text. It is the fraction of positive labels among the nearest examples, weighted
    by cosine similarity; all ties for the k-th neighbour are included. A text with no similar example, such as a null
    or blank one, gets the overall positive rate, or 0.5 if the model has no examples. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray]:
        return (broadcast_model.value.scores(texts.to_pylist()),)

    scored = with_arrow_columns(
        documents, sanitize_text(text), "score double", score_batch
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def term_matrix(texts: list[str]) -> np.ndarray:
    """Return one row per text of square-rooted term frequencies, normalized so each feature group has equal weight."""
    matrix = np.zeros((len(texts), NUM_TERMS))
    for row, text in zip(matrix, texts):
        if data := text.encode().strip():
            row[:] = np.concatenate(
                [counts / counts.sum() for counts in _term_counts(data)]
            )
    return np.sqrt(matrix, out=matrix)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    checks = [
        character.islower(),
        character.isupper(),
        character.isdigit(),
        character == b"\n",
        character.isspace(),
    ]
    return [*checks, character in b".,'\"", byte > 127, True].index(True)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _term_counts(text: bytes) -> list[np.ndarray]:
    word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.int64)
    trigram_hashes = word_hashes[:-2] << 30 ^ word_hashes[1:-1] << 15 ^ word_hashes[2:]
    char_classes = np.frombuffer(
        (b"\n" + text + b"\n").translate(_BYTE_CLASSES), np.uint8
    ).astype(np.uint16)
    class_trigrams = (
        char_classes[:-2] * CHARACTER_KINDS + char_classes[1:-1]
    ) * CHARACTER_KINDS + char_classes[2:]
    return [
        np.bincount(word_hashes % WORD_TERMS, minlength=WORD_TERMS),
        np.bincount(class_trigrams, minlength=CHARACTER_KINDS**3),
        np.concatenate(
            [_repeat_distances(word_hashes), _repeat_distances(trigram_hashes)]
        ),
    ]


def _repeat_distances(values: np.ndarray) -> np.ndarray:
    """Return a histogram of repeat distances, with buckets for first occurrences and distances 1, 2-3, 4-7, ..."""
    order = np.argsort(values, kind="stable")
    distances = np.diff(order)[np.diff(values[order]) == 0]
    counts = np.bincount(
        np.minimum(np.frexp(distances)[1], DISTANCE_TERMS - 1), minlength=DISTANCE_TERMS
    )
    counts[0] = len(values) - len(distances)
    return counts


def _packed_terms(texts: pa.Array) -> tuple[list[bytes]]:
    return (
        [
            term_matrix([text]).astype(np.float16).tobytes()
            for text in texts.to_pylist()
        ],
    )


def _latent_projection(features: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the leading right singular vectors by subspace iteration and scale them by IDF."""
    idf = (
        1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    ).astype(np.float32)[:, None]
    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, min(dimensions, len(features))), np.float32
    )
    for _ in range(8):
        basis = np.linalg.qr(idf * (features.T @ (features @ (idf * basis))))[0]
    return idf * basis


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), EPSILON)
