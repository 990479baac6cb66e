"""A k-nearest-neighbours (k-NN) classifier for document quality.

Each text is represented by hashed word and word-shape features plus repetition ratios. Latent semantic analysis
(LSA), fitted on the labelled examples, reduces these to a low-dimensional embedding. Every task receives the example
embeddings and multiplies them with blocks of documents, giving exact nearest neighbours without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import seeded_hash, is_sampled, sanitized_text
from fxmill.llm.tables import is_held_out, read_table

MAX_EXAMPLES = 8000
DIMENSIONS = 48
NEIGHBOURS = 15
# Votes are weighted by cosine similarity raised to this power, so a few close neighbours outweigh many distant ones.
SHARPNESS = 8
QUALITY_THRESHOLD = 0.7

_WORD_TERMS = 512
_SHAPE_TERMS = 448
_LENGTH_TERMS = 12
_REPEAT_ORDERS = (1, 3, 8)
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + 2 * len(_REPEAT_ORDERS)
# Maps runs of each character class to a word-shape symbol. Other characters are left unchanged.
_WORD_SHAPE_PATTERNS = {
    r"\p{Lu}{2,}": "AA",
    r"\p{Lu}": "A",
    r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a",
    r"\pN+": "9",
}
_BLOCK_ROWS = 256


class QualityModel(NamedTuple):
    """``projection`` maps term vectors to the latent space; ``examples`` are the L2-normalised training embeddings."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize(term_vectors(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's neighbours, or the global mean if no cosine is positive."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth_index = max(0, len(self.labels) - self.neighbours)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[
            :, kth_index, None
        ]
        rows, cols = np.nonzero((similarities >= kth_similarity) & (similarities > 0))
        weights = similarities[rows, cols].astype(np.float64) ** SHARPNESS
        votes, total = (
            np.bincount(rows, values, len(vectors))
            for values in (weights * self.labels[cols], weights)
        )
        return np.divide(
            votes, total, out=np.full(len(vectors), self.labels.mean()), where=total > 0
        ).clip(0, 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        vectors = self.embed(texts)
        return np.concatenate(
            [
                self.vote(vectors[i : i + _BLOCK_ROWS])
                for i in range(0, len(texts), _BLOCK_ROWS)
            ]
        )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on a 75% training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored_df = score_quality(
        docs,
        fit_quality_model(
            docs, labels.select("doc_id", F.col("quality").alias("label"))
        ),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a seeded sample of up to ``max_examples`` from ``labels`` (``doc_id``, ``label`` 0 or 1).

    Null labels and ids are ignored. Examples are deduplicated by id, and multiple labels for an id are averaged.
    Sampling limits both the training cost and the size of the model sent to each task.
    """
    labels_df = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample_hash = seeded_hash("doc_id", seed=seed)
    sample_df = (
        labels_df.filter(
            is_sampled(sample_hash, 2 * max_examples / max(labels_df.count(), 1))
        )
        .orderBy(sample_hash)
        .limit(max_examples)
    )

    @F.arrow_udf("binary")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in B.split_arrays(batches):
            yield pa.array(
                [vector.tobytes() for vector in term_vectors(texts)], pa.binary()
            )

    train_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    features_df = train_df.select(
        "doc_id", "label", extract_features(sanitized_text()).alias("terms")
    )
    examples = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(
        b"".join(examples["terms"].to_pylist()), np.float32
    ).reshape(-1, _TERMS)

    _, eigenvectors = np.linalg.eigh((features.T @ features).astype(np.float64))
    projection = eigenvectors[:, -dimensions:].astype(np.float32)
    return QualityModel(
        projection,
        _l2_normalize(features @ projection),
        examples["label"].to_numpy(),
        neighbours,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label that is 1 if ``score >= threshold`` and 0 otherwise.

    Each row is scored only on its full text, with null treated as empty. All examples tied with the k-th neighbour
    are included in the vote. A model with no examples scores 0.5. Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(model.score(texts)) for texts in B.split_arrays(batches))

    scored_df = docs.withColumn("score", score(sanitized_text()))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies. Feature groups have roughly equal weight."""
    words = B.split_words(texts)
    doc_indices = words.owners
    positions = B.element_positions(words.lengths)
    sizes = np.maximum(words.lengths, 1)
    shapes = words.vocabulary
    for pattern, symbol in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    hashes = B.hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]

    def compute_tf(term_hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = doc_indices * num_buckets + (
            term_hashes % np.uint64(num_buckets)
        ).astype(np.int32)
        return (
            np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
                -1, num_buckets
            )
            / sizes[:, None]
        )

    features = [
        compute_tf(hashes, _WORD_TERMS),
        compute_tf(B.hash_strings(shapes)[words.codes], _SHAPE_TERMS),
    ]
    for n in _REPEAT_ORDERS:
        features.append(
            _ngram_repetition_ratios(
                B.ngram_hashes(hashes, positions, n), doc_indices, sizes
            )
            / len(_REPEAT_ORDERS)
        )
    log_lengths = np.minimum(np.log2(words.lengths + 1), _LENGTH_TERMS - 1)
    features.append(
        np.maximum(0, 1 - np.abs(log_lengths[:, None] - np.arange(_LENGTH_TERMS)) / 2)
        / 4
    )
    return np.sqrt(np.hstack(features), dtype=np.float32)


def _ngram_repetition_ratios(
    ngram_hashes: np.ndarray, doc_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the fractions of each text's n-grams that are first occurrences and repeats."""
    sorted_keys = np.sort(doc_indices.astype(np.uint64) << 48 | ngram_hashes >> 16)
    repeat_ratio = (
        np.bincount(doc_indices[~B.run_starts(sorted_keys)], minlength=len(sizes))
        / sizes
    )
    return np.column_stack([1 - repeat_ratio, repeat_ratio])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
