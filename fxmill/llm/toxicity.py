"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with ``ftrl``.

L1 regularization keeps the model sparse, so it is shipped to every task and scoring needs no shuffle. Features are
not normalized by text length, so an insult has the same weight in a long text as in a short one. Hashes keep all
64 bits to avoid collisions between toxic features and the features of long clean texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import seeded_hash, is_sampled, store, sanitized_text
from fxmill.llm.ftrl import FtrlSettings, SparseModel, fit_ftrl
from fxmill.llm.tables import is_held_out, read_table
from fxmill.workspace import discarding_intermediates

EXAMPLES_PER_CLASS = 5000
TOXICITY_THRESHOLD = 0.7
# Word offsets of each feature, counted back from its last word: n-grams, then bigrams that skip one or two words.
SKIP_GRAM_PATTERNS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the toxicity labels of two thirds of the documents, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=3, fold=1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, labels.select("doc_id", F.col("toxic").alias("label"))
        ),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    settings: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> SparseModel:
    """Fit on a seeded sample of ``labels`` (``doc_id``, ``label`` 0 or 1), capped at ``examples_per_class``.

    The intercept is corrected for the per-class sampling rates. Null labels and ids are ignored. Examples are
    deduplicated by id and count as toxic if any of their labels is positive. With no labels, every score is 0.5.
    """

    @F.arrow_udf("ARRAY<BIGINT>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in B.split_arrays(batches):
            features, text_indices = extract_hashed_features(texts)
            parts = np.split(
                features, np.searchsorted(text_indices, np.arange(1, len(texts)))
            )
            yield pa.array([np.unique(part) for part in parts], pa.list_(pa.int64()))

    with discarding_intermediates():
        doc_labels = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
        doc_labels = store(
            doc_labels.agg((F.max("label") > 0).cast("int").alias("label"))
        )
        doc_labels = doc_labels.withColumn("lot", seeded_hash("doc_id", seed=seed))
        class_counts = dict(doc_labels.groupBy("label").count().collect())
        sample_rates = [
            min(1.0, examples_per_class / class_counts.get(label, 1))
            for label in (0, 1)
        ]
        # Downsample each class to about twice its cap first to keep the ranking window cheap.
        downsampled = doc_labels.filter(
            is_sampled(F.col("lot"), 2 * F.lit(sample_rates)[F.col("label")])
        )
        ranked = downsampled.withColumn(
            "place", F.row_number().over(Window.partitionBy("label").orderBy("lot"))
        )
        train_labels = F.broadcast(ranked.filter(F.col("place") <= examples_per_class))
        texts = (
            docs.select("doc_id", "text")
            .join(train_labels, "doc_id")
            .groupBy("lot", "label")
        )
        texts = store(texts.agg(F.max(sanitized_text()).alias("text")))
        model = fit_ftrl(
            texts.select("lot", "label", featurize("text").alias("features")), settings
        )
    return model._replace(
        intercept=model.intercept + math.log(sample_rates[0] / sample_rates[1])
    )


def score_toxicity(
    docs: DataFrame, model: SparseModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the row's full text, so identical texts get identical scores. A null or empty text has
    no features and is scored by the intercept alone. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in B.split_arrays(batches):
            yield pa.array(
                model.probabilities(*extract_hashed_features(texts), len(texts))
            )

    scored = docs.withColumn("score", score(sanitized_text()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def explain_toxicity(docs: DataFrame, model: SparseModel, limit: int = 5) -> DataFrame:
    """Add ``evidence``: up to ``limit`` phrases that increase the full text's score most, by descending weight.

    Each entry has the ``phrase`` (``_`` marks a skipped word), the zero-based ``word`` index where it first starts,
    and its ``weight`` in log-odds. Ties are broken by hash. A null or empty text has no evidence, duplicate rows
    are preserved, and empty input returns an empty DataFrame.
    """

    @F.arrow_udf("ARRAY<STRUCT<phrase: STRING, word: BIGINT, weight: DOUBLE>>")
    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in B.split_arrays(batches):
            yield _extract_evidence(texts, model, limit)

    return docs.withColumn("evidence", explain(sanitized_text()))


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each feature occurrence, in text order. Words are lowercase alphanumeric."""
    tokens = B.split_words(texts)
    words = _split_normalized_words(tokens.vocabulary)
    counts = words.lengths[tokens.codes]
    hashes = B.hash_strings(words.vocabulary)[words.codes][
        B.concat_ranges(B.lengths_to_offsets(words.lengths)[tokens.codes], counts)
    ]
    lengths = B.segment_sums(counts, tokens.lengths)

    features = np.empty((len(hashes), len(SKIP_GRAM_PATTERNS)), np.uint64)
    for pattern_id, pattern in enumerate(SKIP_GRAM_PATTERNS):
        feature = np.uint64(pattern_id)
        for offset in pattern:
            feature = B.mix64(feature + np.roll(hashes, offset))
        features[:, pattern_id] = feature
    is_valid = _valid_pattern_mask(lengths)
    return features[is_valid].view(np.int64), B.parent_indices(
        B.segment_sums(is_valid.sum(axis=1), lengths)
    )


def _split_normalized_words(texts: pa.Array) -> B.Words:
    return B.split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", " ")
    )


def _valid_pattern_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the patterns that can end at each word, given the word count of each text."""
    return B.element_positions(lengths)[:, None] >= [
        pattern[-1] for pattern in SKIP_GRAM_PATTERNS
    ]


def _extract_evidence(texts: pa.Array, model: SparseModel, limit: int) -> pa.Array:
    """Return each text's top phrases, reconstructed from word positions because hashes are not reversible."""
    features, text_indices = extract_hashed_features(texts)
    weights = B.look_up(model.features, model.weights, features)
    selected = np.flatnonzero(weights > 0)
    selected = selected[
        np.lexsort((features[selected], -weights[selected], text_indices[selected]))
    ]
    selected = selected[B.run_starts(text_indices[selected], features[selected])]
    counts = np.bincount(text_indices[selected], minlength=len(texts))
    selected = selected[B.element_positions(counts) < limit]

    words = _split_normalized_words(texts)
    ends, pattern_ids = (
        axis[selected] for axis in np.nonzero(_valid_pattern_mask(words.lengths))
    )
    starts = (
        B.element_positions(words.lengths)[ends]
        - np.array([pattern[-1] for pattern in SKIP_GRAM_PATTERNS])[pattern_ids]
    )

    def format_phrase(end: int, pattern_id: int) -> str:
        span = words.vocabulary.take(
            words.codes[end - SKIP_GRAM_PATTERNS[pattern_id][-1] : end + 1]
        ).to_pylist()
        return " ".join(
            word if len(span) - i in SKIP_GRAM_PATTERNS[pattern_id] else "_"
            for i, word in enumerate(span, 1)
        )

    columns = [
        pa.array(map(format_phrase, ends, pattern_ids), pa.string()),
        starts,
        weights[selected],
    ]
    return B.list_array(
        pa.StructArray.from_arrays(columns, ["phrase", "word", "weight"]),
        np.minimum(counts, limit),
    )
