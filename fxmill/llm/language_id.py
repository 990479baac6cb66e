"""Language identification with unigram models over a fixed, shared subword vocabulary.

Each language has its own probability for every piece, learned by expectation maximisation. A text's likelihood
under a language is the sum over all its segmentations (see ``segmentations``). Only letters are scored, in
lower case, and each distinct word in a batch is scored once.

The most likely known language may still be a poor match, so each text is also scored under a uniform background
model. Its log-likelihood gain over that background is compared with the gain on the language's training examples.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import (
    seeded_hash,
    is_sampled,
    store,
    unique_column_name,
    sanitized_text,
)
from fxmill.llm.pieces import read_vocabulary
from fxmill.llm.segmentations import PieceTrie
from fxmill.llm.tables import is_held_out, read_table
from fxmill.workspace import discarding_intermediates

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 2000
# Maximum number of languages whose weights a task holds. Additional languages require extra passes over the documents.
LANGUAGES_PER_PASS = 128
ITERATIONS = 4
SMOOTHING = 0.05
MIN_SCORE = 0.5
MIN_FIT = 0.0

_COLUMNS_PER_CHUNK = 8
_PREDICTION_SCHEMA = (
    "STRUCT<lang_pred: STRING, likelihood: DOUBLE, total: DOUBLE, fit: DOUBLE>"
)


class LanguageProfiles(NamedTuple):
    """In-memory model for one pass: a piece-by-language log probability matrix and mean gains per character."""

    names: list[str]
    trie: PieceTrie
    weights: np.ndarray
    gains: np.ndarray

    def measure(self, words: B.Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood gain over the background for every language, and its character count."""
        text_indices = words.owners

        def score_texts(weights: np.ndarray) -> list[np.ndarray]:
            per_word = np.zeros((1 + weights.shape[1], len(words.vocabulary)))
            for word_slice, lattice in self.trie.lattices(words.vocabulary):
                for sums, values in zip(
                    per_word[:, word_slice],
                    [lattice.lengths, *lattice.log_likelihoods(weights).T],
                ):
                    sums[:] = np.bincount(lattice.owners, values, len(sums))
            return [
                np.bincount(text_indices, sums[words.codes], len(words.lengths)).astype(
                    float
                )
                for sums in per_word
            ]

        weights = np.hstack([_uniform_log_probs(self.trie), self.weights])
        totals = []
        for start in range(0, weights.shape[1], _COLUMNS_PER_CHUNK):
            char_counts, *likelihoods = score_texts(
                weights[:, start : start + _COLUMNS_PER_CHUNK].copy()
            )
            totals += likelihoods
        return np.column_stack(totals[1:]) - totals[0][:, None], char_counts

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``_PREDICTION_SCHEMA`` struct per text with the best and total log likelihood; null if no letters."""
        gains, char_counts = self.measure(B.split_words(texts))
        best = gains.argmax(axis=1)
        likelihood = gains.max(axis=1)
        expected_gain = char_counts * self.gains[best]
        fit = np.divide(
            likelihood, expected_gain, out=np.zeros(len(texts)), where=expected_gain > 0
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(self.names).take(best),
                likelihood,
                np.logaddexp.reduce(gains, axis=1),
                fit,
            ],
            ["lang_pred", "likelihood", "total", "fit"],
            mask=pc.invert(pc.match_substring_regex(texts, r"\pL")),
        )


class LanguageModel(NamedTuple):
    """One materialized ``lang, weights, gain`` table per pass. Languages are assigned to passes in code point order."""

    trie: PieceTrie
    passes: list[DataFrame]

    @property
    def languages(self) -> list[str]:
        return [
            name
            for table in self.passes
            for (name,) in sorted(table.select("lang").collect())
        ]

    def load(self, number: int) -> LanguageProfiles:
        names, weights, gains = zip(*sorted(self.passes[number].collect()))
        return LanguageProfiles(
            list(names),
            self.trie,
            np.column_stack(list(map(np.frombuffer, weights))),
            np.array(gains),
        )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = predict_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "fit"
    )


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a seeded sample of about ``examples_per_language`` distinct texts each.

    Rows with a null in either column are ignored, and duplicate texts have no effect. Empty input gives an empty model.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select(
        "lang", "text", seeded_hash("text", seed=seed).alias("lot")
    )
    remaining = store(
        labelled.groupBy("lang").agg(F.approx_count_distinct("lot").alias("texts"))
    )
    model = LanguageModel(PieceTrie.of(read_vocabulary(vocabulary_path)), [])
    while text_counts := dict(
        remaining.orderBy("lang").limit(LANGUAGES_PER_PASS).collect()
    ):
        names = list(text_counts)
        lang_index = (F.array_position(F.lit(names), F.col("lang")) - 1).cast("int")
        sample_fraction = F.get(
            F.lit([examples_per_language / count for count in text_counts.values()]),
            lang_index,
        )
        examples = labelled.filter(is_sampled(F.col("lot"), sample_fraction))
        examples = examples.select(
            lang_index.alias("language"), sanitized_text().alias("text")
        ).distinct()
        profiles = _fit_profiles(examples, names, model.trie, iterations)
        columns = {
            "lang": names,
            "weights": [column.tobytes() for column in profiles.weights.T],
            "gain": profiles.gains,
        }
        model.passes.append(store(docs.sparkSession.createDataFrame(pa.table(columns))))
        remaining = remaining.filter(F.col("lang") > names[-1])
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability among the known languages) and ``fit``.

    The fit is about 1 for typical text in the language, and negative when the background model scores higher.
    Null texts and texts without letters get ``und`` with a score and fit of 0, as do all texts if the model is empty.
    Ties go to the first language in code point order. Each row is scored independently on its full text,
    and empty input returns an empty result.
    """
    temp_col = unique_column_name(docs, "_verdict")
    prediction = F.col(temp_col)
    docs = docs.withColumn(
        temp_col,
        (
            _score_languages(model.load(0))
            if model.passes
            else F.lit(None).cast(_PREDICTION_SCHEMA)
        ),
    )
    for pass_index in range(1, len(model.passes)):
        paired = store(docs).withColumn(
            temp_col, F.array(prediction, _score_languages(model.load(pass_index)))
        )
        docs = paired.withColumn(
            temp_col, _merge_predictions(prediction[0], prediction[1])
        )
    output_columns = {
        "lang_pred": F.coalesce(prediction["lang_pred"], F.lit(UNDETERMINED)),
        "score": F.zeroifnull(F.exp(prediction["likelihood"] - prediction["total"])),
        "fit": F.zeroifnull(prediction["fit"]),
    }
    return docs.withColumns(output_columns).drop(temp_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language (default: any known one), preserving the input columns."""
    row_col = unique_column_name(docs, "_row")
    language = F.col("lang_pred")
    predictions = predict_languages(
        docs.select("text", F.struct("*").alias(row_col)), model
    )
    confident = predictions.filter(
        (language != UNDETERMINED)
        & (F.col("score") >= min_score)
        & (F.col("fit") >= min_fit)
    )
    return (
        confident if wanted is None else confident.filter(language.isin(list(wanted)))
    ).select(f"{row_col}.*")


def _uniform_log_probs(trie: PieceTrie) -> np.ndarray:
    return np.full((trie.size, 1), -np.log(trie.size))


def _score_languages(profiles: LanguageProfiles) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(profiles.judge, B.split_arrays(batches))

    return predict(sanitized_text())


def _merge_predictions(left: Column, right: Column) -> Column:
    total = F.greatest(left["total"], right["total"]) + F.log1p(
        F.exp(-F.abs(left["total"] - right["total"]))
    )
    return (
        F.when(right["likelihood"] > left["likelihood"], right)
        .otherwise(left)
        .withField("total", total)
    )


@discarding_intermediates()
def _fit_profiles(
    examples: DataFrame, names: list[str], trie: PieceTrie, iterations: int
) -> LanguageProfiles:
    examples = store(examples.sortWithinPartitions("language"))
    weights = np.repeat(_uniform_log_probs(trie), len(names), axis=1)

    def compute_expected_counts(words: B.Words, lang_index: int) -> np.ndarray:
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        piece_counts = np.zeros(trie.size)
        for word_slice, lattice in trie.lattices(words.vocabulary):
            piece_counts += lattice.expected_counts(
                weights[:, lang_index], word_counts[word_slice][lattice.owners]
            )
        return piece_counts

    def sum_gain_and_chars(words: B.Words, lang_index: int) -> np.ndarray:
        profile = LanguageProfiles(
            [names[lang_index]], trie, weights[:, [lang_index]], np.ones(1)
        )
        return np.array([values.sum() for values in profile.measure(words)])

    for _ in range(iterations):
        counts = (
            _sum_by_language(examples, compute_expected_counts, weights.shape)
            + SMOOTHING
        )
        weights = np.log(counts / counts.sum(axis=0))
    gains, char_counts = _sum_by_language(examples, sum_gain_and_chars, (2, len(names)))
    return LanguageProfiles(names, trie, weights, gains / char_counts.clip(1))


def _sum_by_language(
    examples: DataFrame,
    compute_stats: Callable[[B.Words, int], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``compute_stats`` over the examples into one column per language. Only the sums are collected."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in B.split_batches(batches):
            for lang_index in batch["language"].unique().to_pylist():
                values = compute_stats(
                    B.split_words(
                        batch["text"].filter(pc.equal(batch["language"], lang_index))
                    ),
                    lang_index,
                )
                rows = np.flatnonzero(values)
                yield pa.record_batch(
                    [rows * shape[1] + lang_index, values[rows].astype(float)],
                    names=["cell", "value"],
                )

    cells = (
        examples.mapInArrow(compute_partial_sums, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros(shape)
    sums.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return sums
