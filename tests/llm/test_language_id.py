import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxmill.llm import language_id
from fxmill.llm.language_id import (
    LanguageProfiles,
    fit_language_model,
    identify_languages,
    filter_by_language,
    predict_languages,
)
from fxmill.llm.pieces import read_vocabulary
from fxmill.llm.segmentations import PieceTrie
from fxmill.llm.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
)

PIECES = [" ", "a", "b", " a", "ab", "ba", "aba", " abab"]
WEIGHTS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES) + 1), 2).T)


def segmentations(word):
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in PIECES or length == 1:
            piece_id = PIECES.index(word[:length]) + 1 if word[:length] in PIECES else 0
            yield from ([piece_id, *rest] for rest in segmentations(word[length:]))


def log_likelihood(
    word: str, piece_ids: dict[str, int], weights: np.ndarray
) -> np.ndarray:
    """Compute a whole word's log-likelihood per language with the standard forward algorithm."""
    forward = [np.zeros(weights.shape[1])]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(end)
            if word[start:end] in piece_ids or start == end - 1
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[i] + weights[piece_ids.get(word[i:end], 0)] for i in starts]
            )
        )
    return forward[-1]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, 60, language), language)
        for i, language in enumerate(list(SYLLABLES) * 20)
    ]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, [*rows, (98, None, "xx"), (99, "unlabelled", None)])
        )
    )


def test_forward_algorithm_sums_all_segmentations():
    lattice = PieceTrie.of(PIECES).lattice(pa.array(["ABABA", "42", "b-azb!", "a"]))
    expected = [
        [
            math.log(sum(math.exp(weights[path].sum()) for path in segmentations(word)))
            for weights in WEIGHTS.T
        ]
        for word in (" ababa", " b azb", " a")
    ]
    assert np.allclose(
        lattice.log_likelihoods(WEIGHTS), expected
    ) and lattice.owners.tolist() == [0, 2, 3]


def test_expected_counts_weight_segmentations_by_probability():
    expected = np.zeros(len(WEIGHTS))
    for word, frequency in ((" ababa", 3), (" bz", 2)):
        paths = list(segmentations(word))
        likelihoods = np.array([math.exp(WEIGHTS[path, 0].sum()) for path in paths])
        for path, probability in zip(paths, likelihoods / likelihoods.sum()):
            np.add.at(expected, path, probability * frequency)
    lattice = PieceTrie.of(PIECES).lattice(pa.array(["ababa", "bz"]))
    assert np.allclose(
        lattice.expected_counts(WEIGHTS[:, 0], np.array([3, 2])), expected
    )


def test_held_out_accuracy(spark, sample_dir):
    languages = dict(query(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions = identify_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(languages)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
        and np.mean(is_correct) > 0.98
    )


def test_edge_cases_with_conflicting_columns(spark, model):
    rows = [*make_edge_case_rows(), (1, "x" * 200_000)]
    predictions = predict_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows) and model.languages == sorted(SYLLABLES)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        if has_letter:
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(1)
    text = f"{generate_text(rng, 3000, 'en')} {generate_text(rng, 9000, 'de')}"
    assert (
        predict_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        (row.lang_pred, round(row.score, 6))
        for row in predict_languages(docs_df, fit_language_model(docs_df)).collect()
    } == {("a", 0.5)}


def test_filter_keeps_full_rows_for_requested_languages(spark, model):
    rng = random.Random(2)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (1, generate_text(rng, 30, "es")),
                (2, generate_text(rng, 30, "de")),
                (3, "42"),
                (4, None),
            ],
        )
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 2]
    assert filter_by_language(docs_df, model, wanted=["de"]).select(
        "doc_id", "score"
    ).collect() == [(2, "unrelated")]


def test_empty_training_or_prediction_input(spark, model):
    empty_df = documents(spark, [])
    assert predict_languages(empty_df, model).collect() == []
    assert (
        predict_languages(
            documents(spark, [(1, "words")]), fit_language_model(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )


@pytest.mark.parametrize(
    "word", ["ab" * 100, "".join(random.Random(0).choices("abz", k=200))]
)
def test_long_word_likelihood_sums_all_segmentations(word):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(PIECES, 1)}
    actual = (
        PieceTrie.of(PIECES)
        .lattice(pa.array([word]))
        .log_likelihoods(WEIGHTS)
        .sum(axis=0)
    )
    assert np.allclose(
        actual, log_likelihood(f" {word}", piece_ids, WEIGHTS), rtol=1e-12
    )


def test_predictions_match_reference_forward_algorithm(spark, model):
    rng = random.Random(4)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(read_vocabulary(), 1)}
    rows = [
        (i, generate_text(rng, rng.randint(1, 3), rng.choice(list(SYLLABLES))))
        for i in range(40)
    ]
    profiles = model.load(0)
    for row in predict_languages(documents(spark, rows), model).collect():
        totals = sum(
            log_likelihood(f" {word}", piece_ids, profiles.weights)
            for word in row.text.split()
        )
        assert row.lang_pred == profiles.names[totals.argmax()]
        assert row.score == pytest.approx(1 / np.exp(totals - totals.max()).sum())


def test_multiple_passes_and_duplicate_training_texts_do_not_change_predictions(
    spark, monkeypatch
):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        [
            (i, generate_text(rng, 3, language), language)
            for i, language in enumerate(list(SYLLABLES) * 40)
        ],
    )
    duplicates_df = docs_df.filter("doc_id = 1").withColumn(
        "doc_id", F.explode(F.sequence(F.lit(1), F.lit(1_000_000)))
    )
    single_pass_rows = sorted(
        predict_languages(docs_df, fit_language_model(docs_df, iterations=1)).collect()
    )
    monkeypatch.setattr(language_id, "LANGUAGES_PER_PASS", 2)
    model = fit_language_model(docs_df.union(duplicates_df), iterations=1)
    assert len(model.passes) == 2
    for actual, expected in zip(
        sorted(predict_languages(docs_df, model).collect()),
        single_pass_rows,
        strict=True,
    ):
        assert tuple(actual) == pytest.approx(tuple(expected))


def test_unseen_languages_and_noise_get_predictions_but_are_filtered_out(
    spark, sample_dir
):
    out_of_domain_texts = [
        "Съешь же ещё этих мягких французских булок, да выпей чаю.",
        "今天天气很好，我们一起去公园散步，然后回家吃饭。",
        "Hyvää huomenta, tänään on kaunis päivä ja lähdemme yhdessä kävelylle järven rannalle.",
        "asdfgh qwerty zxcvbn jklkjh poiuyt mnbvcx",
    ]
    corpus_df = read_table(spark, sample_dir, "documents")
    docs_df = documents(spark, list(enumerate(out_of_domain_texts)))
    model = fit_language_model(corpus_df)
    assert {
        row.lang_pred for row in predict_languages(docs_df, model).collect()
    } <= set(model.languages)
    assert filter_by_language(docs_df, model).isEmpty()
    high_quality_df = corpus_df.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    assert filter_by_language(high_quality_df, model).count() == high_quality_df.count()


@pytest.mark.parametrize("count", [2, 9])
def test_prediction_memory_is_bounded_for_batch_of_distinct_words(count):
    # Generate mostly distinct synthetic words so the vocabulary is as large as the batch.
    rng = np.random.default_rng(0)
    letters = rng.choice(np.frombuffer(b"ab", np.uint8), (50, 1000, 31))
    letters[:, :, -1] = ord(" ")
    texts = pa.array([text.tobytes().decode() for text in letters])
    weights = np.log(rng.dirichlet(np.ones(len(PIECES) + 1), count).T)
    profiles = LanguageProfiles(
        list(map(str, range(count))), PieceTrie.of(PIECES), weights, np.ones(count)
    )
    tracemalloc.start()
    try:
        predictions = profiles.judge(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30_000_000
    assert predictions.to_pylist() == [
        profiles.judge(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]


def test_fit_is_independent_of_lattice_chunk_size(spark, monkeypatch):
    rng = random.Random(5)
    rows = [
        (i, f"{generate_text(rng, 10, language)} 42 {i}", language)
        for i, language in enumerate(list(SYLLABLES) * 2)
    ]
    baseline = fit_language_model(documents(spark, rows), iterations=1).load(0)
    monkeypatch.setattr("fxmill.llm.segmentations._LATTICE_BYTES", 5)
    chunked = fit_language_model(documents(spark, rows), iterations=1).load(0)
    assert np.allclose(chunked.weights, baseline.weights, rtol=1e-12) and np.allclose(
        chunked.gains, baseline.gains, rtol=1e-12
    )
