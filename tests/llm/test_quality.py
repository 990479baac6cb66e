import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fxmill.llm import quality
from fxmill.llm.quality import (
    SHARPNESS,
    QualityModel,
    classify_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, label INT")


def junk(text):
    # Deliberately corrupt the text to create a synthetic low-quality example.
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, 80) if i % 2 else junk(generate_text(rng, 80)))
        for i in range(60)
    ]
    labels_df = make_labels_df(
        spark, [(i, i % 2) for i in range(60)] + [(None, 1), (3, None), (777, 0)]
    )
    return fit_quality_model(
        with_conflicting_columns(documents(spark, rows + rows[:5])), labels_df
    )


def test_held_out_accuracy_in_both_classes(spark, large_dir):
    labels = dict(query(large_dir, "SELECT doc_id, quality FROM labels"))
    predictions = [
        row
        for row in classify_quality(spark, large_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.93), (1, 0.99)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in predictions
                    if labels[row.doc_id] == label
                ]
            )
            > min_recall
        )


def test_sample_matches_brute_force_knn(spark, sample_dir):
    ids, texts, labels = zip(
        *query(
            sample_dir,
            "SELECT doc_id, text, quality FROM documents NATURAL LEFT JOIN labels",
        )
    )
    train_mask = [
        label is not None and zlib.crc32(b"%d" % doc_id) % 4 != 2
        for doc_id, label in zip(ids, labels)
    ]
    term_matrix = quality.term_vectors(pa.array(texts)).astype(float)
    vectors = (
        term_matrix
        @ np.linalg.svd(term_matrix[train_mask], full_matrices=False)
        .Vh[: quality.DIMENSIONS]
        .T
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors[train_mask].T
    weights = similarities**SHARPNESS * (
        similarities >= np.sort(similarities)[:, [-quality.NEIGHBOURS]] - 1e-12
    )
    expected = (
        weights @ np.array(labels)[train_mask].astype(float) / weights.sum(axis=1)
    )
    actual = dict(
        classify_quality(spark, sample_dir).select("doc_id", "score").collect()
    )
    # Allow a few mismatches: single precision can resolve a near tie for the k-th neighbour differently.
    assert (
        np.mean(np.isclose([actual[doc_id] for doc_id in ids], expected, atol=1e-3))
        > 0.995
    )


def test_knn_votes_match_full_sort():
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(200, 6))
    vectors = rng.normal(size=(30, 6))
    labels = rng.integers(0, 2, 200).astype(float)
    nearest = np.argsort(-vectors @ examples.T)[:, :7]
    weights = np.take_along_axis(vectors @ examples.T, nearest, 1) ** SHARPNESS
    assert np.allclose(
        QualityModel(None, examples, labels, 7).vote(vectors),
        np.average(labels[nearest], 1, weights),
    )


def test_vote_includes_all_examples_tied_with_kth_neighbour():
    model = QualityModel(None, np.ones((4, 1)), np.array([1.0, 0, 0, 0]), 1)
    assert model.vote(np.array([[1.0], [-1.0]])).tolist() == [0.25, 0.25]


def test_training_ignores_null_labels_and_duplicate_rows(model):
    assert len(model.labels) == 60


def test_edge_cases_with_conflicting_columns(spark, model):
    rows = [*make_edge_case_rows(), (1, junk(generate_text(random.Random(9), 80)))]
    predictions = score_quality(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    scores = {row.doc_id: row.score for row in predictions}
    assert (
        scores[900] == pytest.approx(scores[901])
        and scores[1] < 0.1
        and scores[2**62] > 0.7
    )


def test_training_caps_sample_size_and_averages_conflicting_labels(spark):
    docs_df = documents(spark, [(i, f"text {i}") for i in range(100)])
    model = fit_quality_model(
        docs_df,
        make_labels_df(spark, [(i, label) for i in range(100) for label in (0, 1)]),
        max_examples=20,
    )
    assert model.labels.tolist() == [0.5] * 20


def test_empty_training_or_prediction_input(spark, model):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(
            documents(spark, [(1, "words")]),
            fit_quality_model(empty_df, make_labels_df(spark, [])),
        )
        .first()
        .score
        == 0.5
    )
