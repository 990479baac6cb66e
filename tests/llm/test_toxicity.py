import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fxmill.llm import ftrl
from fxmill.llm.ftrl import (
    FtrlSettings,
    FtrlState,
    SparseModel,
    read_model,
    write_model,
)
from fxmill.llm.toxicity import (
    SKIP_GRAM_PATTERNS,
    classify_toxicity,
    explain_toxicity,
    fit_toxicity_model,
    extract_hashed_features,
    score_toxicity,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
)


def make_labelled_rows(count: int, seed: int) -> list[tuple]:
    """Generate labelled texts with synthetic insults: ``grob`` alone, or ``you`` two words before ``dolt``.

    Some non-toxic texts also contain ``you`` and ``dolt``, in reverse order.
    """
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        filler = f"x{rng.randrange(10**6)}"
        phrase = ["Grob!", f"you {filler} dolt", f"dolt {filler} you", "", ""][
            doc_id % 5
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randint(4, 60))} {phrase} {generate_text(rng, 9)}",
                int(doc_id % 5 < 2),
            )
        )
    return rows


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(row[0], row[-1]) for row in rows], "doc_id BIGINT, label INT"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(600, seed=1)
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows] + make_edge_case_rows())
    )
    edge_case_labels = [
        (900, 0),
        (904, 0),
        (904, 0),
        (None, 1),
        (901, None),
        (77777, 1),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ftrl, "EXAMPLES_PER_SHARE", 200)
        return fit_toxicity_model(
            docs_df, make_labels_df(spark, rows + edge_case_labels)
        )


def test_held_out_documents_have_high_recall_and_few_false_positives(spark, large_dir):
    labels = dict(query(large_dir, "SELECT doc_id, toxic FROM labels"))
    rows = classify_toxicity(spark, large_dir).collect()
    assert len(rows) == query(large_dir, "SELECT count(*) FROM documents")[0][0]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    predictions_by_label = [
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.85
    )


def test_learns_sparse_weights_for_unigrams_and_skip_grams(spark, model):
    rows = make_labelled_rows(100, seed=2)
    scored_df = score_toxicity(documents(spark, [row[:2] for row in rows]), model)
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {
        doc_id: label for doc_id, _, label in rows
    }
    assert len(model.features) < 200


def test_edge_case_scores_match_sigmoid_of_summed_weights(spark, model):
    rows = [*make_edge_case_rows(), (1, make_edge_case_rows()[-1][1] + " grob")]
    weights = dict(zip(model.features.tolist(), model.weights))
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        features = set(extract_hashed_features(pa.array([row.text or ""]))[0].tolist())
        margin = model.intercept + sum(weights.get(feature, 0) for feature in features)
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)


def test_skip_grams_map_one_to_one_to_hashes():
    texts = ["A b, a-B c ÄÖ äö a b", "", "b", "?", "c a b"]
    expected = [
        (doc_index, (pattern, *(words[end - offset] for offset in pattern)))
        for doc_index, words in enumerate(
            re.findall(r"\w+", text.lower()) for text in texts
        )
        for end in range(len(words))
        for pattern in SKIP_GRAM_PATTERNS
        if end >= pattern[-1]
    ]
    features, doc_indices = extract_hashed_features(pa.array(texts))
    assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
    skip_grams = [skip_gram for _, skip_gram in expected]
    assert (
        len(set(zip(skip_grams, features)))
        == len(set(skip_grams))
        == len(set(features))
    )


def test_single_shard_update_matches_published_ftrl_algorithm():
    rng = np.random.default_rng(0)
    settings = FtrlSettings(alpha=0.3, beta=0.5, l1=1.5, l2=0.2)
    examples = [
        (feature_ids := rng.choice(12, 4, replace=False), int(0 in feature_ids))
        for _ in range(300)
    ]
    values = rng.random(12) + 0.5
    z = [0.0] * 12
    n = [0.0] * 12
    for feature_ids, label in examples:
        weights = {
            i: -(z[i] - math.copysign(1.5, z[i]))
            / ((0.5 + n[i] ** 0.5) / 0.3 + 0.2)
            * (abs(z[i]) > 1.5)
            for i in feature_ids
        }
        error = (
            1 / (1 + math.exp(-sum(weights[i] * values[i] for i in feature_ids)))
            - label
        )
        for i in feature_ids:
            gradient = error * values[i]
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.3 * weights[i]
            )
            n[i] += gradient**2
    initial_state = FtrlState(*np.zeros((2, 12)))
    assert np.allclose(
        initial_state.after(initial_state.learn(examples, values, settings), settings),
        [z, n],
    )


def test_intercept_corrects_for_class_balanced_sampling(spark):
    rows = [(doc_id, "", int(doc_id % 10 == 0)) for doc_id in range(2000)]
    settings = FtrlSettings(alpha=0.1, passes=1)
    model = fit_toxicity_model(
        documents(spark, [row[:2] for row in rows]),
        make_labels_df(spark, rows),
        100,
        settings,
    )
    assert 1 / (1 + math.exp(-model.intercept)) == pytest.approx(0.1, abs=0.02)


def test_no_labels_give_neutral_scores_and_empty_input_returns_no_rows(spark):
    model = fit_toxicity_model(
        documents(spark, []), make_labels_df(spark, []), settings=FtrlSettings(passes=1)
    )
    assert {
        row.score
        for row in score_toxicity(
            documents(spark, make_edge_case_rows()[:5]), model
        ).collect()
    } == {0.5}
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_evidence_lists_top_weighted_features_at_first_occurrence(spark):
    # Synthetic insults. The last feature of each text is the widest pattern ending at its last word.
    weights = {"grob": 3.0, "you x dolt": 2.0, "utter grob": 1.0, "kind": -4.0}
    weights = sorted(
        (extract_hashed_features(pa.array([text]))[0][-1], weight)
        for text, weight in weights.items()
    )
    model = SparseModel(*map(np.array, zip(*weights)), intercept=-1.0)
    rows = [
        (1, "Kind? YOU big dolt, utter grob, grob!"),
        (2, make_edge_case_rows()[-1][1] + " utter grob"),
        (3, "kind"),
    ]
    explained_df = explain_toxicity(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows())),
        model,
        limit=2,
    )
    actual = explained_df.select("doc_id", "evidence").collect()
    assert len(actual) == len(rows + make_edge_case_rows())
    assert {
        doc_id: list(map(tuple, evidence))
        for doc_id, evidence in actual
        if evidence != []
    } == {
        1: [("grob", 5, 3.0), ("you _ dolt", 1, 2.0)],
        2: [("grob", 60_001, 3.0), ("utter grob", 60_000, 1.0)],
    }


@pytest.mark.parametrize("features", [[], [-(2**63), 0, 2**63 - 1]])
def test_saved_model_round_trips_exactly(spark, tmp_path, features):
    model = SparseModel(
        np.array(features, np.int64), np.arange(len(features)) / 3 - 0.1, -2.5
    )
    write_model(spark, model, str(tmp_path / "model"))
    restored = read_model(spark, str(tmp_path / "model"))
    assert (
        all(map(np.array_equal, restored, model))
        and restored.features.dtype == np.int64
    )
