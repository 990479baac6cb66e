import math
import random
from collections import Counter

import pytest

from fxmill.llm import backoff, shards
from fxmill.llm.backoff import (
    count_ngrams,
    score_against_others,
    score_by_corpus,
    score_documents,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def ngrams(text, order):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )


def brute_force_scores(rows, corpus, order, without_own):
    counts = Counter()
    for _, text in corpus:
        counts.update(ngrams(text, order))
    counts[()] = sum(len(split_words(text)) for _, text in corpus)
    for doc_id, text in rows:
        words = split_words((text or "").lower())
        own_counts = (
            ngrams(text, order) + Counter({(): len(words)})
            if without_own
            else Counter()
        )

        def score(ngram):
            if count := counts[ngram] - own_counts[ngram]:
                return count / (counts[ngram[:-1]] - own_counts[ngram[:-1]])
            return (
                0.4 * score(ngram[1:])
                if len(ngram) > 1
                else 1 / max(counts[()] - own_counts[()], 1)
            )

        total = sum(
            math.log10(score(tuple(words[max(0, i - order + 1) : i + 1])))
            for i in range(len(words))
        )
        yield doc_id, len(words), float(total), (
            10 ** (-total / len(words)) if words else None
        )


def assert_scores(actual_df, expected):
    assert_same_rows(
        actual_df.select("doc_id", "n_words", "log10_score", "perplexity"), expected
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = query(sample_dir, "SELECT doc_id, text FROM documents")
    assert_scores(
        score_by_corpus(spark, sample_dir),
        brute_force_scores(rows, rows, 3, without_own=True),
    )


def test_edge_cases_with_conflicting_columns_and_small_shards(spark, monkeypatch):
    monkeypatch.setattr(backoff, "ENTRIES_PER_SHARD", 7000)
    actual_df = score_against_others(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), order=4
    )
    assert_scores(
        actual_df,
        brute_force_scores(
            make_edge_case_rows(), make_edge_case_rows(), 4, without_own=True
        ),
    )


def test_scores_match_brute_force_with_three_shuffle_hops(spark, monkeypatch):
    monkeypatch.setattr(backoff, "ENTRIES_PER_SHARD", 900)
    monkeypatch.setattr(shards, "MAX_FAN_OUT", 2)
    rng = random.Random(4)
    rows = [(i, generate_text(rng, 100)) for i in range(60)] + [
        (60, None),
        (61, "alone"),
    ]
    actual_df = score_against_others(documents(spark, rows, partitions=5), order=2)
    assert_scores(actual_df, brute_force_scores(rows, rows, 2, without_own=True))


def test_score_matches_hand_computed_example(spark):
    counts = count_ngrams(documents(spark, [(1, "a b c"), (2, "A b d b")]))
    row = score_documents(documents(spark, [(7, "a b c b z")]), counts).first()
    assert row.log10_score == pytest.approx(
        math.log10(2 / 7 * 1 * 1 / 2 * 0.16 * 3 / 7 * 0.16 / 7)
    )
    assert row.matches == [1, 2, 1, 1]


def test_in_domain_text_has_lower_perplexity(spark):
    rng = random.Random(0)
    counts = count_ngrams(
        documents(spark, [(i, generate_text(rng, 300)) for i in range(30)]),
        order=2,
        min_count=2,
    )
    scored_df = score_documents(
        documents(
            spark, [(1, generate_text(rng, 200)), (2, generate_text(rng, 200, "de"))]
        ),
        counts,
    )
    perplexity = dict(scored_df.select("doc_id", "perplexity").collect())
    assert 5 * perplexity[1] < perplexity[2]


def test_empty_corpus_or_scoring_input(spark):
    empty_df = documents(spark, [])
    rows = [(1, "two words")]
    assert score_against_others(empty_df).collect() == []
    assert_scores(
        score_documents(documents(spark, rows), count_ngrams(empty_df)),
        brute_force_scores(rows, [], 3, False),
    )
