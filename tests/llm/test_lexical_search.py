import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxmill.definitions import definition
from fxmill.llm import lexical_search
from fxmill.llm.lexical_search import build_index, search, search_benchmark
from fxmill.llm.posting_blocks import BlockedPostingLists, build_posting_blocks
from tests.llm.corpus import (
    as_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
)


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    rows: list[tuple], queries: list[tuple], limit: int
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(terms))
        for doc_id, text in rows
        if (terms := extract_terms(text))
    ]
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)
    expected = []
    for query_id in {query_id for query_id, _ in queries}:
        query_terms = [
            term
            for item_id, text in set(queries)
            if item_id == query_id
            for term in extract_terms(text)
        ]
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        hits = []
        for doc_id, terms in doc_terms:
            length_norm = 25 + 75 * terms.total() * num_docs // total_terms
            impacts = {
                term: 10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm)
                for term in query_terms
            }
            if score := sum(idf[term] * impacts[term] for term in query_terms):
                hits.append((-score, doc_id is None, doc_id))
        expected += [
            (query_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(hits)[:limit], 1)
        ]
    return as_multiset(expected)


def make_queries_df(spark, queries: list[tuple]):
    return spark.createDataFrame(queries, "item_id BIGINT, text STRING")


def make_blocked_lists(vectors: np.ndarray) -> BlockedPostingLists:
    terms, doc_indices = np.nonzero(vectors.T)
    lengths = np.bincount(terms)
    impacts = vectors[doc_indices, terms]
    order, blocks = build_posting_blocks(lengths, doc_indices, impacts)
    return BlockedPostingLists(lengths, doc_indices[order], impacts[order], blocks)


def test_sample_matches_reference_sql(spark, sample_dir):
    actual_df = search_benchmark(spark, sample_dir)
    assert actual_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert as_multiset(actual_df.collect()) == as_multiset(
        query(sample_dir, definition("best_matches"))
    )


@pytest.mark.usefixtures("at_scale")
def test_saved_index_search_matches_brute_force_on_edge_cases(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SHARDS_PER_TASK", 2)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_TASK", 4)
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 150), rng.choice(["en", "de"])))
        for doc_id in range(600)
    ]
    rows += [
        (doc_id, rows[7][1]) for doc_id in range(1000, 1300)
    ] + make_edge_case_rows()
    queries = [
        (query_id, generate_text(rng, 12, rng.choice(["en", "de"])))
        for query_id in range(10)
    ]
    queries += [
        (20, rows[7][1]),
        (21, "THE the, The"),
        (22, None),
        (23, "?!"),
        (24, "unknownword"),
    ]
    queries += [
        (None, "漢字 Ünï"),
        (25, "an id"),
        (25, "an id"),
        (25, "another text"),
        (26, make_edge_case_rows()[4][1]),
    ]

    build_index(
        with_conflicting_columns(documents(spark, rows, partitions=5))
    ).write.parquet(str(tmp_path / "index"))
    actual_df = search(
        spark.read.parquet(str(tmp_path / "index")),
        with_conflicting_columns(make_queries_df(spark, queries)),
        limit=4,
    )
    assert as_multiset(actual_df.collect()) == brute_force_search(rows, queries, 4)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, rows, items):
    assert search(
        build_index(documents(spark, rows)), make_queries_df(spark, items)
    ).isEmpty()


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([2, 999_999]))
def test_block_pruning_preserves_top_k(seed, limit, impact_levels):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(1, impact_levels + 1, (500, 30)) * (999_999 // impact_levels)
    vectors *= rng.random((500, 30)) < rng.random(30)
    vectors[0] = np.maximum(vectors[0], 1)
    terms = rng.choice(30, 6, replace=False)
    weights = rng.integers(1, 4, 6)
    scores = vectors[:, terms] @ weights
    expected = [
        (scores[i], i) for i in np.argsort(-scores, kind="stable")[:limit] if scores[i]
    ]
    assert list(make_blocked_lists(vectors).best(terms, weights, limit, [])) == expected


def test_clustering_similar_documents_prunes_most_blocks():
    # Documents have the first term plus one of the other two, so unclustered blocks would all appear to match all three.
    vectors = np.zeros((2000, 3), np.int64)
    vectors[:, 0] = vectors[::2, 1] = vectors[1::2, 2] = vectors[77] = 500_000
    posting_lists = make_blocked_lists(vectors)
    assert list(posting_lists.best(np.arange(3), np.ones(3, int), 1, [1_200_000])) == [
        (1_500_000, 77)
    ]
    assert posting_lists.scored <= 32
