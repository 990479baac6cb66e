import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fxmill.llm.mixing import (
    cyclic_weights,
    select_counts_for_budget,
    mix_sources,
    plan_mix,
    plan_source_mix,
    word_count,
)
from fxmill.operators.lookup import BROADCAST_ROWS_SETTING
from tests import support
from tests.llm.corpus import (
    as_multiset,
    documents,
    make_edge_case_rows,
    query,
    with_conflicting_columns,
    split_words,
)


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets


def check_plan(plan_rows, input_rows, tolerance):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in input_rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    assert as_multiset((row.doc_id, row.size) for row in plan_rows) == as_multiset(
        (row[0], len(split_words(row[1]))) for row in input_rows
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= tolerance
        for source, target in targets.items()
    )


def test_sample_meets_source_targets_to_nearest_word(spark, large_dir):
    check_plan(
        plan_source_mix(spark, large_dir).collect(),
        query(large_dir, "SELECT doc_id, text, source FROM documents"),
        0.5,
    )


def test_edge_cases_with_conflicting_columns(spark):
    sources = cycle([None, "", "b", "B", "é"])
    rows = [
        (doc_id, text, None, next(sources)) for doc_id, text in make_edge_case_rows()
    ] + [(1, None, None, "wordless")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df), word_count())
    assert plan_df.filter("own = 'unrelated' AND _own = 'unrelated'").count() == len(
        rows
    )
    check_plan(plan_df.collect(), [(row[0], row[1], row[3]) for row in rows], 30_000)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (i, "w " * (7 if i % 2 else rng.randint(1, 30)), None, "ab"[i % 5 == 0])
        for i in range(600)
    ]
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0)], "source STRING, weight DOUBLE"
    )

    def get_repeat_counts(partitions, seed):
        plan_df = plan_mix(
            documents(spark, rows, partitions),
            weights_df,
            word_count(),
            total_share=0.8,
            seed=seed,
        )
        return dict(plan_df.select("doc_id", "repeats").collect())

    assert get_repeat_counts(1, 0) == get_repeat_counts(5, 0) != get_repeat_counts(5, 1)


@pytest.mark.parametrize(
    ("ids", "broadcast_rows"), [(400, "1000"), (3, "0")], ids=["own ids", "shared ids"]
)
def test_mix_matches_plan_and_shuffles_only_when_broadcast_is_disabled(
    spark, capsys, ids, broadcast_rows
):
    rows = [
        (i % ids or None, f"w{i} " * (i % 7), None, "ab"[i % 5 == 0])
        for i in range(400)
    ]
    docs_df = documents(spark, rows).coalesce(3).checkpoint()
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0)], "source STRING, weight DOUBLE"
    )
    plan_df = plan_mix(docs_df, weights_df, word_count(), total_share=1, seed=3).select(
        "doc_id", "source", "size", "repeats"
    )
    with support.settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        mixed_df = mix_sources(docs_df, weights_df, total_share=1, seed=3)
    expected = [tuple(row[:3]) for row in plan_df.collect() for _ in range(row.repeats)]
    assert as_multiset(
        mixed_df.select("doc_id", "source", word_count()).collect()
    ) == as_multiset(expected)
    mixed_df.explain()
    assert (" Exchange" in capsys.readouterr().out) == (broadcast_rows == "0")


def test_mix_repeats_full_rows_and_excludes_unweighted_sources(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(1, "a b", "en", "x"), (2, "c d", None, "y"), (3, "e f", None, None)],
        )
    )
    weights_df = spark.createDataFrame(
        [("x", 2.0), (None, 1.0)], "source STRING, weight DOUBLE"
    )
    mixed_df = mix_sources(docs_df, weights_df, total_share=1)
    assert mixed_df.columns == docs_df.columns
    assert sorted(mixed_df.select("doc_id", "size").collect()) == [
        (1, "unrelated"),
        (1, "unrelated"),
        (3, "unrelated"),
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df)).collect() == []


@settings(max_examples=1500, deadline=None)
@given(
    st.dictionaries(st.integers(0, 400), st.integers(1, 12), min_size=1, max_size=4),
    st.floats(0, 1),
)
@example({312: 12, 358: 8}, 2854.5 / 6608)
def test_selected_counts_minimize_budget_error(histogram, fraction):
    sizes = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = int(fraction * (sizes @ counts))
    selected = select_counts_for_budget(sizes, counts, budget, np.random.default_rng(0))
    min_error = np.abs(
        sizes @ np.indices(counts + 1).reshape(len(sizes), -1) - budget
    ).min()
    assert ((selected >= 0) & (selected <= counts)).all() and abs(
        sizes @ selected - budget
    ) == min_error


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(1, 3000)
    counts = np.full(2999, 10**7)
    budget = int(sizes @ counts) // 3 + 1
    selected = select_counts_for_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected == budget and np.allclose(
        selected / counts, 1 / 3, atol=0.001
    )


@pytest.mark.parametrize(
    ("histogram", "miss"),
    [
        ({2000: 10**9, 1999: 10**9}, 0),
        ({20_000: 10**9, 3: 1}, 774),
        ({1000: 10**9}, 223),
    ],
)
def test_budget_selection_scales_to_large_groups_of_equal_size_documents(
    histogram, miss
):
    sizes = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = 10**11 + 777
    assert (
        abs(
            sizes
            @ select_counts_for_budget(sizes, counts, budget, np.random.default_rng(0))
            - budget
        )
        == miss
    )
