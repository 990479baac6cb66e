import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fxmill.llm import jaccard_join, linking, shards
from fxmill.llm.components import connected_components
from fxmill.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_copies,
    jaccard_components,
    overlap_bounds,
)
from fxmill.llm.shards import MAX_FAN_OUT, pack, plan_hops, unpack
from fxmill.operators.lookup import BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    as_multiset,
    find_connected_components,
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
    split_words,
)
from tests.support import settings

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(rows, shingle_size, threshold):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    tokenized = [split_words((text or "").translate(ASCII_LOWER)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]

    def is_similar(left, right):
        if not left or min(len(left), len(right)) < threshold * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return overlap >= threshold * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return [
        (row[0], len(shingles), rows[root][0])
        for row, shingles, root in zip(
            rows, shingle_sets, find_connected_components(len(rows), edges)
        )
    ]


def assert_matches_brute_force(docs_df, rows, shingle_size, threshold):
    actual_df = jaccard_components(docs_df, shingle_size, float(threshold)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert as_multiset(actual_df.collect()) == as_multiset(
        brute_force_clusters(rows, shingle_size, Fraction(threshold))
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        query(sample_dir, "SELECT doc_id, text FROM documents"), 4, Fraction("0.85")
    )
    actual_df = find_near_copies(spark, sample_dir).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert as_multiset(actual_df.collect()) == as_multiset(expected)
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


def test_edge_cases_with_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "Two WORDS"),
        (2, "two\twords "),
        (3, "two words more"),
        (4, "É a"),
        (5, "é A"),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, 4, "0.85"
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    actual_df = jaccard_components(
        documents(spark, rows), shingle_words=1, threshold=0.85
    )
    assert dict(actual_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_large_input_code_paths_handle_dense_clusters_and_chains(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_POSTINGS", 16)
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_SHARD", 5000)
    monkeypatch.setattr(shards, "MAX_FAN_OUT", 2)
    rng = random.Random(5)
    base = generate_text(rng, 90)
    chain = [generate_text(rng, 80)]
    while len(chain) < 25:
        chain.append(mutate_text(chain[-1], rng, 1))
    texts = (
        [base] * 60
        + chain
        + [mutate_text(base, rng, rng.randint(1, 5)) for _ in range(200)]
    )
    texts += [f"{base} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    with settings(
        spark,
        {BROADCAST_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_matches_brute_force(documents(spark, rows), rows, 3, "0.8")


def test_dense_sets_with_small_vocabulary(spark):
    rng = random.Random(6)
    rows = [
        (i, " ".join(rng.sample(string.ascii_lowercase, rng.randint(4, 12))))
        for i in range(150)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 1, "0.6")


def test_deduplication_keeps_smallest_id_and_null_or_empty_texts(spark):
    text = generate_text(random.Random(7), 200)
    rows = [
        (3, text),
        (3, text),
        (8, f"{text} more"),
        (5, "unlike the others"),
        (6, None),
        (7, ""),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 5, 6, 7]


def test_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), threshold=0)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    chain = random.Random(8).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (7, 7),
        (80, 81),
        (81, 80),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()
    )
    assert actual == {
        node: root
        for node, root in enumerate(find_connected_components(100, edges))
        if node != root
    }


def compute_pair_bounds(pairs):
    arrays = (
        pa.array([sorted(pair[side]) for pair in pairs], pa.list_(pa.int64()))
        for side in (0, 1)
    )
    return overlap_bounds(*arrays).tolist()


@given(st.lists(st.tuples(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))))
def test_suffix_filter_never_underestimates_overlap(pairs):
    for (left, right), bound in zip(pairs, compute_pair_bounds(pairs), strict=True):
        assert len(left & right) <= bound <= min(len(left), len(right))


def test_suffix_filter_tightens_bound_for_equal_size_sets():
    assert compute_pair_bounds(
        [(range(100), range(60, 160)), (range(100), [0, *range(500, 599)])]
    ) == [40, 25]


@pytest.mark.parametrize(
    ("count", "hops"),
    [(1, 1), (83, 1), (1024, 1), (1025, 2), (83_000, 2), (16_000_000, 3)],
)
def test_fan_out_per_hop_stays_bounded_as_shard_count_grows(count, hops):
    hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    assert len(plan_hops(count)) == hops
    for hop in plan_hops(count):
        partitions = list(hop.parts(hashes))
        assert len(partitions) <= MAX_FAN_OUT and sum(
            len(indices) for _, indices in partitions
        ) == len(hashes)
        shard, indices = partitions[-1]
        hashes = hashes[indices]
    assert {(value >> 32) * count >> 32 for value in hashes.tolist()} == {shard}


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values
    assert unpack(
        pack(np.array(sorted(values), np.uint64), ascending=True)
    ).tolist() == sorted(values)
