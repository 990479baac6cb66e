import random
import re
import zlib
from itertools import combinations, islice

import pytest
from pyspark.sql import functions as F

from fxmill.llm.spot_signatures import (
    ANCHOR_ODDS,
    COMMON_WORDS,
    parse_fingerprint,
    fingerprint_groups,
    length_class,
    jaccard_similarity,
    spot_signatures,
    with_fingerprints,
)
from tests.llm.corpus import (
    as_multiset,
    find_connected_components,
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ANCHORS = set(COMMON_WORDS)


def is_anchor(word):
    return word in ANCHORS or zlib.crc32(word.encode()) % ANCHOR_ODDS == 0


def compute_spot_signatures(text, length=2, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchor_positions = [i for i, word in enumerate(words) if is_anchor(word)] or range(
        len(words)
    )

    def build_chain(start):
        following = (
            words[i] for i in range(start + 1, len(words)) if not is_anchor(words[i])
        )
        return words[start], *islice(
            following, 0, (length - 1) * distance + 1, distance
        )

    return set(map(build_chain, anchor_positions)) or {text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("length, distance", [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_python_reference(spark, length, distance):
    rng = random.Random(0)
    texts = [generate_text(rng, 80) for _ in range(10)]
    pairs = [(text, mutate_text(text, rng, 6)) for text in texts] + list(
        zip(texts, texts[1:])
    )
    pairs += [
        ("no1 anchor1 here1 x", "no1 anchor1 here1 y"),
        (None, ""),
        ("!!!", "???"),
        ("The Cat, sat", "the cat sat!"),
    ]
    left, right = (
        spot_signatures(F.col(name), chain_length=length, distance=distance)
        for name in "ab"
    )
    actual = (
        spark.createDataFrame(pairs, "a STRING, b STRING")
        .select(jaccard_similarity(left, right))
        .collect()
    )
    assert [row[0] for row in actual] == [
        jaccard(
            compute_spot_signatures(a, length, distance),
            compute_spot_signatures(b, length, distance),
        )
        for a, b in pairs
    ]


def test_few_stopwords_do_not_dominate_non_english_fingerprint(spark):
    rng = random.Random(2)
    text_a, text_b = (
        " ".join("".join(rng.choices("абвгдежзик", k=5)) for _ in range(300))
        for _ in range(2)
    )
    pairs = [
        (text_a, f"{text_a} a"),
        (f"{text_a} back to the top", f"{text_b} back to the top"),
    ]
    similarity = jaccard_similarity(
        spot_signatures(F.col("a")), spot_signatures(F.col("b"))
    )
    (duplicate_score,), (unrelated_score,) = (
        spark.createDataFrame(pairs, "a STRING, b STRING").select(similarity).collect()
    )
    assert duplicate_score > 0.9 and unrelated_score < 0.1


def test_fingerprints_handle_edge_cases_and_conflicting_columns(spark):
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    actual = fingerprinted_df.select(
        "text", "fingerprint", "signatures", parse_fingerprint(F.col("fingerprint"))
    ).collect()
    assert len(actual) == len(make_edge_case_rows()) and all(
        row[2] == row[3] and len(row[2]) == len(compute_spot_signatures(row.text))
        for row in actual
    )
    assert len({row.fingerprint for row in actual}) == len(
        {row.text or "" for row in actual}
    )


def test_length_filter_prunes_only_pairs_below_threshold(spark):
    size_pairs_df = spark.range(1, 400).select(
        F.col("id").alias("size"),
        F.explode(F.sequence("id", F.col("id") + 120)).alias("other"),
    )
    class_gap = length_class(F.col("other")) - length_class(F.col("size"))
    assert size_pairs_df.where(
        (F.col("size") * 5 >= F.col("other") * 4) & (class_gap > 1)
    ).isEmpty()
    similarities = [
        jaccard_similarity(F.lit(list(range(size))), F.lit(list(range(10))), 0.8)
        for size in (7, 8)
    ]
    assert spark.range(1).select(*similarities).first() == (0.0, 0.8)


def test_fingerprint_groups_match_brute_force_comparison(spark):
    rng = random.Random(1)
    base_texts = [generate_text(rng, rng.randint(40, 120)) for _ in range(6)]
    texts = [
        mutate_text(rng.choice(base_texts), rng, rng.randint(0, 9))
        + " "
        + generate_text(rng, rng.randint(0, 25))
        for _ in range(150)
    ]
    texts += [None, "", base_texts[0], base_texts[0]]
    signatures = [compute_spot_signatures(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 10 * len(signatures[a] & signatures[b])
        >= 7 * len(signatures[a] | signatures[b])
    ]
    rows = [*enumerate(texts), (None, base_texts[0]), (0, texts[0])]
    groups = find_connected_components(len(texts), edges)
    actual = fingerprint_groups(
        with_conflicting_columns(documents(spark, rows)), threshold=0.7
    ).collect()
    assert as_multiset(actual) == as_multiset(
        [*enumerate(groups), (None, groups[-1]), (0, 0)]
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    fingerprinted_df = with_fingerprints(documents(spark, []))
    assert (
        fingerprinted_df.collect()
        == []
        == fingerprint_groups(documents(spark, [])).collect()
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        fingerprinted_df._jdf.queryExecution().executedPlan().toString(),
    )
