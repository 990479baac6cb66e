"""Cluster sets into connected components by Jaccard similarity, using an inverted index of their prefixes.

A thousand near-duplicates produce half a million similar pairs, but a thousand edges are enough to connect them. The
sets under each key are therefore first compared with a single leader. After that, only cross-group pairs can change
the result, and all of those are compared. The groups are identical to those of an all-pairs comparison.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmill.llm.components import connected_components
from fxmill.llm.frames import join_aggregate, store, stores_result

# A key's postings are compared in tiles of this size, so that skewed keys are spread across tasks.
TILE_POSTINGS = 1000
# Leader rounds repeat while more than this many comparisons per posting remain and each round at least halves them.
_COMPARISONS_PER_POSTING = 8
_POSTING_COLUMNS = ["node", "size", "position", "indexed", "group"]

type Verifier = Callable[[Column, Column, Column], Column]


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to the exact decimal it was written as, so that a similarity equal to it passes."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10_000)


def ceil_multiply(size: Column, fraction: Fraction) -> Column:
    """Return the ceiling of ``size * fraction`` using integer arithmetic."""
    return F.call_function(
        "div",
        size.cast("long") * fraction.numerator + fraction.denominator - 1,
        F.lit(fraction.denominator),
    )


def required_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return ceil_multiply(size + other_size, threshold / (1 + threshold))


def passes_length_filter(
    size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check that the smaller set is at least ``threshold`` times the size of the larger."""
    return F.least(size, other_size) >= ceil_multiply(
        F.greatest(size, other_size), threshold
    )


@stores_result
def similar_groups(
    sets: DataFrame, postings: DataFrame, threshold: Fraction, overlaps: Verifier
) -> DataFrame:
    """Return ``node, root`` for every set whose connected component contains a smaller ``node``.

    ``sets`` has ``node, size, tokens``. ``postings`` has ``key, node, size, position, indexed``: similar sets
    must both appear under the key of their first common token, with at least one of the two postings ``indexed``.
    ``overlaps(tokens, other_tokens, min_overlap)`` checks whether two sets share at least ``min_overlap`` tokens.
    """
    postings = _find_multi_group_postings(
        store(postings.withColumn("group", F.col("node")))
    )
    groups = sets.select("node", F.col("node").alias("root")).limit(0)
    seen_pairs = groups.toDF("node", "other_node")

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        """Verify unseen pairs, merge the groups they connect, and return those merges."""
        nonlocal groups, seen_pairs
        endpoints = F.least("node", "other_node").alias("node"), F.greatest(
            "node", "other_node"
        ).alias("other_node")
        pairs = pairs.select(
            *endpoints,
            F.least("group", "other_group"),
            F.greatest("group", "other_group"),
        ).distinct()
        pairs = store(
            pairs.toDF(*seen_pairs.columns, "group", "other_group").join(
                seen_pairs, seen_pairs.columns, "left_anti"
            )
        )
        merges = connected_components(
            _verify_pairs(pairs, sets, threshold, overlaps).select(
                "group", "other_group"
            )
        )
        groups = _relabel_groups(groups, "root", merges).unionByName(merges)
        seen_pairs = seen_pairs.unionByName(pairs.select(*seen_pairs.columns))
        return merges

    remaining = float("inf")
    while not postings.isEmpty():
        merges = verify_and_merge(_pair_with_leaders(postings, threshold))
        postings = _find_multi_group_postings(
            _relabel_groups(postings.select("key", *_POSTING_COLUMNS), "group", merges)
        )
        comparisons = F.sum(F.when(F.col("is_outsider"), F.col("members")))
        prev_remaining, (posting_count, remaining) = (
            remaining,
            postings.agg(F.count("*"), comparisons).first(),
        )
        if posting_count and (
            remaining <= _COMPARISONS_PER_POSTING * posting_count
            or remaining > prev_remaining / 2
        ):
            verify_and_merge(_pair_across_groups(postings, threshold))
            break
    return groups


def _find_multi_group_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose key spans multiple groups, flagging those outside its largest group as ``is_outsider``."""
    group_stats = postings.groupBy("key", "group").agg(
        F.count("*").alias("members"), F.max("indexed").alias("indexed")
    )
    key_stats = group_stats.groupBy("key").agg(
        F.count("*").alias("groups"),
        F.sum("members").alias("members"),
        F.max("indexed").alias("any_indexed"),
        F.max(F.struct("members", "group")).alias("largest"),
    )
    largest_group = F.when(F.col("largest.members") > 1, F.col("largest.group")).alias(
        "largest"
    )
    key_stats = key_stats.filter((F.col("groups") > 1) & F.col("any_indexed")).select(
        "key", "members", largest_group
    )
    is_outsider = ~F.col("group").eqNullSafe(F.col("largest"))
    return store(
        join_aggregate(postings, key_stats, ["key"]).select(
            "key", *_POSTING_COLUMNS, "members", is_outsider.alias("is_outsider")
        )
    )


def _pair_with_leaders(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each posting with its key's leader: the ``is_outsider`` posting with the lowest fraction of rarer tokens."""
    sort_key = F.struct(F.col("position") / F.col("size"), "node")
    leaders = (
        postings.filter("is_outsider")
        .groupBy("key")
        .agg(F.min_by(F.struct(*_POSTING_COLUMNS), sort_key).alias("leader"))
    )
    leaders = leaders.select(
        "key",
        *[F.col("leader")[name].alias(f"other_{name}") for name in _POSTING_COLUMNS],
    )
    return join_aggregate(postings, leaders, ["key"]).filter(
        _passes_candidate_filters(threshold)
    )


def _pair_across_groups(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``is_outsider`` posting with its key's postings from other groups, where at least one is indexed."""
    tile_count = F.ceil(F.col("members") / TILE_POSTINGS)
    left = postings.filter("is_outsider").select(
        "key",
        *_POSTING_COLUMNS,
        F.col("indexed").alias("meets_all"),
        F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("tile"),
    )
    right = postings.select(
        "key",
        *[F.col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS],
        F.pmod(F.xxhash64("node"), tile_count).alias("tile"),
        F.explode(
            F.when(F.col("indexed"), F.lit([True, False])).otherwise(F.lit([True]))
        ).alias("meets_all"),
    )
    return left.join(right, ["key", "tile", "meets_all"]).filter(
        _passes_candidate_filters(threshold)
    )


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Apply the length and positional filters. Overlap is bounded by the tokens from the first common one onward."""
    size = F.col("size")
    other_size = F.col("other_size")
    max_overlap = F.least(
        size - F.col("position"), other_size - F.col("other_position")
    )
    is_eligible = (F.col("group") != F.col("other_group")) & (
        F.col("indexed") | F.col("other_indexed")
    )
    return (
        is_eligible
        & passes_length_filter(size, other_size, threshold)
        & (max_overlap >= required_overlap(size, other_size, threshold))
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, overlaps: Verifier
) -> DataFrame:
    token_sets = sets.select("node", "size", "tokens")
    joined = pairs.join(token_sets, "node").join(
        token_sets.toDF("other_node", "other_size", "other_tokens"), "other_node"
    )
    min_overlap = required_overlap(F.col("size"), F.col("other_size"), threshold)
    return joined.filter(overlaps(F.col("tokens"), F.col("other_tokens"), min_overlap))


def _relabel_groups(df: DataFrame, name: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(name, "merged"), name, "left")
    return store(
        joined.withColumn(name, F.coalesce("merged", name)).select(*df.columns)
    )
