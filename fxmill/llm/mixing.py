"""Mix sources according to target weights, with word-level precision.

Each source is assigned a target word count, which is filled with full passes over the source as far as possible.
For the remainder, documents are counted by exact size, a bounded knapsack determines how many of each size to
sample, and a seeded hash selects the documents. The task that solves a source receives only its size histogram.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.llm.frames import (
    join_aggregate,
    seeded_hash,
    store,
    stores_result,
    unique_column_name,
)
from fxmill.llm.tables import read_table
from fxmill.operators.lookup import join_materialized_summary
from fxmill.operators.numbering import with_global_row_number

WEIGHT_CYCLE = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2

# Rank each (source, size) stratum within 2**10 hash ranges (stripes) to avoid skew from many same-size documents.
_STRIPE_BITS = 10
_STRATUM_KEYS = ["source_key", "size"]
_CELL_KEYS = [*_STRATUM_KEYS, "stripe"]


class _Bundle(NamedTuple):
    size_index: int
    documents: int
    words: int


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    sized = store(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    plan_df = plan_mix(sized, cyclic_weights(sized), F.col("size"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


@stores_result
def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    numbered = with_global_row_number(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "line"
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("line") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    seed: int = 0,
    **settings,
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan_mix`` specifies, with its columns unchanged.

    The plan is computed from ids and sizes, then reduced to one sampling cutoff per source and size. Rows are
    joined to these cutoffs, so text is only shuffled when there are very many sources and sizes.
    """
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns])
    size = F.zeroifnull((word_count() if size is None else size).cast("long"))
    keys = (
        _source_key().alias("source_key"),
        size.alias("size"),
        seeded_hash("doc_id", seed=seed).alias("lot"),
    )
    cutoffs = _compute_sampling_cutoffs(
        docs.select("doc_id", "source", *keys), weights, seed=seed, **settings
    )
    count, num_skipped_ties = cutoffs.agg(F.count("*"), F.sum("passed_over")).first()

    df = join_materialized_summary(
        docs.select(*keys, row.alias("row")),
        cutoffs,
        count,
        _STRATUM_KEYS,
        spread_by="lot",
    )
    df = df.withColumn("is_drawn", F.col("lot") <= F.col("last_lot"))
    if num_skipped_ties:
        is_tied = (F.col("lot") == F.col("last_lot")) & (F.col("passed_over") > 0)
        tie_rank = F.row_number().over(
            Window.partitionBy(*_STRATUM_KEYS).orderBy(F.xxhash64(F.to_json("row")))
        )
        df = df.where(~is_tied).union(
            df.where(is_tied).withColumn("is_drawn", tie_rank > F.col("passed_over"))
        )
    return df.select(
        F.inline(
            F.array_repeat("row", F.col("repeats") - 1 + F.col("is_drawn").cast("int"))
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add ``size, source_size, target, repeats, taken`` to every row of ``docs``.

    A budget of ``total_share`` times the total size is split across sources by ``weights`` (``source, weight``).
    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.
    ``taken`` is ``size * repeats``; its sum per source is as close to the rounded target as the documents allow.

    Null is treated as a separate source, and sources without a weight get no budget. A null size counts as 0, and
    such documents are included once per full pass. Duplicate rows count as separate documents. The sampling order
    depends only on ``seed`` and ``doc_id``, so it is deterministic, but rows with the same id, source and size are
    interchangeable. Empty input produces empty output.
    """
    sample_hash = seeded_hash("doc_id", seed=seed)
    cell_col = unique_column_name(docs, "_own")
    quota_col = unique_column_name(docs, "_quota")
    size = F.coalesce(size.cast("long"), F.lit(0))
    keys = (
        _source_key().alias("source_key"),
        size.alias("size"),
        F.shiftright(sample_hash, 63 - _STRIPE_BITS).alias("stripe"),
    )
    keyed_df = docs.withColumn(cell_col, F.struct(*keys))
    quotas = _compute_cell_quotas(
        keyed_df.select(f"{cell_col}.*"), weights, total_share, max_repeats, seed
    )
    quotas = quotas.select(
        F.struct(*_CELL_KEYS).alias(cell_col), F.struct("*").alias(quota_col)
    )

    in_quota = (
        F.row_number().over(Window.partitionBy(cell_col).orderBy(sample_hash, "doc_id"))
        <= F.col(quota_col)["quota"]
    )
    plan_df = keyed_df.join(quotas, cell_col).withColumns(
        {
            "size": F.col(cell_col)["size"],
            "source_size": F.col(quota_col)["source_size"],
            "target": F.col(quota_col)["target"],
            "repeats": F.col(quota_col)["passes"] + in_quota.cast("int"),
        }
    )
    return plan_df.withColumn("taken", F.col("size") * F.col("repeats")).drop(
        cell_col, quota_col
    )


def select_counts_for_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select so that their total is as close as possible to ``budget``.

    Most of the budget is allocated proportionally to preserve the source's length distribution, and a knapsack
    fills the rest. While the result may be suboptimal, progressively more documents are released and the knapsack
    is solved again. An optimum exists within ``2 * max(sizes)`` swaps, so the DP table does not grow with the budget.
    """
    total = int(sizes @ counts)
    max_size = int(sizes.max(initial=0))
    has_words = sizes > 0
    if budget <= 0 or not total:
        return np.zeros(len(sizes), dtype=np.int64)
    if 2 * budget > total:
        return counts * has_words - select_counts_for_budget(
            sizes, counts, total - budget, rng
        )

    size_gcd = int(np.gcd.reduce(sizes))
    selected = _allocate_proportionally(
        sizes, counts, max(0, budget - 2 * max_size) / total, rng
    )
    swaps = 1
    is_last = False
    while True:
        selected += _solve_knapsack(
            sizes, counts - selected, budget - int(sizes @ selected), rng
        )
        if is_last or abs(int(sizes @ selected) - budget) <= min(
            budget % size_gcd, -budget % size_gcd
        ):
            return selected
        # Releasing more words of one size than the other sizes can replace cannot improve the result.
        unused = (counts - selected) * sizes
        releasable = np.minimum(
            selected, (unused.sum() - unused + max_size) // sizes.clip(1)
        ).clip(max=2 * max_size)
        selected, swaps, is_last = (
            selected - releasable.clip(max=swaps),
            4 * swaps,
            swaps >= releasable.max(),
        )


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, fraction: float, rng: np.random.Generator
) -> np.ndarray:
    """Select ``fraction`` of each count with stochastic rounding, carrying the error to the next smaller size."""
    selected = np.zeros(len(sizes), dtype=np.int64)
    carry = 0.0
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        carry += fraction * counts[index] * sizes[index]
        selected[index] = min(
            max(int(carry / sizes[index] + rng.random()), 0), counts[index]
        )
        carry -= selected[index] * sizes[index]
    return selected


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum with a bitset DP, splitting each size's count into power-of-two bundles."""
    limit = budget + min(budget, int(sizes.max()))
    reachable, mask, bundles = 1, (2 << limit) - 1, []
    for index in rng.permutation(np.flatnonzero(sizes)):
        remaining = int(min(counts[index], limit // sizes[index]))
        num_docs = 1
        while remaining and not reachable >> budget & 1:
            num_docs = min(num_docs, remaining)
            bundles.append(_Bundle(index, num_docs, num_docs * int(sizes[index])))
            reachable |= reachable << bundles[-1].words & mask
            remaining = remaining - num_docs
            num_docs = 2 * num_docs

    sum_below = (reachable & (2 << budget) - 1).bit_length() - 1
    upper_bits = reachable >> budget
    sum_above = (
        budget + (upper_bits & -upper_bits).bit_length() - 1
        if upper_bits
        else sum_below
    )
    selected = np.zeros(len(sizes), dtype=np.int64)
    for bundle in _reconstruct_subset(
        min(sum_below, sum_above, key=lambda total: abs(total - budget)), bundles
    ):
        selected[bundle.size_index] += bundle.documents
    return selected


def _reconstruct_subset(target_sum: int, bundles: list[_Bundle]) -> list[_Bundle]:
    """Find bundles that add up to ``target_sum``. Divide and conquer avoids storing a DP table per bundle."""
    if not target_sum or len(bundles) == 1:
        return bundles if target_sum else []
    left = bundles[: len(bundles) // 2]
    right = bundles[len(bundles) // 2 :]
    reachable = 1
    complements = 1 << target_sum
    mask = (2 << target_sum) - 1
    for bundle in left:
        reachable |= reachable << bundle.words & mask
    for bundle in right:
        complements |= complements >> bundle.words
    left_sum = (reachable & complements).bit_length() - 1
    return _reconstruct_subset(left_sum, left) + _reconstruct_subset(
        target_sum - left_sum, right
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


@stores_result
def _compute_sampling_cutoffs(
    sized: DataFrame, weights: DataFrame, **settings
) -> DataFrame:
    """Compute the sampling hash cutoff, ``last_lot``, for each source and size.

    Rows with a hash up to the cutoff appear ``repeats`` times, and the rest one time fewer. Rows with the same id
    have the same hash; ``passed_over`` counts those tied at the cutoff that also appear one time fewer.
    """
    by_hash = plan_mix(store(sized), weights, F.col("size"), **settings).groupBy(
        *_STRATUM_KEYS, F.col("lot").alias("last_lot")
    )
    by_hash = by_hash.agg(
        F.max("repeats").alias("repeats"),
        F.expr("count(*) * max(repeats) - sum(repeats) AS passed_over"),
    )
    cutoffs = by_hash.groupBy(*_STRATUM_KEYS).agg(
        F.max(F.struct("repeats", "last_lot", "passed_over")).alias("end")
    )
    return cutoffs.select(*_STRATUM_KEYS, "end.*")


@stores_result
def _compute_cell_quotas(
    cells: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Compute the full ``passes`` and the ``quota`` of additionally sampled documents per source, size and stripe."""
    cells = store(cells.groupBy(*_CELL_KEYS).agg(F.count("*").alias("documents")))
    histogram = cells.groupBy("source_key", "size").agg(
        F.sum("documents").alias("documents")
    )
    sources = cells.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = store(sources.join(weights, "source_key", "left").fillna({"weight": 0.0}))

    def allocate_quotas(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size")
        source_size = int(pdf["source_size"].iloc[0])
        target = pdf["target"].iloc[0]
        passes, budget = divmod(round(target), source_size) if source_size else (0, 0)
        rng = np.random.default_rng([seed % 2**64, source_size])
        quota = select_counts_for_budget(
            pdf["size"].to_numpy(), pdf["documents"].to_numpy(), budget, rng
        )
        return pdf.drop(columns="documents").assign(passes=passes, quota=quota)

    schema = "source_key STRING, size BIGINT, source_size BIGINT, target DOUBLE, passes INT, quota BIGINT"
    with_targets = histogram.join(
        _compute_source_targets(sources, total_share, max_repeats), "source_key"
    )
    quotas = with_targets.groupBy("source_key").applyInPandas(allocate_quotas, schema)
    stripe_window = Window.partitionBy("source_key", "size").orderBy("stripe")
    preceding_count = F.sum("documents").over(stripe_window) - F.col("documents")
    return join_aggregate(cells, quotas, ["source_key", "size"]).withColumn(
        "quota", F.col("quota") - preceding_count
    )


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until the budget is met or all are capped."""
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (total_share * total - capped_total) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "source_key",
                "source_size",
                F.least(cap, weight * level).alias("target"),
            )
        level = next_level
