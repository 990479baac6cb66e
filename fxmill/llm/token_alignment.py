"""Align the tokens of two tokenizers by byte offset and count aligned id pairs across a corpus.

Token boundaries shared by tokenizers A and B split a text into groups. Each A token is linked to every B token it
overlaps. The groups are used to project labels or logits from one model's tokens to the other's, and the counts show
which entries of the two vocabularies correspond.

Many links are exact matches (``twins``): an A id and a B id with identical bytes. Each task counts these in a dense
vector the size of A's vocabulary. Only inexact links are shuffled as id pairs, after map-side aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import (
    select_most_frequent,
    store,
    stores_result,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from fxmill.llm.tables import read_table
from fxmill.llm.tokenizer_pair import (
    ID_BITS,
    TokenizerPair,
    WordAligner,
    read_tokenizer_pair,
)

# The most frequent pairs would skew a join, so up to this many are broadcast to all tasks instead.
MAX_SHARED_PAIRS = 1_000_000

_SIZE_FIELDS = ("n_a", "n_b", "n_groups", "n_links")
_LINK_FIELDS = {
    "twin_ids": "INT",
    "twin_times": "INT",
    "pairs": "BIGINT",
    "pair_times": "INT",
}
_ALIGNMENT_FIELDS = {**dict.fromkeys(_SIZE_FIELDS, "BIGINT"), "groups": "STRING"} | {
    name: f"ARRAY<{sql_type}>" for name, sql_type in _LINK_FIELDS.items()
}
_SUPPORT_FIELDS = ("n_best", "count_sum")


@stores_result
def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every document with the default tokenizers and report how frequent its links are in the corpus."""
    pair = read_tokenizer_pair()
    aligned = align_tokens(read_table(spark, data_dir, "documents"), pair)
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = store(aligned.select("doc_id", *_SIZE_FIELDS, digest, *_LINK_FIELDS))
    support_df = with_link_support(aligned, count_links(aligned, pair), pair)
    return support_df.select("doc_id", *_SIZE_FIELDS, *_SUPPORT_FIELDS, "groups_sha256")


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add alignment columns for each row's full text, encoded with a leading space and no special tokens.

    ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``; see ``parse_groups``. ``n_a, n_b, n_groups, n_links`` count
    tokens, groups and links. Distinct links are listed in ``twin_ids`` (exact matches) and ``pairs`` (all others),
    with occurrence counts in ``twin_times`` and ``pair_times``.

    Texts that are null, empty or fail to round-trip through a tokenizer have no tokens. Invalid UTF-8 is replaced
    with U+FFFD. Rows are aligned independently, so duplicates are preserved. Empty input produces empty output.
    """

    @F.arrow_udf(
        f"STRUCT<{', '.join(f'{name}: {sql_type}' for name, sql_type in _ALIGNMENT_FIELDS.items())}>"
    )
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = WordAligner(pair)
        for texts in B.split_arrays(batches):
            words = pair.split(texts)
            yield _assemble_alignments(
                words, aligner.look_up(words.vocabulary), pair.twins
            )

    return with_struct_fields(docs, align(sanitized_text()), list(_ALIGNMENT_FIELDS))


def parse_groups(groups: Column | str) -> Column:
    """Parse ``groups`` into an array of ``a_ids, b_ids`` structs."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.substring_index(group, "|", side), ",").cast("ARRAY<INT>")
            for side in (1, -1)
        )
        return F.struct(a_ids.alias("a_ids"), b_ids.alias("b_ids"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def project_token_values(
    groups: Column | str, values: Column | str, to_b: bool = True
) -> Column:
    """Project per-token values, such as log-probabilities, from A tokens to B tokens, or the reverse.

    Each group's sum is divided evenly among its target tokens, preserving the total of every span bounded by
    shared token boundaries. Null elements are treated as 0, and a text without tokens expects an empty array.
    Returns null if ``values`` is null or its length differs from the number of source tokens.
    """

    @F.arrow_udf("ARRAY<DOUBLE>")
    def project_batch(groups_batch: pa.Array, values_batch: pa.Array) -> pa.Array:
        return _carried(groups_batch, values_batch, to_b)

    return project_batch(groups, values)


@stores_result
def count_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return ``a_id, b_id, count, is_twin, is_best`` for each link in the materialized output of ``align_tokens``.

    ``count`` is the number of rows containing the link, including duplicate rows. ``is_best`` flags the most
    frequent link for each A id, including ties.
    """
    exact_matches = pair.twins

    def count_exact_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(exact_matches), np.int64)
        for batch in batches:
            counts += np.bincount(
                batch["twin_ids"].flatten().to_numpy(), minlength=len(exact_matches)
            )
        a_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [a_ids << ID_BITS | exact_matches[a_ids], counts[a_ids]],
            names=["pair", "count"],
        )

    exact_counts = aligned.select("twin_ids").mapInArrow(
        count_exact_matches, "pair BIGINT, count BIGINT"
    )
    exact_counts = (
        exact_counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .withColumn("is_twin", F.lit(True))
    )
    inexact_counts = (
        aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    )
    counts = exact_counts.unionByName(
        inexact_counts.withColumn("is_twin", F.lit(False))
    ).select(
        F.shiftright("pair", ID_BITS).cast("int").alias("a_id"),
        (F.col("pair") % (1 << ID_BITS)).cast("int").alias("b_id"),
        "count",
        "is_twin",
    )
    # Each window partition is bounded by the size of B's vocabulary.
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


@stores_result
def with_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    pair: TokenizerPair,
    max_shared_pairs: int = MAX_SHARED_PAIRS,
) -> DataFrame:
    """Replace the link arrays with the per-row aggregates ``n_best`` and ``count_sum``.

    ``n_best`` counts the links that are the most frequent for their A id, and ``count_sum`` totals all link counts.
    ``counts`` is the output of ``count_links`` for this or another corpus; links missing from it contribute 0.
    """
    link_key = (F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")).alias(
        "pair"
    )
    counts = counts.select(link_key, "is_twin", "count", F.col("is_best").cast("long"))
    exact_counts = counts.filter("is_twin").toArrow()
    exact_support = np.zeros((len(pair.twins), len(_SUPPORT_FIELDS)), np.int64)
    exact_support[exact_counts["pair"].to_numpy() >> ID_BITS] = _to_support_matrix(
        exact_counts
    )
    hot_counts = select_most_frequent(
        counts.filter("NOT is_twin"), max_shared_pairs
    ).toArrow()
    hot_pairs = hot_counts["pair"].combine_chunks()
    hot_support = np.vstack([_to_support_matrix(hot_counts), [0, 0]])

    @F.arrow_udf(
        "STRUCT<n_best: BIGINT, count_sum: BIGINT, unshared: ARRAY<STRUCT<pair: BIGINT, times: INT>>>"
    )
    def lookup_support(
        exact_ids: pa.Array,
        exact_freqs: pa.Array,
        pairs: pa.Array,
        pair_freqs: pa.Array,
    ) -> pa.Array:
        indices = pc.index_in(pairs.flatten(), hot_pairs).fill_null(-1).to_numpy()
        sums = _weighted_sums(
            exact_support[exact_ids.flatten().to_numpy()], exact_freqs
        )
        sums += _weighted_sums(hot_support[indices], pair_freqs)
        unmatched = pa.StructArray.from_arrays(
            [pairs.flatten(), pair_freqs.flatten()], ["pair", "times"]
        )
        unmatched = B.list_array(
            unmatched.filter(indices < 0),
            B.segment_sums(indices < 0, pc.list_value_length(pairs).to_numpy()),
        )
        return pa.StructArray.from_arrays(
            [*sums.T, unmatched], [*_SUPPORT_FIELDS, "unshared"]
        )

    key_col, lookup_col, joined_col = (
        unique_column_name(aligned, name) for name in ("_key", "_found", "_joined")
    )
    partial_df = store(
        aligned.withColumns(
            {
                lookup_col: lookup_support(*_LINK_FIELDS),
                key_col: F.monotonically_increasing_id(),
            }
        ).drop(*_LINK_FIELDS)
    )
    remaining_df = (
        partial_df.select(key_col, F.inline(F.col(lookup_col)["unshared"]))
        .join(counts, "pair")
        .groupBy(key_col)
    )
    remaining_df = remaining_df.agg(
        F.expr(
            "struct(sum(is_best * times) AS n_best, sum(count * times) AS count_sum)"
        ).alias(joined_col)
    )
    totals = {
        name: F.col(lookup_col)[name] + F.zeroifnull(F.col(joined_col)[name])
        for name in _SUPPORT_FIELDS
    }
    return (
        partial_df.join(remaining_df, key_col, "left")
        .withColumns(totals)
        .drop(key_col, lookup_col, joined_col)
    )


def _assemble_alignments(
    words: B.Words, aligned: pa.Table, exact_matches: np.ndarray
) -> pa.StructArray:
    """Combine word alignments into text alignments. A text with any unaligned word gets an empty alignment."""
    aligned = {name: aligned[name].combine_chunks() for name in aligned.column_names}
    is_unaligned = aligned["word"].is_null().to_numpy(zero_copy_only=False)
    is_fully_aligned = B.segment_sums(is_unaligned[words.codes], words.lengths) == 0
    codes = words.codes[is_fully_aligned[words.owners]]
    lengths = words.lengths * is_fully_aligned
    n_a, n_b, n_groups = (
        B.segment_sums(aligned[name].fill_null(0).to_numpy()[codes], lengths)
        for name in _SIZE_FIELDS[:3]
    )
    n_links = n_a + n_b - n_groups
    groups = pc.binary_join(B.list_array(aligned["groups"].take(codes), lengths), ";")

    row_ids = B.parent_indices(n_links).astype(np.int64) << 2 * ID_BITS
    row_link_keys = np.sort(row_ids | aligned["links"].take(codes).flatten().to_numpy())
    is_run_start = B.run_starts(row_link_keys)
    row_link_keys = row_link_keys[is_run_start]
    freqs = B.run_lengths(is_run_start).astype(np.int32)
    row_ids, links = (
        row_link_keys >> 2 * ID_BITS,
        row_link_keys & (1 << 2 * ID_BITS) - 1,
    )
    a_ids = (links >> ID_BITS).astype(np.int32)
    is_exact = exact_matches[a_ids] == links & (1 << ID_BITS) - 1
    link_arrays = [
        B.list_array(values[mask], np.bincount(row_ids[mask], minlength=len(lengths)))
        for values, mask in (
            (a_ids, is_exact),
            (freqs, is_exact),
            (links, ~is_exact),
            (freqs, ~is_exact),
        )
    ]
    return pa.StructArray.from_arrays(
        [n_a, n_b, n_groups, n_links, groups, *link_arrays], list(_ALIGNMENT_FIELDS)
    )


def _carried(groups: pa.Array, values: pa.Array, to_b: bool) -> pa.Array:
    groups = pc.split_pattern(pc.if_else(pc.equal(groups, ""), None, groups), ";")
    n_groups = pc.list_value_length(groups).fill_null(0).to_numpy()
    sizes = (
        pc.count_substring(
            pc.split_pattern(groups.flatten(), "|").flatten(), ","
        ).to_numpy()
        + 1
    )
    n_source, n_target = (
        (sizes[::2], sizes[1::2]) if to_b else (sizes[1::2], sizes[::2])
    )
    is_valid = (
        B.segment_sums(n_source, n_groups)
        == pc.list_value_length(values).fill_null(-1).to_numpy()
    )
    group_mask = is_valid[B.parent_indices(n_groups)]
    sums = np.bincount(
        B.parent_indices(n_source[group_mask]),
        values.filter(is_valid).flatten().fill_null(0).to_numpy(),
    )
    projected = B.list_array(
        np.repeat(sums / n_target[group_mask], n_target[group_mask]),
        B.segment_sums(n_target, n_groups) * is_valid,
    )
    return projected.take(pa.array(np.arange(len(is_valid)), mask=~is_valid))


def _to_support_matrix(counts: pa.Table) -> np.ndarray:
    return np.column_stack([counts["is_best"].to_numpy(), counts["count"].to_numpy()])


def _weighted_sums(support: np.ndarray, weights: pa.Array) -> np.ndarray:
    return B.segment_sums(
        support * weights.flatten().to_numpy()[:, None],
        pc.list_value_length(weights).to_numpy(),
    )
