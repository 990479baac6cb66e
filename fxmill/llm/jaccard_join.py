"""Exact Jaccard similarity self-join on word shingles using prefix filtering (PPJoin+, Xiao et al., 2008).

Each document's shingles are sorted by ascending frequency. Two documents can only be similar if their prefixes share
a shingle, so only the prefixes are joined. Shingles unique to a document sort first, which eliminates most documents
before the join. Length, positional and suffix filters prune the candidate pairs, and each remaining pair is verified
once.

Shingles are compared by 64-bit hash. Identical sets are detected by a 64-bit set hash together with the set size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import (
    join_aggregate,
    filter_by_keep_flags,
    select_most_frequent,
    partition_count,
    row_key,
    store,
    stores_result,
    text_digest,
)
from fxmill.llm.linking import as_fraction, ceil_multiply, similar_groups
from fxmill.llm.shards import (
    ENTRIES_PER_SHARD,
    ShuffleHop,
    to_record_batch,
    map_shards,
    pack,
    plan_hops,
    unpack_all,
)
from fxmill.llm.tables import read_table
from fxmill.operators.lookup import broadcast_if_small

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# The most frequent shingles would skew a shard, so up to this many are sent to every task instead.
MAX_COMMON_SHINGLES = 250_000
SUFFIX_FILTER_DEPTH = 2

# A token packs a frequency class (high bits) and a shingle hash (low bits), so tokens sort from rare to common.
_HASH_BITS = 51
_CLASSES_PER_DOUBLING = 32
_FIRST_COMMON_CLASS = 2048
_MIN_COMMON_COUNT = 32
_SET_COLUMNS = ["set_name", "size"]
_POSTINGS_SCHEMA = "shard INT, is_ranked BOOLEAN, shingles BINARY, set_names BINARY, sizes BINARY, runs BINARY"


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text in a batch, flattened, with the size and hash of each set."""

    shingles: np.ndarray
    sizes: np.ndarray
    names: np.ndarray


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    components = jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each component with all its columns."""
    return filter_by_keep_flags(
        docs,
        jaccard_components(docs, shingle_words, threshold).select(
            "row_key", "is_first"
        ),
    )


@stores_result
def jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster documents, returning ``doc_id, n_shingles, component_id, component_size, is_first, row_key`` per row.

    Texts are ASCII-lowercased and tokenized on ASCII whitespace. A text with fewer than ``shingle_words`` words
    has one shingle. Two documents are connected if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component.

    A null or blank text has no shingles and matches no other document. Fully duplicated rows are all returned and
    share a component. Rows with the same id but different text are separate documents. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Empty input produces empty output.
    """
    spark = docs.sparkSession
    exact_threshold = as_fraction(threshold)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), "text", row_key(text_digest()).alias("row_key")
    )
    doc_sets = store(_assign_sets(keyed_docs, shingle_words))
    num_shingles = doc_sets.agg(F.sum("size")).first()[0] or 0
    hops = plan_hops(partition_count(spark, num_shingles, ENTRIES_PER_SHARD))

    postings = _build_postings(
        _deduplicate_by_set(keyed_docs, doc_sets),
        shingle_words,
        _find_common_shingles(doc_sets),
        hops[0],
    )
    candidates = _find_candidate_sets(postings, hops, exact_threshold)
    candidates = store(candidates.withColumn("node", F.monotonically_increasing_id()))
    groups = similar_groups(
        candidates,
        _build_prefix_postings(candidates, exact_threshold),
        exact_threshold,
        _has_min_overlap,
    )

    roots = candidates.select("node", *_SET_COLUMNS).join(groups, "node", "left")
    roots = roots.select(*_SET_COLUMNS, F.coalesce("root", "node").alias("root"))
    fallback_component = F.when(F.col("size") == 0, F.col("row_key")).otherwise(
        F.concat_ws("/", *_SET_COLUMNS)
    )
    labelled = join_aggregate(doc_sets.drop("repeated"), roots, _SET_COLUMNS, "left")
    labelled = store(
        labelled.withColumn(
            "component", F.coalesce(F.col("root").cast("string"), fallback_component)
        )
    )
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias(
        "first"
    )
    components = labelled.groupBy("component").agg(
        first_doc, F.count("*").alias("component_size")
    )
    return join_aggregate(labelled, components, ["component"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (F.col("row_key") == F.col("first.row_key")).alias("is_first"),
        "row_key",
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    words = B.split_words(pc.ascii_lower(texts))
    doc_indices = words.owners
    positions = B.element_positions(words.lengths)
    shingles = B.ngram_hashes(
        B.hash_strings(words.vocabulary)[words.codes], positions, shingle_words
    )
    is_complete = positions >= np.minimum(words.lengths, shingle_words)[doc_indices] - 1
    shingles = shingles[is_complete]
    doc_indices = doc_indices[is_complete]

    order = np.argsort(shingles)
    order = order[
        np.argsort(
            doc_indices[order].astype(np.min_scalar_type(len(texts))), kind="stable"
        )
    ]
    order = order[B.run_starts(doc_indices[order], shingles[order])]
    shingles = shingles[order]
    sizes = np.bincount(doc_indices[order], minlength=len(texts))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(B.mix64(shingles))])
    return ShingleSets(
        shingles, sizes, np.diff(prefix_sums[B.lengths_to_offsets(sizes)])
    )


def overlap_bounds(
    tokens: pa.ListArray, others: pa.ListArray, depth: int = SUFFIX_FILTER_DEPTH
) -> np.ndarray:
    """Return an upper bound on the overlap of each pair of sorted lists (a vectorized suffix filter).

    Pivots bisect the first list ``depth`` times, and each pivot forms its own segment. Within a segment, the overlap
    is at most the length of the shorter side. Tokens below the larger of the two first tokens cannot match.
    """
    left = _SortedLists(tokens)
    right = _SortedLists(others)
    pivots = [left.at(left.lengths * i >> depth) for i in range(1, 2**depth)]
    boundaries = np.sort(
        [
            np.maximum(left.at(0), right.at(0)),
            *pivots,
            *(pivot + 1 for pivot in pivots),
        ],
        axis=0,
    )
    left_counts, right_counts = (
        np.diff([*map(side.count_below, boundaries), side.lengths], axis=0)
        for side in (left, right)
    )
    return np.minimum(left_counts, right_counts).sum(axis=0)


class _SortedLists:
    def __init__(self, lists: pa.ListArray):
        self.lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
        self._starts = B.lengths_to_offsets(self.lengths)[:-1]
        # Append a sentinel so that an empty last list still has a pivot. Any pivot gives a valid bound.
        self._values = np.append(lists.flatten().to_numpy(), 0)

    def at(self, places: np.ndarray | int) -> np.ndarray:
        return self._values[self._starts + places]

    def count_below(self, limits: np.ndarray) -> np.ndarray:
        """Count the values below each list's limit using a vectorized binary search."""
        counts = np.zeros_like(self.lengths)
        for bit in reversed(range(int(self.lengths.max(initial=0)).bit_length())):
            candidate_counts = np.minimum(counts + (1 << bit), self.lengths)
            counts = np.where(
                self.at(candidate_counts - 1) < limits, candidate_counts, counts
            )
        return counts


def _assign_sets(keyed_docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's set hash and size. ``repeated`` lists its shingles found in at least three rows of its batch."""

    def summarize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.split_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            sorted_shingles = np.sort(sets.shingles)
            frequent = np.unique(
                sorted_shingles[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
            )
            is_repeated = (
                B.look_up(frequent, np.ones(len(frequent), np.int8), sets.shingles) > 0
            )
            lengths = np.bincount(
                B.parent_indices(sets.sizes)[is_repeated], minlength=len(batch)
            )
            repeated = B.list_array(sets.shingles[is_repeated].view(np.int64), lengths)
            columns = [
                batch["doc_id"],
                batch["row_key"],
                sets.names.view(np.int64),
                sets.sizes,
                repeated,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "row_key", *_SET_COLUMNS, "repeated"]
            )

    schema = "doc_id BIGINT, row_key STRING, set_name BIGINT, size BIGINT, repeated ARRAY<BIGINT>"
    return keyed_docs.mapInArrow(summarize_sets, schema)


def _find_common_shingles(doc_sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent shingles and their counts.

    Approximate counts are sufficient, since any token ordering produces the same matches.
    """
    counts = (
        doc_sets.select(F.explode("repeated").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    most_frequent = select_most_frequent(
        store(counts.filter(F.col("count") >= _MIN_COMMON_COUNT)), MAX_COMMON_SHINGLES
    ).toArrow()
    shingles = most_frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], most_frequent["count"].to_numpy()[order]


def _deduplicate_by_set(keyed_docs: DataFrame, doc_sets: DataFrame) -> DataFrame:
    """Return the text of one representative document per distinct shingle set."""
    representatives = doc_sets.groupBy(*_SET_COLUMNS).agg(
        F.min("row_key").alias("first"), F.count("*").alias("rows")
    )
    joined = join_aggregate(
        doc_sets.select(*_SET_COLUMNS, "row_key"),
        representatives.filter(F.col("rows") > 1),
        _SET_COLUMNS,
    )
    duplicate_keys = store(
        joined.filter(F.col("row_key") != F.col("first")).select("row_key")
    )
    return keyed_docs.join(
        broadcast_if_small(duplicate_keys, duplicate_keys.count()),
        "row_key",
        "left_anti",
    ).select("text")


def _build_postings(
    texts: DataFrame,
    shingle_words: int,
    common_shingles: tuple[np.ndarray, np.ndarray],
    hop: ShuffleHop,
) -> DataFrame:
    """Build (shingle, set) postings sharded by shingle. Common shingles are encoded up front and sharded by set."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.split_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            doc_indices = B.parent_indices(sets.sizes)
            set_hashes = sets.names[doc_indices]
            sizes = sets.sizes[doc_indices]
            counts = B.look_up(*common_shingles, sets.shingles)
            is_rare = counts == 0
            yield _pack_postings(
                sets.shingles[is_rare],
                set_hashes[is_rare],
                sizes[is_rare],
                hop,
                is_ranked=False,
            )
            tokens = _encode_tokens(
                sets.shingles[~is_rare], counts[~is_rare], _FIRST_COMMON_CLASS
            )
            yield _pack_postings(
                tokens, set_hashes[~is_rare], sizes[~is_rare], hop, is_ranked=True
            )

    return texts.mapInArrow(emit_postings, _POSTINGS_SCHEMA)


def _find_candidate_sets(
    postings: DataFrame, hops: list[ShuffleHop], threshold: Fraction
) -> DataFrame:
    """Return ``set_name, size, tokens`` for the sets with enough shared shingles to possibly reach ``threshold``.

    ``tokens`` omits the shingles unique to a set, which sort first and cannot match.
    """

    def rank_by_frequency(shard: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from shard.filter(pc.field("is_ranked")).to_batches()
        shingles, set_hashes, sizes = _unpack_postings(
            shard.filter(~pc.field("is_ranked"))
        )
        order = np.argsort(shingles)
        lengths = B.run_lengths(B.run_starts(shingles[order]))
        counts = np.repeat(lengths, lengths)
        shared = order[counts > 1]
        tokens = _encode_tokens(shingles[shared], counts[counts > 1], 0)
        set_order = np.argsort(set_hashes[shared])
        yield _pack_postings(
            tokens[set_order],
            set_hashes[shared][set_order],
            sizes[shared][set_order],
            hops[0],
            is_ranked=True,
        )

    def assemble_sets(shard: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = _unpack_postings(shard)
        order = np.lexsort(columns)
        order = order[B.run_starts(*(column[order] for column in columns))]
        tokens, set_hashes, sizes = (column[order].view(np.int64) for column in columns)
        is_start = B.run_starts(set_hashes, sizes)
        lengths = B.run_lengths(is_start)
        sets = pa.record_batch(
            [set_hashes[is_start], sizes[is_start], B.list_array(tokens, lengths)],
            names=[*_SET_COLUMNS, "tokens"],
        )
        yield sets.filter(
            lengths * threshold.denominator >= sizes[is_start] * threshold.numerator
        )

    num_shards = hops[0].shards
    ranked = map_shards(
        _shuffle_postings(postings, hops),
        num_shards,
        rank_by_frequency,
        _POSTINGS_SCHEMA,
    )
    return map_shards(
        _shuffle_postings(ranked, hops),
        num_shards,
        assemble_sets,
        "set_name BIGINT, size BIGINT, tokens ARRAY<BIGINT>",
    )


def _shuffle_postings(postings: DataFrame, hops: list[ShuffleHop]) -> DataFrame:
    """Shuffle and repack postings hop by hop. The input is packed for the first hop and the output for the last."""

    def repack(hop: ShuffleHop, shard: pa.Table) -> Iterator[pa.RecordBatch]:
        for is_ranked in (False, True):
            yield _pack_postings(
                *_unpack_postings(shard.filter(pc.field("is_ranked") == is_ranked)),
                hop,
                is_ranked,
            )

    for hop, next_hop in pairwise(hops):
        routed = hop.addressed(postings, sender=F.spark_partition_id())
        postings = map_shards(
            routed, hop.shards, partial(repack, next_hop), _POSTINGS_SCHEMA
        )
    return postings


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set's probing prefix into one row per token.

    ``indexed`` marks the shorter indexing prefix, which is all that the smaller set of a pair needs.
    """
    size = F.col("size")
    num_unshared = size - F.size("tokens")
    prefix = F.slice(
        "tokens",
        1,
        (size - ceil_multiply(size, threshold) + 1 - num_unshared).cast("int"),
    )
    exploded = sets.select(
        "node",
        "size",
        num_unshared.alias("own"),
        F.posexplode(prefix).alias("place", "key"),
    )
    position = F.col("own") + F.col("place")
    is_indexed = position <= size - ceil_multiply(size, 2 * threshold / (1 + threshold))
    return exploded.select(
        "key", "node", "size", position.alias("position"), is_indexed.alias("indexed")
    )


def _has_min_overlap(tokens: Column, others: Column, needed: Column) -> Column:
    """Return whether two sets share at least ``needed`` tokens. Only intersects pairs that pass the suffix filter."""

    @F.arrow_udf("bigint")
    def max_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(overlap_bounds(left, right))

    return (
        F.when(
            max_overlap(tokens, others) >= needed,
            F.size(F.array_intersect(tokens, others)),
        ).otherwise(0)
        >= needed
    )


def _encode_tokens(
    shingles: np.ndarray, counts: np.ndarray, first_class: int
) -> np.ndarray:
    frequency_classes = first_class + (_CLASSES_PER_DOUBLING * np.log2(counts)).astype(
        np.uint64
    )
    return (frequency_classes << _HASH_BITS) | (shingles & np.uint64(2**_HASH_BITS - 1))


def _pack_postings(
    shingles: np.ndarray,
    names: np.ndarray,
    sizes: np.ndarray,
    hop: ShuffleHop,
    is_ranked: bool,
) -> pa.RecordBatch:
    """Pack postings by shard. A set's entries are contiguous, so its hash and size are run-length encoded."""
    rows = []
    for shard, indices in hop.parts(names if is_ranked else shingles):
        is_start = B.run_starts(names[indices], sizes[indices])
        start_indices = indices[is_start]
        packed = (
            pack(shingles[indices]),
            pack(names[start_indices]),
            pack(sizes[start_indices]),
            pack(B.run_lengths(is_start)),
        )
        rows.append((shard, is_ranked, *packed))
    return to_record_batch(rows, _POSTINGS_SCHEMA)


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    run_lengths = unpack_all(postings["runs"]).astype(np.int64)
    set_hashes, sizes = (
        np.repeat(unpack_all(postings[name]), run_lengths)
        for name in ("set_names", "sizes")
    )
    return unpack_all(postings["shingles"]), set_hashes, sizes
