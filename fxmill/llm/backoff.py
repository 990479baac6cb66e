"""N-gram language-model scoring with stupid backoff (Brants et al., 2007), implemented as joins on hashed n-grams.

Count tables are partitioned by n-gram hash. Document blocks are exploded into n-grams and joined to the table
partition by partition; the counts are then shuffled back to their block and aggregated per document. Each block
looks up each distinct n-gram only once, so frequent n-grams do not cause partition skew.

Rows are packed and routed as described in ``shards``. Each intermediate task merges the n-grams of its input
blocks and forwards them as a single new block.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import partition_count, store, stores_result, sanitized_text
from fxmill.llm.shards import (
    ENTRIES_PER_SHARD,
    ShuffleHop,
    to_record_batch,
    pack,
    plan_hops,
    unpack,
    unpack_all,
)
from fxmill.llm.tables import read_table

ORDER = 3
BACKOFF_FACTOR = 0.4

_COUNTS_SCHEMA = "shard INT, block BIGINT, grams BINARY, counts BINARY"
_SCORES_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, log10_score DOUBLE, matches ARRAY<BIGINT>"
)


class NgramCounts(NamedTuple):
    """Sharded n-gram counts. ``tables[n - 1]`` has one row per shard, with sorted n-gram hashes and their counts."""

    tables: list[DataFrame]
    shards: int
    words: int


def score_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using the trigram counts of all other documents."""
    return score_against_others(read_table(spark, data_dir, "documents"))


@stores_result
def score_against_others(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Compute leave-one-out scores: ``score_documents`` with counts from ``docs``, minus each row's own n-grams.

    Without this exclusion, every n-gram would match and backoff would never apply. Duplicate documents, including
    identical rows, still contribute to each other's counts.
    """
    blocks = _build_blocks(docs)
    # Prune singleton n-grams: they occur in only one document, so their leave-one-out count is 0.
    return _scores(
        blocks, _counted(blocks, order, min_count=2), backoff, without_own=True
    )


def count_ngrams(
    corpus: DataFrame, order: int = ORDER, min_count: int = 1
) -> NgramCounts:
    """Count the corpus n-grams up to ``order``. Texts are lowercased and split on ASCII whitespace."""
    return _counted(_build_blocks(corpus), order, min_count)


@stores_result
def score_documents(
    docs: DataFrame, counts: NgramCounts, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Return ``doc_id, n_words, log10_score, matches, perplexity`` for each row.

    A word's score is the relative frequency of the longest known n-gram ending at that word, multiplied by
    ``backoff`` for each context word dropped. Out-of-vocabulary words get a count of 1. ``matches`` holds the number
    of words matched at each n-gram order, with index 0 for out-of-vocabulary words.

    Null texts and texts without words have score 0 and null perplexity. Rows are scored independently, regardless
    of their ids. Empty input produces empty output.
    """
    return _scores(_build_blocks(docs), counts, backoff, without_own=False)


def _build_blocks(docs: DataFrame) -> DataFrame:
    """Encode document batches as word hashes, materialized so that ``block`` ids are stable across later jobs."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.split_batches(batches):
            words = B.split_words(pc.utf8_lower(batch["text"]))
            frequency_order = np.argsort(
                -np.bincount(words.codes, minlength=len(words.vocabulary))
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_ids": B.list_array(batch["doc_id"], np.array([len(batch)])),
                    "words": [len(words.codes)],
                    "lengths": [pack(words.lengths)],
                    "vocabulary": [
                        pack(B.hash_strings(words.vocabulary)[frequency_order])
                    ],
                    "codes": [pack(np.argsort(frequency_order)[words.codes])],
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    schema = "doc_ids ARRAY<BIGINT>, words BIGINT, lengths BINARY, vocabulary BINARY, codes BINARY"
    return store(
        texts.mapInArrow(encode_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the word count of each document in a block."""
    return unpack(block["vocabulary"])[unpack(block["codes"])], unpack(
        block["lengths"]
    ).astype(np.int64)


def _count_block_ngrams(blocks: DataFrame, order: int, hop: ShuffleHop) -> DataFrame:
    """Count each distinct n-gram of the given order per block, and pack the counts for a shuffle hop."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            hashes, lengths = _decode_block(block)
            positions = B.element_positions(lengths)
            ngrams = np.sort(
                B.ngram_hashes(hashes, positions, order)[positions >= order - 1]
            )
            run_starts = B.run_starts(ngrams)
            yield _pack_counts(
                ngrams[run_starts], B.run_lengths(run_starts), block["block"], hop
            )

    return blocks.drop("doc_ids").mapInArrow(count_partition, _COUNTS_SCHEMA)


def _pack_counts(
    ngrams: np.ndarray, counts: np.ndarray, block_id: int, hop: ShuffleHop
) -> pa.RecordBatch:
    rows = [
        (shard, block_id, pack(ngrams[idx], ascending=True), pack(counts[idx]))
        for shard, idx in hop.parts(ngrams)
    ]
    return to_record_batch(rows, _COUNTS_SCHEMA)


def _counted(blocks: DataFrame, order: int, min_count: int) -> NgramCounts:
    total_words = blocks.agg(F.sum("words")).first()[0] or 0
    num_shards = partition_count(blocks.sparkSession, total_words, ENTRIES_PER_SHARD)
    hops = plan_hops(num_shards)

    def build_count_table(n: int) -> DataFrame:
        partial_counts = _count_block_ngrams(blocks, n, hops[0])
        for hop, next_hop in pairwise(hops):
            partial_counts = _merge_counts(
                hop.addressed(partial_counts, F.xxhash64("block")), next_hop
            )
        return store(_merge_counts(partial_counts, hops[-1], min_count).drop("block"))

    return NgramCounts(
        [build_count_table(n) for n in range(1, order + 1)], num_shards, total_words
    )


def _merge_counts(df: DataFrame, hop: ShuffleHop, min_count: int = 1) -> DataFrame:
    """Sum the counts routed to each task and pack them for ``hop``, using the task's shard id as the block id."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id, parts = None, []
        for batch in filter(len, batches):
            shard_id = batch["shard"][0].as_py()
            parts.append((unpack_all(batch["grams"]), unpack_all(batch["counts"])))
            if sum(len(ngrams) for ngrams, _ in parts[1:]) > ENTRIES_PER_SHARD:
                parts = [_sum_counts(parts)]
        if parts:
            ngrams, counts = _sum_counts(parts)
            meets_min_count = counts >= min_count
            yield _pack_counts(
                ngrams[meets_min_count], counts[meets_min_count], shard_id, hop
            )

    return df.repartitionById(hop.shards, F.col("shard")).mapInArrow(
        merge_partition, _COUNTS_SCHEMA
    )


def _sum_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*parts))
    sort_indices = np.argsort(ngrams)
    run_offsets = np.flatnonzero(B.run_starts(ngrams[sort_indices]))
    return ngrams[sort_indices[run_offsets]], np.add.reduceat(
        counts[sort_indices], run_offsets
    )


def _joined(
    requests: DataFrame,
    table: DataFrame,
    hops: list[ShuffleHop],
    with_grams: bool = False,
) -> DataFrame:
    """Replace the counts in ``requests`` with those from ``table``.

    Table rows have a null ``block``, so they sort before the requests in each partition. For an intermediate hop,
    the join recurses to build a lookup table per task, containing only the n-grams requested from that task.
    """
    hop, *remaining_hops = hops
    requests = hop.addressed(requests, F.xxhash64("block"))
    if remaining_hops:
        fetched = _joined(
            _merge_counts(requests, remaining_hops[0]),
            table,
            remaining_hops,
            with_grams=True,
        )
        table = store(
            fetched.select(F.col("block").cast("int").alias("shard"), "grams", "counts")
        )

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                if row["block"] is None:
                    parts.append((unpack(row["grams"]), unpack(row["counts"])))
                    continue
                if len(parts) > 1:
                    parts = [_sum_counts(parts)]
                counts = B.look_up(*parts[0], unpack(row["grams"]))
                results.append(
                    (
                        row["shard"],
                        row["block"],
                        row["grams"] if with_grams else None,
                        pack(counts),
                    )
                )
            yield to_record_batch(results, _COUNTS_SCHEMA)

    combined = table.unionByName(requests.drop("counts"), allowMissingColumns=True)
    return (
        combined.repartitionById(hop.shards, F.col("shard"))
        .sortWithinPartitions("block")
        .mapInArrow(look_up_counts, _COUNTS_SCHEMA)
    )


def _scores(
    blocks: DataFrame, model: NgramCounts, backoff: float, without_own: bool
) -> DataFrame:
    orders = range(1, len(model.tables) + 1)
    hops = plan_hops(model.shards)
    total_words = model.words
    lookups_by_order = [
        store(
            _joined(_count_block_ngrams(blocks, order, hops[0]), table, hops)
        ).withColumn("order", F.lit(order))
        for order, table in zip(orders, model.tables)
    ]

    def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        hashes, lengths = _decode_block(block.drop_columns("doc_ids").to_pylist()[0])
        doc_idx = B.parent_indices(lengths)
        positions = B.element_positions(lengths)
        lookups = lookups.sort_by("shard")
        context_counts = np.maximum(total_words - lengths * without_own, 1)[doc_idx]
        frequency = 1 / context_counts
        matched_order = np.zeros(len(hashes), np.int64)
        for order in orders:
            model_counts = unpack_all(
                lookups.filter(pc.field("order") == order)["counts"]
            )
            ngrams = B.ngram_hashes(hashes, positions, order)
            counts = _counts_by_word(
                ngrams, positions >= order - 1, doc_idx, model_counts, without_own
            )
            is_known = (counts > 0) & (context_counts > 0)
            frequency[is_known], matched_order[is_known] = (
                counts[is_known] / context_counts[is_known],
                order,
            )
            context_counts = np.roll(counts, 1)
        backoff_steps = np.minimum(positions + 1, len(orders)) - np.maximum(
            matched_order, 1
        )
        scores = np.bincount(
            doc_idx,
            np.log10(frequency) + backoff_steps * np.log10(backoff),
            len(lengths),
        )
        num_bins = len(orders) + 1
        matches = B.list_array(
            np.bincount(
                doc_idx * num_bins + matched_order, None, len(lengths) * num_bins
            ),
            [num_bins] * len(lengths),
        )
        columns = [
            block["doc_ids"][0].values,
            lengths,
            scores.astype(np.float64),
            matches,
        ]
        return pa.table(columns, names=["doc_id", "n_words", "log10_score", "matches"])

    lookups = reduce(DataFrame.unionByName, lookups_by_order).drop("grams")
    blocks, lookups = (
        df.repartition(model.shards, "block").groupBy("block")
        for df in (blocks, lookups)
    )
    scored = blocks.cogroup(lookups).applyInArrow(score_block, _SCORES_SCHEMA)
    return scored.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _counts_by_word(
    ngrams: np.ndarray,
    is_complete: np.ndarray,
    doc_idx: np.ndarray,
    model_counts: np.ndarray,
    without_own: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, given the counts of the block's sorted distinct n-grams."""
    indices = np.flatnonzero(is_complete)
    indices = indices[np.argsort(ngrams[indices], kind="stable")]
    counts = np.zeros(len(ngrams), np.int64)
    counts[indices] = np.repeat(
        model_counts, B.run_lengths(B.run_starts(ngrams[indices]))
    )
    if without_own:
        in_doc_counts = B.run_lengths(B.run_starts(ngrams[indices], doc_idx[indices]))
        counts[indices] -= np.repeat(in_doc_counts, in_doc_counts)
    return counts.clip(0)
