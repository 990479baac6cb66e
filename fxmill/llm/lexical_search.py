"""Exact BM25 search over an index of blocked posting lists (see ``posting_blocks``).

The index is a table with one row per shard and term. A shard is a few megabytes of consecutive documents, so
indexing needs no shuffle and even the most frequent term's posting list is spread over all tasks. A search joins the
query terms to that table, searches a few shards for a batch of queries in each task, and merges the top-k results.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Scores are BM25 with
k1 = 0.8 and b = 0.75 in integer arithmetic, so they do not depend on the order of summation.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import store, stores_result, sanitized_text
from fxmill.llm.posting_blocks import BlockedPostingLists, build_posting_blocks
from fxmill.llm.tables import read_table
from fxmill.operators.lookup import broadcast_if_small, join_materialized_summary

RESULTS = 10
SHARD_BYTES = 8 << 20
SHARD_DOCUMENTS = 8192
SHARDS_PER_TASK = 6
QUERIES_PER_TASK = 256

# A shard id stores its source partition id above these low bits.
_SHARD_BITS = 32
_MAX_PARTITIONS = 200_000
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Real terms are never empty, so this sentinel marks the row with a shard's document ids and length norms by ordinal.
_DIRECTORY_TERM = ""
_INDEX_SCHEMA = (
    "shard BIGINT, term STRING, documents BIGINT, places ARRAY<SMALLINT>, frequencies ARRAY<INT>, "
    "blocks STRUCT<rank: INT, sizes: BINARY, summaries: BINARY>, doc_ids ARRAY<BIGINT>, norms ARRAY<BIGINT>"
)
_HITS_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@stores_result
def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents and return the top ten matches for each benchmark item."""
    index = store(build_index(read_table(spark, data_dir, "documents")))
    return search(index, read_table(spark, data_dir, "benchmark"))


def build_index(docs: DataFrame) -> DataFrame:
    """Build a query-independent inverted index of all terms in ``docs``. Write it to Parquet before searching it.

    Null texts and texts without terms are excluded from the index and its statistics. Every other row is indexed,
    including long texts, duplicates and rows with a null id. Empty input returns an empty index.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    texts = texts.filter(F.col("text").rlike(_TERM))
    doc_count, total_terms = texts.agg(
        F.count("*"), F.sum(F.regexp_count("text", F.lit(_TERM)))
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, rows in enumerate(_iter_shards(B.split_batches(batches))):
            shard = rows["task"][0].as_py() << _SHARD_BITS | shard_index
            yield from _index_shard(rows, shard, doc_count, total_terms).to_batches()

    return texts.withColumn("task", F.spark_partition_id()).mapInArrow(
        index_partition, _INDEX_SCHEMA
    )


@stores_result
def search(index: DataFrame, queries: DataFrame, limit: int = RESULTS) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``limit`` hits scoring above 0 per query (``item_id, text``).

    Ties are broken by ascending id, nulls last. Terms are weighted by their frequency in the query. Rows that share
    an id, including null, form one query from their distinct texts. Queries without matches return no rows.
    """
    if limit < 1:
        raise ValueError(
            f"A search returns at least one document per query, not {limit}."
        )
    source_partition = F.shiftright("shard", _SHARD_BITS)
    shard_group = F.floor(F.col("shard") % (1 << _SHARD_BITS) / SHARDS_PER_TASK)
    index_stats = (
        F.zeroifnull(total)
        for total in (
            F.sum("documents"),
            F.max(source_partition) + 1,
            F.max(shard_group) + 1,
        )
    )
    doc_count, source_count, group_count = (
        index.filter(F.col("term") == _DIRECTORY_TERM).agg(*index_stats).first()
    )
    weights = store(_compute_query_weights(index, queries, doc_count))
    weight_count, query_count = weights.agg(
        F.count("*"), F.count_distinct("item_id")
    ).first()

    batch_count = max(1, math.ceil(query_count / QUERIES_PER_TASK))
    query_terms = weights.groupBy(
        F.pmod(F.xxhash64("item_id"), F.lit(batch_count)).alias("batch"), "term"
    )
    query_terms = query_terms.agg(
        F.collect_list(F.struct("item_id", "weight")).alias("askers")
    )
    directory_terms = query_terms.select(
        "batch", F.lit(_DIRECTORY_TERM).alias("term")
    ).distinct()
    query_terms = query_terms.unionByName(directory_terms, allowMissingColumns=True)
    posting_lists = join_materialized_summary(
        index, query_terms, weight_count + batch_count, ["term"], spread_by="shard"
    )

    work_unit = (
        F.col("batch") * source_count + source_partition
    ) * group_count + shard_group
    partition_count = min(
        max(1, batch_count * source_count * group_count), _MAX_PARTITIONS
    )
    assigned = posting_lists.withColumns(
        {"unit": work_unit, "partition": (work_unit % partition_count).cast("int")}
    )
    grouped = assigned.repartitionById(partition_count, "partition").groupBy(
        "partition", "unit"
    )
    hits = grouped.applyInArrow(
        lambda rows: _search_shards(rows, limit),
        "item_id BIGINT, doc_id BIGINT, score BIGINT",
    )
    by_score = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked = hits.select(
        "item_id", F.row_number().over(by_score).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(F.col("rank") <= limit)


def open_shard(
    rows: pa.Table,
) -> tuple[BlockedPostingLists, pa.Table, list[int | None]]:
    """Load one shard's index rows and return its posting lists, their term rows, and the document ids by ordinal."""
    is_directory = pc.equal(rows["term"], _DIRECTORY_TERM)
    directory = rows.filter(is_directory)
    term_rows = rows.filter(pc.invert(is_directory))
    ordinals, frequencies = (
        pc.list_flatten(term_rows[name]).to_numpy()
        for name in ("places", "frequencies")
    )
    impacts = _impacts(
        frequencies, pc.list_flatten(directory["norms"]).to_numpy()[ordinals]
    )
    posting_lists = BlockedPostingLists(
        term_rows["documents"].to_numpy(),
        ordinals,
        impacts,
        term_rows["blocks"].combine_chunks(),
    )
    return posting_lists, term_rows, directory["doc_ids"][0].as_py()


def _compute_query_weights(
    index: DataFrame, queries: DataFrame, documents: int
) -> DataFrame:
    """Return ``item_id, term, weight``, where the weight is the term's IDF times its frequency in the query."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    texts = queries.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    terms = texts.select(
        "item_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(_TERM), 0)).alias("term"),
    )
    terms = store(terms.groupBy("item_id", "term").count())

    matched = index.join(
        broadcast_if_small(terms.select("term").distinct(), terms.count()),
        "term",
        "left_semi",
    )
    idf = F.floor(
        1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.sum("documents") + 1))
    ).alias("rarity")
    terms_with_idf = terms.join(matched.groupBy("term").agg(idf), "term")
    return terms_with_idf.select(
        "item_id", "term", (F.col("rarity") * F.col("count")).alias("weight")
    ).filter("weight > 0")


def _impacts(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    frequencies = frequencies.astype(np.int64)
    return 1_000_000_000 * frequencies // (1000 * frequencies + 8 * norms)


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(part.nbytes for part in buffer) >= SHARD_BYTES
            or sum(map(len, buffer)) >= SHARD_DOCUMENTS
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _index_shard(
    rows: pa.Table, shard: int, documents: int, total_terms: int
) -> pa.Table:
    """Build one shard's index rows. Ordinals follow ``doc_id`` order, so ties can be broken by ordinal."""
    rows = rows.sort_by("doc_id")
    normalized = pa.array(
        [
            text.as_buffer().to_pybytes().translate(_CASE_FOLD_TABLE)
            for text in rows["text"]
        ],
        pa.string(),
    )
    words = B.split_words(normalized)
    postings = np.sort(words.codes.astype(np.int64) << 16 | words.owners)
    is_first = B.run_starts(postings)
    postings = postings[is_first]
    frequencies = B.run_lengths(is_first).astype(np.int32)
    ordinals = postings.astype(np.int16)
    is_list_start = B.run_starts(postings >> 16)
    lengths = B.run_lengths(is_list_start)

    norms = np.array(
        [
            25 + 75 * length * documents // total_terms
            for length in words.lengths.tolist()
        ]
    )
    order, blocks = build_posting_blocks(
        lengths, ordinals, _impacts(frequencies, norms[ordinals])
    )
    posting_lists = {
        "shard": np.full(len(lengths), shard),
        "term": words.vocabulary.take(postings[is_list_start] >> 16),
        "documents": lengths,
        "places": B.list_array(ordinals[order], lengths),
        "frequencies": B.list_array(frequencies[order], lengths),
        "blocks": blocks,
    }
    directory = {
        "shard": [shard],
        "term": [_DIRECTORY_TERM],
        "documents": [len(rows)],
        "doc_ids": B.list_array(rows["doc_id"].combine_chunks(), [len(rows)]),
        "norms": [norms],
    }
    return pa.concat_tables(
        [pa.table(posting_lists), pa.table(directory)], promote_options="default"
    )


def _search_shards(rows: pa.Table, limit: int) -> pa.Table:
    """Search the shards sequentially, using the top scores from earlier shards as the pruning threshold."""
    top_hits = defaultdict(list)
    for shard in (
        rows["shard"].filter(pc.not_equal(rows["term"], _DIRECTORY_TERM)).unique()
    ):
        posting_lists, term_rows, doc_ids = open_shard(
            rows.filter(pc.equal(rows["shard"], shard))
        )
        queries = defaultdict(list)
        for term_index, query_weights in enumerate(term_rows["askers"].to_pylist()):
            for entry in query_weights:
                queries[entry["item_id"]].append((term_index, entry["weight"]))
        for item_id, query in queries.items():
            shard_hits = posting_lists.best(
                *np.array(query).T, limit, [hit["score"] for hit in top_hits[item_id]]
            )
            hits = top_hits[item_id] + [
                {"item_id": item_id, "doc_id": doc_ids[ordinal], "score": score}
                for score, ordinal in shard_hits
            ]
            top_hits[item_id] = sorted(
                hits,
                key=lambda hit: (-hit["score"], hit["doc_id"] is None, hit["doc_id"]),
            )[:limit]
    return pa.Table.from_pylist(
        [hit for hits in top_hits.values() for hit in hits], _HITS_SCHEMA
    )
