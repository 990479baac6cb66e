"""Segment distinct words into pieces by building a lattice with a join and running Viterbi as a higher-order aggregate.

A BPE model has merge ranks rather than probabilities, so summing its scores would not reproduce SentencePiece's
ids. Instead, a piece is weighted by the merges that produce it, with each merge outweighing all later ones
combined. Weights are stored as descending arrays, added by concatenation and compared lexicographically, which
makes the maximum-weight path identical to the result of sequential BPE merging. Each array also holds the piece id
after its merges, so the ids can be read from the best weight without backtracking.

This is valid for pieces whose merges occur in rank order, which is nearly all of them. Sequential merging gives the
same result and is the fallback for words containing any other (irregular) piece or an out-of-vocabulary character,
single-character words, and words longer than ``MAX_WORD_LENGTH``.

The piece table has one row per piece suffix (``tail``), listing all pieces that the suffix ends with. The longest
suffix matching at a position therefore carries all of its incoming edges, and only that row is aggregated.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fxmill.llm.batches import BATCH_ROWS
from fxmill.llm.frames import partition_count, session_settings, store, stores_result
from fxmill.llm.pieces import PieceModel

MAX_WORD_LENGTH = 63
WORDS_PER_TASK = 10_000

# A weight entry packs (rank, start, detail) into one negated integer. Id entries are ranked after all merges.
_DETAIL_BITS = 32
_RANK_SHIFT = _DETAIL_BITS + MAX_WORD_LENGTH.bit_length()
_ID_RANK = 1 << 24
# Length of the suffix that is looked up first to bound the length of the candidate substrings at each position.
_PROBE_LENGTH = 3
# Each task has few enough words to use hash aggregation, which avoids sorting the edges.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2 * WORDS_PER_TASK)
}

_PIECE_TABLE_SCHEMA = pa.schema(
    {
        "tail": pa.string(),
        "preceded_by": pa.string(),
        "alone": pa.int64(),
        "edges": pa.list_(
            pa.struct({"length": pa.int32(), "weight": pa.list_(pa.int64())})
        ),
    }
)


@stores_result
def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each ``word``. Words must be distinct and non-empty."""
    spark = words.sparkSession
    pieces = store(_build_pieces_df(spark, model))
    irregular_pieces = [
        piece for (piece,) in pieces.where("alone IS NULL").select("tail").collect()
    ]
    word = F.col("word")
    alphabet = "".join(piece for piece in model.ids if len(piece) == 1)
    use_lattice = F.length(word).between(2, MAX_WORD_LENGTH) & (
        F.translate(word, alphabet, "") == ""
    )
    if irregular_pieces:
        use_lattice &= ~word.rlike(
            "|".join(
                re.sub(r"([ -/:-@\[-`{-~])", r"\\\1", piece)
                for piece in irregular_pieces
            )
        )

    num_partitions = partition_count(spark, words.count(), WORDS_PER_TASK)
    # Making the word non-nullable lets the join skip a null check on every substring.
    regular_df = (
        words.where(use_lattice)
        .withColumn("word", F.coalesce(word, F.lit("")))
        .repartition(num_partitions, "word")
    )
    incoming_edges = _find_incoming_edges(regular_df, pieces.where("alone IS NOT NULL"))
    lattices = incoming_edges.groupBy(*words.columns).agg(
        F.sort_array(F.collect_list("arrival")).alias("arrivals")
    )
    with session_settings(spark, _HASH_AGGREGATE_CONF):
        segmented_df = store(
            lattices.select(*words.columns, _viterbi(F.col("arrivals")).alias("ids"))
        )

    @F.arrow_udf("ARRAY<INT>")
    def encode_sequentially(column: pa.Array) -> pa.Array:
        return pa.array(
            [model.encode(word) for word in column.to_pylist()], pa.list_(pa.int32())
        )

    return segmented_df.unionByName(
        words.where(~use_lattice).withColumn("ids", encode_sequentially(word))
    )


def _build_pieces_df(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Build the piece table on an executor to save driver memory. Rows for irregular pieces set only ``tail``."""

    def build_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, irregular_pieces = _compute_piece_weights(model)
        rows = chain(
            _iter_piece_rows(weights), ({"tail": piece} for piece in irregular_pieces)
        )
        return (
            pa.RecordBatch.from_pylist(batch, _PIECE_TABLE_SCHEMA)
            for batch in batched(rows, BATCH_ROWS)
        )

    return spark.range(1, numPartitions=1).mapInArrow(
        build_batches, from_arrow_schema(_PIECE_TABLE_SCHEMA)
    )


def _compute_piece_weights(model: PieceModel) -> tuple[dict[str, list[int]], list[str]]:
    """Return the weights of the pieces BPE can produce, and the irregular pieces that cannot be given a weight.

    Start offsets are relative to a piece's last character, so all edges ending at a position share the same shift.
    """
    weights, irregular_pieces = {}, []
    for piece, piece_id in model.ids.items():
        parts, merges = model.merge(piece)
        if len(parts) == 1 and merges == sorted(merges):
            entries = [*merges, (_ID_RANK, 0, piece_id)]
            weights[piece] = [
                _encode_weight_entry(rank, start + 1 - len(piece), detail)
                for rank, start, detail in entries
            ]
        elif len(parts) == 1:
            irregular_pieces.append(piece)
    return weights, irregular_pieces


def _encode_weight_entry(rank: int, start: int, detail: int) -> int:
    return -((rank << _RANK_SHIFT) + (start << _DETAIL_BITS) + detail)


def _iter_piece_rows(weights: dict[str, list[int]]) -> Iterator[dict]:
    """Generate one row per piece suffix (``tail``), with the characters that can precede it in a longer suffix.

    ``edges`` lists the multi-character pieces that the suffix ends with. ``alone`` is the weight of its last
    character, which consists of just the id entry.
    """
    preceded_by = defaultdict(set)
    for piece in weights:
        for start in range(len(piece)):
            preceded_by[piece[start:]].update(piece[:start][-1:])

    def build_row(suffix: str) -> dict:
        candidates = (suffix[start:] for start in range(len(suffix) - 1))
        return {
            "tail": suffix,
            "preceded_by": "".join(sorted(preceded_by[suffix])),
            "alone": weights[suffix[-1]][0],
            "edges": [
                {"length": len(piece), "weight": weights[piece]}
                for piece in candidates
                if piece in weights
            ],
        }

    return (build_row(suffix) for suffix in preceded_by if suffix[-1] in weights)


def _find_incoming_edges(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the edges ending at each character as ``arrival``. ``pieces`` is model-sized, so it is broadcast."""
    word = F.col("word")
    end = F.col("end")
    length = F.col("length")
    bounds = pieces.where(F.length("tail") >= _PROBE_LENGTH)
    bounds = bounds.groupBy(
        F.substring("tail", -_PROBE_LENGTH, _PROBE_LENGTH).alias("probe")
    )
    bounds = bounds.agg(F.max(F.length("tail")).alias("reach"))

    prefixes = words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length(word))))
    prefixes = prefixes.withColumn("head", word.substr(F.lit(1), end))
    prefixes = prefixes.join(
        F.broadcast(bounds),
        F.substring("head", -_PROBE_LENGTH, _PROBE_LENGTH) == F.col("probe"),
        "left",
    )
    min_length = F.when(F.col("reach").isNull(), 1).otherwise(_PROBE_LENGTH)
    max_length = F.least(end, F.coalesce("reach", F.lit(_PROBE_LENGTH - 1)))
    substrings = prefixes.withColumn(
        "length", F.explode(F.sequence(min_length, max_length))
    )
    matches = substrings.withColumn("tail", word.substr(end - length + 1, length)).join(
        F.broadcast(pieces), "tail"
    )
    is_longest = (length == end) | ~F.col("preceded_by").contains(
        word.substr(end - length, F.lit(1))
    )

    shift = F.shiftleft((end - 1).cast("long"), _DETAIL_BITS)
    incoming_edges = F.struct(
        shift.alias("shift"), (F.col("alone") - shift).alias("alone"), "edges"
    )
    return matches.where(is_longest).select(
        *words.columns, incoming_edges.alias("arrival")
    )


def _viterbi(lattice: Column) -> Column:
    """Compute the best path weight at each character and decode the piece ids from the final weight.

    Spark interprets lambdas, and inside them ``concat`` is about twice as slow as ``flatten`` or ``array_append``.
    """

    def extend_paths(acc: Column, node: Column) -> Column:
        def score_path(edge: Column) -> Column:
            shifted_weight = F.transform(
                edge["weight"], lambda entry: entry - node["shift"]
            )
            return F.sort_array(
                F.flatten(F.array(F.element_at(acc, -edge["length"]), shifted_weight)),
                asc=False,
            )

        single_char_path = F.array_append(F.element_at(acc, -1), node["alone"])
        return F.array_append(
            acc,
            F.greatest(
                single_char_path, F.array_max(F.transform(node["edges"], score_path))
            ),
        )

    def decode_ids(acc: Column) -> Column:
        id_entries = F.filter(
            F.element_at(acc, -1),
            lambda entry: entry <= _encode_weight_entry(_ID_RANK, 0, 0),
        )
        return F.transform(
            id_entries, lambda entry: (-entry % (1 << _DETAIL_BITS)).cast("int")
        )

    return F.aggregate(
        lattice,
        F.array(F.array()).cast("ARRAY<ARRAY<BIGINT>>"),
        extend_paths,
        decode_ids,
    )
