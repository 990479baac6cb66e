"""Exact deduplication using Karp-Miller-Rosenberg block naming.

Texts are split into fixed-size blocks, which are sorted and assigned their dense rank as a ``name``. Adjacent ranks
are then paired, sorted and ranked again until each text is reduced to a single rank. Only equal content shares a
rank, so unlike a hash the identifier is collision-free. The text is shuffled once; later levels shuffle integer
ranks instead and halve in size each time.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from fxmill.functions.literals import int_array
from fxmill.llm.frames import (
    join_aggregate,
    filter_by_keep_flags,
    let,
    row_key,
    session_settings,
    store,
    stores_result,
    text_digest,
)
from fxmill.llm.tables import read_table

BLOCK_BYTES = 1024

# The digest only disambiguates rows that share an id. It is not used to compare texts.
_DOCUMENT_COLUMNS = ["doc_id", "text_sha256"]
# The range partitioner samples whole blocks, so limit the sample to a fifth of Spark's default.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"
}


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the row that is kept among those with identical text."""
    return exact_copies(read_table(spark, data_dir, "documents")).drop("level", "name")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row selected by ``exact_copies`` with all its columns."""
    return filter_by_keep_flags(
        docs,
        exact_copies(docs, block_bytes).select(row_key(F.col("text_sha256")), "kept"),
    )


@stores_result
def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256, level, name`` per row.

    Texts are compared byte for byte, with null treated as empty. The row with the largest id in each group is kept,
    and null ids rank lowest. Fully duplicated rows are all counted and returned, but at most one of them is kept.
    Rows with the same id but different text are separate documents. Empty input produces empty output.
    """
    identities = text_identities(docs, block_bytes)
    groups = identities.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    exploded = join_aggregate(identities, groups, ["level", "name"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return exploded.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        "level",
        "name",
    )


@stores_result
def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id, text_sha256, level, name, copies`` for each distinct (id, text) pair.

    Two texts are equal if and only if they have the same ``name`` and ``level`` (the number of pairing rounds).
    Names are ranks, so they depend on the set of texts but not on its partitioning.
    """
    ranked, max_parts = _assign_dense_ranks(
        _split_into_blocks(docs, block_bytes), ["block"]
    )
    levels = [ranked]
    while max_parts > 1:
        ranked, max_parts = _assign_dense_ranks(
            _pair_adjacent_ranks(ranked.filter(F.col("parts") > 1)), ["left", "right"]
        )
        levels.append(ranked)
    fully_reduced = [
        df.filter(F.col("parts") == 1).withColumn("level", F.lit(level))
        for level, df in enumerate(levels)
    ]
    identities = reduce(DataFrame.unionByName, fully_reduced)
    return identities.groupBy(*_DOCUMENT_COLUMNS, "level", "name").agg(
        F.sum("copies").alias("copies")
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into fixed-size blocks. An empty text produces one empty block."""
    text = F.coalesce("text", F.lit(""))
    last_index = F.floor(
        F.greatest(F.octet_length(text) - 1, F.lit(0)) / block_bytes
    ).cast("int")
    blocks = let(
        text.cast("binary"),
        lambda text_bytes: F.transform(
            F.sequence(F.lit(0), last_index),
            lambda i: text_bytes.substr(i * block_bytes + 1, F.lit(block_bytes)),
        ),
    )
    with_block_counts = docs.select(
        "doc_id",
        "text",
        text_digest().alias("text_sha256"),
        (last_index + 1).alias("parts"),
    )
    return with_block_counts.select(
        *_DOCUMENT_COLUMNS,
        "parts",
        F.lit(1).cast("long").alias("copies"),
        F.posexplode(blocks).alias("place", "block")
    )


def _pair_adjacent_ranks(ranked: DataFrame) -> DataFrame:
    """Pair adjacent ranks as ``left`` and ``right``. An unpaired last rank gets the sentinel -1 as its ``right``."""
    is_left = F.col("place") % 2 == 0
    pair_cols = F.shiftright(F.col("parts") + 1, 1).alias("parts"), F.shiftright(
        "place", 1
    ).alias("place")
    return ranked.groupBy(*_DOCUMENT_COLUMNS, *pair_cols).agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name")).otherwise(-1)).alias("right"),
    )


def _assign_dense_ranks(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Replace ``key_cols`` with their global dense rank, ``name``. Also returns the maximum of ``parts``.

    Equal keys may span range partitions, which avoids skew when very many documents share a block. Each partition
    is ranked locally, and its first and last keys are used to compute its global rank offset.
    """
    range_cols = [*key_cols, *_DOCUMENT_COLUMNS, "place"]
    sorted_df = df.repartitionByRange(*range_cols).sortWithinPartitions(*key_cols)
    fields = [StructField(field.name, field.dataType) for field in sorted_df.schema]
    schema = StructType(
        [*fields, StructField("rank", LongType()), StructField("is_end", BooleanType())]
    )
    local_ranks = sorted_df.mapInArrow(
        lambda batches: _rank_partition(batches, key_cols), schema
    )
    with session_settings(df.sparkSession, _RANGE_SAMPLING_CONF):
        local_ranks = store(local_ranks.withColumn("partition", F.spark_partition_id()))

    first_partition = F.min("partition").over(Window.partitionBy(*key_cols))
    boundaries = local_ranks.filter("is_end").withColumn(
        "continues", first_partition < F.col("partition")
    )
    # Collects only one small row per partition.
    partition_stats = (
        boundaries.groupBy("partition")
        .agg(F.max("rank"), F.max("continues"), F.max("parts"))
        .collect()
    )
    offsets, next_rank = {}, 0
    for partition_id, last_rank, continues_previous, _ in sorted(partition_stats):
        offsets[partition_id] = next_rank - continues_previous
        next_rank = offsets[partition_id] + last_rank + 1
    offset = F.get(
        int_array(offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)),
        "partition",
    )
    global_ranks = local_ranks.filter(~F.col("is_end")).select(
        *_DOCUMENT_COLUMNS,
        "parts",
        "copies",
        "place",
        (offset + F.col("rank")).alias("name")
    )
    return global_ranks, max((stats[-1] for stats in partition_stats), default=0)


def _rank_partition(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Assign zero-based dense ranks to sorted rows and null out their key columns.

    The first and last rows are also emitted with their keys intact and ``is_end`` set. The last of these carries
    the partition's maximum ``parts``.
    """
    last_row, last_rank, max_parts = None, 0, 0

    def append_rank_columns(
        batch: pa.RecordBatch, ranks: np.ndarray, is_end: bool
    ) -> pa.RecordBatch:
        return batch.append_column("rank", pa.array(ranks)).append_column(
            "is_end", pa.repeat(is_end, len(batch))
        )

    def replace_column(
        batch: pa.RecordBatch, name: str, values: pa.Array
    ) -> pa.RecordBatch:
        return batch.set_column(batch.schema.get_field_index(name), name, values)

    for batch in filter(len, batches):
        batch = pa.record_batch(batch.columns, names=batch.schema.names)
        if last_row is None:
            last_row = batch[:1]
            yield append_rank_columns(last_row, np.array([0]), True)
        is_new_key = np.zeros(len(batch), dtype=bool)
        for name in key_cols:
            is_new_key[0] |= batch[name][0] != last_row[name][0]
            is_new_key[1:] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
        ranks = last_rank + np.cumsum(is_new_key)
        last_row = batch[-1:]
        last_rank = ranks[-1]
        max_parts = max(max_parts, pc.max(batch["parts"]).as_py())
        for name in key_cols:
            batch = replace_column(batch, name, pa.nulls(len(batch), batch[name].type))
        yield append_rank_columns(batch, ranks, False)
    if last_row is not None:
        yield append_rank_columns(
            replace_column(last_row, "parts", pa.array([max_parts], pa.int32())),
            np.array([last_rank]),
            True,
        )
