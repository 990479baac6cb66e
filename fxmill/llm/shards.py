"""Utilities for shuffling integer tables as compressed binary columns.

A corpus has more n-grams than words, and one Spark row per n-gram would take several times the size of the text.
Instead, each task packs all its entries for a shard into a single row before the shuffle.

Shards have a fixed size, so in a large corpus a task would have only a few entries per shard. In that case it packs
one row per shard range, and subsequent shuffles merge each range's rows and split them into smaller ranges. This
keeps packed rows large, and a 1000x larger corpus needs only one additional shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRIES_PER_SHARD = 1_500_000
# Maximum number of packed rows a task emits per batch of entries.
MAX_FAN_OUT = 1024

_ARROW_TYPES = {
    "BOOLEAN": "bool",
    "INT": "int32",
    "BIGINT": "int64",
    "STRING": "string",
    "BINARY": "binary",
}


class ShuffleHop(NamedTuple):
    """One stage of a multi-stage shuffle into ``shards`` shards. Each row covers a range of ``span`` shards."""

    shards: int
    span: int

    def parts(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Return the first shard id and the entry indices, in input order, for each non-empty shard range.

        Shards are equal-width hash ranges, so sorting by hash also sorts by shard.
        """
        range_ids = (((hashes >> 32) * np.uint64(self.shards)) >> 32) // np.uint64(
            self.span
        )
        range_ids = range_ids.astype(np.min_scalar_type(self.shards // self.span))
        order = np.argsort(range_ids, kind="stable")
        unique_ids, starts = np.unique(range_ids[order], return_index=True)
        return zip(
            (range_id * self.span for range_id in unique_ids.tolist()),
            np.split(order, starts[1:]),
        )

    def addressed(self, df: DataFrame, sender: Column) -> DataFrame:
        """Set ``shard`` to the target partition id, using ``sender`` as a salt to pick a shard within the range.

        ``sender`` must be deterministic across task retries, or entries could be lost or duplicated.
        """
        if self.span == 1:
            return df
        range_start = F.col("shard") - F.col("shard") % self.span
        range_size = F.least(F.lit(self.span), self.shards - range_start)
        return df.withColumn(
            "shard", (range_start + F.pmod(sender, range_size)).cast("int")
        )


def plan_hops(num_shards: int) -> list[ShuffleHop]:
    """Plan the fewest shuffle stages of equal fan-out needed to reach individual shards."""
    num_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= num_shards)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**num_hops >= num_shards)
    return [
        ShuffleHop(num_shards, fan_out**remaining_hops)
        for remaining_hops in reversed(range(num_hops))
    ]


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Split non-negative integers into byte planes and compress them, delta-encoding first if ``ascending``."""
    values = values.astype(np.uint64)
    if ascending:
        values = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width, ascending]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    width, ascending = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        width, -1
    )
    padded = np.zeros((planes.shape[1], 8), np.uint8)
    padded[:, :width] = planes.T
    values = padded.view("<u8").ravel()
    return np.cumsum(values) if ascending else values


def unpack_all(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint64), *(unpack(packed.as_py()) for packed in column)]
    )


def map_shards(
    df: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition to one partition per ``shard`` and apply ``func`` to each as a single Arrow table."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            yield from func(pa.Table.from_batches(shard_batches))

    return df.repartitionById(num_shards, F.col("shard")).mapInArrow(
        process_partition, schema
    )


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a flat Spark DDL schema such as ``"shard INT, counts BINARY"`` to an Arrow schema."""
    return pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, columns.split(", "))
    )


def to_record_batch(rows: Sequence[Sequence], columns: str) -> pa.RecordBatch:
    schema = arrow_schema(columns)
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
