"""Range-partition keyed series into chunks of similar size.

``Window.partitionBy(key)`` sends a whole series to one task, and one currency can account for a third of
all rows. Instead, rows are ordered by key and then by their order within the series, and split at
sampled boundaries. A long series spans many chunks and short ones share a chunk, regardless of skew
across keys or time.

Windows over a few preceding or following rows are supported by overlapping the chunks: a chunk also
receives the rows from the n-th sampled row before its start, a range that contains at least n input rows.
The sample therefore affects only how balanced the chunks are, never the result.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fxmill.operators.numbering import with_global_row_number
from fxmill.workspace import materialize_with_metric

CHUNK = "_chunk"
OWNED = "_owned"
IS_SERIES_START = "_opens_series"

CHUNK_ROWS_SETTING = "spark.fxmill.maxChunkRows"
DEFAULT_CHUNK_ROWS = 2_000_000
# Samples larger than this use a distributed sort instead of a single task.
MAX_SAMPLE_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 10_000
_POSITION = "_position"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class _ChunkBoundary(NamedTuple):
    """JSON-encoded positions of a chunk's first row and of the overlap range around it."""

    start: str
    context_from: str
    context_to: str


class ChunkedSeries:
    """A chunked view of ``df`` with one series per value of ``keys``, in ascending ``order`` with nulls first.

    The key and order columns together must uniquely identify a row. ``before`` and ``after`` are the
    numbers of preceding and following rows available to windows.

    The input is read several times, so it is materialized first. To skip that write, pass a plain scan
    with the same key and order values (duplicates allowed) as ``probe``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        before: int = 0,
        after: int = 0,
        probe: DataFrame | None = None,
    ):
        if probe is None:
            df, row_count = materialize_with_metric(df, F.count("*"))
            probe = df
        else:
            row_count = probe.count()
        self.keys = tuple(keys)
        self.order = tuple(order)
        self.window = Window.partitionBy(*keys, CHUNK).orderBy(*order)
        self._before, self._after = before, after
        position = F.struct(*keys, *order).alias(_POSITION)
        positions = probe.select(position)
        self._position_type = positions.schema[_POSITION].dataType
        self._cuts = _sample_boundaries(positions, row_count, before, after)
        self._located = df.select("*", position).withColumn(CHUNK, self._chunk_number())

    @property
    def chunk_count(self) -> int:
        return len(self._cuts) + 1

    def labelled(self) -> DataFrame:
        """Return each row once with its ``CHUNK`` id, without shuffling."""
        return self._located.drop(_POSITION)

    def partitioned(self) -> DataFrame:
        """Repartition to one partition per chunk for use with ``window``. ``OWNED`` is false on overlap rows."""
        if not self._cuts or not (self._before or self._after):
            return self._by_chunk(self.labelled().withColumn(OWNED, F.lit(True)))
        chunk_id = F.col(CHUNK)
        position = F.col(_POSITION)
        target_chunks = [chunk_id]
        if self._before:
            overlap_start = F.get(
                _positions_literal(
                    [bound.context_from for bound in self._cuts], self._position_type
                ),
                chunk_id,
            )
            target_chunks.append(F.when(position >= overlap_start, chunk_id + 1))
        if self._after:
            overlap_end = F.get(
                _positions_literal(
                    [bound.context_to for bound in self._cuts], self._position_type
                ),
                chunk_id - 1,
            )
            target_chunks.append(F.when(position <= overlap_end, chunk_id - 1))
        exploded = self._located.withColumn(
            "_target", F.explode(F.array(*target_chunks))
        ).filter("_target IS NOT NULL")
        exploded = exploded.withColumns(
            {OWNED: F.col("_target") == chunk_id, CHUNK: F.col("_target")}
        )
        return self._by_chunk(exploded.drop("_target", _POSITION))

    def continuing(self) -> DataFrame:
        """Return each chunk's rows, with ``CHUNK``, for the one series that continues into the next chunk."""
        key_type = StructType(self._position_type.fields[: len(self.keys)])
        next_chunk_key = F.get(
            _positions_literal([bound.start for bound in self._cuts], key_type),
            F.col(CHUNK),
        )
        return self.labelled().filter(next_chunk_key == F.struct(*self.keys))

    def map_chunks(
        self,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
        df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each chunk of ``df`` (all rows by default), sorted in series order.

        The table passed to ``func`` includes ``CHUNK`` and ``IS_SERIES_START``, which marks the first row of
        each series in the chunk. The whole chunk, about ``CHUNK_ROWS_SETTING`` rows, is held in memory.
        """

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if buffered := list(batches):
                yield from func(pa.Table.from_batches(buffered)).to_batches()

        chunks = self._by_chunk(self.labelled() if df is None else df)
        flagged = chunks.withColumn(
            IS_SERIES_START, F.row_number().over(self.window) == 1
        )
        return flagged.sortWithinPartitions(*self.keys, CHUNK, *self.order).mapInArrow(
            map_partition, schema
        )

    def _by_chunk(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.chunk_count, CHUNK)

    def _chunk_number(self) -> Column:
        """Return the row's chunk id: the number of boundaries at or before it, found by binary search."""
        if not self._cuts:
            return F.lit(0)
        starts = _positions_literal(
            [bound.start for bound in self._cuts], self._position_type
        )
        strides = [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]

        def advance(acc: Column, stride: Column) -> Column:
            return F.when(
                F.col(_POSITION) >= F.get(starts, acc + stride - 1), acc + stride
            ).otherwise(acc)

        return F.aggregate(F.lit(strides), F.lit(0), advance)


def _positions_literal(positions: Iterable[str], element_type: StructType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(positions)}]"),
        ArrayType(element_type),
        _JSON_TIMESTAMP_OPTIONS,
    )


def _target_chunk_count(spark: SparkSession, row_count: int) -> int:
    max_rows = int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))
    parallelism = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _MIN_ROWS_PER_TASK,
    )
    return max(math.ceil(row_count / max_rows), parallelism)


def _sample_boundaries(
    positions: DataFrame, row_count: int, before: int, after: int
) -> list[_ChunkBoundary]:
    """Choose chunk boundaries from a sample whose size scales with the chunk count rather than the row count."""
    chunks = _target_chunk_count(positions.sparkSession, row_count)
    if chunks < 2:
        return []
    min_step = max(before, after, 1)
    sample_size = min(row_count, chunks * (64 + 8 * min_step))
    sample = positions.sample(sample_size / row_count, seed=1)
    find_boundaries = (
        _find_boundaries_single_task
        if sample_size <= MAX_SAMPLE_PER_TASK
        else _find_boundaries_distributed
    )
    return find_boundaries(sample, chunks, before, after)


def _find_boundaries_distributed(
    sample: DataFrame, chunks: int, before: int, after: int
) -> list[_ChunkBoundary]:
    """Return the same boundaries as ``_find_boundaries_single_task``, collecting three positions per chunk."""
    numbered = with_global_row_number(sample.distinct(), [F.col(_POSITION)], "line")
    size = numbered.count()
    step = max(before, after, 1, math.ceil(size / chunks))
    index = F.col("line") - 1
    should_collect = (index % step).isin(0, -before % step, (after - 1) % step) | (
        index == size - 1
    )
    positions = dict(
        numbered.filter(should_collect)
        .select(index, F.to_json(_POSITION, _JSON_TIMESTAMP_OPTIONS))
        .collect()
    )
    starts = range(step, min(size, chunks * step), step)
    return [
        _ChunkBoundary(
            positions[i], positions[i - before], positions[min(i + after - 1, size - 1)]
        )
        for i in starts
    ]


def _find_boundaries_single_task(
    sample: DataFrame, chunks: int, before: int, after: int
) -> list[_ChunkBoundary]:
    """Return boundaries at least ``min_step`` sampled rows apart, so overlap never extends past the adjacent chunk."""
    min_step = max(before, after, 1)
    sample = sample.agg(F.sort_array(F.collect_set(_POSITION)).alias("sample"))
    sample = sample.withColumn(
        "step", F.expr(f"greatest({min_step}, int(ceil(size(sample) / {chunks})))")
    )
    starts = F.expr(
        f"filter(transform(sequence(1, {chunks - 1}), n -> n * step), n -> n < size(sample))"
    )

    def get_position_json(index: Column) -> Column:
        return F.to_json(
            F.get("sample", F.least(index, F.size("sample") - 1)),
            _JSON_TIMESTAMP_OPTIONS,
        )

    bounds = F.transform(
        starts,
        lambda i: F.array(
            get_position_json(i),
            get_position_json(i - before),
            get_position_json(i + after - 1),
        ),
    )
    return [_ChunkBoundary(*bound) for bound in sample.select(bounds).first()[0]]
