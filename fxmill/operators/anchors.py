"""Deadband filtering: a row that breaches the band around the anchor is emitted and becomes the new anchor.

Each breach depends on the previous one, but a long series can still be processed in parallel. For any carry-in
anchor, a chunk's first breach is at a row that sets a new running high or low within the chunk, and that row
determines all later breaches. Each chunk is therefore summarized as these candidate rows and the final anchor for
each. Adjacent summaries combine into one of the same form, so they are merged up a tree and the anchors are
propagated back down. All chunks then emit their breaches in parallel.

A summary holds distinct values within one band of each other, so their precision bounds its size.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from fxmill.operators.chunks import CHUNK, IS_SERIES_START, ChunkedSeries
from fxmill.operators.search import first_below
from fxmill.workspace import materialize

# Maximum number of summaries merged at one tree node.
FAN_IN = 32


class Deadband(NamedTuple):
    """A value breaches the band if it is below ``anchor * lower`` or above ``anchor * upper``."""

    lower: float
    upper: float

    def first_moves(
        self, values: np.ndarray, starts: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Return the index of each anchor's first breach at or after its start, or ``len(values)`` if none."""
        lower_breaches = first_below(values, starts, anchors * self.lower)
        upper_breaches = first_below(-values, starts, -(anchors * self.upper))
        return np.minimum(lower_breaches, upper_breaches)

    def next_moves(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the next breach for each row, using that row as the anchor."""
        return self.first_moves(values, np.arange(1, len(values) + 1), values)

    def candidates(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of values that are the first breach for some anchor. May include false positives."""
        highs = np.maximum.accumulate(values)
        lows = np.minimum.accumulate(values)
        is_new_extreme = (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])
        # Once the values span more than one band (plus a rounding margin), every anchor's band has been breached.
        may_be_first = highs[:-1] <= lows[:-1] * (self.upper / self.lower * 1.001)
        return np.flatnonzero(np.r_[True, is_new_extreme & may_be_first])


class _Stretch(NamedTuple):
    """Summary of a segment of adjacent chunks: its first-breach ``candidates`` and the final anchor for each."""

    first_chunk: int
    next_chunk: int
    candidates: np.ndarray
    outcomes: np.ndarray

    def anchors_after(self, anchors: np.ndarray, band: Deadband) -> np.ndarray:
        breaches = band.first_moves(
            self.candidates, np.zeros(len(anchors), int), anchors
        )
        return np.where(
            breaches < len(self.outcomes),
            self.outcomes.take(breaches, mode="clip"),
            anchors,
        )

    def then(self, other: "_Stretch", band: Deadband) -> "_Stretch":
        values = np.r_[self.candidates, other.candidates]
        outcomes = np.r_[other.anchors_after(self.outcomes, band), other.outcomes]
        indices = band.candidates(values)
        return _Stretch(
            self.first_chunk, other.next_chunk, values[indices], outcomes[indices]
        )

    def as_row(self, series: pa.ChunkedArray) -> pa.Table:
        return pa.table(
            {"series": series[:1]}
            | {name: [field] for name, field in self._asdict().items()}
        )


def find_band_breaches(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    band: Deadband,
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that breach the band, each with its previous ``anchor``.

    The first row of each series sets the initial anchor. Values must be positive.
    """
    series = ChunkedSeries(df, [key], order, probe=probe)
    carry_in = _compute_carry_in_anchors(series, value, band)
    columns = df.columns

    def find_chunk_breaches(chunk: pa.Table) -> pa.Table:
        values = chunk[value].to_numpy()
        is_series_start = chunk[IS_SERIES_START].to_numpy()
        anchor = carry_in.get(chunk[CHUNK][0].as_py())
        if anchor is not None:
            values = np.r_[anchor, values]
            is_series_start = np.r_[True, False, is_series_start[1:]]
        breach_indices, anchor_indices = _trace_breaches(
            band.next_moves(values), is_series_start
        )
        breaches = chunk.select(columns).take(breach_indices - (anchor is not None))
        return breaches.append_column("anchor", pa.array(values[anchor_indices]))

    return series.map_chunks(
        find_chunk_breaches, StructType(df.schema.fields[:]).add("anchor", DoubleType())
    )


def _trace_breaches(
    next_breaches: np.ndarray, is_series_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all breaches and of their anchors, vectorized across all series in a chunk."""
    series_ids = np.append(np.cumsum(is_series_start), -1)
    current = np.flatnonzero(is_series_start)
    anchors_by_step = []
    while len(current):
        current = current[series_ids[next_breaches[current]] == series_ids[current]]
        anchors_by_step.append(current)
        current = next_breaches[current]
    anchor_indices = np.concatenate(anchors_by_step)
    return next_breaches[anchor_indices], anchor_indices


def _chunk_to_segment(number: int, values: np.ndarray, band: Deadband) -> _Stretch:
    candidates = band.candidates(values)
    next_breaches = band.next_moves(values)
    last_breaches = np.where(
        next_breaches < len(values), next_breaches, np.arange(len(values))
    )
    while not np.array_equal(updated := last_breaches[last_breaches], last_breaches):
        last_breaches = updated
    return _Stretch(
        number, number + 1, values[candidates], values[last_breaches[candidates]]
    )


def _decode_segments(node: pa.Table) -> list[_Stretch]:
    rows = zip(*node.sort_by("first_chunk").select(_Stretch._fields).columns)
    return [
        _Stretch(
            first_chunk.as_py(),
            next_chunk.as_py(),
            candidates.values.to_numpy(),
            outcomes.values.to_numpy(),
        )
        for first_chunk, next_chunk, candidates, outcomes in rows
    ]


def _compute_carry_in_anchors(
    series: ChunkedSeries, value: str, band: Deadband
) -> dict[int, float]:
    """Map each chunk that continues a series to the final anchor of the previous chunk."""
    if series.chunk_count == 1:
        return {}
    (key,) = series.keys

    def summarize_chunk(chunk: pa.Table) -> pa.Table:
        return _chunk_to_segment(
            chunk[CHUNK][0].as_py(), chunk[value].to_numpy(), band
        ).as_row(chunk[key])

    continuing = series.continuing()
    fields = (
        "0L AS first_chunk",
        "0L AS next_chunk",
        "array(0D) AS candidates",
        "array(0D) AS outcomes",
    )
    schema = continuing.selectExpr(f"{key} AS series", *fields).schema.toNullable()
    anchors = _propagate_anchors(
        series.map_chunks(summarize_chunk, schema, continuing),
        band,
        FAN_IN,
        series.chunk_count,
    )
    return {chunk_id: anchor for (_, chunk_id), anchor in anchors.items()}


def _propagate_anchors(
    segments: DataFrame, band: Deadband, chunks_per_node: int, chunk_count: int
) -> dict[tuple[object, int], float]:
    """Return each segment's final anchor, keyed by series and next chunk. Recurses once per tree level."""

    def merge_segments(node: pa.Table) -> pa.Table:
        return reduce(
            lambda acc, segment: acc.then(segment, band), _decode_segments(node)
        ).as_row(node["series"])

    def scan_segments(node: pa.Table) -> pa.Table:
        children, end_anchors = _decode_segments(node), []
        # Without a carry-in, the anchor is the series' first value, which cannot breach its own band.
        anchor = np.array(
            [
                carry_in.get(
                    (node["series"][0].as_py(), children[0].first_chunk),
                    children[0].candidates[0],
                )
            ]
        )
        for segment in children:
            end_anchors.append(anchor := segment.anchors_after(anchor, band))
        next_chunks = [segment.next_chunk for segment in children]
        return pa.table(
            {
                "series": node["series"],
                "next_chunk": next_chunks,
                "anchor": np.concatenate(end_anchors),
            }
        )

    is_root = chunks_per_node >= chunk_count
    segments, carry_in = segments if is_root else materialize(segments), {}
    nodes = segments.withColumn(
        "node", F.expr(f"first_chunk div {chunks_per_node}")
    ).groupBy("series", "node")
    if not is_root:
        carry_in = _propagate_anchors(
            nodes.applyInArrow(merge_segments, segments.schema),
            band,
            chunks_per_node * FAN_IN,
            chunk_count,
        )
    # Safe to collect: at most one row per chunk.
    anchors = nodes.applyInArrow(
        scan_segments,
        segments.selectExpr("series", "next_chunk", "0D AS anchor").schema.toNullable(),
    )
    return {
        (row["series"], row["next_chunk"]): row["anchor"]
        for row in anchors.toArrow().to_pylist()
    }
