"""As-of joins: match each event to the latest reading with the same join key at or before the event time.

Events and readings are unioned into one series and split into chunks, so no event is ever paired with
more than one reading, and a hot key is spread across many tasks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmill.functions.times import epoch_micros
from fxmill.operators.chunks import CHUNK, IS_SERIES_START, ChunkedSeries
from fxmill.operators.search import last_at_most
from fxmill.operators.windows import with_running_max
from fxmill.workspace import materialize

MATCH = "match"
_MERGED_ORDER = ("time", "is_event", "id")
_LOOKUP_CHUNK = "_asked_chunk"
_NO_ARRIVAL = np.iinfo(np.int64).max


def asof_join(
    events: DataFrame,
    readings: DataFrame,
    join_keys: Sequence[str],
    event_order: tuple[str, str],
    reading_order: tuple[str, str],
) -> DataFrame:
    """Return the events with a ``match`` struct holding the matched reading, or null if there is none.

    Each order names a time column and an integer tie-breaker column for rows with the same key and time.
    Among readings with the same time, the one with the highest tie-breaker is matched.
    """
    merged = _union_sides(events, readings, join_keys, event_order, reading_order)
    return _select_matched_events(merged, join_keys)


def asof_join_as_known(
    events: DataFrame,
    readings: DataFrame,
    join_keys: Sequence[str],
    event_order: tuple[str, str],
    reading_order: tuple[str, str],
    arrival_col: str,
) -> DataFrame:
    """Like ``asof_join``, but only match readings whose ``arrival_col`` is at or before the event's.

    Each chunk is first searched backwards locally. An unmatched event falls back to the latest earlier
    chunk with a reading that had already arrived. All of that chunk's readings satisfy the event-time
    condition, so the remaining lookup is an ordinary as-of join on arrival time.
    """
    merged = _union_sides(events, readings, join_keys, event_order, reading_order)
    merged = merged.withColumn(
        "arrived",
        epoch_micros(F.coalesce(f"event.{arrival_col}", f"{MATCH}.{arrival_col}")),
    )
    series = ChunkedSeries(merged, join_keys, _MERGED_ORDER)
    min_arrivals = _min_arrival_by_chunk(series)
    event_cols = [*join_keys, "id", "arrived", "event"]

    def match_within_chunk(chunk: pa.Table) -> pa.Table:
        is_event = chunk["is_event"].to_numpy()
        arrivals = chunk["arrived"].to_numpy()
        event_indices = np.flatnonzero(is_event)
        match_indices = last_at_most(
            np.where(is_event, _NO_ARRIVAL, arrivals),
            event_indices,
            arrivals[event_indices],
        )
        series_ids = np.cumsum(chunk[IS_SERIES_START].to_numpy())
        is_unmatched = (match_indices < 0) | (
            series_ids[match_indices] != series_ids[event_indices]
        )
        chunk_ids = np.full(len(event_indices), chunk[CHUNK][0].as_py())
        fallback_chunks = last_at_most(min_arrivals, chunk_ids, arrivals[event_indices])
        needs_fallback = (
            is_unmatched & (series_ids[event_indices] == 1) & (fallback_chunks >= 0)
        )
        results = chunk.select(event_cols).take(event_indices)
        results = results.append_column(
            MATCH, chunk[MATCH].take(pa.array(match_indices, mask=is_unmatched))
        )
        return results.append_column(
            _LOOKUP_CHUNK, pa.array(fallback_chunks, pa.int32(), mask=~needs_fallback)
        )

    schema = (
        series.labelled()
        .select(*event_cols, MATCH, F.lit(None).cast("int").alias(_LOOKUP_CHUNK))
        .schema
    )
    results = series.map_chunks(match_within_chunk, schema)
    if series.chunk_count == 1:
        return results.select("event.*", MATCH)

    results = materialize(results)
    lookup_keys = [*join_keys, _LOOKUP_CHUNK]
    unmatched = results.filter(F.isnotnull(_LOOKUP_CHUNK)).withColumn(
        "is_event", F.lit(True)
    )
    candidates = (
        series.continuing()
        .filter("NOT is_event")
        .withColumnRenamed(CHUNK, _LOOKUP_CHUNK)
    )
    candidates = candidates.join(
        unmatched.select(lookup_keys).distinct(), lookup_keys, "left_semi"
    ).drop("time")
    fallback_matches = _select_matched_events(
        unmatched.unionByName(candidates).withColumnRenamed("arrived", "time"),
        lookup_keys,
    )
    return (
        results.filter(F.isnull(_LOOKUP_CHUNK))
        .select("event.*", MATCH)
        .unionByName(fallback_matches)
    )


def _union_sides(
    events: DataFrame,
    readings: DataFrame,
    join_keys: Sequence[str],
    event_order: tuple[str, str],
    reading_order: tuple[str, str],
) -> DataFrame:
    """Union both sides into one series, packing each row into an ``event`` or ``match`` struct."""

    def project_side(
        df: DataFrame, order: tuple[str, str], is_event: bool, payload: Column
    ) -> DataFrame:
        time_col, id_col = (F.col(name) for name in order)
        return df.select(
            *join_keys,
            time_col.alias("time"),
            F.lit(is_event).alias("is_event"),
            id_col.alias("id"),
            payload,
        )

    # Put the sort columns first in the struct so that the maximum struct is the latest reading.
    value_cols = [
        name for name in readings.columns if name not in (*join_keys, *reading_order)
    ]
    event_side = project_side(
        events, event_order, True, F.struct(*events.columns).alias("event")
    )
    reading_side = project_side(
        readings,
        reading_order,
        False,
        F.struct(*reading_order, *value_cols).alias(MATCH),
    )
    return event_side.unionByName(reading_side, allowMissingColumns=True)


def _select_matched_events(merged: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    matched = with_running_max(
        merged, join_keys, _MERGED_ORDER, {"greatest": F.col(MATCH)}
    )
    return matched.filter("is_event").select("event.*", F.col("greatest").alias(MATCH))


def _min_arrival_by_chunk(series: ChunkedSeries) -> np.ndarray:
    """Return each chunk's earliest reading arrival time for the series that continues into the next chunk."""
    arrivals = np.full(series.chunk_count, _NO_ARRIVAL)
    if series.chunk_count > 1:
        for chunk_id, min_arrival in (
            series.continuing()
            .filter("NOT is_event")
            .groupBy(CHUNK)
            .min("arrived")
            .collect()
        ):
            arrivals[chunk_id] = min_arrival
    return arrivals
