"""Run detection (gaps and islands): maximal sequences of consecutive rows with equal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmill.operators.chunks import CHUNK, OWNED, ChunkedSeries


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    *,
    min_length: int = 1,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return one row per run of at least ``min_length`` rows, using null-safe equality.

    The output has the keys, the value columns, ``length``, and the order columns of the run's ``first`` and
    ``last`` rows and of the row ``following`` it (null at the end of the series), each as a struct.
    """
    series = ChunkedSeries(df, keys, order_by, before=1, after=1, probe=probe)
    partial_runs = _find_partial_runs(series, value_cols).withColumn(
        "is_whole", F.expr("starts AND ends")
    )
    partial_runs = partial_runs.filter(f"length >= {min_length} OR NOT is_whole")

    # Each complete run gets its own window partition. The rest were split at a chunk boundary: at most two per chunk.
    window = Window.partitionBy(
        *keys, F.when(F.col("is_whole"), F.col("first"))
    ).orderBy(CHUNK, "first")
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    with_running_total = partial_runs.withColumn(
        "rows_so_far", F.sum("length").over(window)
    )
    run_start = F.when(
        F.col("starts"), F.expr("struct(first, rows_so_far - length AS rows_before)")
    )
    merged = with_running_total.withColumn(
        "start", F.last(run_start, ignorenulls=True).over(window)
    ).filter("ends")
    runs = merged.selectExpr(
        *keys,
        *value_cols,
        "rows_so_far - start.rows_before AS length",
        "start.first",
        "last",
        "following",
    )
    return runs.filter(f"length >= {min_length}")


def _find_partial_runs(series: ChunkedSeries, value_cols: Sequence[str]) -> DataFrame:
    """Return each chunk's run segments, flagging whether the full run ``starts`` and ``ends`` in each."""
    window = series.window
    value = F.struct(*value_cols)
    position = F.struct(*series.order)
    flagged = series.partitioned().withColumns(
        {
            "place": F.row_number().over(window),
            "starts": ~value.eqNullSafe(F.lag(value).over(window)),
            "ends": ~value.eqNullSafe(F.lead(value).over(window)),
            "opens_chunk": ~F.lag(OWNED, default=False).over(window),
            "closes_chunk": ~F.lead(OWNED, default=False).over(window),
            "last": position,
            "following": F.lead(position).over(window),
        }
    )
    segment_start = F.when(
        F.expr("starts OR opens_chunk"), F.expr("struct(place, starts, last AS first)")
    )
    latest_start = F.last(segment_start, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_ends = (
        flagged.filter(OWNED)
        .withColumn("head", latest_start)
        .filter("ends OR closes_chunk")
    )
    return segment_ends.selectExpr(
        *series.keys,
        *value_cols,
        CHUNK,
        "place - head.place + 1 AS length",
        "head.starts",
        "ends",
        "head.first",
        "last",
        "following",
    )
