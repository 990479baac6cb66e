"""Window functions over series of any length. See ``chunks`` for how series are partitioned."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxmill.functions.prices import step_change
from fxmill.operators.chunks import CHUNK, OWNED, ChunkedSeries
from fxmill.operators.lookup import broadcast_if_small


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add window columns whose frames span at most ``before`` preceding and ``after`` following rows."""
    series = ChunkedSeries(df, keys, order_by, before=before, after=after, probe=probe)
    return (
        series.partitioned()
        .withColumns(dict(build_columns(series.window)))
        .filter(OWNED)
        .drop(CHUNK, OWNED)
    )


def series_metrics(
    window: WindowSpec, value_col: str, frame_size: int, strict: bool = False
) -> dict[str, Column]:
    """Build the ``prev_<value_col>``, ``<value_col>_pct_change`` and ``<value_col>_ma<frame_size>`` columns.

    Nulls count toward the frame size but are excluded from the average.
    """
    prev_value = F.lag(value_col).over(window)
    return {
        f"prev_{value_col}": prev_value,
        f"{value_col}_pct_change": step_change(F.col(value_col), prev_value, strict),
        f"{value_col}_ma{frame_size}": F.avg(value_col).over(
            window.rowsBetween(1 - frame_size, 0)
        ),
    }


def with_series_metrics(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    frame_size: int,
    *,
    strict: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the previous value, the percent change and the moving average over the last ``frame_size`` rows."""
    if frame_size < 1:
        raise ValueError(f"A frame holds at least one row, not {frame_size}.")
    return with_window_columns(
        df,
        keys,
        order_by,
        lambda window: series_metrics(window, value_col, frame_size, strict),
        before=max(frame_size - 1, 1),
        probe=probe,
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the maximum of each of ``values`` over the preceding rows of the series, or null if there is none."""
    return _with_running_aggregate(df, keys, order_by, values, F.max, F.greatest)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each of ``values`` over the preceding rows of the series, or 0 if there are none."""

    def combine_sums(chunk_sum: Column, carryover: Column) -> Column:
        return F.zeroifnull(chunk_sum) + F.zeroifnull(carryover)

    sums = _with_running_aggregate(df, keys, order_by, values, F.sum, combine_sums)
    return sums.withColumns({name: F.zeroifnull(name) for name in values})


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each series."""
    return with_running_sum(df, keys, order_by, {name: F.lit(1)}).withColumn(
        name, F.col(name) + 1
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate the preceding rows within each chunk, then combine with the aggregate of all earlier chunks."""
    series = ChunkedSeries(df, keys, order_by)
    preceding_window = series.window.rowsBetween(Window.unboundedPreceding, -1)
    result = series.partitioned().withColumns(
        {name: agg_fn(value).over(preceding_window) for name, value in values.items()}
    )
    if series.chunk_count == 1:
        return result.drop(CHUNK, OWNED)

    chunk_totals = series.continuing().groupBy(*keys, CHUNK)
    chunk_totals = chunk_totals.agg(
        *[agg_fn(value).alias(name) for name, value in values.items()]
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover = chunk_totals.select(
        (F.col(CHUNK) + 1).alias("_to_chunk"),
        F.struct(*keys).alias("_to_series"),
        F.struct(
            *[agg_fn(name).over(cumulative_window).alias(name) for name in values]
        ).alias("_carried"),
    )
    # The carryover has at most one row per chunk.
    join_condition = (F.col(CHUNK) == F.col("_to_chunk")) & (
        F.struct(*keys) == F.col("_to_series")
    )
    result = result.join(
        broadcast_if_small(carryover, series.chunk_count), join_condition, "left"
    )
    result = result.withColumns(
        {name: combine_fn(F.col(name), F.col(f"_carried.{name}")) for name in values}
    )
    return result.drop(CHUNK, OWNED, *carryover.columns)
