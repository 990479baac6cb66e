"""Exponential moving averages (EMA) over series of any length."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from fxmill.operators.chunks import CHUNK, IS_SERIES_START, ChunkedSeries


def with_exponential_average(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Add an EMA column, ``alpha * value + (1 - alpha) * previous EMA``, seeded with each series' first value.

    The recurrence is linear, so a chunk's contribution can be computed before its carry-in average is known.
    All chunks therefore run in parallel, with a single value carried from each to the next.
    """
    series = ChunkedSeries(df, keys, order_by)
    carry_in = _compute_carry_in_averages(series, value_col, alpha)
    columns = df.columns

    def compute_ema(chunk: pa.Table) -> pa.Table:
        values = chunk[value_col].to_numpy().copy()
        if (previous_ema := carry_in.get(chunk[CHUNK][0].as_py())) is not None:
            values[0] = previous_ema + alpha * (values[0] - previous_ema)
        series_ids = np.cumsum(chunk[IS_SERIES_START].to_numpy())
        ema = (
            pd.Series(values).groupby(series_ids).ewm(alpha=alpha, adjust=False).mean()
        )
        return chunk.select(columns).append_column(output_col, pa.array(ema.to_numpy()))

    return series.map_chunks(
        compute_ema, StructType(df.schema.fields[:]).add(output_col, DoubleType())
    )


def _compute_carry_in_averages(
    series: ChunkedSeries, value_col: str, alpha: float
) -> dict[int, float]:
    """Return the previous chunk's final EMA for each chunk that continues a series."""
    if series.chunk_count == 1:
        return {}
    keys = list(series.keys)

    def summarise_chunk(chunk: pa.Table) -> pa.Table:
        values = chunk[value_col].to_pandas()
        summary = chunk.select([CHUNK, *keys]).slice(0, 1)
        stats = (
            len(values),
            values.iloc[0],
            values.ewm(alpha=alpha, adjust=False).mean().iloc[-1],
        )
        return summary.append_column(
            "figures", pa.array([[float(stat) for stat in stats]])
        )

    continuing_df = series.continuing()
    schema = continuing_df.selectExpr(
        CHUNK, *keys, "cast(NULL AS ARRAY<DOUBLE>) AS figures"
    ).schema
    # Collects only one row per chunk.
    summaries = sorted(
        series.map_chunks(summarise_chunk, schema, continuing_df).collect()
    )
    carry_in, previous_key = {}, None
    for chunk_id, *key, (row_count, first_value, ema) in summaries:
        if key == previous_key and chunk_id in carry_in:
            ema += (1 - alpha) ** row_count * (carry_in[chunk_id] - first_value)
        carry_in[chunk_id + 1], previous_key = ema, key
    return carry_in
