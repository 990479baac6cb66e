"""Deduplicate to one row per key.

These use aggregations rather than ranking windows: partial aggregation reduces each task's rows before
the shuffle, so a key with millions of duplicates does not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key by ``order``, selecting ``keys`` and ``columns`` (all others by default)."""
    return _deduplicate_by(F.max_by, df, keys, order, columns)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by ``order``, selecting ``keys`` and ``columns`` (all others by default)."""
    return _deduplicate_by(F.min_by, df, keys, order, columns)


def _deduplicate_by(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None,
) -> DataFrame:
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*columns), F.struct(*order)).alias("_winner")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_winner.*")
