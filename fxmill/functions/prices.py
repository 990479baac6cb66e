"""Column expressions for price arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value_col: str) -> Column:
    """Return true for finite values. NaN returns false because Spark orders it above infinity."""
    return F.abs(value_col) < float("inf")


def finite_or_null(value_col: str) -> Column:
    return F.when(is_finite(value_col), F.col(value_col))


def has_valid_ask(bid_col: str = "bid", ask_col: str = "ask") -> Column:
    return is_finite(ask_col) & (F.col(ask_col) >= F.col(bid_col))


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change, or null if either input is null or ``previous`` is zero, regardless of ANSI mode."""
    return F.try_divide(value - previous, previous) * 100


def step_change(value: Column, previous: Column, strict: bool = False) -> Column:
    """Return the percent change used in the fact table, which is 0 when there is no previous value.

    A previous value of zero returns null, or fails the job if ``strict`` is set.
    """
    change = F.when(previous.isNull(), 0.0)
    if strict:
        change = change.when(
            (previous == 0) & value.isNotNull(),
            F.raise_error("Previous value is zero."),
        )
    return change.otherwise(percent_change(value, previous))


def sorted_array_median(values: Column, count: Column) -> Column:
    """Return the median of an array of ``count`` non-null values, sorted descending with nulls last."""
    upper = F.get(values, F.shiftright(count - 1, 1))
    lower = F.get(values, F.shiftright(count, 1))
    return (upper + lower) / 2
