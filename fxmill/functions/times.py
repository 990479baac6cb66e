"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` are avoided because both convert through the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hours(count: int) -> Column:
    return F.expr(f"INTERVAL {count} HOURS")


def truncate_to_day(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def format_year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as year and month, e.g. ``2024-06``."""
    return F.substring_index(truncate_to_day(timestamp).cast("string"), "-", 2)


def start_of_day(date: Column) -> Column:
    return date.cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Return the start of the hour."""
    return start_of_day(truncate_to_day(timestamp)) + F.hour(timestamp) * hours(1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed seconds as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    return (_to_column(timestamp) - F.expr(EPOCH_SQL)).cast("bigint")


def epoch_micros(timestamp: Column | str) -> Column:
    return (seconds_between(F.expr(EPOCH_SQL), timestamp) * 1_000_000).cast("bigint")


def from_epoch_micros(micros: int) -> Column:
    return F.expr(
        f"TIMESTAMP_NTZ '{datetime(1970, 1, 1) + timedelta(microseconds=micros)}'"
    )


def as_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to the equivalent ``TIMESTAMP``, as required for watermarks."""
    return F.timestamp_micros(epoch_micros(timestamp))


def weekdays_between(start_col: str, end_col: str) -> Column:
    """Count the weekdays (Monday to Friday) from ``start_col`` inclusive to ``end_col`` exclusive."""

    def count_weekdays_since_reference_monday(date_col: str) -> Column:
        days = F.unix_date(date_col) + 3
        return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))

    return (
        count_weekdays_since_reference_monday(end_col)
        - count_weekdays_since_reference_monday(start_col)
    ).cast("int")


def month_sequence(start_month: Column, end_month: Column) -> Column:
    """Return an array of month start dates from ``start_month`` through ``end_month``, inclusive."""
    month_diff = (
        (F.year(end_month) - F.year(start_month)) * 12
        + F.month(end_month)
        - F.month(start_month)
    )
    return F.transform(
        F.sequence(F.lit(0), month_diff),
        lambda offset: F.add_months(start_month, offset),
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
