"""Derive valid ticks, daily closes and daily returns from the intraday feed.

A pair has at most one close per day, so window partitions over a pair's closes are bounded by the number of days,
regardless of tick volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmill.functions.pairs import HOME_CURRENCY
from fxmill.functions.times import truncate_to_day
from fxmill.operators.latest import keep_last

TICK_ORDER = ("quoted_at", "tick_id")
ARRIVAL_ORDER = ("received_at", "tick_id")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a pair, a quote time and a finite positive bid. Duplicates are not removed."""
    return ticks.filter(
        "pair IS NOT NULL AND quoted_at IS NOT NULL AND bid > 0 AND bid < double('inf')"
    )


def distinct_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated valid ticks."""
    return (
        filter_valid_ticks(ticks)
        .select("pair", *TICK_ORDER, "bid", *extra_columns)
        .distinct()
    )


def get_home_currency_ticks(ticks: DataFrame) -> DataFrame:
    """Return valid ticks quoted in the home currency, replacing ``pair`` with its base ``currency``."""
    suffix = f"-{HOME_CURRENCY}"
    home_ticks = filter_valid_ticks(ticks).filter(F.col("pair").endswith(suffix))
    return home_ticks.withColumn(
        "currency", F.left("pair", F.length("pair") - len(suffix))
    ).drop("pair")


def get_closing_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Return ``pair``, ``day`` and the given columns of each pair's last valid tick of the day."""
    with_day = filter_valid_ticks(ticks).withColumn("day", truncate_to_day("quoted_at"))
    return keep_last(with_day, ("pair", "day"), TICK_ORDER, columns)


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return each pair's daily closing bid as ``pair, day, close``."""
    return get_closing_ticks(ticks, "bid").withColumnRenamed("bid", "close")


def daily_returns(ticks: DataFrame) -> DataFrame:
    """Return ``pair, day, log_return`` relative to the pair's previous close, regardless of gaps between days."""
    previous_close = F.lag("close").over(Window.partitionBy("pair").orderBy("day"))
    returns = daily_closes(ticks).select(
        "pair", "day", F.log(F.col("close") / previous_close).alias("log_return")
    )
    return returns.filter("log_return IS NOT NULL")


def compute_return_series(ticks: DataFrame, min_returns: int) -> DataFrame:
    """Return ``pair, return_count, days, returns``, with both arrays in chronological order.

    Only pairs with at least ``min_returns`` returns, not all zero, are included.
    """
    by_pair = daily_returns(ticks).groupBy("pair")
    series = by_pair.agg(
        F.count("*").alias("return_count"),
        F.bool_or(F.col("log_return") != 0).alias("moves"),
        F.sort_array(F.collect_list(F.struct("day", "log_return"))).alias("history"),
    )
    eligible = series.filter(F.col("moves") & (F.col("return_count") >= min_returns))
    return eligible.selectExpr(
        "pair", "return_count", "history.day AS days", "history.log_return AS returns"
    )
