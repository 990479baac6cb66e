"""Aggregations over the intraday tick feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.prices import finite_or_null, has_valid_ask, percent_change
from fxmill.functions.times import truncate_to_day, hours, start_of_day, seconds_between
from fxmill.operators.latest import keep_last
from fxmill.operators.lookup import join_summary
from fxmill.operators.windows import with_window_columns
from fxmill.sources.published import PublishedTable
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import (
    TICK_ORDER,
    get_closing_ticks,
    distinct_ticks,
    filter_valid_ticks,
)
from fxmill.workspace import new_folder

BOARD_HORIZONS_DAYS = (1, 7, 30)


def get_latest_daily_closes(ticks: DataFrame, lookback: int = 30) -> DataFrame:
    """Return each pair's daily closing tick for its latest ``lookback`` days, as in a daily extract."""
    recency = F.row_number().over(Window.partitionBy("pair").orderBy(F.desc("day")))
    closing_ticks = get_closing_ticks(
        ticks, "tick_id", "quoted_at", "bid", "ask"
    ).withColumn("recency", recency)
    return closing_ticks.filter(F.col("recency") <= lookback).select(
        "pair",
        "recency",
        "day",
        "tick_id",
        "quoted_at",
        "bid",
        finite_or_null("ask").alias("ask"),
    )


def candles(ticks: DataFrame) -> DataFrame:
    """Compute OHLC bids, the mean bid and the mean spread per pair and day in market time."""
    sort_key = F.struct(*TICK_ORDER)
    high, low = F.max("bid"), F.min("bid")
    return (
        distinct_ticks(ticks, "ask")
        .groupBy("pair", truncate_to_day("quoted_at").alias("day"))
        .agg(
            F.min_by("bid", sort_key).alias("open_bid"),
            high.alias("high_bid"),
            low.alias("low_bid"),
            F.max_by("bid", sort_key).alias("close_bid"),
            F.count("*").alias("ticks"),
            # Clamp the mean: floating-point error can push the average of equal bids outside [low, high].
            F.least(F.greatest(F.avg("bid"), low), high).alias("mean_bid"),
            F.avg(F.when(has_valid_ask(), F.expr("ask - bid"))).alias("mean_spread"),
        )
    )


def build_rate_board(ticks: DataFrame) -> DataFrame:
    """Return each pair's latest bid, percent change per horizon, and high and low over the longest horizon."""
    valid_ticks = filter_valid_ticks(ticks)
    latest_bids = keep_last(
        valid_ticks, ["pair"], TICK_ORDER, ["quoted_at", "bid"]
    ).toDF("pair", "current_at", "current_bid")
    history = join_summary(valid_ticks, latest_bids, ["pair"], spread_by="tick_id")

    def has_min_age(days: int) -> Column:
        return F.col("quoted_at") <= F.col("current_at") - hours(24 * days)

    def compute_change(days: int) -> Column:
        baseline_bid = F.max_by("bid", F.when(has_min_age(days), F.struct(*TICK_ORDER)))
        return percent_change(F.col("current_bid"), baseline_bid).alias(
            f"change_{days}d"
        )

    max_horizon = max(BOARD_HORIZONS_DAYS)
    recent_bid = F.when(~has_min_age(max_horizon), F.col("bid"))
    summary = history.groupBy(*latest_bids.columns).agg(
        *[compute_change(days) for days in BOARD_HORIZONS_DAYS],
        F.max(recent_bid).alias(f"high_{max_horizon}d"),
        F.min(recent_bid).alias(f"low_{max_horizon}d"),
    )
    return summary.withColumnsRenamed({"current_at": "quoted_at", "current_bid": "bid"})


def compute_time_weighted_average(ticks: DataFrame) -> DataFrame:
    """Compute each pair's daily mean bid, weighted by how long each bid was in effect (capped at 24 hours)."""
    intervals = with_window_columns(
        distinct_ticks(ticks),
        ["pair"],
        TICK_ORDER,
        lambda window: {
            "until": F.least(
                F.lead("quoted_at").over(window), F.col("quoted_at") + hours(24)
            )
        },
        after=1,
        probe=filter_valid_ticks(ticks),
    )
    day = truncate_to_day("quoted_at")
    next_day = F.date_add(day, 1)
    midnight = start_of_day(next_day)
    day_segments = F.array(
        F.struct(
            day.alias("day"),
            seconds_between("quoted_at", F.least("until", midnight)).alias("seconds"),
        ),
        F.struct(
            next_day.alias("day"), seconds_between(midnight, "until").alias("seconds")
        ),
    )
    bid_durations = intervals.select("pair", "bid", F.inline(day_segments)).filter(
        "seconds > 0"
    )
    covered_seconds = F.sum("seconds").cast("double")
    return bid_durations.groupBy("pair", "day").agg(
        covered_seconds.alias("covered_seconds"),
        (F.sum(F.expr("bid * double(seconds)")) / covered_seconds).alias(
            "weighted_bid"
        ),
    )


def daily_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's daily closing quote for its latest 30 days."""
    return get_latest_daily_closes(read_table(spark, data_dir, "quote_ticks"))


def daily_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily candles as a table."""
    table = PublishedTable(spark, output_dir or new_folder(spark, "candles"))
    return table.replace(candles(read_table(spark, data_dir, "quote_ticks")))


def rate_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's current rate with its recent changes and range."""
    return build_rate_board(read_table(spark, data_dir, "quote_ticks"))


def time_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily average bids, time-weighted so that bursts of ticks do not dominate."""
    return compute_time_weighted_average(read_table(spark, data_dir, "quote_ticks"))
