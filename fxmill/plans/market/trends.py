"""Moving averages and drawdowns for each price series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fxmill.functions.prices import finite_or_null
from fxmill.functions.times import truncate_to_day, epoch_seconds
from fxmill.operators.smoothing import with_exponential_average
from fxmill.operators.windows import (
    with_window_columns,
    with_running_max,
    with_series_metrics,
)
from fxmill.sources.quotes import (
    CURRENCY_QUOTE_KEY,
    PAIR_KEY,
    PAIR_QUOTE_KEY,
    get_latest_quotes,
    get_priced_quotes,
)
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import TICK_ORDER
from fxmill.workspace import materialize

# Two averages are treated as equal when their ratio is in this range, to allow for floating-point error.
EQUALITY_BAND = (0.999999999, 1.000000001)


def compute_tick_metrics(
    ticks: DataFrame,
    keys: Sequence[str] = ("pair",),
    time_col: str = "quoted_at",
    value_col: str = "bid",
    frame_rows: int = 7,
) -> DataFrame:
    """Compute the rate fact metrics on the tick feed, breaking timestamp ties by ``tick_id``."""
    valid_ticks = ticks.select(
        "tick_id", *keys, time_col, finite_or_null(value_col).alias(value_col)
    ).dropna(subset=[*keys, time_col])
    return with_series_metrics(
        valid_ticks.distinct(),
        keys,
        [time_col, TICK_ORDER[-1]],
        value_col,
        frame_rows,
        probe=valid_ticks,
    )


def compute_calendar_average(raw: DataFrame, days: int = 7) -> DataFrame:
    """Return each quote with its currency's mean bid over that calendar day and the preceding ``days - 1`` days."""
    quotes = materialize(get_latest_quotes(raw, CURRENCY_QUOTE_KEY, "bid"))
    quotes = quotes.withColumn("day", F.unix_date(truncate_to_day("quoted_at")))
    daily_totals = quotes.groupBy("code", "day").agg(
        F.count("bid").alias("bids"), F.sum("bid").alias("total")
    )
    window = Window.partitionBy("code").orderBy("day").rangeBetween(1 - days, 0)
    bid_count = F.sum("bids").over(window)
    mean_bid = F.try_divide(F.sum("total").over(window), bid_count)
    averages = daily_totals.select(
        "code", "day", bid_count.alias("window_bids"), mean_bid.alias(f"bid_ma{days}d")
    )
    # A currency has at most one quote per second, so the rows for any join key fit in a single task.
    return (
        quotes.join(averages, ["code", "day"])
        .drop("day")
        .withColumnRenamed("code", "currency_code")
    )


def compute_exponential_average(raw: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Compute each pair's exponential moving average over its full history; ``alpha`` weights the newest bid."""
    return with_exponential_average(
        get_priced_quotes(raw), PAIR_KEY, ["quoted_at"], "bid", alpha, "ema"
    )


def find_crossovers(
    raw: DataFrame, fast_period: int = 7, slow_period: int = 30
) -> DataFrame:
    """Return the quotes where the fast moving average of the bid crosses the slow one. Periods are in rows."""
    fast_col = f"ma{fast_period}"
    slow_col = f"ma{slow_period}"

    def build_average_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            fast_col: F.avg("bid").over(window.rowsBetween(1 - fast_period, 0)),
            slow_col: F.avg("bid").over(window.rowsBetween(1 - slow_period, 0)),
            "oldest_bid": F.lag("bid", slow_period - 1).over(window),
        }

    averages = with_window_columns(
        get_priced_quotes(raw),
        PAIR_KEY,
        ["quoted_at"],
        build_average_columns,
        before=slow_period - 1,
    )
    ratio = F.col(fast_col) / F.col(slow_col)
    direction = F.when(ratio < EQUALITY_BAND[0], "down").when(
        ratio > EQUALITY_BAND[1], "up"
    )
    trends = averages.filter("oldest_bid IS NOT NULL").select(
        *PAIR_QUOTE_KEY, direction.alias("side"), "bid", fast_col, slow_col
    )
    lagged_trends = with_window_columns(
        trends.filter("side IS NOT NULL"),
        PAIR_KEY,
        ["quoted_at"],
        lambda window: {"previous_side": F.lag("side").over(window)},
        before=1,
    )
    return lagged_trends.filter("side != previous_side").drop("previous_side")


def compute_max_drawdowns(raw: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown and the time its bid recovered to the prior peak.

    The history is split into segments. Each starts after a quote at the running maximum bid and ends with
    the next such quote, so its last quote marks the recovery from any drawdown within the segment.
    """
    peak_exprs = {
        "latest_high": F.struct("bid", "quoted_at"),
        "earliest_high": F.struct(
            "bid", (-epoch_seconds("quoted_at")).alias("earliness"), "quoted_at"
        ),
    }
    quotes = with_running_max(
        get_priced_quotes(raw), PAIR_KEY, ["quoted_at"], peak_exprs
    ).selectExpr(
        *PAIR_QUOTE_KEY,
        "bid",
        "coalesce(latest_high.quoted_at, quoted_at) AS stretch",
        "coalesce(earliest_high.quoted_at, quoted_at) AS peak_at",
        "coalesce(earliest_high.bid, bid) AS peak_bid",
        "coalesce(bid >= latest_high.bid, false) AS recovers",
    )
    segments = quotes.groupBy(*PAIR_KEY, "stretch", "peak_at", "peak_bid").agg(
        F.expr(
            "min(struct(bid / peak_bid, quoted_at, bid)) FILTER (WHERE NOT recovers) AS trough"
        ),
        F.expr("min(quoted_at) FILTER (WHERE recovers) AS recovered_at"),
    )
    max_drawdowns = segments.groupBy(*PAIR_KEY).agg(
        F.min_by(
            F.struct("peak_at", "peak_bid", "trough", "recovered_at"), "trough"
        ).alias("fall")
    )
    return max_drawdowns.select(*PAIR_KEY, "fall.*").selectExpr(
        *PAIR_KEY,
        "peak_at",
        "peak_bid",
        "trough.quoted_at AS trough_at",
        "trough.bid AS trough_bid",
        "(peak_bid - trough.bid) / peak_bid * 100 AS drawdown_pct",
        "recovered_at",
    )


def tick_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous bid, percent change and seven-tick moving average for each tick, by pair."""
    return compute_tick_metrics(read_table(spark, data_dir, "quote_ticks"))


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each currency's bid over seven calendar days instead of seven rows."""
    return compute_calendar_average(read_table(spark, data_dir, "raw_quotes"))


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each pair's bid with the exponentially weighted counterpart of the seven-row moving average."""
    return compute_exponential_average(read_table(spark, data_dir, "raw_quotes"))


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trend reversals, where the seven-row moving average crosses the thirty-row moving average."""
    return find_crossovers(read_table(spark, data_dir, "raw_quotes"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's maximum drawdown and when it recovered."""
    return compute_max_drawdowns(read_table(spark, data_dir, "raw_quotes"))
