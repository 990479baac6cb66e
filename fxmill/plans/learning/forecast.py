"""Forecast each pair's next daily close.

A single linear model for all pairs predicts the daily log return from lagged features only. Small moves
tend to show momentum, while a close far from its neighbours or its own ask is probably a bad price and
tends to revert, so these signals are modelled as piecewise linear features. Minimising absolute rather
than squared error makes the fit robust to bad prices.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.prices import finite_or_null
from fxmill.functions.times import truncate_to_day
from fxmill.operators.linear_model import LinearModel, fit_least_absolute
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import TICK_ORDER, filter_valid_ticks
from fxmill.workspace import materialize, new_folder

DEFAULT_CUTOFF = date(2024, 5, 1)
ORDINARY_MOVE = 0.03
LARGE_MOVE = 0.15
# Maximum absolute log return of a forecast relative to the previous close.
MAX_CORRECTION = 5.0
FEATURES = (
    "last_move",
    "move_before",
    "intraday_move",
    "small_pull",
    "medium_pull",
    "large_pull",
    "ask_pull",
)


def build_forecast_features(ticks: DataFrame) -> DataFrame:
    """Return the close, previous close, ``log_return`` and features for each pair and day with a previous close."""
    tick_order = F.struct(*TICK_ORDER)
    ticks_by_day = filter_valid_ticks(ticks).groupBy(
        "pair", truncate_to_day("quoted_at").alias("day")
    )
    daily_prices = ticks_by_day.agg(
        F.min_by("bid", tick_order).alias("open"),
        F.max_by("bid", tick_order).alias("close"),
        F.max_by(finite_or_null("ask"), tick_order).alias("ask"),
    )
    window = Window.partitionBy("pair").orderBy("day")
    prev_close = F.lag("close").over(window)

    def log_ratio_to_prev_close(column: str, offset: int) -> Column:
        return F.coalesce(
            F.log(F.lag(column, offset).over(window)) - F.log(prev_close), F.lit(0.0)
        )

    lagged = daily_prices.select(
        "pair",
        "day",
        prev_close.alias("prev_close"),
        F.col("close").alias("close_bid"),
        (F.log("close") - F.log(prev_close)).alias("log_return"),
        log_ratio_to_prev_close("close", 2).alias("second"),
        log_ratio_to_prev_close("close", 3).alias("third"),
        log_ratio_to_prev_close("open", 1).alias("open"),
        log_ratio_to_prev_close("ask", 1).alias("ask"),
    )
    # Log return from the previous close to the median of the last three closes.
    reversion = F.expr(
        "greatest(least(second, third), least(greatest(second, third), 0))"
    )
    features = {
        "last_move": _clip(-F.col("second"), ORDINARY_MOVE),
        "move_before": _clip(F.expr("second - third"), ORDINARY_MOVE),
        "intraday_move": _clip(-F.col("open"), ORDINARY_MOVE),
        "small_pull": _clip(reversion, ORDINARY_MOVE),
        "medium_pull": _clip(reversion, LARGE_MOVE) - _clip(reversion, ORDINARY_MOVE),
        "large_pull": reversion - _clip(reversion, LARGE_MOVE),
        "ask_pull": _clip(F.col("ask"), 2 * LARGE_MOVE)
        - _clip(F.col("ask"), ORDINARY_MOVE),
    }
    return (
        lagged.filter("prev_close IS NOT NULL")
        .withColumns(features)
        .drop("second", "third", "open", "ask")
    )


def train(features: DataFrame) -> LinearModel:
    return fit_least_absolute(features, FEATURES, "log_return", floor=0.002)


def forecast(features: DataFrame, model: LinearModel) -> DataFrame:
    predicted = F.col("prev_close") * F.exp(_clip(model.apply(), MAX_CORRECTION))
    return features.select(
        "pair", "day", "prev_close", "close_bid", predicted.alias("forecast")
    )


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def forecast_next_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on the days before ``cutoff``, save the model, and forecast every later close with it."""
    model_dir = output_dir or new_folder(spark, "forecast-model")
    features = materialize(
        build_forecast_features(read_table(spark, data_dir, "quote_ticks"))
    )
    train(features.filter(F.col("day") < cutoff)).save(spark, model_dir)
    return forecast(
        features.filter(F.col("day") >= cutoff), LinearModel.load(spark, model_dir)
    )
