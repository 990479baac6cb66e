"""Approximate quantiles, computed with mergeable sketches to avoid sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.prices import has_valid_ask, percent_change
from fxmill.functions.times import truncate_to_month
from fxmill.operators.windows import with_window_columns
from fxmill.sources.quotes import CURRENCY_QUOTE_KEY, get_latest_quotes
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import distinct_ticks

# Each estimate is an actual input value, with a relative rank error of at most 1/ACCURACY.
ACCURACY = 2000


def approx_percentile_columns(column: str, *percentiles: int) -> list[Column]:
    """Return approximate percentile columns (``p01``, ``p50``, etc.) computed from a single sketch."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]


def compute_change_quantiles(raw_quotes: DataFrame) -> DataFrame:
    """Compute quantiles of each currency's percent change between consecutive quotes."""
    changes = with_window_columns(
        get_latest_quotes(raw_quotes, CURRENCY_QUOTE_KEY, "bid"),
        ["code"],
        ["quoted_at"],
        lambda window: {
            "change": percent_change(F.col("bid"), F.lag("bid").over(window))
        },
        before=1,
    )
    by_currency = changes.filter("change IS NOT NULL").groupBy(
        F.col("code").alias("currency_code")
    )
    return by_currency.agg(
        F.count("*").alias("changes"),
        *approx_percentile_columns("change", 1, 5, 50, 95, 99),
    )


def compute_spread_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute quantiles of each pair's bid-ask spread per month, in basis points of the bid."""
    valid_ticks = distinct_ticks(ticks.filter(has_valid_ask()), "ask")
    spreads = valid_ticks.withColumn("spread", F.expr("(ask - bid) / bid * 10000"))
    return spreads.groupBy("pair", truncate_to_month("quoted_at").alias("month")).agg(
        F.count("*").alias("ticks"),
        F.max("spread").alias("max_spread"),
        *approx_percentile_columns("spread", 50, 90, 99),
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail price changes, for risk limits and alert thresholds."""
    return compute_change_quantiles(read_table(spark, data_dir, "raw_quotes"))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail spreads, as a measure of transaction cost."""
    return compute_spread_quantiles(read_table(spark, data_dir, "quote_ticks"))
