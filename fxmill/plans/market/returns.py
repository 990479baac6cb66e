"""Daily close-to-close return analytics for the tick feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.pairs import MAJOR_PAIRS
from fxmill.functions.prices import percent_change
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import daily_closes, daily_returns


def rank_daily_movers(
    ticks: DataFrame, top_n: int = 10, max_gap_days: int = 7
) -> DataFrame:
    """Rank each day's ``top_n`` gainers (side ``up``) and losers (``down``).

    Changes are measured against the previous close, which must be at most ``max_gap_days`` days earlier.
    """
    window = Window.partitionBy("pair").orderBy("day")
    is_recent = F.datediff("day", F.lag("day").over(window)) <= max_gap_days
    prev_close = F.when(is_recent, F.lag("close").over(window))
    closes = (
        daily_closes(ticks)
        .withColumn("prev_close", prev_close)
        .withColumnRenamed("close", "close_bid")
    )
    movers = closes.withColumn(
        "change_pct", percent_change(F.col("close_bid"), F.col("prev_close"))
    )
    movers = movers.filter("change_pct != 0").withColumn(
        "side", F.expr("if(change_pct > 0, 'up', 'down')")
    )

    # Spark applies the rank limit within each partition before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("day", "side").orderBy(F.abs("change_pct").desc(), "pair")
    )
    ranked = movers.withColumn("place", rank).filter(F.col("place") <= top_n)
    return ranked.select(
        "day", "side", "place", "pair", "prev_close", "close_bid", "change_pct"
    )


def volatility(ticks: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each pair's rolling sample standard deviation over ``window_size`` daily log returns, not annualised."""
    window = Window.partitionBy("pair").orderBy("day")
    rolling_stats = daily_returns(ticks).select(
        "*",
        F.stddev_samp("log_return")
        .over(window.rowsBetween(1 - window_size, 0))
        .alias("volatility"),
        F.lag("day", window_size - 1).over(window).alias("first_day"),
    )
    return rolling_stats.filter("first_day IS NOT NULL")


def compute_benchmark_correlations(
    ticks: DataFrame, benchmarks: tuple[str, ...] = MAJOR_PAIRS, min_returns: int = 20
) -> DataFrame:
    """Compute each pair's correlation and beta against each benchmark, over the days on which both have a close."""
    benchmark_ticks = ticks.filter(F.col("pair").isin(*benchmarks))
    benchmark_closes = daily_closes(benchmark_ticks).toDF(
        "benchmark", "day", "their_close"
    )
    # Small enough to broadcast: one row per benchmark and calendar day.
    joined = (
        daily_closes(ticks)
        .join(F.broadcast(benchmark_closes), "day")
        .filter("pair != benchmark")
    )
    window = Window.partitionBy("pair", "benchmark").orderBy("day")
    returns = joined.select(
        "pair",
        "benchmark",
        F.log(F.col("close") / F.lag("close").over(window)).alias("own"),
        F.log(F.col("their_close") / F.lag("their_close").over(window)).alias("theirs"),
    )

    def variance_unless_constant(column: str) -> Column:
        return F.when(F.min(column) < F.max(column), F.var_pop(column)).alias(
            f"{column}_variance"
        )

    moments = returns.groupBy("pair", "benchmark").agg(
        F.count("own").alias("return_count"),
        F.covar_pop("own", "theirs").alias("covariance"),
        variance_unless_constant("own"),
        variance_unless_constant("theirs"),
    )
    return moments.filter(F.col("return_count") >= min_returns).selectExpr(
        "pair",
        "benchmark",
        "return_count",
        "try_divide(covariance, sqrt(own_variance * theirs_variance)) AS correlation",
        "try_divide(covariance, theirs_variance) AS beta",
    )


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten biggest gainers and losers."""
    return rank_daily_movers(read_table(spark, data_dir, "quote_ticks"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's rolling volatility over its last twenty daily returns."""
    return volatility(read_table(spark, data_dir, "quote_ticks"))


def major_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's correlation and beta against the dollar, the euro and bitcoin."""
    return compute_benchmark_correlations(read_table(spark, data_dir, "quote_ticks"))
