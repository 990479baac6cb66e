"""Detect price anomalies that the declared data tests do not catch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fxmill.functions.prices import sorted_array_median, percent_change
from fxmill.functions.times import truncate_to_day
from fxmill.operators.runs import find_runs
from fxmill.operators.windows import with_window_columns
from fxmill.sources.quotes import (
    PAIR_KEY,
    PAIR_QUOTE_KEY,
    get_daily_rates,
    get_latest_quotes,
    get_priced_quotes,
)
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import TICK_ORDER, distinct_ticks, filter_valid_ticks
from fxmill.workspace import materialize

PRICE_VIOLATIONS = {
    "not_positive": "least(bid, ask, high, low) <= 0",
    "crossed": "bid > ask",
    "inverted_range": "low > high",
    "outside_range": "low <= high AND (bid < low OR bid > high)",
}
NEIGHBOURS_PER_SIDE = 5


def detect_inconsistent_prices(raw: DataFrame) -> DataFrame:
    """Return one row per current quote and violated price rule. Errors corrected by a later load are not reported."""
    prices = ("bid", "ask", "high", "low")
    violations = F.array(
        *[
            F.when(F.expr(condition), rule)
            for rule, condition in PRICE_VIOLATIONS.items()
        ]
    )
    checked = get_latest_quotes(raw, PAIR_QUOTE_KEY, *prices).select(
        *PAIR_QUOTE_KEY, F.explode(violations).alias("rule"), *prices
    )
    return checked.filter("rule IS NOT NULL")


def detect_misreported_changes(
    raw: DataFrame, tolerance_points: float = 1.0
) -> DataFrame:
    """Return quotes whose reported percent change differs from the change since the pair's previous quoted day."""
    quotes = materialize(get_priced_quotes(raw, "source_pct_change"))
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("day")
    previous_rates = get_daily_rates(quotes).select(
        *PAIR_KEY,
        "day",
        F.lag("rate").over(pair_window).alias("reference_bid"),
        F.datediff("day", F.lag("day").over(pair_window)).alias("reference_age_days"),
    )
    compared = quotes.withColumn("day", truncate_to_day("quoted_at")).join(
        previous_rates, [*PAIR_KEY, "day"]
    )
    compared = compared.select(
        *PAIR_QUOTE_KEY,
        "bid",
        "reference_bid",
        "reference_age_days",
        percent_change(F.col("bid"), F.col("reference_bid")).alias("computed_pct"),
        F.col("source_pct_change").alias("reported_pct"),
    )
    return compared.filter(
        F.abs(F.col("computed_pct") - F.col("reported_pct")) > tolerance_points
    )


def detect_frozen_prices(ticks: DataFrame, min_ticks: int = 5) -> DataFrame:
    """Find each pair's runs of at least ``min_ticks`` consecutive ticks with the same bid."""
    runs = find_runs(
        distinct_ticks(ticks),
        ["pair"],
        TICK_ORDER,
        ["bid"],
        min_length=min_ticks,
        probe=filter_valid_ticks(ticks),
    )
    return runs.selectExpr(
        "first.tick_id AS first_tick_id",
        "pair",
        "bid",
        "first.quoted_at AS started_at",
        "last.quoted_at AS ended_at",
        "length AS ticks",
        "following IS NULL AS ongoing",
    )


def with_neighbour_bids(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each valid tick with the bids ``before`` and ``after`` it, nearest first, and their ``local_median``.

    The arrays are null-padded at the ends of the series; ``neighbours`` counts the non-null bids in both.
    """
    offsets = range(1, NEIGHBOURS_PER_SIDE + 1)

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": F.array(
                *[F.lag("bid", offset).over(window) for offset in offsets]
            ),
            "after": F.array(
                *[F.lead("bid", offset).over(window) for offset in offsets]
            ),
        }

    windowed = with_window_columns(
        distinct_ticks(ticks, *extra_columns),
        ["pair"],
        TICK_ORDER,
        build_neighbour_columns,
        before=NEIGHBOURS_PER_SIDE,
        after=NEIGHBOURS_PER_SIDE,
        probe=filter_valid_ticks(ticks),
    )
    ranked = windowed.withColumn(
        "ranked", F.sort_array(F.array_compact(F.concat("before", "after")), asc=False)
    )
    count = F.size("ranked")
    return ranked.withColumns(
        {
            "neighbours": count,
            "local_median": sorted_array_median(F.col("ranked"), count),
        }
    ).drop("ranked")


def detect_price_spikes(
    ticks: DataFrame, lower: float = 0.9, upper: float = 1.1, min_neighbours: int = 4
) -> DataFrame:
    """Return ticks whose bid divided by the median of neighbouring bids is below ``lower`` or above ``upper``."""
    compared = with_neighbour_bids(ticks).filter(F.col("neighbours") >= min_neighbours)
    compared = compared.selectExpr(
        "tick_id",
        "pair",
        "quoted_at",
        "bid",
        "local_median",
        "bid / local_median AS ratio",
    )
    return compared.filter(~F.col("ratio").between(lower, upper))


def find_inconsistent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current quotes whose bid, ask, high and low are inconsistent."""
    return detect_inconsistent_prices(read_table(spark, data_dir, "raw_quotes"))


def check_reported_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes whose reported change does not match the change computed from the service's bids."""
    return detect_misreported_changes(read_table(spark, data_dir, "raw_quotes"))


def find_frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged bids in the intraday feed, which may indicate a stale source."""
    return detect_frozen_prices(read_table(spark, data_dir, "quote_ticks"))


def find_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose bids are outliers relative to neighbouring ticks."""
    return detect_price_spikes(read_table(spark, data_dir, "quote_ticks"))
