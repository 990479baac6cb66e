"""Reconciliation and latency checks for the intraday feed, the source of the service's daily quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.pairs import build_pair
from fxmill.functions.prices import percent_change
from fxmill.functions.times import hours, truncate_to_month, seconds_between
from fxmill.operators.asof import MATCH, asof_join
from fxmill.sources.quotes import PAIR_KEY, get_priced_quotes
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import TICK_ORDER, distinct_ticks

# The streaming jobs' allowed lateness, plus one minute as the threshold for a healthy feed.
DELAY_LIMITS_SECONDS = {
    "over_1_minute": 60,
    "over_2_hours": 2 * 3600,
    "over_3_days": 72 * 3600,
}


def reconcile_with_feed(
    raw: DataFrame, ticks: DataFrame, tolerance_pct: float = 5.0, max_age_hours: int = 6
) -> DataFrame:
    """As-of join each current daily quote to the feed's latest bid and add a reconciliation ``status``.

    The status is ``no_tick`` if the feed had no tick yet, ``stale_tick`` if the tick is over ``max_age_hours`` old,
    and otherwise ``agrees`` or ``differs``. A mismatch does not indicate which source is wrong.
    """
    quotes = get_priced_quotes(raw).withColumns(
        {"pair": build_pair(*PAIR_KEY), "id": F.xxhash64(*PAIR_KEY)}
    )
    matched = asof_join(
        quotes, distinct_ticks(ticks), ["pair"], ("quoted_at", "id"), TICK_ORDER
    )
    tick = F.col(MATCH)
    gap_pct = percent_change(F.col("bid"), F.col(MATCH)["bid"])
    status = (
        F.when(tick.isNull(), "no_tick")
        .when(
            tick["quoted_at"] < F.col("quoted_at") - hours(max_age_hours), "stale_tick"
        )
        .when(F.abs(gap_pct) > tolerance_pct, "differs")
        .otherwise("agrees")
    )
    comparison_columns = (
        tick["tick_id"].alias("tick_id"),
        tick["bid"].alias("feed_bid"),
        gap_pct.alias("gap_pct"),
    )
    return matched.select(
        *PAIR_KEY, "quoted_at", "bid", *comparison_columns, status.alias("status")
    )


def summarize_delivery_delays(ticks: DataFrame) -> DataFrame:
    """Count ticks per pair and month that were redelivered, arrived before their event time, or exceeded each limit."""
    timestamped = ticks.filter("pair IS NOT NULL AND quoted_at IS NOT NULL")
    delivery_counts = timestamped.groupBy("pair", *TICK_ORDER, "received_at").count()
    delay = seconds_between("quoted_at", "received_at")
    return delivery_counts.groupBy(
        "pair", truncate_to_month("quoted_at").alias("month")
    ).agg(
        F.count("*").alias("ticks"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.count_if(delay < 0).alias("early"),
        *[
            F.count_if(delay > seconds).alias(name)
            for name, seconds in DELAY_LIMITS_SECONDS.items()
        ],
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )


def compare_quotes_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily quote against the intraday feed."""
    return reconcile_with_feed(
        read_table(spark, data_dir, "raw_quotes"),
        read_table(spark, data_dir, "quote_ticks"),
    )


def feed_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tick arrival delays, which show how many ticks the streaming jobs exclude as late data."""
    return summarize_delivery_delays(read_table(spark, data_dir, "quote_ticks"))
