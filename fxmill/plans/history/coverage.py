"""Quote coverage: freshness checks, gap detection and backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.pairs import (
    extract_base_currency,
    is_well_formed,
    build_pair,
    extract_quote_currency,
    build_request_path,
)
from fxmill.functions.times import truncate_to_day, weekdays_between
from fxmill.operators.latest import keep_last
from fxmill.plans.models.fact import FRAME_ROWS
from fxmill.sources.published import PublishedTable
from fxmill.sources.quotes import (
    PAIR_KEY,
    PAIR_QUOTE_KEY,
    select_keyed_rows,
    get_priced_quotes,
    with_fields,
)
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import get_closing_ticks
from fxmill.workspace import materialize, new_folder

MAX_LOOKBACK_DAYS = 360


def compute_freshness(
    raw: DataFrame, pairs: DataFrame, max_age_days: int = 4
) -> DataFrame:
    """Compute the age of each listed or quoted pair's latest quote as of the latest load date."""
    pair = F.when(F.isnotnull("quoted_at"), build_pair(*PAIR_KEY)).alias("pair")
    latest_by_pair = materialize(
        with_fields(raw, *PAIR_QUOTE_KEY)
        .groupBy(pair)
        .agg(
            F.max("quoted_at").alias("last_quoted_at"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
    )
    # Include the null-pair group, because its rows may belong to the latest load.
    latest_load_date = latest_by_pair.agg(
        truncate_to_day(F.max("last_inserted_at"))
    ).scalar()
    listed_pairs = pairs.select("pair", F.lit(True).alias("listed")).distinct()
    freshness = listed_pairs.join(
        latest_by_pair.filter("pair IS NOT NULL"), "pair", "full"
    ).fillna({"listed": False})
    freshness = freshness.withColumn(
        "age_days", F.datediff(latest_load_date, truncate_to_day("last_quoted_at"))
    )
    age = F.col("age_days")
    return freshness.withColumn(
        "status",
        F.when(age.isNull(), "never")
        .when(age > max_age_days, "stale")
        .otherwise("fresh"),
    )


def find_quote_gaps(raw: DataFrame) -> DataFrame:
    """Find gaps between a pair's consecutive quote dates that contain at least one weekday."""
    prev_day = F.lag("day").over(Window.partitionBy(*PAIR_KEY).orderBy("day"))
    gaps = (
        _distinct_quote_days(raw)
        .withColumn("gap_start", F.date_add(prev_day, 1))
        .select(
            *PAIR_KEY,
            "gap_start",
            F.date_sub("day", 1).alias("gap_end"),
            F.datediff("day", "gap_start").alias("missing_days"),
            weekdays_between("gap_start", "day").alias("missing_weekdays"),
        )
    )
    return gaps.filter("missing_weekdays > 0")


def build_backfill_requests(
    raw: DataFrame,
    pairs: DataFrame,
    holidays: DataFrame,
    pair_starts: DataFrame,
    history_start: date | None = None,
    max_lookback: int = MAX_LOOKBACK_DAYS,
) -> DataFrame:
    """Build one backfill request per listed pair with missing trading days, covering as many as possible.

    A quote is expected on every weekday that is not a holiday for either currency, from ``history_start`` (default:
    the first load date) through the day before the latest load. Days before a pair's earliest ``first_day`` in
    ``pair_starts`` are excluded. The service looks back at most ``max_lookback`` days; older missing days count as
    ``unreachable_days``, and a pair with only those gets no request. ``lookback`` is in calendar days, so it is long
    enough whether or not the pair trades on weekends.
    """
    first_load_date, as_of_date = raw.agg(
        truncate_to_day(F.min("inserted_at")), truncate_to_day(F.max("inserted_at"))
    ).first()
    start_date = F.lit(history_start or first_load_date).cast("date")
    as_of_date = F.lit(as_of_date).cast("date")
    days = F.when(
        start_date < as_of_date, F.sequence(start_date, F.date_sub(as_of_date, 1))
    )
    listed_pairs = pairs.select("pair").filter(is_well_formed("pair")).distinct()
    listed_pairs = listed_pairs.join(
        pair_starts.groupBy("pair").agg(F.min("first_day").alias("first_day")),
        "pair",
        "left",
    )
    expected = listed_pairs.select(
        "*",
        extract_base_currency("pair").alias("code"),
        extract_quote_currency("pair").alias("codein"),
        F.explode(days).alias("day"),
    )
    expected = expected.filter(
        "weekday(day) < 5 AND (day >= first_day OR first_day IS NULL)"
    )
    missing = expected.join(_distinct_quote_days(raw), [*PAIR_KEY, "day"], "left_anti")
    for currency_col in PAIR_KEY:
        missing = missing.join(
            holidays.selectExpr(f"currency AS {currency_col}", "holiday AS day"),
            [currency_col, "day"],
            "left_anti",
        )

    lookback = F.datediff(as_of_date, "day") + 1
    gap_summary = missing.groupBy("pair").agg(
        F.count("*").alias("missing_days"),
        F.min("day").alias("missing_since"),
        F.count_if(lookback > max_lookback).alias("unreachable_days"),
        F.max(F.when(lookback <= max_lookback, lookback)).alias("lookback"),
    )
    return gap_summary.withColumn(
        "request_path", build_request_path("pair", F.col("lookback"))
    )


def backfill_history(raw: DataFrame, ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each listed pair's last quote per day, falling back to the last tick on days without a quote.

    ``origin`` identifies the source: ``extract`` or ``feed``. Each pair has at most one row per day, so window
    partitions are bounded by the date range.
    """
    quotes = get_priced_quotes(raw).select(
        build_pair(*PAIR_KEY).alias("pair"),
        truncate_to_day("quoted_at").alias("day"),
        "quoted_at",
        "bid",
    )
    closing_ticks = get_closing_ticks(ticks, "tick_id", "quoted_at", "bid").withColumn(
        "is_quote", F.lit(False)
    )
    candidates = closing_ticks.unionByName(
        quotes.withColumn("is_quote", F.lit(True)), allowMissingColumns=True
    )
    daily_closes = keep_last(candidates, ["pair", "day"], ["is_quote", "quoted_at"])
    listed_closes = daily_closes.join(
        pairs.filter(is_well_formed("pair")), "pair", "left_semi"
    )
    pair_window = Window.partitionBy("pair").orderBy("day")
    return listed_closes.select(
        "pair",
        "day",
        F.when(F.col("is_quote"), "extract").otherwise("feed").alias("origin"),
        "tick_id",
        "quoted_at",
        "bid",
        F.lag("bid").over(pair_window).alias("prev_bid"),
        F.avg("bid").over(pair_window.rowsBetween(1 - FRAME_ROWS, 0)).alias("bid_ma7"),
    )


def _distinct_quote_days(raw: DataFrame) -> DataFrame:
    priced_quotes = select_keyed_rows(raw, PAIR_QUOTE_KEY, "bid").filter("bid > 0")
    return priced_quotes.select(
        *PAIR_KEY, truncate_to_day("quoted_at").alias("day")
    ).distinct()


def pair_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each pair's latest quote to detect stalled extracts."""
    return compute_freshness(
        read_table(spark, data_dir, "raw_quotes"),
        read_table(spark, data_dir, "currency_pairs"),
    )


def missing_quote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps that cause previous-day and seven-day metrics to span more time than intended."""
    return find_quote_gaps(read_table(spark, data_dir, "raw_quotes"))


def plan_backfill_requests(
    spark: SparkSession, data_dir: str, history_start: date | None = None
) -> DataFrame:
    """Compute the lookback needed to backfill the gaps in each configured pair's history."""
    table_names = ("raw_quotes", "currency_pairs", "market_holidays", "pair_starts")
    return build_backfill_requests(
        *(read_table(spark, data_dir, name) for name in table_names), history_start
    )


def backfill_history_from_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listed pair's daily history, backfilling days missing from the extracts with the tick feed."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("raw_quotes", "quote_ticks", "currency_pairs")
    )
    return PublishedTable(spark, output_dir or new_folder(spark, "history")).replace(
        backfill_history(*tables)
    )
