"""Score the probability that a tick's price is wrong, using a classifier trained on analyst labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.prices import finite_or_null
from fxmill.functions.times import truncate_to_day
from fxmill.operators.latest import keep_last
from fxmill.operators.linear_model import INTERCEPT, LinearModel, fit_logistic
from fxmill.operators.lookup import join_summary
from fxmill.plans.quality.prices import with_neighbour_bids
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import distinct_ticks
from fxmill.workspace import materialize, new_folder

DEFAULT_CUTOFF = date(2024, 5, 1)
FEATURES = ("off_median", "off_day", "spike", "off_ask", "unrest")
# The features are only sensitive to log price differences within this range.
SMALLEST_GAP, LARGEST_GAP = 0.005, 0.5
MEDIAN_BAND = 0.001
# Used when the labels have fewer than two classes. Scores 0.5 at about 5% from the local median.
FALLBACK_MODEL = LinearModel({"off_median": 2.0, INTERCEPT: 6.0})


def compute_daily_medians(ticks: DataFrame) -> DataFrame:
    """Return the approximate median bid per pair and day as ``pair, day, day_median``.

    The daily median is robust to bursts of bad prices that dominate a tick's neighbours. Bids are counted in narrow
    log-scale buckets, which bounds the rows per day and makes the median deterministic.
    """
    bucket = F.round(F.log("bid") / MEDIAN_BAND).alias("band")
    bucket_counts = (
        distinct_ticks(ticks)
        .groupBy("pair", truncate_to_day("quoted_at").alias("day"), bucket)
        .count()
    )
    median = F.percentile("band", 0.5, F.col("count"))
    return bucket_counts.groupBy("pair", "day").agg(
        F.exp(median * MEDIAN_BAND).alias("day_median")
    )


def build_tick_features(ticks: DataFrame) -> DataFrame:
    """Build features measuring each valid tick's deviation from nearby prices. No feature depends on the reviews."""

    def log_ratio(price: Column, base: Column | str = "bid") -> Column:
        return F.log(price) - F.log(base)

    def log_magnitude(gap: Column) -> Column:
        return F.log(
            F.least(F.abs(F.coalesce(gap, F.lit(0.0))), F.lit(LARGEST_GAP))
            + SMALLEST_GAP
        )

    prev_bid = F.col("before")[0]
    next_bid = F.col("after")[0]
    prev_gap = log_ratio(prev_bid)
    next_gap = log_ratio(next_bid)
    enriched = with_neighbour_bids(ticks, "ask").withColumn(
        "day", truncate_to_day("quoted_at")
    )
    return join_summary(
        enriched, compute_daily_medians(ticks), ["pair", "day"], spread_by="tick_id"
    ).select(
        "tick_id",
        "pair",
        "day",
        log_magnitude(log_ratio(F.col("day_median"))).alias("off_day"),
        log_magnitude(log_ratio(F.col("local_median"))).alias("off_median"),
        log_magnitude(
            F.when(prev_gap * next_gap > 0, F.least(F.abs(prev_gap), F.abs(next_gap)))
        ).alias("spike"),
        log_magnitude(log_ratio(finite_or_null("ask"))).alias("off_ask"),
        log_magnitude(log_ratio(next_bid, prev_bid)).alias("unrest"),
    )


def train(features: DataFrame, reviews: DataFrame) -> LinearModel:
    """Fit a logistic regression to each tick's latest non-null label."""
    labels = keep_last(
        reviews.filter("is_bad IS NOT NULL"),
        ["tick_id"],
        ["reviewed_at", "review_id"],
        ["is_bad"],
    )
    examples = materialize(features.join(labels, "tick_id"))
    if examples.select("is_bad").distinct().count() < 2:
        return FALLBACK_MODEL
    return fit_logistic(examples, FEATURES, "is_bad")


def score(features: DataFrame, model: LinearModel) -> DataFrame:
    return features.select(
        "tick_id", "pair", (1 / (1 + F.exp(-model.apply()))).alias("score")
    )


def classify_bad_ticks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on the reviewed ticks quoted before ``cutoff``, save the model, and score all later ticks with it."""
    model_dir = output_dir or new_folder(spark, "bad-tick-model")
    features = materialize(
        build_tick_features(read_table(spark, data_dir, "quote_ticks"))
    )
    train(
        features.filter(F.col("day") < cutoff),
        read_table(spark, data_dir, "tick_reviews"),
    ).save(spark, model_dir)
    return score(
        features.filter(F.col("day") >= cutoff), LinearModel.load(spark, model_dir)
    )
