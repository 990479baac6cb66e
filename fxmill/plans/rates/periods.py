"""Daily and period rates from the raw table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.pairs import HOME_CURRENCY, MAJOR_CURRENCIES
from fxmill.sources.published import PublishedTable
from fxmill.sources.quotes import PAIR_KEY, get_daily_rates, get_priced_quotes
from fxmill.sources.tables import read_table
from fxmill.workspace import materialize, new_folder

MAX_RATE_AGE_DAYS = 7
PERIOD_KINDS = ("month", "quarter", "year")


def forward_fill_rates(
    rates: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Forward-fill each daily rate until the pair's next rate, for at most ``max_age_days``."""
    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy(*PAIR_KEY).orderBy("day")), "day"
    )
    intervals = rates.withColumn(
        "last_age", F.least(days_to_next - 1, F.lit(max_age_days))
    )
    exploded = intervals.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), "last_age"))
    )
    return exploded.selectExpr(
        *PAIR_KEY,
        "date_add(day, age_days) AS day",
        "rate",
        "day AS rate_day",
        "age_days",
    )


def filled_rates(
    raw_quotes: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Return daily rates forward-filled across weekends and short outages, up to the latest quoted day."""
    rates = materialize(get_daily_rates(get_priced_quotes(raw_quotes)))
    return forward_fill_rates(rates, max_age_days).filter(
        F.col("day") <= rates.agg(F.max("day")).scalar()
    )


def aggregate_rates_by_period(raw_quotes: DataFrame) -> DataFrame:
    """Compute average, low, high and closing rates per month, quarter and year, weighting quoted days equally."""
    periods = [
        F.struct(
            F.lit(kind).alias("period_kind"), F.trunc("day", kind).alias("period_start")
        )
        for kind in PERIOD_KINDS
    ]
    rates = get_daily_rates(get_priced_quotes(raw_quotes)).select(
        "*", F.inline(F.array(*periods))
    )
    return rates.groupBy(*PAIR_KEY, "period_kind", "period_start").agg(
        F.count("*").alias("rate_days"),
        F.avg("rate").alias("average_rate"),
        F.min("rate").alias("low_rate"),
        F.max("rate").alias("high_rate"),
        F.max_by("rate", "day").alias("closing_rate"),
    )


def compute_cross_rates(
    raw_quotes: DataFrame, quote_currencies: tuple[str, ...] = MAJOR_CURRENCIES
) -> DataFrame:
    """Convert daily home currency rates into each of ``quote_currencies``, using rates at most a week old."""
    rates = materialize(
        get_daily_rates(
            get_priced_quotes(raw_quotes).filter(F.col("codein") == HOME_CURRENCY)
        )
    )
    quote_rates = forward_fill_rates(
        rates.filter(F.col("code").isin(*quote_currencies))
    ).groupBy("day")
    quote_rates = quote_rates.agg(
        *[
            F.max(F.when(F.col("code") == currency, F.col("rate"))).alias(currency)
            for currency in quote_currencies
        ]
    )
    # The lookup has one row per calendar day, so it is small enough to broadcast.
    return rates.join(F.broadcast(quote_rates), "day", "left").select(
        "code",
        "day",
        F.col("rate").alias(f"in_{HOME_CURRENCY.lower()}"),
        *[
            (F.col("rate") / F.col(currency)).alias(f"in_{currency.lower()}")
            for currency in quote_currencies
        ],
    )


def filled_daily_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of forward-filled rates per pair and calendar day."""
    table = PublishedTable(spark, output_dir or new_folder(spark, "filled-rates"))
    return table.replace(filled_rates(read_table(spark, data_dir, "raw_quotes")))


def period_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average and closing rates for each accounting period."""
    return aggregate_rates_by_period(read_table(spark, data_dir, "raw_quotes"))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily rate in BRL, USD, EUR and BTC, with one column per currency."""
    return compute_cross_rates(read_table(spark, data_dir, "raw_quotes"))
