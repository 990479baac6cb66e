"""Conversion of foreign payments and revaluation of balances in the home currency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.nulls import all_not_null
from fxmill.functions.pairs import HOME_CURRENCY
from fxmill.functions.times import hours, truncate_to_month, month_sequence
from fxmill.operators.asof import MATCH, asof_join
from fxmill.operators.latest import keep_last
from fxmill.operators.lookup import join_summary
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import TICK_ORDER, get_home_currency_ticks
from fxmill.workspace import materialize

PAYMENT_ORDER = ("booked_at", "payment_id")


def is_complete() -> Column:
    return all_not_null("currency", "amount", "booked_at")


def is_foreign() -> Column:
    return is_complete() & (F.col("currency") != HOME_CURRENCY)


def get_unexpired_tick(max_age_hours: int) -> Column:
    """Return the tick matched to a payment by the as-of join, or null if it was stale at booking time."""
    return F.when(
        F.col(f"{MATCH}.quoted_at") >= F.col("booked_at") - hours(max_age_hours),
        F.col(MATCH),
    )


def converted(
    payments: DataFrame, ticks: DataFrame, max_age_hours: int = 168
) -> DataFrame:
    """Convert each payment to the home currency using the bid in effect at booking time.

    The status is ``converted``, ``domestic``, ``no_rate`` or ``incomplete``.
    """
    deduped_payments = payments.select("currency", *PAYMENT_ORDER, "amount").distinct()
    bids = (
        get_home_currency_ticks(ticks).select("currency", *TICK_ORDER, "bid").distinct()
    )
    matched = asof_join(deduped_payments, bids, ["currency"], PAYMENT_ORDER, TICK_ORDER)
    matched = matched.withColumn(
        "tick", F.when(is_foreign(), get_unexpired_tick(max_age_hours))
    )
    status = (
        F.when(~is_complete(), "incomplete")
        .when(~is_foreign(), "domestic")
        .when(F.isnull("tick"), "no_rate")
        .otherwise("converted")
    )
    rate = F.when(F.col("status") == "domestic", 1.0).otherwise(F.col("tick.bid"))
    payments_with_rates = matched.withColumn("status", status).withColumn("rate", rate)
    return payments_with_rates.selectExpr(
        "payment_id",
        "currency",
        "status",
        "tick.tick_id",
        "rate",
        "double(amount) * rate AS amount_brl",
    )


def compute_revaluation(payments: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each account's month-end foreign balances, their home currency value and the FX gain."""
    balance_keys = ["account_id", "currency"]
    foreign_payments = (
        payments.filter(is_foreign() & F.isnotnull("account_id"))
        .drop("received_at")
        .distinct()
    )
    flows = materialize(
        foreign_payments.groupBy(
            *balance_keys, truncate_to_month("booked_at").alias("month")
        ).agg(F.sum("amount").alias("flow"))
    )
    last_month = flows.agg(F.max("month")).scalar()

    balance_window = Window.partitionBy(*balance_keys).orderBy("month")
    balances = flows.withColumn(
        "balance", F.sum("flow").over(balance_window).cast("decimal(28,4)")
    )
    balances = _forward_fill_months(balances, balance_keys, last_month).withColumn(
        "opening", F.lag("balance").over(balance_window)
    )

    ticks_with_month = get_home_currency_ticks(ticks).withColumn(
        "month", truncate_to_month("quoted_at")
    )
    closing_rates = keep_last(
        ticks_with_month, ["currency", "month"], TICK_ORDER, ["bid"]
    ).withColumnRenamed("bid", "rate")
    previous_rate = F.lag("rate").over(Window.partitionBy("currency").orderBy("month"))
    rates = _forward_fill_months(closing_rates, ["currency"], last_month).withColumn(
        "opening_rate", previous_rate
    )

    return join_summary(
        balances, rates, ["currency", "month"], spread_by="account_id", how="left"
    ).selectExpr(
        *balance_keys,
        "month",
        "balance",
        "rate",
        "double(balance) * rate AS value_brl",
        "double(opening) * (rate - opening_rate) AS fx_gain",
    )


def _forward_fill_months(
    df: DataFrame, keys: list[str], last_month: Column
) -> DataFrame:
    """Forward-fill missing months for each key through ``last_month``, dropping any later rows."""
    month_before_next = F.add_months(
        F.lead("month").over(Window.partitionBy(*keys).orderBy("month")), -1
    )
    intervals = df.withColumn("before_next", month_before_next).withColumn(
        "until", F.least("before_next", last_month)
    )
    intervals = intervals.filter("month <= until")
    return intervals.withColumn(
        "month", F.explode(month_sequence(F.col("month"), F.col("until")))
    ).select(df.columns)


def convert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment using the latest bid in the seven days up to its booking time."""
    return converted(
        read_table(spark, data_dir, "foreign_payments"),
        read_table(spark, data_dir, "quote_ticks"),
    )


def revalue_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each account's foreign balances at every month end."""
    return compute_revaluation(
        read_table(spark, data_dir, "foreign_payments"),
        read_table(spark, data_dir, "quote_ticks"),
    )
