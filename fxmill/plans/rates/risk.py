"""Value at risk (VaR) by historical simulation: past daily returns applied to current balances."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.nulls import all_not_null
from fxmill.functions.pairs import HOME_CURRENCY
from fxmill.functions.times import truncate_to_day
from fxmill.operators.latest import keep_last
from fxmill.operators.lookup import join_materialized_summary
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import TICK_ORDER, get_home_currency_ticks
from fxmill.workspace import materialize_with_metric

# Target number of rows per task after each balance is exploded into one row per scenario.
REPLAYS_PER_TASK = 2_000_000


def compute_currency_returns(ticks: DataFrame) -> DataFrame:
    """Compute each ``currency``'s latest ``close`` in the home currency and its daily returns.

    ``moves`` is an array of ``(day, change)`` structs, bounded in size by the number of calendar days. Each change
    is relative to the previous available close, regardless of its age.
    """
    ticks_with_day = get_home_currency_ticks(ticks).withColumn(
        "day", truncate_to_day("quoted_at")
    )
    closes = keep_last(ticks_with_day, ["currency", "day"], TICK_ORDER, ["bid"])
    daily_return = (
        F.col("bid") / F.lag("bid").over(Window.partitionBy("currency").orderBy("day"))
        - 1
    )
    return_struct = F.when(F.isnotnull("change"), F.struct("day", "change"))
    by_currency = closes.withColumn("change", daily_return).groupBy("currency")
    return by_currency.agg(
        F.max_by("bid", "day").alias("close"),
        F.collect_list(return_struct).alias("moves"),
    )


def compute_value_at_risk(
    payments: DataFrame, ticks: DataFrame, confidence_pct: int = 95
) -> DataFrame:
    """Compute each account's ``exposure_brl``, ``unpriced`` currency count and one-day VaR (``var_<confidence_pct>``).

    Each day with a return for any currency is a scenario, and missing returns count as 0. VaR is the smallest loss
    among the worst ``100 - confidence_pct`` percent of scenarios, rounded up to a whole number of days. It is
    negative if that scenario is a gain, and null if there are no scenarios.
    """
    if not 0 <= confidence_pct < 100:
        raise ValueError(
            f"The confidence must be from 0 to 99 percent, not {confidence_pct}."
        )
    returns, returns_size = materialize_with_metric(
        compute_currency_returns(ticks), F.zeroifnull(F.sum(F.size("moves") + 1))
    )
    scenario_count = returns.select(F.explode("moves.day")).distinct().count()
    var_rank = math.ceil(scenario_count * (100 - confidence_pct) / 100)

    foreign_payments = payments.filter(
        all_not_null("account_id", "amount") & (F.col("currency") != HOME_CURRENCY)
    )
    balances = foreign_payments.select(
        "payment_id", "account_id", "currency", "amount"
    ).distinct()
    balances = balances.groupBy("account_id", "currency").agg(
        F.sum("amount").cast("double").alias("balance")
    )
    balances, balance_count = materialize_with_metric(balances, F.count("*"))
    # Two primitive arrays use a third of the space of one array of structs.
    returns = returns.selectExpr(
        "currency", "close", "moves.day AS day", "moves.change AS change"
    )
    positions = join_materialized_summary(
        balances, returns, returns_size, ["currency"], "account_id", "left"
    )
    # Size partitions by the exploded row count, which far exceeds the balance count; the aggregations then need no
    # further shuffle. Skew is bounded: an account has at most one balance per currency and one loss per scenario.
    num_partitions = math.ceil(balance_count * (scenario_count + 1) / REPLAYS_PER_TASK)
    positions = positions.repartition(
        max(num_partitions, positions.sparkSession.sparkContext.defaultParallelism),
        "account_id",
    )

    # Prepend a sentinel row with a null day so that each balance is counted once in the account totals.
    position_value = F.zeroifnull(F.col("balance") * F.col("close"))
    is_total = F.isnull("day")
    scenarios = F.array_prepend(
        F.coalesce(F.arrays_zip("day", "change"), F.array()), F.lit(None)
    )
    exploded = positions.select("account_id", "balance", "close", F.inline(scenarios))
    daily_losses = exploded.groupBy("account_id", "day").agg(
        F.sum(-position_value * F.col("change")).alias("loss"),
        F.sum(F.when(is_total, position_value)).alias("exposure"),
        F.count_if(is_total & F.isnull("close")).alias("unpriced"),
    )
    zero_losses = F.array_repeat(
        F.lit(0.0), (scenario_count - F.count("loss")).cast("int")
    )
    sorted_losses = F.sort_array(
        F.concat(F.collect_list("loss"), zero_losses), asc=False
    )
    return daily_losses.groupBy("account_id").agg(
        F.sum("exposure").alias("exposure_brl"),
        F.sum("unpriced").alias("unpriced"),
        F.get(sorted_losses, var_rank - 1).alias(f"var_{confidence_pct}"),
    )


def account_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day VaR of each account's foreign balances in the home currency."""
    return compute_value_at_risk(
        read_table(spark, data_dir, "foreign_payments"),
        read_table(spark, data_dir, "quote_ticks"),
    )
