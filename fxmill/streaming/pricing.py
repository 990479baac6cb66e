"""Streaming payment pricing, using the ticks available as of each payment's arrival time."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.times import truncate_to_day, hours
from fxmill.operators.asof import asof_join_as_known
from fxmill.plans.rates.payments import PAYMENT_ORDER, get_unexpired_tick, is_foreign
from fxmill.sources.filesystem import Folder, without_wildcards
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import ARRIVAL_ORDER, TICK_ORDER, get_home_currency_ticks
from fxmill.sources.versioned import StateTable, VersionedTable, read_folders
from fxmill.streaming.job import StreamingJob
from fxmill.streaming.recent import REDELIVERY_HOURS
from fxmill.streaming.replay import replay
from fxmill.workspace import discarding_intermediates, materialize

MAX_TICK_AGE_HOURS = 24
_PAYMENT_COLUMNS = ("currency", *PAYMENT_ORDER, "amount", "received_at")
_TICK_COLUMNS = ("currency", *TICK_ORDER, "bid", "received_at")
_TICK_SCHEMA = "currency STRING, quoted_at TIMESTAMP_NTZ, tick_id BIGINT, bid DOUBLE, received_at TIMESTAMP_NTZ"


def interleave(payments: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union the payment and tick feeds, batch or streaming, into a single input for ``PaymentPricing``."""
    return payments.unionByName(ticks, allowMissingColumns=True)


class PaymentPricing(StreamingJob):
    """Prices each foreign payment exactly once. Each feed must be ordered by arrival time.

    A payment is buffered until the tick feed advances past its arrival time, so its price does not depend on
    which feed is ahead. A payment can be booked long before it arrives, so ticks are stored in a table
    partitioned by day; the watermark of a stream-stream join would drop such a payment.
    """

    arrival_order = ARRIVAL_ORDER

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ticks_path = f"{folder}/ticks"
        state_schema = (
            "currency STRING, booked_at TIMESTAMP_NTZ, payment_id BIGINT, amount DECIMAL(18,4), "
            "received_at TIMESTAMP_NTZ, is_priced BOOLEAN"
        )
        # Pending payments, plus recently priced ones retained to deduplicate redeliveries.
        self._recent = StateTable(spark, f"{folder}/recent_payments", state_schema)
        priced_schema = "payment_id BIGINT, currency STRING, tick_id BIGINT, rate DOUBLE, amount_brl DOUBLE"
        self._priced = VersionedTable(spark, f"{folder}/priced", priced_schema)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        ticks = batch_df.filter("tick_id IS NOT NULL")
        # A retried batch appends its ticks again, which is equivalent to a duplicate delivery.
        ticks_by_day = (
            get_home_currency_ticks(ticks)
            .select(*_TICK_COLUMNS, truncate_to_day("quoted_at").alias("day"))
            .hint("rebalance", "day")
        )
        ticks_by_day.write.mode("append").partitionBy("day").parquet(self._ticks_path)
        incoming_payments = batch_df.filter(is_foreign()).select(
            *_PAYMENT_COLUMNS, F.lit(False).alias("is_priced")
        )
        payments = incoming_payments.unionByName(self._recent.read()).groupBy(
            *_PAYMENT_COLUMNS
        )
        payments = payments.agg(F.bool_or("is_priced").alias("is_priced"))
        has_later_tick = F.col("received_at") < ticks.agg(F.max("received_at")).scalar()
        self._settle(
            payments.withColumn("is_due", F.coalesce(has_later_tick, F.lit(False))),
            label,
        )

    def finish(self) -> None:
        """Price all pending payments. Call this after the tick feed has ended."""
        buffered_payments = self._recent.read().withColumn("is_due", F.lit(True))
        with discarding_intermediates():
            self._settle(
                buffered_payments, f"end of feed after {self._recent.version()}"
            )

    def read(self) -> DataFrame:
        return self._priced.read()

    def _settle(self, payments: DataFrame, label: str) -> None:
        if self._recent.has(label):
            return
        payments = materialize(payments)
        due_payments = payments.filter("is_due AND NOT is_priced").select(
            *_PAYMENT_COLUMNS
        )
        if not due_payments.isEmpty():
            self._priced.append(self._price(due_payments), label)
        updated_state = payments.withColumn(
            "is_priced", F.expr("is_priced OR is_due")
        ).drop("is_due")
        cutoff = payments.agg(F.max("received_at") - hours(REDELIVERY_HOURS)).scalar()
        self._recent.replace(
            updated_state.filter(
                ~F.col("is_priced") | (F.col("received_at") >= cutoff)
            ),
            label,
        )

    def ticks_of(self, days: Iterable[date]) -> DataFrame:
        """Read the stored ticks for the given days, scanning only their partitions."""
        partitions = {f"day={day}" for day in days} & set(
            Folder(self._spark, self._ticks_path).names()
        )
        if not partitions:
            return read_folders(self._spark, [], _TICK_SCHEMA)
        reader = self._spark.read.schema(_TICK_SCHEMA).option(
            "basePath", self._ticks_path
        )
        return reader.parquet(
            *(
                without_wildcards(f"{self._ticks_path}/{partition}")
                for partition in sorted(partitions)
            )
        )

    def _price(self, payments: DataFrame) -> DataFrame:
        lookback_start = F.col("booked_at") - hours(MAX_TICK_AGE_HOURS)
        lookback_days = F.array(
            truncate_to_day(lookback_start), truncate_to_day("booked_at")
        )
        currency_days = payments.select(
            "currency", F.explode(lookback_days).alias("day")
        ).distinct()
        ticks = self.ticks_of(
            day for (day,) in currency_days.select("day").distinct().collect()
        )
        ticks = ticks.withColumn("day", truncate_to_day("quoted_at")).join(
            currency_days, ["currency", "day"], "left_semi"
        )
        matched = asof_join_as_known(
            payments,
            ticks.select(*_TICK_COLUMNS).distinct(),
            ["currency"],
            PAYMENT_ORDER,
            TICK_ORDER,
            "received_at",
        )
        return matched.withColumn(
            "tick", get_unexpired_tick(MAX_TICK_AGE_HOURS)
        ).selectExpr(
            "payment_id",
            "currency",
            "tick.tick_id",
            "tick.bid AS rate",
            "double(amount) * tick.bid AS amount_brl",
        )


def stream_convert_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price foreign payments in arrival order. Ticks that arrive later never trigger repricing."""
    feeds = interleave(
        read_table(spark, data_dir, "foreign_payments"),
        read_table(spark, data_dir, "quote_ticks"),
    )
    job = replay(PaymentPricing, feeds, "received_at", output_dir)
    job.finish()
    return job.read()
