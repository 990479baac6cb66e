"""Streaming jobs that maintain latest rates and aggregates from the tick feed."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.prices import finite_or_null
from fxmill.functions.times import truncate_to_day, truncate_to_hour, hours
from fxmill.operators.lookup import join_summary
from fxmill.sources.tables import SCHEMAS, read_table
from fxmill.sources.ticks import ARRIVAL_ORDER, TICK_ORDER, filter_valid_ticks
from fxmill.sources.versioned import KeyedTable, VersionedTable
from fxmill.streaming.job import StreamingJob
from fxmill.streaming.recent import REDELIVERY_HOURS, RecentKeys
from fxmill.streaming.replay import replay
from fxmill.workspace import materialize

_TICK_TYPE = (
    "STRUCT<quoted_at: TIMESTAMP_NTZ, tick_id: BIGINT, bid: DOUBLE, ask: DOUBLE>"
)


class LatestRates(StreamingJob):
    """Tracks the latest and previous tick for each pair by event time, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"pair STRING, latest {_TICK_TYPE}, previous {_TICK_TYPE}, last_received_at TIMESTAMP_NTZ"
        self._rates = KeyedTable(spark, f"{folder}/rates", schema, ["pair"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ticks(stream_df).select(
            "pair", _tick_struct().alias("tick"), "received_at"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Two stored ticks per pair are sufficient state: older ticks can never re-enter the top two.
        stored_ticks = self._rates.lookup(
            batch_df.select("pair").distinct()
        ).selectExpr(
            "pair",
            "explode(array(latest, previous)) AS tick",
            "last_received_at AS received_at",
        )
        ticks = batch_df.unionByName(stored_ticks)
        latest = ticks.groupBy("pair").agg(
            F.max("tick").alias("latest"),
            F.max("received_at").alias("last_received_at"),
        )
        previous = F.max(F.when(F.col("tick") < F.col("latest"), F.col("tick"))).alias(
            "previous"
        )
        rates = (
            join_summary(ticks, latest, ["pair"], spread_by="tick")
            .groupBy(*latest.columns)
            .agg(previous)
        )
        self._rates.upsert(rates, label)

    def read(self) -> DataFrame:
        return self._rates.read().selectExpr(
            "pair",
            "latest.tick_id",
            "latest.quoted_at",
            "latest.bid",
            "latest.ask",
            "previous.bid AS prev_bid",
            "last_received_at",
        )


class _TickSummary(StreamingJob):
    """Aggregates deduplicated ticks per pair and period. Ticks must be ordered by arrival time.

    A tick is late if it arrives more than ``max_delay_hours`` after its own event time. Unlike a
    watermark, this rule does not depend on other ticks or on batch boundaries. Each batch is aggregated
    separately and merged into the table, so results are current without waiting for windows to close.
    """

    arrival_order = ARRIVAL_ORDER
    max_delay_hours: int
    period: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._summaries = KeyedTable(
            spark, f"{folder}/summaries", self.schema, ["pair", self.period]
        )
        self._counted = RecentKeys(
            spark,
            f"{folder}/counted",
            "tick_id BIGINT, received_at TIMESTAMP_NTZ",
            ["tick_id"],
            "received_at",
        )
        self.late_ticks = VersionedTable(
            spark, f"{folder}/late_ticks", SCHEMAS["quote_ticks"]
        )

    @abstractmethod
    def summarise(self, ticks: DataFrame) -> DataFrame:
        """Return partial aggregates of ``ticks``, possibly several rows per pair and period."""

    @abstractmethod
    def merged_columns(self) -> list[Column]:
        """Return the aggregate expressions that merge partial aggregates."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ticks(stream_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_ticks = materialize(self._counted.unseen(batch_df.distinct()))
        is_late = F.col("received_at") > F.col("quoted_at") + hours(
            self.max_delay_hours
        )
        self.late_ticks.append(new_ticks.filter(is_late), label)

        partial_aggs = self.summarise(new_ticks.filter(~is_late))
        stored_aggs = self._summaries.lookup(
            partial_aggs.select("pair", self.period).distinct(), time=self.period
        )
        combined_aggs = partial_aggs.unionByName(
            stored_aggs.select(partial_aggs.columns)
        )
        self._summaries.upsert(
            combined_aggs.groupBy("pair", self.period).agg(*self.merged_columns()),
            label,
        )
        self._counted.remember(
            new_ticks, F.max("received_at") - hours(REDELIVERY_HOURS), label
        )


class HourlyCandles(_TickSummary):
    """Open, high, low and close bid per pair and clock hour."""

    max_delay_hours = 2
    period = "hour_start"
    schema = (
        f"pair STRING, hour_start TIMESTAMP_NTZ, open {_TICK_TYPE}, close {_TICK_TYPE}, "
        "high_bid DOUBLE, low_bid DOUBLE, ticks BIGINT"
    )

    def summarise(self, ticks: DataFrame) -> DataFrame:
        return ticks.select(
            "pair",
            truncate_to_hour("quoted_at").alias("hour_start"),
            _tick_struct().alias("open"),
            _tick_struct().alias("close"),
            F.col("bid").alias("high_bid"),
            F.col("bid").alias("low_bid"),
            F.lit(1).alias("ticks"),
        )

    def merged_columns(self) -> list[Column]:
        return [
            F.min("open").alias("open"),
            F.max("close").alias("close"),
            *_range_and_count_aggs(),
        ]

    def read(self) -> DataFrame:
        return self._summaries.read().selectExpr(
            "pair",
            "hour_start",
            "open.bid AS open_bid",
            "high_bid",
            "low_bid",
            "close.bid AS close_bid",
            "ticks",
        )


class WeeklyAverage(_TickSummary):
    """Mean, low and high bid per pair over a sliding seven-day window ending on each calendar day."""

    max_delay_hours = 72
    window_days = 7
    period = "end_day"
    schema = "pair STRING, end_day DATE, ticks BIGINT, mean_bid DOUBLE, low_bid DOUBLE, high_bid DOUBLE, total DOUBLE"

    def summarise(self, ticks: DataFrame) -> DataFrame:
        # Pre-aggregate by day so the explode produces seven rows per day rather than per tick.
        daily_aggs = ticks.groupBy(
            "pair", truncate_to_day("quoted_at").alias("day")
        ).agg(
            F.count("*").alias("ticks"),
            F.sum("bid").alias("total"),
            F.min("bid").alias("low_bid"),
            F.max("bid").alias("high_bid"),
        )
        windows = daily_aggs.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(self.window_days - 1)))
        )
        return windows.withColumn("end_day", F.date_add("day", "ahead")).drop(
            "day", "ahead"
        )

    def merged_columns(self) -> list[Column]:
        return [
            F.sum("total").alias("total"),
            (F.sum("total") / F.sum("ticks")).alias("mean_bid"),
            *_range_and_count_aggs(),
        ]

    def read(self) -> DataFrame:
        return self._summaries.read().drop("total")


def _tick_struct() -> Column:
    """Build a tick struct that sorts by event time."""
    return F.struct(*TICK_ORDER, "bid", finite_or_null("ask").alias("ask"))


def _range_and_count_aggs() -> list[Column]:
    return [
        F.max("high_bid").alias("high_bid"),
        F.min("low_bid").alias("low_bid"),
        F.sum("ticks").alias("ticks"),
    ]


def stream_latest_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rate for each pair. Out-of-order ticks never overwrite a newer rate."""
    return replay(
        LatestRates,
        read_table(spark, data_dir, "quote_ticks"),
        "received_at",
        output_dir,
    ).read()


def stream_hourly_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build hourly candles from the feed, quarantining ticks that arrive over two hours late."""
    return replay(
        HourlyCandles,
        read_table(spark, data_dir, "quote_ticks"),
        "received_at",
        output_dir,
    ).read()


def stream_weekly_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain seven-day moving averages, quarantining ticks that arrive over three days late."""
    return replay(
        WeeklyAverage,
        read_table(spark, data_dir, "quote_ticks"),
        "received_at",
        output_dir,
    ).read()
