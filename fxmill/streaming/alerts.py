"""Streaming alerts for large price moves and per-pair feed outages. Ticks must be delivered in arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.times import as_instant, seconds_between
from fxmill.operators.anchors import Deadband, find_band_breaches
from fxmill.operators.windows import with_running_max, with_running_sum
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import ARRIVAL_ORDER, filter_valid_ticks
from fxmill.sources.versioned import KeyedTable, StateTable, VersionedTable
from fxmill.streaming.job import StreamingJob
from fxmill.streaming.replay import replay
from fxmill.workspace import materialize

FIVE_PERCENT_BAND = Deadband(0.95, 1.05)
OUTAGE_THRESHOLD_HOURS = 72


class MoveAlerts(StreamingJob):
    """Emit an alert whenever a pair's bid leaves the band around its last alerted bid (initially its first bid).

    Out-of-order ticks, quoted earlier than one already received, are skipped. Each pair's saved state is added to
    the next micro-batch as a row with a null arrival time, which sorts before all ticks.
    """

    arrival_order = ARRIVAL_ORDER

    def __init__(
        self, spark: SparkSession, folder: str, band: Deadband = FIVE_PERCENT_BAND
    ):
        super().__init__(spark, folder)
        self._band = band
        alerts_schema = (
            "tick_id BIGINT, pair STRING, quoted_at TIMESTAMP_NTZ, bid DOUBLE, side STRING, "
            "anchor_bid DOUBLE, alert_number BIGINT"
        )
        self._alerts = VersionedTable(spark, f"{folder}/alerts", alerts_schema)
        anchors_schema = (
            "pair STRING, quoted_at TIMESTAMP_NTZ, bid DOUBLE, alerts BIGINT"
        )
        self._anchors = KeyedTable(spark, f"{folder}/anchors", anchors_schema, ["pair"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ticks(stream).drop("ask")

    def apply(self, batch: DataFrame, label: str) -> None:
        if self._anchors.has(label):
            return
        saved_state = self._anchors.lookup(batch.select("pair").distinct())
        rows = batch.distinct().unionByName(saved_state, allowMissingColumns=True)
        rows = with_running_max(
            rows, ["pair"], ARRIVAL_ORDER, {"newest": F.col("quoted_at")}
        )
        in_order_rows = materialize(
            rows.filter("newest IS NULL OR quoted_at >= newest").drop("newest")
        )
        pre_alert_state = in_order_rows.groupBy("pair").agg(
            F.max("quoted_at").alias("quoted_at"),
            F.min_by("bid", F.struct(*ARRIVAL_ORDER)).alias("bid"),
            F.coalesce(F.max("alerts"), F.lit(0)).alias("alerts"),
        )

        new_alerts = self._alerts.append(self._alerts_among(in_order_rows), label)
        post_alert_state = new_alerts.selectExpr(
            "pair", "quoted_at", "bid", "alert_number AS alerts"
        )
        anchors = (
            pre_alert_state.unionByName(post_alert_state)
            .groupBy("pair")
            .agg(
                F.max("quoted_at").alias("quoted_at"),
                F.max_by("bid", "alerts").alias("bid"),
                F.max("alerts").alias("alerts"),
            )
        )
        self._anchors.upsert(anchors, label)

    def _alerts_among(self, rows: DataFrame) -> DataFrame:
        breaches = find_band_breaches(
            rows, "pair", ARRIVAL_ORDER, "bid", self._band, probe=rows
        ).withColumn("alerts", F.lit(1))
        saved_counts = rows.filter("received_at IS NULL")
        with_counts = with_running_sum(
            breaches.unionByName(saved_counts, allowMissingColumns=True),
            ["pair"],
            ARRIVAL_ORDER,
            {"earlier_alerts": F.col("alerts")},
        )
        return with_counts.filter("anchor IS NOT NULL").selectExpr(
            "tick_id",
            "pair",
            "quoted_at",
            "bid",
            "if(bid > anchor, 'up', 'down') AS side",
            "anchor AS anchor_bid",
            "earlier_alerts + 1 AS alert_number",
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class FeedOutages(StreamingJob):
    """Detect gaps longer than ``OUTAGE_THRESHOLD_HOURS`` in a pair's ticks, measured by the feed's arrival times.

    An ongoing outage is reported with a null ``resumed_at`` and is closed when ticks resume.
    """

    output_mode = "update"
    arrival_order = ARRIVAL_ORDER

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        outages_schema = "pair STRING, silent_from TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ, silent_seconds DOUBLE"
        self._outages = KeyedTable(
            spark, f"{folder}/outages", outages_schema, ["pair", "silent_from"]
        )
        self._last_seen = StateTable(
            spark, f"{folder}/last_seen", "pair STRING, last TIMESTAMP_NTZ"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # An outage cannot fit inside one window, so only each window's first and last arrival are needed.
        duration = f"{OUTAGE_THRESHOLD_HOURS} hours"
        arrivals = stream.withColumn(
            "arrival", as_instant("received_at")
        ).withWatermark("arrival", duration)
        windows = arrivals.groupBy("pair", F.window("arrival", duration))
        return windows.agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last")
        ).drop("window")

    def apply(self, batch: DataFrame, label: str) -> None:
        # Read the batch back in the job's own session, because AQE is disabled in a stateful stream's session.
        updated_windows = materialize(batch, self._spark)
        if updated_windows.isEmpty():
            return
        spans = updated_windows.unionByName(
            self._last_seen.read().withColumn("first", F.col("last"))
        )
        last_seen = spans.groupBy("pair").agg(F.max("last").alias("last"))

        preceding = (
            Window.partitionBy("pair")
            .orderBy("first", "last")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        closed_gaps = spans.select("pair", F.max("last").over(preceding), "first").toDF(
            "pair", "silent_from", "resumed_at"
        )
        open_gaps = last_seen.withColumnRenamed("last", "silent_from")
        # Ticks with a null pair do not count as activity for any pair, but they still advance the feed time.
        feed_time = spans.agg(F.max("last")).scalar()
        gaps = closed_gaps.unionByName(open_gaps, allowMissingColumns=True).filter(
            "pair IS NOT NULL"
        )
        gap_seconds = seconds_between(
            "silent_from", F.coalesce("resumed_at", feed_time)
        ).cast("double")
        outages = gaps.withColumn("silent_seconds", gap_seconds).filter(
            F.col("silent_seconds") > OUTAGE_THRESHOLD_HOURS * 3600
        )
        self._outages.upsert(outages, label)
        self._last_seen.replace(last_seen, label)

    def read(self) -> DataFrame:
        return self._outages.read()


def stream_move_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a pair has moved five percent since its last alert."""
    return replay(
        MoveAlerts,
        read_table(spark, data_dir, "quote_ticks"),
        "received_at",
        output_dir,
    ).read()


def stream_feed_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect pairs with no ticks for longer than a weekend (``OUTAGE_THRESHOLD_HOURS``)."""
    return replay(
        FeedOutages,
        read_table(spark, data_dir, "quote_ticks"),
        "received_at",
        output_dir,
    ).read()
