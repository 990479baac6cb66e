"""Tests for streaming jobs under arbitrary micro-batch boundaries, mid-batch failures and restarts."""

from collections import defaultdict
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fxmill.plans.models.fact import METRIC_COLUMNS
from fxmill.sources.arrivals import BATCH_BYTES_SETTING
from fxmill.sources.landing import stream_files
from fxmill.sources.tables import read_table
from fxmill.sources.versioned import CommitLog
from fxmill.streaming.alerts import FeedOutages, MoveAlerts, stream_move_alerts
from fxmill.streaming.loads import (
    FactRefresh,
    FileIngest,
    QuoteDeduplication,
    QualityMonitor,
)
from fxmill.streaming.pricing import PaymentPricing, interleave
from fxmill.streaming.rates import HourlyCandles, LatestRates, WeeklyAverage
from fxmill.streaming.replay import Feed, replay
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    query_definition_rows,
    make_input_df,
    query,
    make_raw_row,
    settings,
)

ARRIVAL_ORDER_BY_TABLE = {
    "quote_ticks": "received_at, tick_id",
    "foreign_payments": "received_at",
    "raw_quotes": "inserted_at, source_file, source_pos",
}
DAY_ONE = datetime(2024, 1, 1)


@contextmanager
def stopping_after(commits: int):
    """Fail the running micro-batch immediately after the given number of table commits."""
    original_commit = CommitLog.commit
    completed_commits = []

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        completed_commits.append(True)
        if len(completed_commits) == commits:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, suppress(StreamingQueryException):
        patch.setattr(CommitLog, "commit", commit_then_fail)
        yield


def deliveries(spark, data_dir: str, table: str, in_order: bool = True):
    """Split a table into four batches. With ``in_order``, one boundary splits the largest group of duplicates."""
    rows = query(
        data_dir, f"FROM {table} ORDER BY {ARRIVAL_ORDER_BY_TABLE[table]}"
    ).fetchall()
    duplicate_split_index = (
        max(range(len(rows)), key=lambda i: rows[i : i + 100].count(rows[i])) + 50
    )
    if not in_order:
        Random(2).shuffle(rows)
    boundaries = sorted(
        [0, duplicate_split_index, len(rows) // 7, len(rows) * 5 // 6, len(rows)]
    )
    return [
        make_input_df(spark, table, rows[start:end])
        for start, end in pairwise(boundaries)
    ]


def run_with_restarts(spark, job_type, batches, folder):
    feed = Feed(batches[0], str(folder / "feed"))
    for batch_index, batch_df in enumerate(batches):
        feed.deliver(batch_df)
        with stopping_after(batch_index % 3 + 1):
            job_type(spark, str(folder)).catch_up(feed.stream())
        job = job_type(spark, str(folder))
        job.catch_up(feed.stream())
    return job


def compute_expected_alerts(data_dir: str) -> list[tuple]:
    latest_quoted_at = {}
    anchors = {}
    counts = defaultdict(int)
    alerts = []
    ticks = query_definition_rows(
        data_dir, "distinct_ticks", "received_at, tick_id, pair, quoted_at, bid"
    )
    for _, tick_id, pair, quoted_at, bid in sorted(ticks):
        if quoted_at < latest_quoted_at.get(pair, quoted_at):
            continue
        latest_quoted_at[pair], anchor = quoted_at, anchors.setdefault(pair, bid)
        if bid > anchor * 1.05 or bid < anchor * 0.95:
            anchors[pair], counts[pair] = bid, counts[pair] + 1
            alerts.append(
                (
                    tick_id,
                    pair,
                    quoted_at,
                    bid,
                    "up" if bid > anchor else "down",
                    anchor,
                    counts[pair],
                )
            )
    return alerts


def tick(tick_id: int, pair: str, offset_hours: float, delay_hours: float = 0) -> tuple:
    quoted_at = DAY_ONE + timedelta(hours=offset_hours)
    return tick_id, pair, quoted_at, quoted_at + timedelta(hours=delay_hours), 5.0, 5.1


@pytest.mark.parametrize(
    ("job_type", "table", "in_order", "definition"),
    [
        (QuoteDeduplication, "raw_quotes", True, "first_deliveries"),
        (FactRefresh, "raw_quotes", False, "refreshed_fact"),
        (QualityMonitor, "raw_quotes", False, "failure_counts"),
        (LatestRates, "quote_ticks", False, "latest_rates"),
        (HourlyCandles, "quote_ticks", True, "hourly_candles"),
        (WeeklyAverage, "quote_ticks", True, "weekly_averages"),
        (FeedOutages, "quote_ticks", True, "feed_outages"),
    ],
)
def test_restarts_and_batching_do_not_affect_output(
    spark, awkward_dir, tmp_path, job_type, table, in_order, definition
):
    result_df = run_with_restarts(
        spark, job_type, deliveries(spark, awkward_dir, table, in_order), tmp_path
    ).read()
    if job_type is FactRefresh:
        result_df = result_df.select(*METRIC_COLUMNS)
    assert_matches_definition(result_df, awkward_dir, definition)


def test_alerts_match_sequential_reference_implementation(spark, data_dir):
    assert_same_rows(
        stream_move_alerts(spark, data_dir), compute_expected_alerts(data_dir)
    )


def test_alert_state_persists_across_restarts(spark, awkward_dir, tmp_path):
    job = run_with_restarts(
        spark, MoveAlerts, deliveries(spark, awkward_dir, "quote_ticks"), tmp_path
    )
    assert_same_rows(job.read(), compute_expected_alerts(awkward_dir))


@pytest.mark.parametrize("ahead", ["payments", "ticks"])
def test_prices_do_not_depend_on_which_feed_is_ahead(
    spark, awkward_dir, tmp_path, ahead
):
    payments, ticks = (
        deliveries(spark, awkward_dir, table)
        for table in ("foreign_payments", "quote_ticks")
    )
    if ahead == "payments":
        payments = [*payments, payments[0].limit(0)]
        ticks = [ticks[0].limit(0), *ticks]
    else:
        payments = [payments[0].limit(0), *payments]
        ticks = [*ticks, ticks[0].limit(0)]
    job = run_with_restarts(
        spark, PaymentPricing, list(map(interleave, payments, ticks)), tmp_path
    )
    for _ in range(2):
        job.finish()
    assert_matches_definition(job.read(), awkward_dir, "payments_priced_on_arrival")


def test_ingest_resumes_and_reports_malformed_files(spark, tmp_path):
    first_files = [(1, "a", DAY_ONE, b"[1, 2]"), (2, "b", DAY_ONE, b"[")]
    second_files = [(3, "a", DAY_ONE, b"[1, 2]"), (4, "a", DAY_ONE, b"[3]")]
    batches = [
        make_input_df(spark, "landed_files", files)
        for files in (first_files, second_files)
    ]
    job = run_with_restarts(spark, FileIngest, batches, tmp_path)
    timestamped_df = job.read().filter("inserted_at IS NOT NULL")
    assert_same_rows(
        timestamped_df.select("file_id", "raw_data"), [(1, "1"), (1, "2"), (4, "3")]
    )
    assert_same_rows(job.raw.malformed_files().select("file_id"), [(2,)])


def test_ingest_discovers_new_files_in_landing_folder(spark, tmp_path):
    job = FileIngest(spark, str(tmp_path / "job"))
    for day, text in enumerate(["[1]", "[2, 3]"]):
        (tmp_path / f"landing/day {day}").mkdir(parents=True)
        (tmp_path / f"landing/day {day}/USD-BRL.json").write_text(text)
        job.catch_up(stream_files(spark, str(tmp_path / "landing")))
    expected = [
        ("day 0/USD-BRL.json", "1"),
        ("day 1/USD-BRL.json", "2"),
        ("day 1/USD-BRL.json", "3"),
    ]
    assert_same_rows(job.read().select("source_file", "raw_data"), expected)


def test_deduplication_evicts_expired_keys_from_state(spark, tmp_path):
    old = make_raw_row(code="USD", timestamp=1704067200)
    new = (
        make_raw_row(code="USD", timestamp=1714521600)[0],
        datetime(2024, 5, 1),
        "quotes.json",
        0,
    )
    job = replay(
        QuoteDeduplication,
        make_input_df(spark, "raw_quotes", [old, new]),
        "inserted_at",
        str(tmp_path),
    )
    assert job.read().count() == 2
    assert_same_rows(job.remembered.read(), [("USD", datetime(2024, 5, 1))])


def test_late_ticks_are_deduplicated_into_side_table(spark, tmp_path):
    late_tick = tick(2, "USD-BRL", 0, delay_hours=2.01)
    ticks_df = make_input_df(
        spark,
        "quote_ticks",
        [tick(1, "USD-BRL", 0, delay_hours=2), late_tick, late_tick],
    )
    job = replay(HourlyCandles, ticks_df, "received_at", str(tmp_path))
    assert_same_rows(job.late_ticks.read(), [late_tick])
    assert job.read().first().ticks == 1


def test_ongoing_outage_is_reported_and_closed_when_feed_resumes(spark, tmp_path):
    steps = [
        ([tick(1, "EUR-BRL", 0), tick(2, None, 72)], []),
        ([tick(3, None, 80)], [("EUR-BRL", DAY_ONE, None, 80 * 3600.0)]),
        (
            [tick(4, "EUR-BRL", 96)],
            [("EUR-BRL", DAY_ONE, datetime(2024, 1, 5), 96 * 3600.0)],
        ),
    ]
    feed = Feed(make_input_df(spark, "quote_ticks", []), str(tmp_path / "feed"))
    job = FeedOutages(spark, str(tmp_path))
    streaming_query = job.start(feed.stream())
    try:
        for ticks, expected_outages in steps:
            feed.deliver(make_input_df(spark, "quote_ticks", ticks).coalesce(1))
            streaming_query.processAllAvailable()
            assert_same_rows(job.read(), expected_outages)
    finally:
        streaming_query.stop()


def test_replay_rejects_existing_feed_folder(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    with pytest.raises(FileExistsError):
        replay(
            LatestRates,
            make_input_df(spark, "quote_ticks", []),
            "received_at",
            str(tmp_path),
        )


@pytest.mark.parametrize(
    ("job_type", "table", "definition"),
    [
        (QuoteDeduplication, "raw_quotes", "first_deliveries"),
        (FeedOutages, "quote_ticks", "feed_outages"),
    ],
)
def test_backlog_is_processed_in_bounded_batches(
    spark, sample_dir, tmp_path, job_type, table, definition
):
    input_df = read_table(spark, sample_dir, table)
    job = job_type(spark, str(tmp_path))
    feed = Feed(input_df, str(tmp_path / "feed"), job.arrival_order)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        feed.deliver(input_df)
    max_file_bytes = max(
        file.stat().st_size for file in (tmp_path / "feed").glob("*.parquet")
    )
    with settings(spark, {BATCH_BYTES_SETTING: str(max_file_bytes)}):
        streaming_query = job.start(feed.stream(), availableNow=True)
        streaming_query.awaitTermination()
    assert (
        sum(progress.numInputRows > 0 for progress in streaming_query.recentProgress)
        == 4
    )
    assert_matches_definition(job.read(), sample_dir, definition)
