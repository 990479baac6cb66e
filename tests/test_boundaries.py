"""Boundary value tests, with expected rows calculated by hand rather than by a reference query."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from fxmill.operators import chunks
from fxmill.plans.history.coverage import (
    backfill_history_from_feed,
    plan_backfill_requests,
)
from fxmill.plans.history.deliveries import month_end_restatements
from fxmill.plans.learning.bad_ticks import classify_bad_ticks
from fxmill.plans.market.trends import max_drawdown
from fxmill.plans.quality.feed import compare_quotes_with_feed
from fxmill.plans.quality.suite import run_declared_rules
from fxmill.plans.rates.intraday import rate_board, time_weighted_rates
from fxmill.plans.rates.payments import convert_payments, revalue_balances
from fxmill.streaming.pricing import PaymentPricing, stream_convert_payments
from tests.support import assert_same_rows, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)


def at(month: int, day: int, hour: int = 0, year: int = 2024) -> datetime:
    return datetime(year, month, day, hour)


def ticks(*timed_bids: tuple[datetime, float], pair: str = "USD-BRL") -> list[tuple]:
    return [
        (tick_id, pair, timestamp, timestamp, bid, bid)
        for tick_id, (timestamp, bid) in enumerate(timed_bids, 1)
    ]


def quote(
    quoted_at: datetime, bid: float, loaded: datetime = at(6, 1), code: str = "USD"
) -> tuple:
    epoch_seconds = int((quoted_at - datetime(1970, 1, 1)).total_seconds())
    return (
        json.dumps(
            {"code": code, "codein": "BRL", "bid": bid, "timestamp": epoch_seconds}
        ),
        loaded,
        code,
        epoch_seconds,
    )


def make_payment(
    payment_id: int, currency: str | None, amount: int, booked_at: datetime
) -> tuple:
    return payment_id, 1, currency, Decimal(amount), booked_at, booked_at


def test_rate_board_uses_boundary_ticks_for_changes_but_excludes_them_from_range(
    spark, tmp_path
):
    feed = ticks(
        (at(3, 1), 20.0),
        (at(3, 1) + ONE_MICROSECOND, 2.0),
        (at(3, 30), 4.0),
        (at(3, 30) + ONE_MICROSECOND, 8.0),
        (at(3, 31), 5.0),
    )
    board_df = rate_board(spark, write_tables(tmp_path, quote_ticks=feed))
    assert_same_rows(
        board_df, [("USD-BRL", at(3, 31), 5.0, 25.0, 150.0, -75.0, 8.0, 2.0)]
    )


def test_revaluation_uses_last_tick_of_month_and_keeps_inactive_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        quote_ticks=ticks(
            (at(2, 1), 4.0), (at(3, 1) - ONE_MICROSECOND, 5.0), (at(3, 1), 7.0)
        ),
        foreign_payments=[make_payment(1, "USD", 10, at(2, 1) - ONE_MICROSECOND)] * 2
        + [make_payment(2, "USD", -4, at(4, 1))],
    )
    assert_same_rows(
        revalue_balances(spark, data_dir).select(
            "month", "balance", "rate", "value_brl", "fx_gain"
        ),
        [
            (date(2024, 1, 1), Decimal("10.0000"), None, None, None),
            (date(2024, 2, 1), Decimal("10.0000"), 5.0, 50.0, None),
            (date(2024, 3, 1), Decimal("10.0000"), 7.0, 70.0, 20.0),
            (date(2024, 4, 1), Decimal("6.0000"), 7.0, 42.0, 0.0),
        ],
    )


def test_time_weighted_rates_expire_bids_after_one_day_and_use_last_bid_per_timestamp(
    spark, tmp_path
):
    feed = ticks(
        (at(1, 1, 12), 99.0), (at(1, 1, 12), 2.0), (at(1, 1, 18), 4.0), (at(1, 5), 6.0)
    )
    assert_same_rows(
        time_weighted_rates(spark, write_tables(tmp_path, quote_ticks=feed)).drop(
            "pair"
        ),
        [
            (date(2024, 1, 1), 43200.0, 3.0),
            (date(2024, 1, 2), 64800.0, 4.0),
            (date(2024, 1, 5), 86400.0, 6.0),
        ],
    )


def test_max_drawdown_picks_earliest_tie_and_recovers_when_bid_equals_peak(
    spark, tmp_path
):
    falling_quotes = [
        quote(at(1, day), bid) for day, bid in enumerate([4, 4, 2, 0, 4, 8, 4], 1)
    ]
    rising_quotes = [quote(at(1, day), day, code="EUR") for day in (1, 2)]
    assert_same_rows(
        max_drawdown(
            spark, write_tables(tmp_path, raw_quotes=falling_quotes + rising_quotes)
        ).drop("codein"),
        [
            ("USD", at(1, 1), 4.0, at(1, 3), 2.0, 50.0, at(1, 5)),
            ("EUR", at(1, 1), 1.0, at(1, 1), 1.0, 0.0, at(1, 2)),
        ],
    )


def test_month_end_cutoff_is_start_of_second_day(spark, tmp_path):
    raw_quotes = [
        quote(at(1, 31), 1, loaded=at(2, 2) - ONE_MICROSECOND),
        quote(at(2, 29), 2, loaded=at(3, 2)),
        quote(at(3, 30), 3, loaded=at(4, 1)),
        quote(at(3, 31), 4, loaded=at(4, 2)),
        quote(at(4, 30), 5, loaded=at(5, 1)),
        quote(at(4, 30), 6, loaded=at(5, 2)),
    ]
    restatements_df = month_end_restatements(
        spark, write_tables(tmp_path, raw_quotes=raw_quotes)
    )
    assert_same_rows(
        restatements_df.select(F.month("month"), "known_bid", "current_bid", "status"),
        [
            (1, 1.0, 1.0, "same"),
            (2, None, 2.0, "unknown"),
            (3, 3.0, 4.0, "late_quote"),
            (4, 5.0, 6.0, "corrected"),
        ],
    )


def test_conversion_rate_is_valid_for_exactly_one_week_from_tick_time(spark, tmp_path):
    booking_times = (
        at(1, 1) - ONE_MICROSECOND,
        at(1, 1),
        at(1, 8),
        at(1, 8) + ONE_MICROSECOND,
    )
    payments = [
        make_payment(payment_id, "USD", -2, booked_at)
        for payment_id, booked_at in enumerate(booking_times)
    ]
    payments += [
        make_payment(4, "BRL", 3, at(1, 1)),
        make_payment(5, None, 3, at(1, 1)),
        make_payment(6, "usd", 3, at(1, 1)),
    ]
    data_dir = write_tables(
        tmp_path,
        quote_ticks=ticks((at(1, 1), 4.0), (at(1, 1), 5.0)),
        foreign_payments=payments,
    )
    assert_same_rows(
        convert_payments(spark, data_dir).select(
            "payment_id", "status", "tick_id", "amount_brl"
        ),
        [
            (0, "no_rate", None, None),
            (1, "converted", 2, -10.0),
            (2, "converted", 2, -10.0),
            (3, "no_rate", None, None),
            (4, "domestic", None, 3.0),
            (5, "incomplete", None, None),
            (6, "no_rate", None, None),
        ],
    )


def test_backfill_covers_unquoted_pairs_ignores_epoch_zero_and_flags_unreachable_gaps(
    spark, tmp_path
):
    start, today = at(1, 2, year=2023), at(1, 8)
    days = [start + timedelta(days=offset) for offset in range((today - start).days)]
    raw_quotes = [
        quote(day, 5, today)
        for day in days
        if day not in (at(1, 3, year=2023), at(1, 1), at(1, 4))
    ]
    raw_quotes += [quote(day, 5, today, "EUR") for day in days[1:]] + [
        quote(datetime(1970, 1, 1), 5, today)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_quotes=raw_quotes,
        currency_pairs=[
            (pair, None) for pair in ("USD-BRL", "EUR-BRL", "XAU-BRL", "no pair")
        ],
        market_holidays=[("BRL", date(2024, 1, 1), None)],
    )
    assert_same_rows(
        plan_backfill_requests(spark, data_dir, history_start=start.date()),
        [
            ("USD-BRL", 2, date(2023, 1, 3), 1, 5, "/json/daily/USD-BRL/5"),
            ("EUR-BRL", 1, date(2023, 1, 2), 1, None, None),
            ("XAU-BRL", 264, date(2023, 1, 2), 10, 358, "/json/daily/XAU-BRL/358"),
        ],
    )


def test_later_extract_replaces_day_backfilled_from_feed(spark, tmp_path):
    for raw_quotes, expected in (
        ([], ("feed", 1, 4.0)),
        ([quote(at(1, 1), 5)], ("extract", None, 5.0)),
    ):
        tables = {
            "raw_quotes": raw_quotes,
            "quote_ticks": ticks((at(1, 1, 23), 4.0)),
            "currency_pairs": [("USD-BRL", None)],
        }
        (tmp_path / expected[0]).mkdir()
        history_df = backfill_history_from_feed(
            spark, write_tables(tmp_path / expected[0], **tables), str(tmp_path / "out")
        )
        assert_same_rows(history_df.select("origin", "tick_id", "bid"), [expected])


def test_feed_comparison_assigns_status_to_every_quote(spark, tmp_path):
    raw_quotes = [
        quote(at(1, 1, hour), bid) for hour, bid in ((0, 4), (1, 4.1), (7, 4.3), (8, 4))
    ]
    comparison_df = compare_quotes_with_feed(
        spark,
        write_tables(
            tmp_path, raw_quotes=raw_quotes, quote_ticks=ticks((at(1, 1, 1), 4.0))
        ),
    )
    assert_same_rows(
        comparison_df.select(F.hour("quoted_at"), "status"),
        [(0, "no_tick"), (1, "agrees"), (7, "differs"), (8, "stale_tick")],
    )


def test_supports_large_number_of_declared_rules(spark, tmp_path):
    rules = [
        (rule_id, "quote_ticks", "pair", "accepted_values", [f"C{rule_id}-BRL"])
        for rule_id in range(10_001)
    ]
    data_dir = write_tables(
        tmp_path,
        quality_rules=rules,
        quote_ticks=ticks((at(1, 1), 4.0), pair="C10000-BRL"),
    )
    assert_same_rows(
        run_declared_rules(spark, data_dir).groupBy("status").count(),
        [("passed", 1), ("failed", 10_000)],
    )


@pytest.mark.parametrize(("before", "after"), [(0, 0), (6, 0), (9, 3)])
def test_distributed_and_single_task_chunk_boundaries_match(spark, before, after):
    sample_df = spark.range(1003).select(
        F.struct((F.col("id") % 997).alias("place")).alias("_position")
    )
    assert chunks._find_boundaries_distributed(
        sample_df, 7, before, after
    ) == chunks._find_boundaries_single_task(sample_df, 7, before, after)


def test_chunk_count_scales_with_row_count_without_cap(spark):
    assert (
        chunks._target_chunk_count(spark, 5 * 10**12) * chunks.DEFAULT_CHUNK_ROWS
        == 5 * 10**12
    )


def test_pricing_reads_only_requested_date_partitions(spark, tmp_path):
    feed = ticks(*((at(1, day), 4.0) for day in range(1, 6)))
    stream_convert_payments(
        spark, write_tables(tmp_path, quote_ticks=feed), str(tmp_path / "job")
    )
    ticks_df = PaymentPricing(spark, str(tmp_path / "job")).ticks_of(
        [date(2024, 1, 2), date(2023, 1, 1)]
    )
    assert ticks_df.count() == len(ticks_df.inputFiles()) == 1


def test_bursts_of_bad_ticks_score_higher_than_good_ticks(spark, tmp_path):
    # Synthetic data: each day has two bursts of 30 ticks priced 10% too high.
    rng, timed_bids, is_bad = Random(0), [], []
    for day in (at(4, 1), at(4, 2), at(5, 1), at(5, 2)):
        for minute in range(400):
            is_bad.append(minute % 200 in range(100, 130))
            timed_bids.append(
                (
                    day + timedelta(minutes=minute),
                    rng.gauss(5, 0.005) * (1.1 if is_bad[-1] else 1),
                )
            )
    reviews = [
        (tick_id, tick_id, at(6, 1), label) for tick_id, label in enumerate(is_bad, 1)
    ]
    scored_rows = classify_bad_ticks(
        spark,
        write_tables(tmp_path, quote_ticks=ticks(*timed_bids), tick_reviews=reviews),
    ).collect()
    bad_scores, good_scores = (
        [row.score for row in scored_rows if is_bad[row.tick_id - 1] == label]
        for label in (True, False)
    )
    assert sum(bad > good for bad in bad_scores for good in good_scores) > 0.9 * len(
        bad_scores
    ) * len(good_scores)
