"""Tests for incremental warehouse runs and repairs: read/write scope and equivalence to a full rebuild."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fxmill.operators.rules import NOT_NULL, UNIQUE, Rule
from fxmill.plans.ingest.daily import DailyRun, serve_warehouse_daily
from fxmill.plans.ingest.rollback import (
    LoadRollback,
    find_mixed_currency_loads,
    repair_daily_warehouse,
)
from fxmill.plans.models import merge
from fxmill.plans.models.fact import deduplicated_fact
from fxmill.plans.models.merge import StoredModels
from fxmill.plans.models.partitions import PART_ROWS_SETTING, PartStore
from fxmill.plans.models.staging import stage
from fxmill.plans.models.warehouse import Warehouse
from fxmill.plans.quality.suite import check_models
from fxmill.plans.quality.tallies import IncrementalDataTests
from fxmill.sources.tables import read_table
from fxmill.sources.versioned import CommitLog
from tests.support import (
    NEW_YEAR_EPOCH_SECONDS,
    assert_same_rows,
    query_definition_rows,
    make_input_df,
    get_successful_responses,
    query,
    quotes,
    make_raw_row,
    read_field,
    settings,
    write_tables,
)


def count_rows_on_disk(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def response(response_id: int, *quote_payloads: dict) -> tuple:
    return (
        response_id,
        response_id,
        1,
        "USD-BRL",
        datetime(2024, 8, 1),
        200,
        json.dumps(quote_payloads),
    )


def make_loads_df(spark, *load_days: int):
    return make_input_df(
        spark, "raw_quotes", [make_raw_row(load_day=day) for day in load_days]
    ).select("inserted_at", "source_file")


@pytest.fixture
def months_read(monkeypatch) -> set[str]:
    """Record the month of each part passed to ``PartStore.read``."""
    original_read, months = PartStore.read, set()

    def read_spy(self, parts):
        months.update(part.split("_")[1] for part in parts)
        return original_read(self, parts)

    monkeypatch.setattr(PartStore, "read", read_spy)
    return months


def test_correction_rewrites_one_fact_partition_and_redelivery_rewrites_none(
    spark, tmp_path, months_read
):
    models = StoredModels(spark, str(tmp_path))
    models.merge(quotes(spark, range(300)).union(quotes(spark, range(300), "EUR")))
    assert models.merge(quotes(spark, range(300), load_day=2)).isEmpty()
    assert count_rows_on_disk(tmp_path / "fact_parts") == 600

    months_read.clear()
    assert models.merge(quotes(spark, [100], bid=0, load_day=3)).count() == 7
    assert count_rows_on_disk(tmp_path / "fact_parts") == 600 + 30
    assert months_read == {"2024-03", "2024-04", "2024-05"}


def test_epoch_quote_merge_scans_one_month_and_reads_avoid_shuffle(
    spark, tmp_path, months_read, capsys
):
    models = StoredModels(spark, str(tmp_path))
    models.merge(quotes(spark, range(300)))
    assert (
        models.merge(
            make_input_df(
                spark, "raw_quotes", [make_raw_row(code="USD", bid=1, timestamp=0)]
            )
        ).count()
        == 7
    )
    assert months_read == {"2024-01"}
    assert [count_rows_on_disk(Path(folder)) for folder in models.unused_folders()] == [
        31
    ]
    models.read().explain()
    plan = capsys.readouterr().out
    assert " Exchange" not in plan and "dynamicpruning" in plan


def test_late_delivery_does_not_overwrite_newer_noop_redelivery(spark, tmp_path):
    models = StoredModels(spark, str(tmp_path))
    for load_day, bid in ((1, 5), (3, 5), (2, 6)):
        models.merge(quotes(spark, [0], bid=bid, load_day=load_day))
    assert_same_rows(models.read().select("bid"), [(5.0,)])


def test_staging_parts_from_small_merges_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "MAX_STAGING_PARTS", 2)
    models = StoredModels(spark, str(tmp_path))
    loads = [quotes(spark, [0, 40], "EUR").union(quotes(spark, [0]))]
    loads += [
        quotes(spark, [0, load_day], bid=load_day, load_day=load_day)
        for load_day in (3, 2)
    ]
    for load_df in loads:
        models.merge(load_df)
    staged_df = stage(loads[0].union(loads[1]).union(loads[2]), lineage=True)
    assert_same_rows(
        models.partitions.read().select(F.size("staging_parts")), [(1,), (1,), (2,)]
    )
    assert_same_rows(
        models.read("staging"),
        staged_df.select(models.read("staging").columns).collect(),
    )
    assert_same_rows(models.read(), deduplicated_fact(staged_df).collect())


def test_window_frames_spanning_sparse_months_match_full_rebuild(spark, tmp_path):
    rng = Random(4)
    models = StoredModels(spark, str(tmp_path))
    all_quotes_df = quotes(spark, [])
    for load_day, count in enumerate([30, 2, 3], 1):
        usd_df, eur_df = (
            quotes(spark, rng.sample(range(900), count), code, load_day, load_day)
            for code in ("USD", "EUR")
        )
        models.merge(usd_df.union(eur_df))
        all_quotes_df = all_quotes_df.union(usd_df).union(eur_df)
    assert_same_rows(
        models.read(), deduplicated_fact(stage(all_quotes_df, lineage=True)).collect()
    )


@pytest.mark.usefixtures("at_scale")
def test_models_and_data_tests_match_full_rebuild_after_loads_and_rollbacks(
    spark, tmp_path
):
    rng, warehouse, active_loads = Random(9), Warehouse(spark, None, str(tmp_path)), {}
    data_tests = IncrementalDataTests(
        spark, str(tmp_path / "tallies"), warehouse.models
    )

    def make_random_quote() -> dict:
        timestamp = rng.choice(
            [None, 0, *[NEW_YEAR_EPOCH_SECONDS + 86400 * rng.randrange(0, 200, 5)] * 12]
        )
        code = rng.choice(["USD", "USD", "EUR", "GBP", "JPY", None])
        bid = rng.choice([None, None, 5, 6])
        return {
            "code": code,
            "bid": bid,
            "ask": rng.choice([7, 8]),
            "timestamp": timestamp,
        }

    with settings(spark, {PART_ROWS_SETTING: "300"}):
        for load_days, rollback_days in (
            ([1, 2, 3], []),
            ([5, 6], [2, 6]),
            ([2, 4], [1, 5]),
            ([], [2, 3, 4]),
        ):
            active_loads |= {
                day: [
                    make_raw_row(pos, day, **make_random_quote()) for pos in range(40)
                ]
                for day in load_days
            }
            warehouse.raw.adopt(
                make_input_df(
                    spark,
                    "raw_quotes",
                    [row for day in load_days for row in active_loads[day]],
                ),
                None,
            )
            warehouse.raw.withdraw(make_loads_df(spark, *rollback_days))
            warehouse.store_models()

            active_loads = {
                day: rows
                for day, rows in active_loads.items()
                if day not in rollback_days
            }
            remaining_rows = [row for rows in active_loads.values() for row in rows]
            expected_staging_df = stage(
                make_input_df(spark, "raw_quotes", remaining_rows), lineage=True
            )
            fact_df, staging_df = warehouse.model("fact"), warehouse.model("staging")
            assert_same_rows(warehouse.model("raw_quotes").drop("load"), remaining_rows)
            assert_same_rows(
                staging_df, expected_staging_df.select(staging_df.columns).collect()
            )
            assert_same_rows(fact_df, deduplicated_fact(expected_staging_df).collect())
            assert_same_rows(
                data_tests.report(), check_models(staging_df, fact_df).collect()
            )


def test_data_tests_scan_only_changed_partitions_unless_rules_change(
    spark, tmp_path, months_read
):
    models = StoredModels(spark, str(tmp_path))
    data_tests = IncrementalDataTests(spark, str(tmp_path / "tallies"), models)
    models.merge(quotes(spark, range(120)).union(quotes(spark, [0, 40], "GBP")))
    data_tests.report()
    models.merge(quotes(spark, [119, 120], load_day=2))

    months_read.clear()
    failures_df = (
        data_tests.report().filter("NOT passed").select("model", "rule", "failures")
    )
    assert_same_rows(
        failures_df, [("staging", "unique", 1), ("fact", "accepted_values", 1)]
    )
    assert months_read == {"2024-04"}
    stricter_tests = IncrementalDataTests(
        spark, str(tmp_path / "tallies"), models, {"fact": [Rule("ask", NOT_NULL)]}
    )
    assert_same_rows(stricter_tests.report().select("failures"), [(123,)])
    with pytest.raises(ValueError, match="uniqueness"):
        IncrementalDataTests(
            spark, str(tmp_path / "tallies"), models, {"fact": [Rule("bid", UNIQUE)]}
        )


def test_rollback_does_not_read_unaffected_raw_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, None, str(tmp_path))
    warehouse.raw.adopt(quotes(spark, range(100)))
    warehouse.raw.adopt(quotes(spark, [99, 100], bid=0, load_day=2), "wrong")
    warehouse.store_models()
    for file in Path(warehouse.raw.partitions()["0_2024-02"]).glob("*.parquet"):
        file.write_text("made unreadable for the test")
    warehouse.raw.withdraw(make_loads_df(spark, 2))
    warehouse.store_models()
    rebuilt_df = deduplicated_fact(stage(quotes(spark, range(100)), lineage=True))
    assert_same_rows(warehouse.model("fact"), rebuilt_df.collect())


def test_daily_runs_populate_warehouse_namespace_without_copying_history(
    spark, tmp_path
):
    job = DailyRun(
        spark, str(tmp_path / "landing"), str(tmp_path), namespace="daily_test"
    )
    job.raw.adopt(quotes(spark, range(200)))
    for day in (200, 201):
        job.run(
            make_input_df(
                spark,
                "api_responses",
                [
                    response(
                        day,
                        {"bid": 9, "timestamp": NEW_YEAR_EPOCH_SECONDS + 86400 * day},
                    )
                ],
            )
        )

    reader = spark.newSession()
    counts = [
        reader.table(f"daily_test.{name}").count()
        for name in ("raw_quotes", "staging", "fact", "test_report")
    ]
    assert counts == [202, 202, 202, 12]
    assert [
        count_rows_on_disk(tmp_path / f"{name}_parts") for name in ("staging", "fact")
    ] == [202, 202 + 19]

    job.warehouse.set_up(reset=True)
    assert [
        job.warehouse.model(name).count() for name in ("raw_quotes", "staging", "fact")
    ] == [0, 0, 0]
    job.run(make_input_df(spark, "api_responses", []))
    assert [
        reader.table(f"daily_test.{name}").count()
        for name in ("raw_quotes", "staging", "fact")
    ] == [1, 1, 1]


def test_rolled_back_file_is_quarantined_and_can_be_reloaded(spark, tmp_path):
    job = DailyRun(spark, str(tmp_path / "landing"), str(tmp_path))
    job.raw.adopt(quotes(spark, [0]))
    mixed_response = response(
        1,
        {"bid": 9, "timestamp": NEW_YEAR_EPOCH_SECONDS},
        {"code": "GBP", "bid": 1, "timestamp": NEW_YEAR_EPOCH_SECONDS},
    )
    assert not job.run(make_input_df(spark, "api_responses", [mixed_response])).passed

    mixed_loads_df = find_mixed_currency_loads(job.warehouse.model("deliveries"))
    for _ in range(2):
        assert job.withdraw(mixed_loads_df).passed
        assert_same_rows(
            job.warehouse.model("traced_fact").select("bid", "source_file"),
            [(5.0, "quotes.json")],
        )
        assert_same_rows(
            job.warehouse.model("quarantine").select("reason"),
            [("mixed_currencies",)] * 2,
        )
    job.run(make_input_df(spark, "api_responses", []))
    assert_same_rows(job.warehouse.model("fact").select("bid"), [(9.0,), (1.0,)])


def test_interrupted_repair_resumes_without_reloading(spark, tmp_path, monkeypatch):
    mixed_response = response(
        1, {"bid": 9, "timestamp": 0}, {"code": "GBP", "bid": 1, "timestamp": 0}
    )
    data_dir = write_tables(
        tmp_path,
        api_responses=[mixed_response],
        raw_quotes=[make_raw_row(code="USD", bid=5, timestamp=0)],
    )
    original_publish = Warehouse.publish

    def publish_unless_repairing(warehouse, run):
        if warehouse.raw.has_withdrawals():
            raise KeyboardInterrupt("stopped by the test")
        original_publish(warehouse, run)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "publish", publish_unless_repairing)
        repair_daily_warehouse(spark, data_dir, str(tmp_path / "out"), "repair_test")
    assert spark.table("repair_test.fact").count() == 2
    repaired_df = repair_daily_warehouse(
        spark, data_dir, str(tmp_path / "out"), "repair_test"
    )
    assert_same_rows(repaired_df.select("source_file", "bid"), [("quotes.json", 5.0)])
    assert [
        spark.table(f"repair_test.{name}").count()
        for name in ("raw_quotes", "quarantine")
    ] == [1, 2]


def test_readers_see_updated_fact_after_each_daily_run(
    spark, data_dir, sample_dir, tmp_path
):
    latest_quotes = query_definition_rows(
        data_dir, "latest_currency_quotes", "code, quoted_at, bid"
    )
    bids_by_code = defaultdict(dict)
    seen_files = []
    expected = []
    for code, quoted_at, bid in latest_quotes:
        bids_by_code[code][quoted_at] = bid
    responses = get_successful_responses(data_dir)
    for (day,) in query(
        data_dir, "SELECT DISTINCT requested_at::DATE FROM api_responses ORDER BY 1"
    ).fetchall():
        latest_files = {
            f"{row['pair']}.json": row["quotes"]
            for row in responses
            if row["requested_at"].date() == day
        }
        for file in sorted(latest_files.items()):
            for quote in file[1] if file not in seen_files else ():
                code = read_field(quote, "code")
                seconds = read_field(quote, "timestamp")
                if code is not None and seconds is not None:
                    bids_by_code[code][
                        datetime(1970, 1, 1) + timedelta(seconds=seconds)
                    ] = read_field(quote, "bid")
            seen_files.append(file)
        for code, series in bids_by_code.items():
            frame_bids = [
                series[timestamp]
                for timestamp in sorted(series)[-7:]
                if series[timestamp] is not None
            ]
            expected.append(
                (
                    day,
                    code,
                    len(series),
                    max(series),
                    series[max(series)],
                    fmean(frame_bids) if frame_bids else None,
                )
            )
    for _ in range(2):
        assert_same_rows(
            serve_warehouse_daily(spark, data_dir, str(tmp_path)), expected
        )
    if data_dir == sample_dir:
        assert count_rows_on_disk(tmp_path / "fact_parts") < 2 * sum(
            map(len, bids_by_code.values())
        )


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_retry_completes_interrupted_rollback(spark, tmp_path, monkeypatch, commits):
    valid_df = quotes(spark, [0, 1])
    incomplete_df = quotes(spark, [60], load_day=3)
    unrecorded_df = quotes(spark, [1, 2], bid=7, load_day=2)
    ledger_rows = [
        (day, "quotes.json", "", datetime(2024, 2, day), 2) for day in (1, 1, 3)
    ]
    rollback = LoadRollback(spark, str(tmp_path))
    original_commit = CommitLog.commit
    completed_commits = []
    rollback.adopt(
        valid_df.union(unrecorded_df).union(incomplete_df),
        make_input_df(spark, "load_ledger", ledger_rows),
    )

    def commit_then_fail(*args, **kwargs):
        completed_commits.append(original_commit(*args, **kwargs))
        if len(completed_commits) == commits:
            raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "commit", commit_then_fail)
        rollback.run()
    changes_df = rollback.run().select("action", "old_bid", "bid")
    assert_same_rows(
        changes_df,
        [("update", 8.0, 6.0), ("delete", 9.0, None), ("delete", 65.0, None)],
    )
    assert_same_rows(
        rollback.warehouse.model("fact"),
        deduplicated_fact(stage(valid_df, lineage=True)).collect(),
    )
    reasons_df = rollback.warehouse.model("quarantine").select("reason")
    assert_same_rows(reasons_df, [("unrecorded",), ("unrecorded",), ("short",)])
    assert (
        rollback.warehouse.model("raw_quotes").count(),
        rollback.ledger.read().count(),
    ) == (2, 2)
    assert rollback.run().isEmpty()
