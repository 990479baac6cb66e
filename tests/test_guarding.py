"""Tests for blocking runs that would add data test failures to the fact table, and for reinstating withdrawn loads."""

import json
from datetime import datetime

import pytest

from fxmill import cli
from fxmill.plans.ingest.daily import DailyRun, RunResult
from fxmill.plans.ingest.rollback import compute_rollback_impact
from fxmill.plans.models.merge import StoredModels
from fxmill.plans.models.staging import stage
from fxmill.plans.models.warehouse import Warehouse
from fxmill.plans.quality.tallies import IncrementalDataTests
from fxmill.sources.raw_table import RawTable
from tests.support import (
    NEW_YEAR_EPOCH_SECONDS,
    assert_same_rows,
    make_input_df,
    quotes,
    make_raw_row,
)


def test_failing_run_is_not_published_until_withdraw_or_release(
    spark, tmp_path, monkeypatch, capsys
):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    job = DailyRun(spark, landing_dir, output_dir, namespace="guard_test", guarded=True)
    reader = spark.newSession()
    body = json.dumps([{"bid": 7, "timestamp": NEW_YEAR_EPOCH_SECONDS}])
    responses = [
        (i, 1, 1, pair, datetime(2024, 6, 1), 200, body)
        for i, pair in enumerate(["USD-BRL", "X-BRL"])
    ]

    def get_published_codes() -> list[str]:
        return sorted(
            row.currency_code for row in reader.table("guard_test.fact").collect()
        )

    assert job.run(make_input_df(spark, "api_responses", responses)) == RunResult(
        1, held=True
    )
    assert get_published_codes() == []
    new_failures_df = reader.sql(
        "SELECT model, rule, new_failures FROM guard_test.audit WHERE new_failures > 0"
    )
    assert_same_rows(new_failures_df, [("fact", "accepted_values", 1)])

    bad_load_df = spark.table("guard_test.raw_quotes").filter(
        "source_file = 'X-BRL.json'"
    )
    load_args = (
        "--load",
        *bad_load_df.selectExpr("string(inserted_at)", "source_file").first(),
    )
    assert job.withdraw(bad_load_df).passed and get_published_codes() == ["USD"]

    monkeypatch.setattr(cli, "start_session", lambda cores: spark)
    warehouse_args = "--output", output_dir, "--namespace", "guard_test"
    assert (
        cli.main(
            [
                "reinstate",
                "--guard",
                *load_args,
                "--landing",
                landing_dir,
                *warehouse_args,
            ]
        )
        == 1
    )
    assert "new_failures" in capsys.readouterr().out and get_published_codes() == [
        "USD"
    ]
    assert cli.main(["release", "--landing", landing_dir, *warehouse_args]) == 1
    assert (
        get_published_codes() == ["USD", "X"]
        and reader.table("guard_test.quarantine").isEmpty()
    )
    assert [row.status for row in sorted(job.runs.read().collect())] == [
        "held",
        "passed",
        "held",
        "failed",
    ]

    assert cli.main(["impact", *load_args, *warehouse_args]) == 0
    assert "|X-BRL.json|1|1|1|0|" in capsys.readouterr().out.replace(" ", "")


def test_guarded_run_requires_deduplication(spark, tmp_path):
    with pytest.raises(ValueError, match="deduplicated"):
        DailyRun(
            spark,
            str(tmp_path / "landing"),
            str(tmp_path / "out"),
            deduplicate=False,
            guarded=True,
        )


def test_audit_counts_only_new_failures_without_netting_across_months(spark, tmp_path):
    def make_load(load_day: int, *bids: int | None):
        timestamps = NEW_YEAR_EPOCH_SECONDS, NEW_YEAR_EPOCH_SECONDS + 40 * 86400
        rows = [
            make_raw_row(i, load_day, code="GBP", bid=bid, timestamp=timestamps[i])
            for i, bid in enumerate(bids)
        ]
        return make_input_df(spark, "raw_quotes", rows)

    models = StoredModels(spark, str(tmp_path))
    models.merge(make_load(1, None, 6))
    audit = IncrementalDataTests(spark, str(tmp_path / "tallies"), models).audit(
        models.prepare(make_load(2, 5, None))
    )
    assert_same_rows(
        audit.filter(
            "model = 'fact' AND published_failures + pending_failures > 0"
        ).drop("model", "rule"),
        [("bid", 1, 1, 1), ("bid_ma7", 1, 0, 0), ("currency_code", 1, 1, 0)],
    )
    assert_same_rows(models.read().select("bid"), [(None,), (6.0,)])


def test_reinstate_restores_ledger_entry_and_skips_reloaded_files(spark, tmp_path):
    files = [
        (file_id, f"{name}.json", datetime(2024, 6, 1), b"[1, 2]")
        for file_id, name in enumerate("abc")
    ]
    files = make_input_df(spark, "landed_files", files)
    raw = RawTable(spark, str(tmp_path))
    raw.load(files)
    ledger_entry = raw.ledger().filter("source_file = 'a.json'").collect()
    raw.withdraw(raw.rows())
    raw.load(files.filter("file_name = 'b.json'"))

    loads = raw.quarantine().filter("source_file != 'c.json'")
    raw.reinstate(loads)
    version = raw.version()
    raw.reinstate(loads)
    assert raw.version() == version
    assert_same_rows(raw.ledger().filter("source_file = 'a.json'"), ledger_entry)
    assert_same_rows(
        raw.rows().groupBy("source_file").count(), [("a.json", 2), ("b.json", 2)]
    )
    assert_same_rows(
        raw.quarantine().groupBy("source_file").count(), [("b.json", 2), ("c.json", 2)]
    )

    raw.withdraw(loads)
    raw.show_quarantine_as("quarantine_test")
    assert (spark.table("quarantine_test").count(), raw.rows().count()) == (6, 2)


def test_withdraw_then_reinstate_between_runs_is_noop(spark, tmp_path):
    warehouse = Warehouse(spark, None, str(tmp_path))
    first_load = quotes(spark, [0, 1])
    warehouse.raw.adopt(first_load.union(quotes(spark, [1], bid=9, load_day=2)))
    warehouse.store_models()
    warehouse.raw.withdraw(first_load)
    warehouse.raw.reinstate(first_load)
    warehouse.store_models()
    assert [
        warehouse.model(name).count()
        for name in ("raw_quotes", "staging", "quarantine")
    ] == [3, 3, 0]
    assert_same_rows(warehouse.model("fact").select("bid"), [(5.0,), (10.0,)])


def test_rollback_impact_shuffles_at_most_two_rows_per_quote_per_task(spark):
    raw = (
        quotes(spark, [0, 1])
        .union(quotes(spark, [1, 2], bid=9, load_day=2))
        .union(quotes(spark, [0], load_day=3))
    )
    impact = compute_rollback_impact(stage(raw, lineage=True))
    assert (
        "row_number(), 2, Partial"
        in impact._jdf.queryExecution().executedPlan().toString()
    )
    assert [row[2:] for row in sorted(impact.collect())] == [
        (2, 0, 0, 0),
        (2, 2, 1, 1),
        (1, 1, 0, 0),
    ]
