import json
from datetime import datetime
from functools import partial

import pytest

from fxmill import cli
from fxmill.plans.ingest.responses import ExtractError
from fxmill.sources.service import http_service
from tests.support import assert_same_rows, write_tables


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda cores: spark)


def daily(tmp_path, *source_args: str) -> int:
    return cli.main(
        [
            "daily",
            *source_args,
            "--landing",
            str(tmp_path / "landing"),
            "--output",
            str(tmp_path / "out"),
        ]
    )


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.find_jobs())
    assert all(line.endswith(".") for line in lines)


def test_report_job_rejects_output_option(awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="--save"):
        cli.main(
            ["run", "rate_board", "--data", awkward_dir, "--output", str(tmp_path)]
        )


def test_daily_exits_nonzero_on_data_test_failure(tmp_path):
    response = (
        1,
        1,
        1,
        "GBP-BRL",
        datetime(2024, 6, 1),
        200,
        json.dumps([{"bid": 7, "timestamp": 1}]),
    )
    assert (
        daily(tmp_path, "--data", write_tables(tmp_path, api_responses=[response])) == 1
    )


def test_daily_fetches_major_pairs_from_service(spark, tmp_path, monkeypatch):
    response = 200, json.dumps([{"bid": 7, "timestamp": 1}])
    monkeypatch.setattr(
        cli, "http_service", partial(http_service, get=lambda url: response)
    )
    assert (
        daily(
            tmp_path,
            "--service-url",
            "https://quotes.invalid",
            "--namespace",
            "cli_test",
        )
        == 0
    )
    assert_same_rows(
        spark.table("cli_test.fact").select("currency_code"),
        [("USD",), ("EUR",), ("BTC",)],
    )


def test_withdrawing_bad_load_passes_data_tests_and_leaves_its_partitions_unused(
    spark, tmp_path, capsys
):
    response = (
        1,
        1,
        1,
        "GBP-BRL",
        datetime(2024, 6, 1),
        200,
        json.dumps([{"bid": 7, "timestamp": 1}]),
    )
    daily(
        tmp_path,
        "--data",
        write_tables(tmp_path, api_responses=[response]),
        "--namespace",
        "withdraw_test",
    )
    load_key = spark.sql(
        "SELECT string(inserted_at), source_file FROM withdraw_test.raw_quotes"
    ).first()
    output_args = "--output", str(tmp_path / "out")
    capsys.readouterr()
    assert cli.main(["failures", *output_args]) == 0
    assert "|accepted_values|1970-01-01 |1 " in capsys.readouterr().out
    assert (
        cli.main(
            [
                "withdraw",
                "--load",
                *load_key,
                "--landing",
                "landing",
                "--namespace",
                "withdraw_test",
                *output_args,
            ]
        )
        == 0
    )
    assert spark.table("withdraw_test.fact").isEmpty()
    assert cli.main(["changes", "--namespace", "withdraw_test", *output_args]) == 0
    changes = spark.table("withdraw_test.fact_changes").select("version", "action")
    assert_same_rows(changes, [(1, "insert"), (2, "delete")])

    capsys.readouterr()
    assert (
        cli.main(["unused", "--keep", "2", *output_args]) == 0
        and not capsys.readouterr().out
    )
    assert cli.main(["unused", *output_args]) == 0
    assert sorted(capsys.readouterr().out.split()) == sorted(
        map(str, tmp_path.glob("out/*_parts/run=*/part=*"))
    )


def test_daily_raises_on_persistent_service_errors(tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "http_service", partial(http_service, get=lambda url: (503, ""))
    )
    with pytest.raises(ExtractError, match="503"):
        daily(tmp_path, "--service-url", "https://quotes.invalid")
    assert not (tmp_path / "landing").exists()
