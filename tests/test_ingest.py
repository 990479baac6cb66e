import hashlib
import json
from collections import defaultdict
from datetime import datetime

import pytest

from fxmill.plans.ingest import daily
from fxmill.plans.ingest.backlog import BacklogLoader, resume_daily_runs
from fxmill.plans.ingest.extract import land
from fxmill.plans.ingest.fetch import fetch_quotes, fetch_with_retry
from fxmill.plans.ingest.load import (
    audit_landed_files,
    load_folder,
    load_landed_files,
    write_pending_load,
)
from fxmill.plans.ingest.responses import ExtractError, require_run_passed
from fxmill.sources.quotes import LOAD_ORDER, with_fields
from fxmill.sources.raw_table import RawTable
from fxmill.sources.service import http_get, http_service
from fxmill.streaming.loads import stream_file_ingest
from tests.support import (
    assert_same_rows,
    make_input_df,
    parse_file,
    get_successful_responses,
    read_field,
    read_table_rows,
)


def response(
    response_id: int,
    pair: str,
    quotes,
    status: int | None = 200,
    day: int = 1,
    attempt: int = 1,
) -> tuple:
    return (
        response_id,
        day,
        attempt,
        pair,
        datetime(2024, 6, day, 8),
        status,
        json.dumps(quotes, ensure_ascii=False),
    )


def make_daily_quotes(first_day: int, last_day: int) -> list[dict]:
    return [
        {"bid": 5 + day / 100, "timestamp": 1704067200 + 86400 * day}
        for day in range(first_day, last_day + 1)
    ]


def classify_landed_files(data_dir: str, use_ledger: bool = True) -> list[dict]:
    """Classify landed files in arrival order and return each with its hash, parsed records and load verdict."""
    ledger = {
        (row["source_file"], row["content_hash"])
        for row in read_table_rows(data_dir, "load_ledger")
    }
    files = sorted(
        read_table_rows(data_dir, "landed_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    )
    seen = set()
    for file in files:
        file["hash"] = hashlib.sha256(file["file_bytes"]).hexdigest()
        file["records"] = parse_file(file["file_bytes"])
        key = file["file_name"], file["hash"]
        if use_ledger and key in ledger:
            file["verdict"] = "loaded_before"
        elif key in seen:
            file["verdict"] = "unchanged"
        else:
            file["verdict"] = "malformed" if file["records"] is None else "load"
        seen.add(key)
    return files


def test_audit_reports_load_verdict_per_file(spark, data_dir):
    expected = [
        (
            file["file_id"],
            file["file_name"],
            len(file["file_bytes"]),
            file["hash"],
            file["file_bytes"].decode("utf-8", "ignore").encode() == file["file_bytes"],
            None if file["records"] is None else len(file["records"]),
            file["verdict"],
        )
        for file in classify_landed_files(data_dir)
    ]
    assert_same_rows(audit_landed_files(spark, data_dir), expected)


def test_load_appends_new_files_idempotently(spark, data_dir, tmp_path):
    files = classify_landed_files(data_dir)
    keys = ("code", "name", "bid", "timestamp")
    expected = [
        (
            file["file_id"],
            file["file_name"],
            position,
            *(read_field(quote, key) for key in keys),
        )
        for file in files
        if file["verdict"] == "load"
        for position, quote in enumerate(file["records"])
    ]
    for _ in range(2):
        assert_same_rows(load_landed_files(spark, data_dir, str(tmp_path)), expected)

    raw = RawTable(spark, str(tmp_path))
    for verdict, files_df in (
        ("load", raw.ledger()),
        ("malformed", raw.malformed_files()),
    ):
        assert_same_rows(
            files_df.select("file_id"),
            [(file["file_id"],) for file in files if file["verdict"] == verdict],
        )
    assert raw.rows().select(*LOAD_ORDER).distinct().count() == len(expected)


def test_streaming_ingest_loads_each_file_exactly_once(spark, data_dir):
    expected = [
        (
            file["file_name"],
            file["hash"],
            position,
            *(read_field(quote, key) for key in ("code", "bid", "timestamp")),
        )
        for file in classify_landed_files(data_dir, use_ledger=False)
        if file["verdict"] == "load"
        for position, quote in enumerate(file["records"])
    ]
    assert_same_rows(stream_file_ingest(spark, data_dir), expected)


def test_backlog_loads_every_changed_file_once(spark, data_dir):
    latest_responses = {
        (row["requested_at"].date(), row["pair"]): row
        for row in get_successful_responses(data_dir)
    }
    loaded, expected = defaultdict(list), []
    for (day, pair), row in sorted(latest_responses.items()):
        quotes = row["quotes"]
        is_new = quotes not in loaded[pair]
        if is_new:
            loaded[pair].append(quotes)
        expected.append(
            (
                day,
                pair,
                row["response_id"],
                is_new,
                len(quotes) * is_new,
                sum(map(len, loaded[pair])),
            )
        )
    assert_same_rows(resume_daily_runs(spark, data_dir), expected)


def test_backlog_recovers_from_crash_between_write_and_commit(spark, tmp_path):
    response_rows = [
        response(day, "USD-BRL", make_daily_quotes(0, last_day), day=day)
        for day, last_day in ((1, 1), (2, 1), (3, 2))
    ]
    responses = make_input_df(spark, "api_responses", response_rows)
    interrupted = BacklogLoader(responses, str(tmp_path))
    first_day, _, third_day = interrupted.open_days()
    interrupted.run_day(first_day)
    interrupted.write_day(third_day)
    assert interrupted.raw.rows().count() == 2

    restarted = BacklogLoader(responses, str(tmp_path))
    restarted.catch_up()
    restarted.run_day(first_day)
    assert_same_rows(
        restarted.report().drop("run_day", "pair"),
        [(1, True, 2, 2), (2, False, 0, 2), (3, True, 3, 5)],
    )


def test_landing_overwrites_only_extracted_pairs(spark, tmp_path):
    quote = {
        "code": " ",
        "codein": 0,
        "name": "Dólar",
        "venue": {"code": None},
        "tags": [1.5],
    }
    land(
        make_input_df(
            spark,
            "api_responses",
            [response(1, "USD-BRL", [{}]), response(2, "EUR-BRL", [])],
        ),
        str(tmp_path),
    )
    land(
        make_input_df(spark, "api_responses", [response(3, "USD-BRL", [quote])]),
        str(tmp_path),
    )

    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "EUR-BRL.json",
        "USD-BRL.json",
    ]
    assert (tmp_path / "EUR-BRL.json").read_text() == "[]"
    landed_json = (tmp_path / "USD-BRL.json").read_text(encoding="utf-8")
    assert "Dólar" in landed_json
    assert json.loads(landed_json) == [quote | {"codein": "BRL"}]

    land(
        make_input_df(
            spark, "api_responses", [response(4, "USD-BRL", json.loads(landed_json))]
        ),
        str(tmp_path),
    )
    assert (tmp_path / "USD-BRL.json").read_text(encoding="utf-8") == landed_json


def test_fractional_timestamp_remains_invalid_after_landing_and_loading(
    spark, tmp_path
):
    quotes = [
        {"timestamp": value, "name": '"timestamp": 1.0,'}
        for value in (17, 17.0, 17.05, "17.0")
    ]
    land(
        make_input_df(spark, "api_responses", [response(1, "USD-BRL", quotes)]),
        str(tmp_path / "landing"),
    )
    raw = RawTable(spark, str(tmp_path / "raw"))
    load_folder(spark, str(tmp_path / "landing"), raw)

    loaded_rows = with_fields(raw.rows(), "epoch").orderBy("source_pos").collect()
    assert [row.epoch for row in loaded_rows] == [17, None, None, None]
    codes = {"code": "USD", "codein": "BRL"}
    assert [json.loads(row.raw_data) for row in loaded_rows] == [
        quote | codes for quote in quotes
    ]


def test_failed_attempt_writes_no_landing_files(spark, tmp_path):
    land(
        make_input_df(
            spark,
            "api_responses",
            [response(1, "USD-BRL", [{}]), response(2, "EUR-BRL", [], 204)],
        ),
        str(tmp_path),
    )
    assert not list(tmp_path.iterdir())


def test_landing_prevents_path_traversal_via_pair_name(spark, tmp_path):
    land(
        make_input_df(spark, "api_responses", [response(1, "../up-BRL", [{}])]),
        str(tmp_path / "landing"),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


@pytest.mark.parametrize("folder", [None, "", " "])
def test_landing_rejects_missing_or_blank_folder(spark, folder):
    with pytest.raises(ValueError, match="landing folder"):
        land(make_input_df(spark, "api_responses", []), folder)


def test_extract_error_reports_pair_and_status_of_failed_run(spark):
    retried_responses = [
        response(1, "USD-BRL", [], 503),
        response(2, "USD-BRL", [], attempt=2),
    ]
    responses = make_input_df(
        spark,
        "api_responses",
        [*retried_responses, response(3, "EUR-BRL", [], 404, day=2)],
    )
    require_run_passed(responses, 1)
    with pytest.raises(ExtractError, match="EUR-BRL.*404"):
        require_run_passed(responses, 2)
    with pytest.raises(ExtractError, match="no responses"):
        require_run_passed(responses, 3)


def test_load_folder_reads_recursively_and_reloads_only_changed_files(spark, tmp_path):
    folder = tmp_path / "landing [1]"
    (folder / "by hand").mkdir(parents=True)
    # Synthetic files, including one Latin-1 encoded, one truncated and one empty.
    contents = {
        "a.json": b'[{"x": {"y": 1}}, null]',
        "by hand/b+c.txt": b'{"name": "D\xf3lar"}',
        "cut.json": b"[{",
        "e": b"",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    raw = RawTable(spark, str(tmp_path / "raw"))

    write_pending_load(spark, str(folder), raw)
    assert raw.rows().isEmpty()
    load_folder(spark, str(folder), raw)
    (folder / "a.json").write_text("[7]")
    load_folder(spark, str(folder), raw)

    assert raw.rows().orderBy(*LOAD_ORDER).select(
        "source_file", "source_pos", "raw_data"
    ).collect() == [
        ("a.json", 0, '{"x": {"y": 1}}'),
        ("a.json", 1, None),
        ("by hand/b+c.txt", 0, '{"name": "D�lar"}'),
        ("a.json", 0, "7"),
    ]
    assert_same_rows(
        raw.malformed_files().select("source_file"), [("cut.json",), ("e",)]
    )


def test_fetch_uses_injected_service_and_skips_malformed_pairs(spark):
    pairs = make_input_df(
        spark, "currency_pairs", [("USD-BRL", "a"), ("USD-BRL", "b"), ("USDBRL", None)]
    )
    service = http_service(
        "https://quotes.invalid/", get=lambda url: (200, json.dumps(url.split("/")))
    )
    responses = fetch_quotes(pairs, service, lookback=5).select(
        "pair", "valid", "request_path", "status", "elements"
    )
    assert_same_rows(
        responses,
        [
            ("USD-BRL", True, "/json/daily/USD-BRL/5", 200, 7),
            ("USDBRL", False, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("status", "attempts"), [(200, [1]), (500, [1, 2]), (None, [1, 2])]
)
def test_failed_fetch_is_retried_once(spark, status, attempts):
    service = http_service("https://quotes.invalid", get=lambda url: (status, "[]"))
    responses = fetch_with_retry(
        make_input_df(spark, "currency_pairs", [("USD-BRL", None)]), service, run_id=9
    )
    assert_same_rows(
        responses.select("run_id", "attempt", "status"),
        [(9, attempt, status) for attempt in attempts],
    )


def test_http_get_returns_no_status_for_unreachable_service(tmp_path):
    assert http_get((tmp_path / "missing").as_uri()) == (None, None)


def test_overlapping_daily_runs_keep_one_fact_row_per_quote(spark, tmp_path):
    job = daily.DailyRun(spark, str(tmp_path / "landing"), str(tmp_path))
    results = []
    for first_day in (0, 5, 10, 10):
        pairs = enumerate(("USD-BRL", "EUR-BRL", "BTC-BRL"))
        response_rows = [
            response(i, pair, make_daily_quotes(first_day, first_day + 19))
            for i, pair in pairs
        ]
        results.append(
            job.run(make_input_df(spark, "api_responses", response_rows)).passed
        )

    assert [
        job.warehouse.model(name).count() for name in ("raw_quotes", "staging", "fact")
    ] == [180, 180, 90]
    assert results == [True, False, False, False]
    report = job.test_report.read()
    assert report.count() == 12
    assert_same_rows(
        report.filter("NOT passed"), [("staging", "quote_id", "unique", 60, False)]
    )
    assert [row.status for row in job.runs.read().orderBy("ended_at").collect()] == [
        "passed"
    ] + ["failed"] * 3


def test_fact_keeps_duplicates_when_deduplication_is_disabled(spark, tmp_path):
    job = daily.DailyRun(
        spark, str(tmp_path / "landing"), str(tmp_path), deduplicate=False
    )
    result = job.run(
        make_input_df(
            spark,
            "api_responses",
            [response(1, "USD-BRL", make_daily_quotes(0, 1) * 2)],
        )
    )
    assert (job.warehouse.model("fact").count(), result.failed_tests) == (4, 2)


@pytest.mark.parametrize("breaks", [1, 2])
def test_failed_step_is_retried_once_before_aborting_run(
    spark, tmp_path, monkeypatch, breaks
):
    calls = []

    def flaky_load(*args):
        calls.append(args)
        if len(calls) <= breaks:
            raise OSError("storage is away")
        load_folder(*args)

    monkeypatch.setattr(daily, "load_folder", flaky_load)
    job = daily.DailyRun(spark, str(tmp_path / "landing"), str(tmp_path))
    responses = make_input_df(
        spark, "api_responses", [response(1, "USD-BRL", make_daily_quotes(0, 1))]
    )
    if breaks == 1:
        assert job.run(responses).passed
    else:
        with pytest.raises(OSError, match="storage is away"):
            job.run(responses)
        assert not (tmp_path / "fact_parts").exists()
        assert_same_rows(job.runs.read().drop("ended_at"), [("load", "broken")])
    assert len(calls) == 2
