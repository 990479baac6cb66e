"""Tests that the loader preserves every file, file name, file version and raw value."""

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxmill.functions.documents import _split_elements
from fxmill.plans.ingest.extract import extract_and_land, land
from fxmill.plans.ingest.load import load_folder, write_pending_load
from fxmill.sources import landing, listing
from fxmill.sources.arrivals import BATCH_BYTES_SETTING
from fxmill.sources.quotes import LOAD_ORDER, with_fields
from fxmill.sources.raw_table import MAX_LEDGER_FOLDERS, PendingLoad, RawTable
from fxmill.sources.versioned import ConcurrentWriteError
from fxmill.streaming.loads import FileIngest, stream_extracted_files
from tests.support import (
    assert_same_rows,
    make_input_df,
    get_successful_responses,
    read_field,
    settings,
    write_tables,
)

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a"\\],'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("k]", max_size=2), inner, max_size=2),
)


def response(response_id: int, body: str, pair: str = "USD-BRL") -> tuple:
    return (
        response_id,
        response_id,
        1,
        pair,
        datetime(2024, 6, 1, response_id),
        200,
        body,
    )


def loaded(spark, tmp_path) -> RawTable:
    raw = RawTable(spark, str(tmp_path / "raw"))
    load_folder(spark, str(tmp_path / "landing"), raw)
    return raw


def place(tmp_path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_text(text)


@given(
    JSON_VALUES,
    st.sampled_from([None, 2]),
    st.integers(0, 40),
    st.text('[],"1 ', max_size=2),
)
def test_split_elements_matches_json_loads(value, indent, offset, corruption):
    # Synthetic documents, deliberately corrupted to cover malformed JSON.
    text = json.dumps(value, indent=indent)
    text = text[:offset] + corruption + text[offset + 1 :] if corruption else text
    try:
        document = json.loads(text)
    except ValueError:
        assert _split_elements(text) is None
    else:
        expected = document if isinstance(document, list) else [document]
        assert [
            element and json.loads(element) for element in _split_elements(text)
        ] == expected


def test_loads_file_over_128_mib(spark, tmp_path):
    element = json.dumps({"code": "USD", "note": "x" * 100_000})
    place(tmp_path, {"large.json": f"[{','.join([element] * 1400)}]"})
    raw = loaded(spark, tmp_path)
    assert (
        raw.ledger().first().row_count
        == raw.rows().filter("length(raw_data) > 100000").count()
        == 1400
    )


def test_loads_special_file_names_without_collisions(spark, tmp_path):
    names = [
        "_manual.json",
        ".hidden",
        "_old/x.json",
        "a b.json",
        "a%20b.json",
        "a%2Fb",
        "a/b",
        "é/deep/er/[1]*.json",
    ]
    place(tmp_path, {name: json.dumps([name]) for name in [*names, f".{'0' * 32}.tmp"]})
    raw_df = loaded(spark, tmp_path).rows()
    assert_same_rows(
        raw_df.select("source_file", "raw_data"),
        [(name, json.dumps(name)) for name in names],
    )
    assert raw_df.select(*LOAD_ORDER).distinct().count() == len(names)


def test_landing_and_loading_preserve_raw_values(spark, tmp_path):
    quote = f'{{"big":{"7" * 43},"code":1e999,"codein":"BRL","half":"\\ud800","timestamp":-0}}'
    land(
        make_input_df(spark, "api_responses", [response(1, f"[{quote}]")]),
        str(tmp_path / "landing"),
    )
    row = with_fields(loaded(spark, tmp_path).rows(), "code", "epoch").first()
    assert (row.raw_data, row.code, row.epoch) == (quote, None, None)


def test_pairs_with_special_characters_round_trip_as_file_names(spark, tmp_path):
    pairs = ["a/b-BRL", "a%2Fb-BRL", "_x-BRL", ".-."]
    data_dir = write_tables(
        tmp_path,
        api_responses=[response(i, "[{}]", pair) for i, pair in enumerate(pairs)],
    )
    assert_same_rows(
        extract_and_land(spark, data_dir).select("file_name"),
        [(f"{pair}.json",) for pair in pairs],
    )


def test_rereads_only_recently_modified_files(spark, tmp_path):
    place(tmp_path, {"old.json": "[1]", "new.json": "[2]"})
    os.utime(tmp_path / "landing/old.json", (1e9, 1e9))
    os.utime(tmp_path / "landing/new.json", (4e9, 4e9))
    reread_df = landing.read_files(
        spark, str(tmp_path / "landing"), except_ids=loaded(spark, tmp_path).entries()
    )
    assert_same_rows(reread_df.select("file_name"), [("new.json",)])


def test_second_commit_of_concurrent_loads_fails(spark, tmp_path):
    place(tmp_path, {"a.json": "[1]"})
    raw = RawTable(spark, str(tmp_path / "raw"))
    pending_load = write_pending_load(spark, str(tmp_path / "landing"), raw)
    loaded(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError):
        raw.record(pending_load)
    assert raw.rows().count() == raw.ledger().count() == 1


def test_stream_ingests_each_file_version_exactly_once(spark, tmp_path):
    folder = str(tmp_path / "landing")
    job = FileIngest(spark, str(tmp_path / "job"))
    for bids in ([1], [2, 3, 1]):
        for bid in bids:
            land(
                make_input_df(
                    spark, "api_responses", [response(bid, json.dumps([{"bid": bid}]))]
                ),
                folder,
            )
        place(tmp_path, {"empty.json": ""})
        job.catch_up(landing.stream_files(spark, folder))
    versions_df = with_fields(job.read(), "bid").select("source_file", "bid")
    assert_same_rows(versions_df, [("USD-BRL.json", bid) for bid in (1.0, 2.0, 3.0)])
    assert_same_rows(job.raw.malformed_files().select("source_file"), [("empty.json",)])
    assert loaded(spark, tmp_path).entries().count() == 2


def test_stream_extracted_files_loads_each_new_version(spark, data_dir):
    seen, expected = [], []
    for row in get_successful_responses(data_dir):
        if (row["pair"], row["quotes"]) not in seen:
            seen.append((row["pair"], row["quotes"]))
            for position, quote in enumerate(row["quotes"]):
                fields = (
                    read_field(quote, key)
                    for key in ("code", "codein", "bid", "timestamp")
                )
                expected.append(
                    (f"{row['pair']}.json", row["response_id"], position, *fields)
                )
    assert_same_rows(stream_extracted_files(spark, data_dir), expected)


def test_negative_zero_timestamp_is_invalid_only_at_top_level(spark):
    expected_epochs = {
        '{"timestamp":0,"venue":{"timestamp":-0.5}}': 0,
        '{"note":"\\"timestamp\\": -0","timestamp":"0","tags":[{"timestamp":-0}]}': 0,
        '{"venue":{"timestamp":0},"timestamp" : -0}': None,
        '{"time\\u0073tamp":-0}': None,
    }
    raw_df = spark.createDataFrame(
        [(text,) for text in expected_epochs], "raw_data STRING"
    )
    assert dict(with_fields(raw_df, "epoch").collect()) == expected_epochs


def test_ledger_file_count_stays_bounded_after_200_loads(spark, tmp_path):
    place(tmp_path, {"a.json": "[1]"})
    raw = loaded(spark, tmp_path)
    for i in range(200):
        ledger_dir = Path(raw.begin(), "ledger")
        ledger_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"source_file": [f"{i}.json"], "row_count": [0]}),
            ledger_dir / "entries.parquet",
        )
        raw.record(PendingLoad(str(ledger_dir.parent), files=1, malformed=0))
    assert len(raw.entries().inputFiles()) <= MAX_LEDGER_FOLDERS

    place(tmp_path, {"b.json": "[2]"})
    assert_same_rows(
        loaded(spark, tmp_path).rows().select("raw_data"), [("1",), ("2",)]
    )
    assert raw.ledger().count() == 202


@pytest.mark.parametrize(
    "list_pages", [listing._list_mounted_files, listing._list_remote_files]
)
def test_paginated_listing_returns_all_non_excluded_files(
    spark, tmp_path, monkeypatch, list_pages
):
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 7)
    files = {f"{'deep/er/' * (i % 2)}{i}.json": "x" * i for i in range(30)}
    place(tmp_path, files | {"skipped/a.json": ""})
    listing_df = list_pages(spark, f"file:{tmp_path}/landing", "skipped").select(
        "file_name", "size"
    )
    assert_same_rows(listing_df, [(name, len(text)) for name, text in files.items()])


def test_files_are_balanced_across_tasks_by_size(spark, tmp_path):
    place(
        tmp_path,
        {f"{i}.json": " " * (30_000 if i % 8 == 0 else 10) for i in range(160)},
    )
    with settings(spark, {listing.TASK_BYTES_SETTING: "50000"}):
        files_df = landing.read_files(spark, str(tmp_path / "landing"))
        task_stats = (
            files_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum(F.length("file_bytes")))
            .collect()
        )
    assert (
        sum(count for _, count, _ in task_stats) == 160
        and max(size for *_, size in task_stats) < 50_000 + 30_000
    )


def test_version_backlog_is_processed_in_order_across_batches(spark, tmp_path):
    folder = str(tmp_path / "landing")
    job = FileIngest(spark, str(tmp_path / "job"))
    landing.enable_journal(spark, folder)
    with settings(
        spark,
        {
            BATCH_BYTES_SETTING: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        land(
            make_input_df(
                spark,
                "api_responses",
                [response(bid, json.dumps([{"bid": bid}])) for bid in range(12)],
            ),
            folder,
        )
        job.catch_up(landing.stream_files(spark, folder))
    assert job.raw.version() == 4
    assert [
        row.bid for row in with_fields(job.read(), "bid").orderBy(*LOAD_ORDER).collect()
    ] == list(range(12))
