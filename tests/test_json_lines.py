"""Tests for JSON Lines ingestion: exact line numbers across parallel tasks, and idempotent, atomic loads."""

import json
import math
import os
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fxmill.plans.ingest.bulk import land_bulk_history, land_ticks
from fxmill.plans.ingest.load import load_folder
from fxmill.sources import json_lines
from fxmill.sources.json_lines import read_lines_in_range, write_line_rows
from fxmill.sources.landing import list_landed_files
from fxmill.sources.listing import TASK_BYTES_SETTING
from fxmill.sources.raw_table import RawTable
from tests.support import assert_same_rows, make_input_df, settings, write_tables

START = datetime(2024, 1, 1)


def ticks(spark, count: int):
    rows = [
        (tick_id, "USD-BRL", START + timedelta(seconds=tick_id // 3), START, 5.0, 5.1)
        for tick_id in range(count)
    ]
    return make_input_df(spark, "quote_ticks", rows)


def loaded(spark, tmp_path) -> RawTable:
    raw = RawTable(spark, str(tmp_path / "raw"))
    load_folder(spark, str(tmp_path / "landing"), raw)
    return raw


@given(st.text("a\n", max_size=30), st.integers(1, 8))
def test_every_line_belongs_to_exactly_one_split(text, split_size):
    content, actual = text.encode(), []
    for start in range(0, len(content), split_size):
        offsets, lines = read_lines_in_range(
            pa.BufferReader(content), start, min(split_size, len(content) - start)
        )
        actual += zip(start + offsets, lines.to_pylist())
    assert [line for _, line in actual] == content.splitlines()
    assert all(content[offset:].partition(b"\n")[0] == line for offset, line in actual)


def test_large_file_is_split_across_tasks_with_exact_positions(spark, tmp_path):
    lines = [
        json.dumps({"n": i, "note": "é" * (i % 90)}, ensure_ascii=False)
        for i in range(3000)
    ]
    lines[1500] = json.dumps({"note": "longer than a split " * 9000})
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/_odd: [name].jsonl").write_text(
        "\n".join(lines), encoding="utf-8"
    )
    with settings(spark, {TASK_BYTES_SETTING: "30000"}):
        raw_df = loaded(spark, tmp_path).rows()
    assert len(raw_df.inputFiles()) > 10
    assert_same_rows(raw_df.select("source_pos", "raw_data"), enumerate(lines))


def test_edge_case_lines_load_and_malformed_line_rejects_only_its_file(spark, tmp_path):
    # Synthetic inputs, including one Latin-1 with CRLF line endings, one truncated, one empty and two multi-part.
    contents = {
        "odd.jsonl": b'{"name": "D\xf3lar"}\r\n\r\nnull\n 7 \n',
        "cut.jsonl": b'{"a": 1}\n{"a":',
        "two.jsonl": b"{} {}\n",
        "empty.jsonl": b"",
        "parts.jsonl/a": b"1\n2",
        "parts.jsonl/b": b"3\n",
        "parts.jsonl/_SUCCESS": b"",
        "parts.jsonl/.a.crc": b"\x00",
        "busy.jsonl/a": b"1\n",
        "busy.jsonl/_temporary/b": b"2\n",
        "plain.json": b"[4]",
    }
    for name, content in contents.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(content)
    raw = loaded(spark, tmp_path)
    expected = [
        ("odd.jsonl", 0, '{"name": "D�lar"}'),
        ("odd.jsonl", 2, None),
        ("odd.jsonl", 3, "7"),
    ]
    expected += [
        ("parts.jsonl", position, text) for position, text in enumerate("123")
    ] + [("plain.json", 0, "4")]
    assert_same_rows(
        raw.rows().select("source_file", "source_pos", "raw_data"), expected
    )
    assert_same_rows(
        raw.malformed_files().select("source_file"), [("cut.jsonl",), ("two.jsonl",)]
    )
    expected_counts = {
        "odd.jsonl": 3,
        "empty.jsonl": 0,
        "parts.jsonl": 3,
        "plain.json": 1,
    }
    assert_same_rows(
        raw.ledger().select("source_file", "row_count"), expected_counts.items()
    )


def test_identical_content_is_not_reloaded_when_split_into_different_parts(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "landing"
    monkeypatch.setattr(json_lines, "LINES_PER_PART", 10)
    land_ticks(ticks(spark, 35), str(folder))
    parts = sorted(folder.glob("USD-BRL.jsonl/part-*"))
    assert [
        json.loads(line)["tick_id"] for part in parts for line in part.open()
    ] == list(range(35))
    uncommitted_raw = RawTable(spark, str(tmp_path / "raw"))
    write_line_rows(list_landed_files(spark, str(folder)), uncommitted_raw)
    assert (
        len(parts),
        uncommitted_raw.rows().count(),
        loaded(spark, tmp_path).rows().count(),
    ) == (4, 0, 35)

    monkeypatch.setattr(json_lines, "LINES_PER_PART", 20)
    land_ticks(ticks(spark, 35), str(folder))
    for file in folder.glob("*/*"):
        os.utime(file, (1e9, 1e9))
    raw = loaded(spark, tmp_path)
    assert (raw.rows().count(), raw.ledger().count()) == (35, 1)
    assert write_line_rows(list_landed_files(spark, str(folder)), raw).files == 0


def test_partially_written_landing_is_not_loaded(spark, tmp_path, monkeypatch):
    original_write = json_lines._write_pieces
    writes = []

    def fail_after_second_write(*args):
        writes.append(original_write(*args))
        if len(writes) == 2:
            raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(json_lines, "_write_pieces", fail_after_second_write)
        land_ticks(ticks(spark, 5), str(tmp_path / "landing"))
    assert loaded(spark, tmp_path).rows().isEmpty()
    land_ticks(ticks(spark, 5), str(tmp_path / "landing"))
    assert loaded(spark, tmp_path).rows().count() == 5


def test_prices_and_pair_names_round_trip_exactly(spark, tmp_path):
    prices = [
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        math.nan,
        -math.inf,
        None,
    ]
    rows = [
        (i, "a/b-%", datetime(1970, 1, 1, 0, 0, 1, 999999), START, bid, 1.0)
        for i, bid in enumerate(prices)
    ]
    rows.append(
        (9, "a/b-%", datetime(1969, 12, 31, 23, 59, 59, 500000), START, 1.0, 1.0)
    )
    actual = (
        land_bulk_history(spark, write_tables(tmp_path, quote_ticks=rows * 2))
        .orderBy("source_pos")
        .collect()
    )
    assert {(row.source_file, row.code, row.codein) for row in actual} == {
        ("a/b-%.jsonl", "a/b", "%")
    }
    assert [repr(row.bid) for row in actual] == list(
        map(repr, [1.0, *prices[:4], None, None, None])
    )
    assert [row.epoch for row in actual] == [None] + [1] * 7
