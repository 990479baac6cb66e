from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path
from random import Random
from statistics import fmean
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxmill import workspace
from fxmill.operators import anchors
from fxmill.operators.anchors import Deadband, find_band_breaches
from fxmill.operators.asof import asof_join, asof_join_as_known
from fxmill.operators.chunks import CHUNK, CHUNK_ROWS_SETTING, ChunkedSeries
from fxmill.operators.runs import find_runs
from fxmill.operators.search import first_below, last_at_most
from fxmill.operators.smoothing import with_exponential_average
from fxmill.operators.windows import (
    with_window_columns,
    with_row_number,
    with_running_max,
    with_series_metrics,
)
from fxmill.sources import versioned
from fxmill.sources.versioned import KeyedTable, StateTable, VersionedTable
from tests.support import assert_same_rows, settings

SERIES_SCHEMA = "key STRING, place INT, value DOUBLE"


@pytest.fixture(
    params=["4", "37", "100000"], ids=lambda chunk_size: f"{chunk_size} rows a chunk"
)
def any_chunks(spark, request):
    with settings(spark, {CHUNK_ROWS_SETTING: request.param}):
        yield


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[float]]:
    """Return a random walk with constant runs, a slowly increasing series, a null-key series and many short series."""
    rng = Random(3)
    random_walk = np.cumprod(
        [rng.choice([1, 1, 1, 1, 1.02, 0.98, 1.001]) for _ in range(250)]
    ).tolist()
    short_series = {
        f"k{i}": [rng.choice([1.0, 1.1]) for _ in range(i % 4 + 1)] for i in range(12)
    }
    return {
        "hot": random_walk,
        "climb": [1.002**step for step in range(90)],
        None: [2.0] * 30 + [1.0],
        **short_series,
    }


@pytest.fixture
def rows(spark, series):
    records = [
        (key, pos, value)
        for key, values in series.items()
        for pos, value in enumerate(values)
    ]
    Random(1).shuffle(records)
    return spark.createDataFrame(records, SERIES_SCHEMA)


def flatten_series(series):
    return [
        (key, pos, value, values)
        for key, values in series.items()
        for pos, value in enumerate(values)
    ]


def test_skewed_key_is_split_evenly_across_chunks(spark):
    df = spark.range(200_000).selectExpr(
        "if(id < 150000, 'hot', string(id)) AS key", "id AS place"
    )
    with settings(spark, {CHUNK_ROWS_SETTING: "10000"}):
        chunk_sizes = (
            ChunkedSeries(df, ["key"], ["place"], before=6)
            .partitioned()
            .groupBy(CHUNK)
            .count()
            .collect()
        )
    assert len(chunk_sizes) >= 19
    assert max(size for _, size in chunk_sizes) < 15_000


def test_chunk_assignment_scales_to_thousands_of_chunks(spark):
    df = spark.range(50_000).selectExpr("string(id div 20000) AS key", "id AS place")
    with settings(spark, {CHUNK_ROWS_SETTING: "10"}):
        series = ChunkedSeries(df, ["key"], ["place"])
    assert series.chunk_count == 5000
    assert series.labelled().filter(f"{CHUNK} != place div 10").isEmpty()
    assert series.continuing().count() == 50_000 - 3 * 10


@pytest.mark.usefixtures("any_chunks")
class TestAcrossChunks:
    def test_lag_and_lead(self, rows, series):
        def build_lag_and_lead(window):
            return {
                "back": F.lag("value", 9).over(window),
                "ahead": F.lead("value", 3).over(window),
            }

        expected = [
            (
                key,
                pos,
                value,
                values[pos - 9] if pos >= 9 else None,
                (values[pos + 3 :] or [None])[0],
            )
            for key, pos, value, values in flatten_series(series)
        ]
        assert_same_rows(
            with_window_columns(
                rows, ["key"], ["place"], build_lag_and_lead, before=9, after=3
            ),
            expected,
        )

    def test_series_metrics_with_custom_window_size(self, rows, series):
        expected = [
            (key, pos, fmean(values[: pos + 1][-3:]))
            for key, pos, _, values in flatten_series(series)
        ]
        metrics_df = with_series_metrics(rows, ["key"], ["place"], "value", 3)
        assert_same_rows(metrics_df.select("key", "place", "value_ma3"), expected)

    def test_running_max(self, rows, series):
        expected = [
            (key, pos, value, max(values[:pos], default=None))
            for key, pos, value, values in flatten_series(series)
        ]
        assert_same_rows(
            with_running_max(rows, ["key"], ["place"], {"high": F.col("value")}),
            expected,
        )

    def test_row_number(self, rows):
        assert (
            with_row_number(rows, ["key"], ["place"], "number")
            .filter("number != place + 1")
            .isEmpty()
        )

    def test_runs(self, rows, series):
        expected = []
        for key, values in series.items():
            for value, run in groupby(range(len(values)), values.__getitem__):
                indices = list(run)
                next_index = indices[-1] + 1 if indices[-1] + 1 < len(values) else None
                expected += [
                    (key, value, len(indices), indices[0], indices[-1], next_index)
                ] * (len(indices) >= 2)
        runs = find_runs(rows, ["key"], ["place"], ["value"], min_length=2)
        actual = runs.selectExpr(
            "key",
            "value",
            "length",
            "first.place AS a",
            "last.place AS b",
            "following.place AS c",
        )
        assert_same_rows(actual, expected)

    def test_exponential_average(self, rows, series):
        expected = []
        for key, pos, value, _ in flatten_series(series):
            expected.append(
                (
                    key,
                    pos,
                    value,
                    0.1 * value + 0.9 * expected[-1][-1] if pos else value,
                )
            )
        assert_same_rows(
            with_exponential_average(rows, ["key"], ["place"], "value", 0.1, "average"),
            expected,
        )

    @pytest.mark.parametrize("fan_in", [3, anchors.FAN_IN])
    def test_band_breaches(self, rows, series, monkeypatch, fan_in):
        monkeypatch.setattr(anchors, "FAN_IN", fan_in)
        expected, anchor = [], None
        for key, pos, value, _ in flatten_series(series):
            if pos and not anchor * 0.95 <= value <= anchor * 1.05:
                expected.append((key, pos, value, anchor))
                anchor = value
            elif not pos:
                anchor = value
        assert_same_rows(
            find_band_breaches(rows, "key", ["place"], "value", Deadband(0.95, 1.05)),
            expected,
        )

    @pytest.mark.parametrize("as_known", [False, True])
    def test_asof_join(self, spark, as_known):
        rng = Random(5)

        def make_rows(count: int, keys: str) -> list[tuple]:
            times = [
                datetime(2024, 1, 1) + timedelta(hours=rng.randrange(40))
                for _ in range(count)
            ]
            delays = [
                timedelta(hours=rng.choice([0, 0, 1, 9, 30, -9, -30])) for _ in times
            ]
            return [
                (rng.choice(keys), time, row_id, time + delays[row_id])
                for row_id, time in enumerate(times)
            ]

        events = make_rows(90, "aaabcz")
        readings = make_rows(200, "aaaabcd")
        expected = []
        for key, time, row_id, arrived_at in events:
            prior_readings = [
                row for row in readings if row[0] == key and row[1] <= time
            ]
            candidates = [
                row for row in prior_readings if row[3] <= arrived_at or not as_known
            ]
            expected.append((row_id, max(candidates)[2] if candidates else None))

        schema = "key STRING, at TIMESTAMP_NTZ, number BIGINT, arrived_at TIMESTAMP_NTZ"
        input_dfs = spark.createDataFrame(events, schema), spark.createDataFrame(
            readings, schema
        )
        join_args = (*input_dfs, ["key"], ("at", "number"), ("at", "number"))
        joined_df = (
            asof_join_as_known(*join_args, "arrived_at")
            if as_known
            else asof_join(*join_args)
        )
        assert_same_rows(
            joined_df.selectExpr("number", "match.number AS matched"), expected
        )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9, 100])
def test_array_searches_match_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 20, size)
    positions = rng.integers(0, size + 1, 200)
    limits = rng.integers(-1, 22, 200)
    queries = list(zip(positions, limits))
    expected_first = [
        next((i for i in range(pos, size) if values[i] < limit), size)
        for pos, limit in queries
    ]
    expected_last = [
        max((i for i in range(pos) if values[i] <= limit), default=-1)
        for pos, limit in queries
    ]
    assert first_below(values, positions, limits).tolist() == expected_first
    assert last_at_most(values, positions, limits).tolist() == expected_last


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8, numPartitions=4).selectExpr(
                "if(id = 7, raise_error('disk full'), id) AS id"
            )
        )
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), [(0,), (1,), (2,)])


def test_append_with_same_label_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/rates, new//")
    for start in (0, 5):
        assert_same_rows(
            table.append(spark.range(start, start + 1), "day 1.5/a:b"), [(0,)]
        )
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(0,), (0,)])


def test_state_table_deletes_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    state = StateTable(spark, str(tmp_path))
    for _ in range(3):
        state.replace(state.read().selectExpr("id + 1 AS id"))
    assert_same_rows(state.read(), [(3,)])
    assert len(list((tmp_path / "data").iterdir())) == 2


def test_upserts_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_UNCOMPACTED_COMMITS", 2)
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, step INT", ["id"])
    for step in (0, 1, 2, 3, 1):
        table.upsert(
            spark.range(step, step + 2).withColumn("step", F.lit(step)), f"step {step}"
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert_same_rows(table.lookup(spark.range(2, 4), time="id"), [(2, 2), (3, 3)])


def test_cluster_requires_shared_checkpoint_folder(spark, monkeypatch):
    assert workspace.new_folder(spark, "x").startswith(
        spark.conf.get(workspace.CHECKPOINT_SETTING)
    )
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.fxmill.unsetForTheTest")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        workspace.get_checkpoint_folder(spark)


def test_cleanup_deletes_only_intermediates_created_in_scope(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.discarding_intermediates():
        files = workspace.materialize(outer_df).inputFiles()
    assert not any(Path(urlparse(file).path).exists() for file in files)
    assert outer_df.count() == 3
