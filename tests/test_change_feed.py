"""Tests for fact table time travel, the change feed and folder retention for earlier versions."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from fxmill.plans.models.change_feed import ChangeFeed
from fxmill.plans.models.fact import FACT_COLUMNS
from fxmill.plans.models.merge import StoredModels
from fxmill.sources.published import PublishedTable
from tests.support import (
    NEW_YEAR_EPOCH_SECONDS,
    assert_same_rows,
    make_input_df,
    quotes,
    make_raw_row,
)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> tuple[StoredModels, list[list]]:
    """Commit an initial load, corrections and their retraction. Return the models and a fact snapshot per version."""
    models = StoredModels(spark, str(tmp_path_factory.mktemp("history")))
    snapshots = [[]]
    new_ask_df = make_input_df(
        spark,
        "raw_quotes",
        [
            make_raw_row(
                0,
                2,
                code="USD",
                bid=40,
                ask=41,
                timestamp=NEW_YEAR_EPOCH_SECONDS + 86400 * 35,
            )
        ],
    )
    corrections_df = quotes(spark, [40, 100], bid=0, load_day=2).union(new_ask_df)
    for added_df, retracted_df in (
        (quotes(spark, range(100)), None),
        (corrections_df, None),
        (quotes(spark, []), corrections_df),
    ):
        models.commit(models.prepare(added_df, retracted_df))
        snapshots.append(models.read().collect())
    return models, snapshots


def get_input_folders(df) -> set[str]:
    return {str(Path(unquote(urlparse(file).path)).parent) for file in df.inputFiles()}


def test_time_travel_returns_snapshot_of_each_version(history):
    models, snapshots = history
    for version, rows in enumerate(snapshots):
        assert_same_rows(models.fact_at(version), rows)
    for version in (-1, 4):
        with pytest.raises(ValueError, match="version"):
            models.fact_at(version)


def test_version_diff_reads_only_changed_partitions_and_omits_reverted_changes(history):
    changes_df = history[0].fact_changes(1, 3)
    assert {
        folder.split("_")[-2]
        for folder in get_input_folders(changes_df)
        if "/part=" in folder
    } == {"2024-02", "2024-04"}
    assert changes_df.isEmpty()


def test_change_feed_replays_every_version_after_failure(
    spark, history, tmp_path, monkeypatch
):
    models, snapshots = history

    def fail_publish(_):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PublishedTable, "show", fail_publish)
        ChangeFeed(spark, str(tmp_path), models).catch_up()
    ChangeFeed(spark, str(tmp_path), models).catch_up()

    feed_rows = spark.newSession().table(f"{models.namespace}.fact_changes").collect()
    replica = {}
    correction_actions = ["reprice", *["update"] * 7]
    for version, actions in enumerate(
        (
            ["insert"] * 100,
            ["insert", *correction_actions],
            ["delete", *correction_actions],
        ),
        1,
    ):
        changes = [row for row in feed_rows if row.version == version]
        assert sorted(row.action for row in changes) == actions
        for row in changes:
            replica[row.quote_id] = (
                None
                if row.action == "delete"
                else tuple(row[name] for name in FACT_COLUMNS)
            )
        assert set(filter(None, replica.values())) == set(
            map(tuple, snapshots[version])
        )


def test_unused_folders_excludes_retained_versions(history):
    models, _ = history
    required_folders = get_input_folders(models.fact_at(2))
    assert len(required_folders & set(models.unused_folders())) == 2
    assert (
        unused := models.unused_folders(keep_versions=2)
    ) and required_folders.isdisjoint(unused)
    assert models.unused_folders(keep_versions=9) == []
    with pytest.raises(ValueError, match="current"):
        models.unused_folders(keep_versions=0)
