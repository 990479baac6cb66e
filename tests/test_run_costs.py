"""Tests that warehouse runs avoid redundant work."""

import re
from pathlib import Path

from pyspark.sql import DataFrameWriter

from fxmill.plans.models import merge
from fxmill.plans.models.changes import diff_fact_rows, first_rows
from fxmill.plans.models.fact import FACT_KEY, PRICES, deduplicated_fact
from fxmill.plans.models.merge import StoredModels
from fxmill.plans.models.staging import stage
from fxmill.plans.models.warehouse import Warehouse
from fxmill.sources.filesystem import Folder
from tests.support import assert_same_rows, quotes


def test_merge_skips_irrelevant_deliveries(spark, tmp_path, monkeypatch):
    delivery_counts = []
    original_changed_rows = merge.changed_rows

    def changed_rows_spy(stored, deliveries, **kwargs):
        delivery_counts.append(deliveries.count())
        return original_changed_rows(stored, deliveries, **kwargs)

    monkeypatch.setattr(merge, "changed_rows", changed_rows_spy)
    models = StoredModels(spark, str(tmp_path))
    initial_df = quotes(spark, range(20)).union(quotes(spark, [3], bid=7, load_day=5))
    late_df = quotes(spark, [3, 4, 25], bid=9, load_day=3)
    models.merge(initial_df)
    models.merge(late_df)
    assert delivery_counts == [4]
    assert_same_rows(
        models.read(),
        deduplicated_fact(stage(initial_df.union(late_df), lineage=True)).collect(),
    )


def test_restart_publishes_prepared_run_without_rewriting(spark, tmp_path):
    interrupted = Warehouse(spark, None, str(tmp_path))
    interrupted.raw.adopt(quotes(spark, [0, 40]))
    interrupted.prepare()
    prepared_files = set(Path(tmp_path).rglob("*.parquet"))

    restarted = Warehouse(spark, None, str(tmp_path))
    run = restarted.prepare()
    assert_same_rows(
        run.merge.changes.select("bid", "action"), [(5, "insert"), (45, "insert")]
    )
    restarted.publish(run)
    assert set(Path(tmp_path).rglob("*.parquet")) == prepared_files
    assert_same_rows(restarted.model("fact").select("bid"), [(5,), (45,)])


def test_prepared_run_is_invalidated_by_new_load_or_missing_folders(spark, tmp_path):
    warehouse = Warehouse(spark, None, str(tmp_path))
    warehouse.raw.adopt(quotes(spark, [0]))
    warehouse.prepare()
    warehouse.raw.adopt(quotes(spark, [1], load_day=2), "second")
    assert warehouse.prepare().merge.changes.count() == 2
    for folder in warehouse.models.unused_folders():
        Folder(spark, folder).remove()
    warehouse.store_models()
    assert_same_rows(warehouse.model("fact").select("bid"), [(5,), (6,)])


def test_fact_diff_does_not_require_derived_columns(spark):
    old_df, new_df = (
        stage(quotes(spark, days), lineage=True) for days in ([0, 1], [0, 1, 2])
    )
    before_df, after_df = (
        first_rows(df).select(*FACT_KEY, *PRICES, "frame_bids")
        for df in (old_df, new_df)
    )
    inserted_row = deduplicated_fact(new_df).filter("bid = 7").first()
    assert_same_rows(
        diff_fact_rows(before_df, after_df), [(*inserted_row, None, "insert")]
    )


def test_writes_do_not_shuffle_raw_json_or_quote_ids(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_then_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_then_write)
    warehouse = Warehouse(spark, None, str(tmp_path))
    warehouse.raw.adopt(quotes(spark, [0, 40]))
    warehouse.store_models()
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(
        "raw_data|quote_id", " ".join(shuffle_inputs)
    )
    rebuilt_df = deduplicated_fact(stage(quotes(spark, [0, 40]), lineage=True))
    assert_same_rows(warehouse.model("fact"), rebuilt_df.collect())
