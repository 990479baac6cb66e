"""Tests for atomic publishing: reader isolation during writes and recovery from a crash at any step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count, groupby
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fxmill.plans.models.staging import stage_quotes
from fxmill.plans.models.warehouse import Warehouse
from fxmill.plans.rates.intraday import daily_candles
from fxmill.sources.filesystem import Folder
from fxmill.sources.published import PublishedTable
from fxmill.sources.versioned import ConcurrentWriteError
from tests.support import assert_matches_definition, quotes


class SimulatedCrash(Exception):
    pass


@contextmanager
def after_each_step(
    action: Callable[[], None], data_too: bool = True
) -> Iterator[None]:
    """Call ``action`` after every commit and catalog change and, if ``data_too`` is set, every write and rename."""

    def add_hook(
        cls: type, method_name: str, is_step: Callable[..., bool] = lambda *_: True
    ) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            result = original_method(self, *args, **kwargs)
            if is_step(*args):
                action()
            return result

        patch.setattr(cls, method_name, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        add_hook(
            SparkSession,
            "sql",
            lambda statement, *_: statement.startswith(
                ("ALTER", "CREATE VIEW", "DROP")
            ),
        )
        add_hook(Folder, "touch")
        if data_too:
            add_hook(Folder, "rename")
            add_hook(DataFrameWriter, "parquet")
        yield


def make_crash_hook(step: int) -> Callable[[], None]:
    step_counter = count(1)

    def crash_at_step() -> None:
        if next(step_counter) == step:
            raise SimulatedCrash

    return crash_at_step


def read_model_totals(reader: SparkSession, warehouse: Warehouse) -> tuple:
    """Return the row count and bid sum of the staging and fact models, querying each separately."""
    model_dfs = (
        reader.table(warehouse.name_of(model)) for model in ("staging", "fact")
    )
    return tuple(
        tuple(df.selectExpr("count(*)", "sum(bid)").first()) for df in model_dfs
    )


def make_populated_warehouse(spark, folder: Path) -> Warehouse:
    warehouse = Warehouse(spark, None, str(folder))
    warehouse.raw.adopt(quotes(spark, [0, 40, 80]))
    warehouse.store_models()
    return warehouse


def load_corrections_and_new_quotes(spark, warehouse: Warehouse) -> None:
    warehouse.raw.adopt(quotes(spark, [0, 80, 120], bid=6, load_day=2), "second")
    warehouse.store_models()


OLD = ((3, 135), (3, 135))
NEW = ((6, 353), (4, 263))


@pytest.mark.parametrize("step", [1, 2, 3])
def test_interrupted_replace_leaves_complete_table(spark, tmp_path, step):
    table = PublishedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(SimulatedCrash), after_each_step(make_crash_hook(step)):
        table.replace(spark.range(2), "second")
    assert spark.newSession().table(table.name).count() == (2 if step == 3 else 1)
    assert PublishedTable(spark, str(tmp_path)).read().count() == (
        1 if step == 1 else 2
    )
    assert (
        table.replace(spark.range(2), "second").count()
        == spark.table(table.name).count()
        == 2
    )


def test_load_and_rollback_are_atomic_for_readers(spark, tmp_path):
    warehouse = make_populated_warehouse(spark, tmp_path)
    reader = spark.newSession()
    model_totals = []
    raw_counts = []
    snapshot_dfs = [
        reader.table(warehouse.name_of(model)) for model in ("staging", "fact")
    ]

    def record_visible_state() -> None:
        model_totals.append(read_model_totals(reader, warehouse))
        raw_counts.append(reader.table(warehouse.name_of("raw_quotes")).count())

    with after_each_step(record_visible_state):
        load_corrections_and_new_quotes(spark, warehouse)
        warehouse.raw.withdraw(quotes(spark, [0], load_day=2))
        warehouse.store_models()
    assert len(model_totals) > 20
    assert [totals for totals, _ in groupby(model_totals)] == [OLD, NEW, OLD]
    assert [row_count for row_count, _ in groupby(raw_counts)] == [3, 6, 3]
    assert [df.count() for df in snapshot_dfs] == [3, 3]


@pytest.mark.parametrize("step", [1, 2, 3, 4])
def test_restart_completes_interrupted_run(spark, tmp_path, step):
    warehouse = make_populated_warehouse(spark, tmp_path)
    snapshot_df = warehouse.model("fact")
    with pytest.raises(SimulatedCrash), after_each_step(
        make_crash_hook(step), data_too=False
    ):
        load_corrections_and_new_quotes(spark, warehouse)
    assert read_model_totals(spark, warehouse) == (OLD if step < 3 else NEW)

    load_corrections_and_new_quotes(spark, Warehouse(spark, None, str(tmp_path)))
    assert (
        read_model_totals(spark, warehouse),
        warehouse.model("raw_quotes").count(),
    ) == (NEW, 6)
    assert sorted(row.bid for row in snapshot_df.collect()) == [5, 45, 85]


def test_second_concurrent_publish_fails(spark, tmp_path):
    warehouse = Warehouse(spark, None, str(tmp_path))
    stale_run = warehouse.prepare()
    make_populated_warehouse(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(stale_run)
    assert read_model_totals(spark, warehouse) == OLD


def test_warehouse_is_readable_from_new_namespace_and_duckdb(spark, tmp_path):
    load_corrections_and_new_quotes(spark, make_populated_warehouse(spark, tmp_path))
    renamed = Warehouse(spark, "renamed_test", str(tmp_path))
    renamed.set_up()
    assert (read_model_totals(spark, renamed), renamed.model("raw_quotes").count()) == (
        NEW,
        6,
    )

    snapshot_dir = max(
        path.name for path in tmp_path.glob("partitions/commits/*.commit")
    ).split(".")[2]
    fact_sql = f"""
        SELECT count(*), sum(bid) FROM '{tmp_path}/fact_parts/*/*/*.parquet' stored
        SEMI JOIN '{tmp_path}/partitions/data/{snapshot_dir}/*.parquet' live
          ON stored.part = live.fact_part AND stored.bucket = live.bucket
    """
    assert duckdb.sql(fact_sql).fetchall() == [NEW[1]]


def test_published_tables_are_plain_parquet_registered_in_catalog(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        candle_count = daily_candles(
            spark, awkward_dir, str(tmp_path / "candles")
        ).count()
    table = PublishedTable(spark, str(tmp_path / "candles"))
    assert (
        table.name.startswith("`candles_")
        and spark.newSession().table(table.name).count() == candle_count
    )
    assert duckdb.sql(
        f"SELECT count(*) FROM '{table.folders()[0]}/*.parquet'"
    ).fetchall() == [(candle_count,)]

    stage_quotes(
        spark, awkward_dir, "lasting_staging", str(tmp_path / "odd `name` [1]")
    )
    assert_matches_definition(
        spark.newSession().table("lasting_staging"), awkward_dir, "staged_quotes"
    )
