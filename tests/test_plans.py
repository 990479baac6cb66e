"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from fxmill.functions.documents import (
    json_array_length,
    count_json_records,
    split_json_records,
)
from fxmill.plans.ingest.extract import fill_currency_codes
from fxmill.plans.ingest.load import reconcile_load_ledger
from fxmill.plans.market.returns import top_daily_movers
from fxmill.plans.market.trends import tick_series_metrics
from fxmill.plans.models.fact import deduplicated_fact
from fxmill.plans.models.staging import stage
from fxmill.plans.models.warehouse import Warehouse
from fxmill.plans.quality.suite import check_models
from fxmill.plans.rates.payments import convert_payments
from fxmill.sources.quotes import get_priced_quotes
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import daily_closes


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def raw(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/raw_quotes.parquet")


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_does_not_shuffle(raw, plan_of):
    assert "Exchange" not in extract_operators(plan_of(stage(raw)))


def test_filters_do_not_duplicate_json_parsing_or_type_checks(raw, plan_of):
    plan = plan_of(get_priced_quotes(raw))
    assert plan.count("from_json(") == 1
    assert plan.count("schemaOfVariant(") == 2


def test_deduplication_uses_partial_aggregation_before_shuffle(raw, plan_of):
    plan = plan_of(get_priced_quotes(raw))
    assert "partial_max_by" in plan
    assert extract_operators(plan).count("Exchange") == 1


@pytest.mark.usefixtures("at_scale")
def test_fact_uses_one_shuffle_and_one_window_after_deduplication(raw, plan_of):
    operators = extract_operators(plan_of(deduplicated_fact(stage(raw, lineage=True))))
    assert (operators.count("Exchange"), operators.count("Window")) == (1, 1)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("job", [tick_series_metrics, convert_payments])
def test_tick_windows_are_partitioned_by_chunk_and_run_in_jvm(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    window_specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    assert window_specs and all("_chunk" in spec for spec in window_specs)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", " ".join(extract_operators(plan))
    )


def test_daily_closes_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(daily_closes(read_table(spark, sample_dir, "quote_ticks")))
    assert "GreaterThan(bid,0.0)" in plan
    assert (
        "ReadSchema: struct<tick_id:bigint,pair:string,quoted_at:timestamp_ntz,bid:double>"
        in plan
    )


def test_reconciliation_prunes_raw_data_column(spark, sample_dir, plan_of):
    assert "raw_data" not in plan_of(reconcile_load_ledger(spark, sample_dir))


def test_top_daily_movers_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert (
        extract_operators(plan_of(top_daily_movers(spark, sample_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_data_tests_scan_each_model_once(raw, plan_of):
    staged_df = stage(raw)
    fact_df = staged_df.withColumn("bid_ma7", staged_df.bid)
    assert (
        extract_operators(plan_of(check_models(staged_df, fact_df))).count("Scan") == 2
    )


def test_fact_view_does_not_shuffle_when_metrics_are_not_selected(
    spark, tmp_path, plan_of
):
    warehouse = Warehouse(spark, "plan_test", str(tmp_path))
    warehouse.set_up()
    assert "Exchange" not in extract_operators(
        plan_of(warehouse.model("fact").select("quote_id", "bid"))
    )


def test_document_udfs_avoid_arrow_batching(spark, plan_of):
    responses_df = spark.createDataFrame(
        [("USD-BRL", '[{"bid": 5.10}, {}]')], "pair STRING, body STRING"
    )
    df = responses_df.select(
        json_array_length("body"),
        split_json_records("body"),
        fill_currency_codes("body", "pair"),
    )
    assert "ArrowEvalPython" not in extract_operators(plan_of(df))
    expected_body = (
        b'[{"bid":5.1,"code":"USD","codein":"BRL"},{"code":"USD","codein":"BRL"}]'
    )
    assert tuple(df.first()) == (2, ['{"bid": 5.10}', "{}"], expected_body)


def test_count_json_records_avoids_intermediate_array_and_arrow_batching(
    spark, plan_of
):
    contents = [b"[1, null, {}]", b"[]", b"{}", b"null", b"[1,", b"", None]
    files_df = spark.createDataFrame(
        [(content,) for content in contents], "file_bytes BINARY"
    )
    counts_df = files_df.select(count_json_records("file_bytes"))
    assert not re.search(r"ArrowEvalPython|size\(", plan_of(counts_df))
    assert [count for (count,) in counts_df.collect()] == [3, 0, 1, 1, None, None, None]
