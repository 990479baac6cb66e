import hashlib
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fxmill.operators.rules import UNIQUE, DataTestError, Rule, require_passed
from fxmill.plans.history.deliveries import compacted
from fxmill.plans.market.trends import compute_calendar_average
from fxmill.plans.models.export import export_sorted_quotes
from fxmill.plans.models.fact import (
    build_rate_fact,
    deduplicated_fact,
    sort_newest_first,
    rate_fact,
    write_deduplicated_fact,
)
from fxmill.plans.models.merge import StoredModels
from fxmill.plans.models.publish import (
    publish_clean,
    publish_if_passing,
    stage_strictly,
)
from fxmill.plans.models.staging import stage, stage_quotes
from fxmill.plans.quality.suite import (
    check_declarations,
    check_models,
    require_declarations_passed,
)
from fxmill.sources.published import PublishedTable
from fxmill.sources.tables import read_table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    query_definition_rows,
    make_input_df,
    make_raw_row,
    settings,
)

NEW_YEAR = 1704067200


def make_usd_quotes(spark, bids, days=None):
    rows = [
        make_raw_row(position, code="USD", bid=bid, timestamp=NEW_YEAR + 86400 * day)
        for position, (bid, day) in enumerate(zip(bids, days or range(len(bids))))
    ]
    return make_input_df(spark, "raw_quotes", rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_staging_casts_valid_fields_and_nulls_invalid_ones(spark, ansi):
    # Synthetic invalid values mixed with valid formats.
    cases = [
        (
            {"code": " usd", "bid": " +5.10e1 ", "timestamp": "0000000017"},
            (" usd", 51.0, 17),
        ),
        ({"code": "", "bid": -2, "timestamp": 9999999999}, ("", -2.0, 9999999999)),
        ({"code": 5, "bid": "NaN", "timestamp": 1704067200.0}, (None, None, None)),
        (
            {"code": ["USD"], "bid": True, "timestamp": "1704067200000"},
            (None, None, None),
        ),
        ({"Code": "USD", "bid": "1e999", "timestamp": -1}, (None, None, None)),
        (
            {"venue": {"code": "USD", "bid": 1}, "bid": "5,12", "timestamp": " 1"},
            (None, None, None),
        ),
    ]
    expected = [
        (
            (
                None
                if code is None
                else hashlib.md5(f"{code}-{seconds}".encode()).hexdigest()
            ),
            code,
            bid,
            (
                None
                if seconds is None
                else datetime(1970, 1, 1) + timedelta(seconds=seconds)
            ),
        )
        for _, (code, bid, seconds) in cases
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        staged_df = stage(
            make_input_df(
                spark, "raw_quotes", [make_raw_row(**fields) for fields, _ in cases]
            )
        )
        assert_same_rows(
            staged_df.select("quote_id", "currency_code", "bid", "quoted_at"), expected
        )


def test_strict_staging_rejects_invalid_values_but_allows_nulls(spark):
    assert stage(make_usd_quotes(spark, [None]), strict=True).first().bid is None
    with pytest.raises(PySparkException, match="Cannot type bid in .*N/A"):
        stage(make_usd_quotes(spark, ["N/A"]), strict=True).collect()


def test_fact_average_uses_row_window_and_calendar_average_uses_day_window(spark):
    raw_df = make_usd_quotes(
        spark, [5.0, 5.1, 5.1, 4.59, 5.0, 5.25, 5.0, 5.5], days=[0, 1, 2, 3, 4, 7, 8, 9]
    )
    latest = sort_newest_first(deduplicated_fact(stage(raw_df, lineage=True))).first()
    assert latest.quote_id == "a497dba07e9ee4cb9aee85f7c7ad9859"
    assert (latest.prev_bid, latest.bid_pct_change, latest.bid_ma7) == pytest.approx(
        (5.0, 10.0, 5.077143)
    )
    assert compute_calendar_average(raw_df).orderBy(
        F.desc("quoted_at")
    ).first().bid_ma7d == pytest.approx(5.068)


def test_rate_fact_retains_null_and_zero_bids(spark):
    staged_df = stage(make_usd_quotes(spark, [4, None, 6, 0, 5]), lineage=True)
    assert_same_rows(
        rate_fact(staged_df).select("bid", "bid_pct_change", "bid_ma7"),
        [
            (4.0, 0.0, 4.0),
            (None, None, 4.0),
            (6.0, 0.0, 5.0),
            (0.0, -100.0, 10 / 3),
            (5.0, None, 3.75),
        ],
    )
    with pytest.raises(PySparkException, match="Previous value is zero"):
        rate_fact(staged_df, strict=True).collect()


def test_models_register_named_views_and_sort_newest_first(spark, awkward_dir):
    stage_quotes(spark, awkward_dir, view="my_staging")
    build_rate_fact(spark, awkward_dir, view="my_fact")
    assert spark.table("my_staging").count() == spark.table("my_fact").count()

    actual = [
        tuple(row)
        for row in sort_newest_first(spark.table("my_fact"))
        .select("currency_code", "quoted_at")
        .collect()
    ]
    by_time = sorted(actual, key=lambda row: row[1] or datetime.max, reverse=True)
    assert actual == sorted(by_time, key=lambda row: (row[0] is None, row[0] or ""))


def test_fact_write_is_idempotent_and_counts_skipped_rows(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "raw_quotes")
    table = PublishedTable(spark, str(tmp_path))
    null_key_count = sum(
        key is None
        for (key,) in query_definition_rows(awkward_dir, "staged_quotes", "quote_id")
    )
    assert write_deduplicated_fact(raw_df, table) == null_key_count
    assert (
        write_deduplicated_fact(raw_df.union(raw_df).repartition(5), table)
        == 2 * null_key_count
    )
    assert_matches_definition(
        PublishedTable(spark, str(tmp_path)).read(), awkward_dir, "deduplicated_fact"
    )


def test_skipped_rows_are_counted_when_all_keys_are_null(spark, tmp_path):
    raw_df = make_input_df(
        spark, "raw_quotes", [make_raw_row(position, bid=5) for position in range(3)]
    )
    assert write_deduplicated_fact(raw_df, PublishedTable(spark, str(tmp_path))) == 3


@pytest.mark.usefixtures("at_scale")
def test_out_of_order_merges_match_full_rebuild(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "raw_quotes")
    models = StoredModels(spark, str(tmp_path))
    for months in ([3], [5, 6], [4], [2]):
        models.merge(raw_df.filter(F.month("inserted_at").isin(months)))
    assert_matches_definition(models.read(), awkward_dir, "deduplicated_fact")
    assert models.merge(raw_df).isEmpty()


def test_late_arriving_quote_updates_only_affected_rows(spark, tmp_path):
    models = StoredModels(spark, str(tmp_path))
    models.merge(make_usd_quotes(spark, range(1, 31), days=range(0, 60, 2)))
    changes_df = models.merge(make_usd_quotes(spark, [99], days=[21]))
    expected_updates = [(float(bid), "update") for bid in range(12, 18)]
    assert_same_rows(
        changes_df.select("bid", "action"), [(99.0, "insert"), *expected_updates]
    )


def test_fact_is_not_published_when_data_tests_fail(spark, tmp_path):
    fact, quarantine = (
        PublishedTable(spark, str(tmp_path / name)) for name in ("fact", "quarantine")
    )
    rows = [
        make_raw_row(0, code="USD", bid=5, timestamp=1),
        make_raw_row(1, code="USD", timestamp=1),
        make_raw_row(2, code="GBP", bid=6, timestamp=1),
        make_raw_row(3, bid=6, timestamp=1),
        make_raw_row(4, code="USD", bid=6),
    ]
    publish_clean(make_input_df(spark, "raw_quotes", rows), fact, quarantine)
    reasons = [
        (1, "no_bid"),
        (2, "unaccepted_currency"),
        (3, "no_code"),
        (4, "no_timestamp"),
    ]
    assert_same_rows(quarantine.read().select("source_pos", "reason"), reasons)

    with pytest.raises(DataTestError, match="quote_id, rule=unique"):
        publish_if_passing(fact.read().union(fact.read()), fact)
    assert_same_rows(fact.read().select("bid"), [(5.0,)])


def test_every_raw_row_is_either_staged_or_quarantined(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "raw_quotes")
    staging, quarantine = (
        PublishedTable(spark, str(tmp_path / name))
        for name in ("staging", "quarantine")
    )
    stage_strictly(raw_df, staging, quarantine)
    assert (
        staging.read().count() + quarantine.read().agg(F.sum("copies")).first()[0]
        == raw_df.count()
    )
    assert (
        staging.read()
        .join(quarantine.read(), ["inserted_at", "source_file", "source_pos"])
        .isEmpty()
    )


def test_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = compacted(read_table(spark, awkward_dir, "raw_quotes")).drop(
        "copies", "first_inserted_at"
    )
    assert compacted(compacted_df).count() == compacted_df.count()
    assert_matches_definition(
        deduplicated_fact(stage(compacted_df, lineage=True)),
        awkward_dir,
        "deduplicated_fact",
    )


def test_export_is_globally_sorted_across_files(spark, sample_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_count = export_sorted_quotes(
            spark, sample_dir, str(tmp_path / "export")
        ).count()
    files = sorted((tmp_path / "export").glob("*.parquet"))
    assert len(files) > 1
    assert [
        line for file in files for line in pq.read_table(file)["line"].to_pylist()
    ] == list(range(1, row_count + 1))


def test_require_passed_reports_all_failed_data_tests(spark):
    staged_df = stage(make_usd_quotes(spark, [5, 6]), lineage=True)
    require_passed(check_models(staged_df, rate_fact(staged_df)))

    staged_df = stage(make_usd_quotes(spark, [None, 6], days=[0, 0]), lineage=True)
    with pytest.raises(DataTestError, match="^5 data tests"):
        require_passed(check_models(staged_df, rate_fact(staged_df)))


def test_rule_on_missing_column_fails_validation(spark):
    tables = {"pairs": make_input_df(spark, "currency_pairs", [("USD-BRL", None)])}
    rules = [
        (1, "pairs", "pair", UNIQUE, None),
        (2, "pairs", "no_such_column", UNIQUE, None),
    ]
    require_declarations_passed(
        check_declarations(make_input_df(spark, "quality_rules", rules[:1]), tables)
    )
    with pytest.raises(DataTestError, match="rule_id=2.*invalid"):
        require_declarations_passed(
            check_declarations(make_input_df(spark, "quality_rules", rules), tables)
        )


def test_unknown_rule_type_is_rejected():
    with pytest.raises(ValueError, match="is_positive"):
        Rule("bid", "is_positive")
