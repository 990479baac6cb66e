"""Data tests for the staging and fact models, and tests declared in a rules table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.pairs import MAJOR_CURRENCIES
from fxmill.operators.rules import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Rule,
    require_passed,
    run_rules,
)
from fxmill.plans.models.fact import rate_fact
from fxmill.plans.models.staging import stage
from fxmill.sources.tables import read_table
from fxmill.workspace import materialize

STAGING_RULES = (
    Rule("quote_id", UNIQUE),
    Rule("quote_id", NOT_NULL),
    Rule("currency_code", NOT_NULL),
    Rule("bid", NOT_NULL),
    Rule("quoted_at", NOT_NULL),
)
FACT_RULES = (
    *STAGING_RULES,
    Rule("bid_ma7", NOT_NULL),
    Rule("currency_code", ACCEPTED_VALUES, MAJOR_CURRENCIES),
)
TESTABLE_TABLES = ("quote_ticks", "foreign_payments")


def check_models(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Run all twelve data tests and return the report. Pass it to ``require_passed`` to raise on failures."""
    return run_rules({"staging": (staging, STAGING_RULES), "fact": (fact, FACT_RULES)})


def check_declarations(
    declarations: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate each declared rule against its table and report it as ``passed``, ``failed`` or ``invalid``.

    Counts for the referenced columns are computed once and then joined to the rule declarations.
    """
    counts = [declarations.selectExpr("rule_id", "bigint(NULL) AS failures").limit(0)]
    for name, table in tables.items():
        table_rules = declarations.filter(
            (F.col("table_name") == name) & F.col("column_name").isin(table.columns)
        )
        # Safe to collect: at most one row per column and rule kind.
        checks = table_rules.filter(
            F.col("rule_kind").isin(UNIQUE, NOT_NULL, ACCEPTED_VALUES)
        )
        checks = sorted(checks.select("column_name", "rule_kind").distinct().collect())
        if rules := [
            Rule(column, kind) for column, kind in checks if kind != ACCEPTED_VALUES
        ]:
            results = run_rules({name: (table, rules)}).selectExpr(
                "column_name", "rule AS rule_kind", "failures"
            )
            counts.append(
                table_rules.join(
                    F.broadcast(results), ["column_name", "rule_kind"]
                ).select("rule_id", "failures")
            )
        dtypes = dict(table.dtypes)
        if string_columns := [
            column
            for column, kind in checks
            if kind == ACCEPTED_VALUES and dtypes[column] == "string"
        ]:
            counts.append(_count_unaccepted_values(table_rules, table, string_columns))

    failures = F.col("failures")
    status = (
        F.when(failures.isNull(), "invalid")
        .when(failures == 0, "passed")
        .otherwise("failed")
    )
    report = declarations.join(reduce(DataFrame.unionByName, counts), "rule_id", "left")
    return report.select(
        "rule_id",
        "table_name",
        "column_name",
        "rule_kind",
        "failures",
        status.alias("status"),
    )


def require_declarations_passed(report: DataFrame) -> None:
    """Raise unless every declared rule passed. Invalid rules count as failures."""
    require_passed(report, F.col("status") == "passed")


def _count_unaccepted_values(
    table_rules: DataFrame, table: DataFrame, columns: list[str]
) -> DataFrame:
    """Return ``rule_id, failures``, counting the distinct non-null values outside each rule's accepted list."""
    values = materialize(
        table.select(*columns)
        .unpivot([], columns, "column_name", "value")
        .dropna()
        .distinct()
    )
    rules = table_rules.filter(
        (F.col("rule_kind") == ACCEPTED_VALUES) & F.col("column_name").isin(columns)
    )
    rules = rules.filter("accepted IS NOT NULL")
    accepted_values = rules.select(
        "rule_id", "column_name", F.explode(F.array_distinct("accepted")).alias("value")
    )
    matched_values = accepted_values.join(values, ["column_name", "value"], "left_semi")
    matched_counts = matched_values.groupBy("rule_id").agg(F.count("*").alias("named"))
    distinct_counts = F.broadcast(
        values.groupBy("column_name").agg(F.count("*").alias("total"))
    )
    joined = rules.join(distinct_counts, "column_name", "left").join(
        matched_counts, "rule_id", "left"
    )
    return joined.select(
        "rule_id", (F.zeroifnull("total") - F.zeroifnull("named")).alias("failures")
    )


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve data tests on the staging model and the non-deduplicated fact table."""
    staged = materialize(stage(read_table(spark, data_dir, "raw_quotes"), lineage=True))
    return check_models(staged, rate_fact(staged))


def run_declared_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests declared in the ``quality_rules`` table."""
    tables = {name: read_table(spark, data_dir, name) for name in TESTABLE_TABLES}
    return check_declarations(read_table(spark, data_dir, "quality_rules"), tables)
