"""Run data tests incrementally on stored models, avoiding full table scans."""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.operators.rules import (
    UNIQUE,
    Rule,
    merge_tallies,
    run_rules,
    count_failures_by_group,
)
from fxmill.plans.models.merge import DEFAULT_CUTOFF, PendingMerge, StoredModels
from fxmill.plans.models.partitions import PARTITION, UNDATED_MONTH
from fxmill.plans.quality.suite import FACT_RULES, STAGING_RULES
from fxmill.sources.tables import read_table
from fxmill.sources.versioned import VersionedTable
from fxmill.workspace import discarding_intermediates, new_folder

MODEL_RULES = {"staging": STAGING_RULES, "fact": FACT_RULES}

_FAILURE_COUNTS_SCHEMA = "model STRING, month DATE, bucket INT, rule_number INT, value STRING, failures BIGINT"


class IncrementalDataTests:
    """Stores per-partition failure counts at ``path`` and recomputes them only for changed partitions.

    All rows of a quote share a partition, so ``quote_id`` is the only column that can be tested for uniqueness per
    partition. The counts are labelled with the models' version and a digest of the rules, so changing the rules
    triggers a full recompute.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        models: StoredModels,
        rules: Mapping[str, Sequence[Rule]] = MODEL_RULES,
    ):
        if any(
            rule.kind == UNIQUE and rule.column != "quote_id"
            for model_rules in rules.values()
            for rule in model_rules
        ):
            raise ValueError(
                "Only quote_id can be tested for uniqueness partition by partition."
            )
        self._models, self._rules = models, rules
        self._digest = hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[
            :16
        ]
        self._tallies = VersionedTable(spark, path, _FAILURE_COUNTS_SCHEMA)

    def report(self) -> DataFrame:
        """Return the same report that ``run_rules`` would produce from a full scan of the current models."""
        self.update()
        return run_rules(
            {model: (self._of(model), rules) for model, rules in self._rules.items()},
            merge_tallies,
        )

    def by_month(self) -> DataFrame:
        """Return ``model, column_name, rule, quote_month, failures`` for each month in which a rule fails.

        Rows without a timestamp have a null month. An unaccepted value counts once per month in which it occurs.
        """
        self.update()

        def count_monthly_failures(model: str, rules: Sequence[Rule]) -> DataFrame:
            grouped = self._of(model).groupBy("model", "rule_number", "month")
            failures = F.expr(
                "sum(if(value IS NULL, failures, 0)) + count(DISTINCT value) AS failures"
            )
            return grouped.agg(failures).select(
                "model",
                F.lit([rule.column for rule in rules])[F.col("rule_number")].alias(
                    "column_name"
                ),
                F.lit([rule.kind for rule in rules])[F.col("rule_number")].alias(
                    "rule"
                ),
                F.expr(f"nullif(month, DATE '{UNDATED_MONTH}') AS quote_month"),
                "failures",
            )

        return reduce(
            DataFrame.unionByName,
            [
                count_monthly_failures(model, rules)
                for model, rules in self._rules.items()
            ],
        )

    def audit(self, pending: PendingMerge) -> DataFrame:
        """Test a pending merge before it is published, scanning only the partitions that it changes.

        Returns ``model, column_name, rule, published_failures, pending_failures, new_failures`` for every rule. New
        failures are unaccepted values not already in the models, and any increase in a month's failure count.
        Existing failures therefore do not count against a merge, and fixes in one month do not offset regressions
        in another.
        """
        self.update()
        changed = self._models.changed_between(
            self._models.partitions.version(), pending
        )

        def audit_model(model: str, rules: Sequence[Rule]) -> DataFrame:
            before = self._of(model)
            after = self._recounted(model, *changed[model], keeps_others=True)
            return _compare_failure_counts(before, after, len(rules)).select(
                F.lit(model).alias("model"),
                F.lit([rule.column for rule in rules])[F.col("rule_number")].alias(
                    "column_name"
                ),
                F.lit([rule.kind for rule in rules])[F.col("rule_number")].alias(
                    "rule"
                ),
                "published_failures",
                "pending_failures",
                "new_failures",
            )

        return reduce(
            DataFrame.unionByName,
            [audit_model(model, rules) for model, rules in self._rules.items()],
        )

    def update(self) -> None:
        """Recompute failure counts for the partitions that have changed since the last update."""
        digest, _, last_version = self._tallies.last_label().partition("-")
        last_version, version = (
            int(last_version) if digest == self._digest else 0
        ), self._models.partitions.version()
        if last_version != version:
            changed = self._models.changed_between(last_version, version)
            counts = [
                self._recounted(model, *changed[model], keeps_others=last_version > 0)
                for model in self._rules
            ]
            draft = self._tallies.draft(
                reduce(DataFrame.unionByName, counts).hint("rebalance")
            )
            self._tallies.publish(draft, f"{self._digest}-{version}")

    def _recounted(
        self, model: str, partitions: DataFrame, df: DataFrame, keeps_others: bool
    ) -> DataFrame:
        counts = count_failures_by_group(df, self._rules[model], PARTITION).withColumn(
            "model", F.lit(model)
        )
        return (
            counts.unionByName(self._of(model).join(partitions, PARTITION, "left_anti"))
            if keeps_others
            else counts
        )

    def _of(self, model: str) -> DataFrame:
        return self._tallies.read().filter(F.col("model") == model)


def _compare_failure_counts(
    before: DataFrame, after: DataFrame, num_rules: int
) -> DataFrame:
    key_exprs = "rule_number", "value", "if(value IS NULL, month, NULL) AS month"
    count_dfs = [
        before.selectExpr(*key_exprs, "failures AS old", "0L AS new"),
        after.selectExpr(*key_exprs, "0L", "failures"),
        before.sparkSession.range(num_rules, numPartitions=1).selectExpr(
            "int(id)", "NULL", "NULL", "0L", "0L"
        ),
    ]
    agg_exprs = (
        F.expr(f"if(value IS NULL, sum({side}), least(sum({side}), 1)) AS {side}")
        for side in ("old", "new")
    )
    counts_by_key = (
        reduce(DataFrame.union, count_dfs)
        .groupBy("rule_number", "value", "month")
        .agg(*agg_exprs)
    )
    return counts_by_key.groupBy("rule_number").agg(
        F.sum("old").alias("published_failures"),
        F.sum("new").alias("pending_failures"),
        F.expr("sum(greatest(new - old, 0)) AS new_failures"),
    )


def audit_pending_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the loads before ``cutoff`` and report the test failures that publishing the later loads would add."""
    output_dir = output_dir or new_folder(spark, "audited-models")
    models = StoredModels(spark, output_dir, namespace)
    raw = read_table(spark, data_dir, "raw_quotes")
    before_cutoff = F.expr(f"inserted_at < TIMESTAMP_NTZ '{cutoff}'")
    models.merge(raw.filter(before_cutoff), f"before {cutoff}")
    return IncrementalDataTests(spark, f"{output_dir}/test_tallies", models).audit(
        models.prepare(raw.filter(~before_cutoff))
    )


def locate_test_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    namespace: str | None = None,
) -> DataFrame:
    """Report the stored models' data test failures by quote month, to identify where a repair must start.

    The loads before ``cutoff`` are merged and tested first. For later loads, only the changed partitions are tested.
    """
    output_dir = output_dir or new_folder(spark, "tested-models")
    models = StoredModels(spark, output_dir, namespace)
    tests = IncrementalDataTests(spark, f"{output_dir}/test_tallies", models)
    raw = read_table(spark, data_dir, "raw_quotes")
    before_cutoff = F.expr(f"inserted_at < TIMESTAMP_NTZ '{cutoff}'")
    for label, loads in (
        (f"before {cutoff}", raw.filter(before_cutoff)),
        (f"from {cutoff}", raw.filter(~before_cutoff)),
    ):
        with discarding_intermediates():
            models.merge(loads, label)
            tests.update()
    return tests.by_month()
