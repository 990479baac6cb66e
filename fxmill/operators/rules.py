"""Declarative data quality tests."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Rule:
    """A data quality test on one column, which passes if it has no failures.

    ``not_null`` counts rows with a null. ``unique`` counts distinct duplicated values, and
    ``accepted_values`` counts distinct values not in ``accepted``; both ignore nulls.
    """

    column: str
    kind: str
    accepted: tuple[str, ...] = ()

    def __post_init__(self):
        if self.kind not in (UNIQUE, NOT_NULL, ACCEPTED_VALUES):
            raise ValueError(f"Unknown kind of rule: {self.kind!r}")


class DataTestError(Exception):
    """Raised when required data quality tests fail."""


def count_failures(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``rule_number, failures`` for each rule, numbered from 0, in a single scan of ``rows``."""
    value_cols = list(
        dict.fromkeys(rule.column for rule in rules if rule.kind != NOT_NULL)
    )
    not_null_cols = list(
        dict.fromkeys(rule.column for rule in rules if rule.kind == NOT_NULL)
    )
    value_aliases = {
        column: f"value_{index}" for index, column in enumerate(value_cols)
    }
    null_aliases = {
        column: f"null_{index}" for index, column in enumerate(not_null_cols)
    }
    projected = rows.select(
        *[F.col(column).alias(name) for column, name in value_aliases.items()],
        *[F.col(column).isNull().alias(name) for column, name in null_aliases.items()],
    )

    # Use one grouping set per value column and one for all null flags. Columns are null
    # outside their own grouping set, and every rule ignores those nulls.
    grouping_sets = [[name] for name in value_aliases.values()] + (
        [list(null_aliases.values())] if null_aliases else []
    )
    counts = projected.groupingSets(grouping_sets, *projected.columns).agg(
        F.count("*").alias("copies")
    )

    def count_rule_failures(rule: Rule) -> Column:
        if rule.kind == NOT_NULL:
            return F.coalesce(
                F.sum(F.when(F.col(null_aliases[rule.column]), F.col("copies"))),
                F.lit(0),
            )
        value = F.col(value_aliases[rule.column])
        is_failure = (
            F.col("copies") > 1 if rule.kind == UNIQUE else ~value.isin(*rule.accepted)
        )
        return F.count_if(value.isNotNull() & is_failure)

    totals = counts.agg(
        F.array(*[count_rule_failures(rule) for rule in rules]).alias("failures")
    )
    return totals.select(F.posexplode("failures").alias("rule_number", "failures"))


def count_failures_by_group(
    rows: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str]
) -> DataFrame:
    """Return ``rule_number, value, failures`` for each group that fails a rule, as input to ``merge_tallies``.

    Duplicates in a ``unique`` column must fall in the same group. An invalid value can appear in several groups,
    so ``accepted_values`` counts include the ``value`` for deduplication.
    """

    def build_failure_candidate(index: int, rule: Rule) -> Column:
        value = F.col(rule.column)
        is_candidate = value.isNull() if rule.kind == NOT_NULL else value.isNotNull()
        if rule.kind == ACCEPTED_VALUES:
            is_candidate &= ~value.isin(*rule.accepted)
        return F.when(
            is_candidate,
            F.struct(
                F.lit(index).alias("rule_number"), value.cast("string").alias("value")
            ),
        )

    candidates = rows.select(
        *group_cols,
        F.inline(F.array(*map(build_failure_candidate, range(len(rules)), rules))),
    )
    counts = (
        candidates.filter("rule_number IS NOT NULL")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("copies"))
    )
    kind = F.lit([rule.kind for rule in rules])[F.col("rule_number")]
    failures = counts.filter((kind != UNIQUE) | (F.col("copies") > 1))
    grouped = failures.groupBy(
        *group_cols,
        "rule_number",
        F.when(kind == ACCEPTED_VALUES, F.col("value")).alias("value"),
    )
    return grouped.agg(
        F.sum(F.when(kind == NOT_NULL, F.col("copies")).otherwise(1)).alias("failures")
    )


def merge_tallies(tallies: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Merge per-group failure counts into the totals that ``count_failures`` would return for all their rows."""
    merged = tallies.groupBy("rule_number", "value").agg(
        F.expr("if(value IS NULL, sum(failures), 1) AS failures")
    )
    sum_exprs = (
        f"zeroifnull(sum(failures) FILTER (WHERE rule_number = {index}))"
        for index in range(len(rules))
    )
    totals = merged.selectExpr(f"array({', '.join(sum_exprs)}) AS failures")
    return totals.select(F.posexplode("failures").alias("rule_number", "failures"))


def run_rules(
    models: Mapping[str, tuple[DataFrame, Sequence[Rule]]],
    count_fn: Callable[[DataFrame, Sequence[Rule]], DataFrame] = count_failures,
) -> DataFrame:
    """Return ``model, column_name, rule, failures, passed`` for every rule, without stopping on failure.

    When ``count_fn`` is ``merge_tallies``, pass each model's per-group failure counts instead of its rows.
    """

    def build_report(model: str, rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        rule_number = F.col("rule_number")
        return count_fn(rows, rules).select(
            F.lit(model).alias("model"),
            F.lit([rule.column for rule in rules])[rule_number].alias("column_name"),
            F.lit([rule.kind for rule in rules])[rule_number].alias("rule"),
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )

    return reduce(
        DataFrame.unionByName,
        [build_report(model, *inputs) for model, inputs in models.items()],
    )


def require_passed(report: DataFrame, pass_condition: Column | str = "passed") -> None:
    """Raise ``DataTestError`` listing the failed rules in ``report``, if there are any."""
    condition = (
        F.col(pass_condition) if isinstance(pass_condition, str) else pass_condition
    )
    failed = report.filter(~condition).collect()
    if failed:
        lines = (
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in failed
        )
        raise DataTestError(
            f"{len(failed)} data tests did not pass:\n" + "\n".join(sorted(lines))
        )
