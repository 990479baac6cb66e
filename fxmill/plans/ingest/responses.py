"""Validate quote service responses before they are landed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.documents import json_array_length, split_json_records, is_falsy
from fxmill.functions.pairs import (
    extract_base_currency,
    is_well_formed,
    extract_quote_currency,
)
from fxmill.operators.lookup import broadcast_if_small
from fxmill.sources.service import RESPONSE_ORDER
from fxmill.sources.tables import read_table
from fxmill.workspace import checkpoint_with_count

ATTEMPT = ("run_id", "attempt")
HTTP_OK = 200


class ExtractError(Exception):
    """Raised when no attempt of an extract run passed validation."""


def response_error() -> Column:
    """Return a response's first failed check (``status``, ``body`` or ``pair``), or null if it is valid."""
    return (
        F.when(~F.col("status").eqNullSafe(HTTP_OK), "status")
        .when(json_array_length("body", objects_only=True).isNull(), "body")
        .when(~is_well_formed("pair"), "pair")
    )


def filter_passing_attempts(responses: DataFrame) -> DataFrame:
    """Keep responses from attempts with no errors. Landing an attempt is all-or-nothing."""
    failed_attempts = (
        responses.filter(response_error().isNotNull()).select(*ATTEMPT).distinct()
    )
    return responses.join(
        broadcast_if_small(*checkpoint_with_count(failed_attempts)),
        list(ATTEMPT),
        "left_anti",
    )


def classify_runs(responses: DataFrame) -> DataFrame:
    """Return each run's outcome (``passed``, ``retried`` or ``failed``) and its first invalid response."""
    validated = responses.withColumn("reason", response_error())
    error_details = F.struct("attempt", *RESPONSE_ORDER, "pair", "status", "reason")
    attempts = validated.groupBy(*ATTEMPT).agg(
        F.count("*").alias("responses"),
        F.count("reason").alias("faults"),
        F.min(F.when(F.col("reason").isNotNull(), error_details)).alias("first"),
    )
    outcome = (
        F.when(F.min_by("faults", "attempt") == 0, "passed")
        .when(F.min("faults") == 0, "retried")
        .otherwise("failed")
    )
    first_error = F.min("first")
    return attempts.groupBy("run_id").agg(
        F.count("*").alias("attempts"),
        outcome.alias("outcome"),
        F.sum("responses").alias("responses"),
        F.sum("faults").alias("faulty_responses"),
        first_error["pair"].alias("first_pair"),
        first_error["status"].alias("first_status"),
        first_error["reason"].alias("first_reason"),
    )


def require_run_passed(responses: DataFrame, run_id: int) -> None:
    """Raise ``ExtractError`` unless the run passed on its first attempt or on a retry."""
    run = classify_runs(responses.filter(F.col("run_id") == run_id)).first()
    if run is None:
        raise ExtractError(f"Extract run {run_id} has no responses.")
    if run.outcome == "failed":
        raise ExtractError(
            f"Extract run {run_id} failed at pair {run.first_pair!r} with status {run.first_status} "
            f"(faulty {run.first_reason})."
        )


def count_code_states(responses: DataFrame) -> DataFrame:
    """Count absent, falsy, matching and conflicting currency codes in valid responses, per pair and code field."""
    json_records = responses.filter(response_error().isNull()).select(
        "pair", F.explode(split_json_records("body")).alias("quote")
    )
    quotes = json_records.withColumn("quote", F.try_parse_json("quote"))

    def classify_code(field: str, expected: Column) -> Column:
        value = F.try_variant_get("quote", f"$.{field}", "variant")
        matches = F.to_json(value) == F.to_json(expected.cast("variant"))
        state = (
            F.when(value.isNull(), "absent")
            .when(is_falsy(value), "falsy")
            .when(matches, "matching")
        )
        return F.struct(
            F.lit(field).alias("field"), state.otherwise("conflicting").alias("state")
        )

    states = quotes.select(
        "pair",
        F.inline(
            F.array(
                classify_code("code", extract_base_currency("pair")),
                classify_code("codein", extract_quote_currency("pair")),
            )
        ),
    )
    state_names = ("absent", "falsy", "matching", "conflicting")
    return states.groupBy("pair", "field").agg(
        F.count("*").alias("elements"),
        *[F.count_if(F.col("state") == name).alias(name) for name in state_names],
    )


def gate_extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract run and report its first invalid response."""
    return classify_runs(read_table(spark, data_dir, "api_responses"))


def audit_code_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many currency codes need backfilling in each pair's responses."""
    return count_code_states(read_table(spark, data_dir, "api_responses"))
