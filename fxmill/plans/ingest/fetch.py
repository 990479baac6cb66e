"""Fetch the latest quotes for the configured currency pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.documents import json_array_length
from fxmill.functions.pairs import (
    extract_base_currency,
    is_well_formed,
    extract_quote_currency,
    build_request_path,
)
from fxmill.plans.ingest.responses import response_error
from fxmill.sources.service import QuoteService, make_replay_service
from fxmill.sources.tables import read_table

DEFAULT_LOOKBACK = 30
ATTEMPTS_PER_RUN = 2


def plan_requests(pairs: DataFrame, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Build one request per distinct well-formed pair for its latest ``lookback`` daily quotes."""
    valid_pairs = pairs.select("pair").filter(is_well_formed("pair")).distinct()
    return valid_pairs.withColumn(
        "request_path", build_request_path("pair", F.lit(lookback))
    )


def fetch_quotes(
    pairs: DataFrame, service: QuoteService, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return a response summary for each distinct pair. Malformed pairs are flagged and not requested."""
    responses = service(plan_requests(pairs, lookback)).select(
        "pair",
        F.lit(True).alias("valid"),
        extract_base_currency("pair").alias("base_code"),
        extract_quote_currency("pair").alias("quote_code"),
        "request_path",
        "response_id",
        "status",
        json_array_length("body").alias("elements"),
    )
    malformed_pairs = (
        pairs.filter(~is_well_formed("pair"))
        .select("pair", F.lit(False).alias("valid"))
        .distinct()
    )
    return responses.unionByName(malformed_pairs, allowMissingColumns=True)


def fetch_with_retry(
    pairs: DataFrame,
    service: QuoteService,
    run_id: int,
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Request all pairs and return the response log, retrying the whole batch once if any response is invalid."""
    requests = plan_requests(pairs, lookback)
    response_log = None
    for attempt in range(1, ATTEMPTS_PER_RUN + 1):
        responses = service(requests).selectExpr(
            "response_id",
            f"{run_id}L AS run_id",
            f"{attempt} AS attempt",
            "pair",
            "requested_at",
            "status",
            "body",
        )
        response_log = (
            responses if response_log is None else response_log.unionByName(responses)
        )
        if responses.filter(response_error().isNotNull()).isEmpty():
            break
    return response_log


def fetch_pair_quotes(
    spark: SparkSession, data_dir: str, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Request every configured pair once, replaying the response log instead of calling the live service."""
    service = make_replay_service(read_table(spark, data_dir, "api_responses"))
    return fetch_quotes(
        read_table(spark, data_dir, "currency_pairs"), service, lookback
    )
