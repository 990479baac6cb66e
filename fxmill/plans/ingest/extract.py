"""Convert API responses into landing files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.documents import split_json_records, fill_json_defaults
from fxmill.functions.pairs import (
    extract_base_currency,
    build_file_name,
    extract_quote_currency,
)
from fxmill.operators.latest import keep_last
from fxmill.operators.lookup import broadcast_if_small
from fxmill.plans.ingest.responses import filter_passing_attempts
from fxmill.sources import landing
from fxmill.sources.quotes import with_fields
from fxmill.sources.service import RESPONSE_ORDER
from fxmill.sources.tables import read_table
from fxmill.workspace import checkpoint_with_count, new_folder


def fill_currency_codes(body_col: str, pair_col: str) -> Column:
    """Return the response body as bytes, filling in missing ``code`` and ``codein`` fields from the pair.

    The service includes currency codes only in a response's first quote, but each quote becomes a separate
    raw row.
    """
    return fill_json_defaults(
        body_col,
        {
            "code": extract_base_currency(pair_col),
            "codein": extract_quote_currency(pair_col),
        },
    )


def to_landing_files(passing: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert valid responses to versions of their pairs' files: ``file_id, file_name, landed_at, file_bytes``."""
    return passing.select(
        *passthrough_cols,
        F.col("response_id").alias("file_id"),
        landing.encode_file_name(build_file_name("pair")).alias("file_name"),
        F.col("requested_at").alias("landed_at"),
        fill_currency_codes("body", "pair").alias("file_bytes"),
    )


def get_latest_responses(passing: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest response for each pair. ``per`` lists additional grouping columns, such as a day.

    The latest response IDs are selected without shuffling the response bodies.
    """
    latest_keys = keep_last(
        passing, [*per, "pair"], RESPONSE_ORDER, ["response_id"]
    ).select("pair", "response_id")
    return passing.join(
        broadcast_if_small(*checkpoint_with_count(latest_keys)),
        ["pair", "response_id"],
        "left_semi",
    )


def land_passing(passing: DataFrame, landing_dir: str) -> None:
    """Like ``land``, but for responses already filtered to passing attempts."""
    if landing.has_journal(passing.sparkSession, landing.require_folder(landing_dir)):
        landing.record_versions(to_landing_files(passing), landing_dir)
    landing.write_files(to_landing_files(get_latest_responses(passing)), landing_dir)


def land(responses: DataFrame, landing_dir: str) -> None:
    """Write one file per extracted pair to ``landing_dir``, leaving other pairs' files unchanged.

    If a stream consumes the directory, every response from a passing attempt is also journaled as a file version.
    """
    landing.require_folder(landing_dir)
    land_passing(filter_passing_attempts(responses), landing_dir)


def parse_landed_quotes(files: DataFrame) -> DataFrame:
    """Explode the files into one row per JSON record and extract the main quote fields."""
    records = files.select(
        "file_name",
        F.posexplode(split_json_records("file_bytes")).alias("position", "raw_data"),
    )
    raw_quotes = records.withColumn("position", F.col("position").cast("bigint"))
    return with_fields(raw_quotes, "code", "codein", "name", "bid", "epoch").drop(
        "raw_data"
    )


def extract_and_land(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the logged responses as one JSON file per pair, and read the files back."""
    landing_dir = output_dir or new_folder(spark, "landing")
    land(read_table(spark, data_dir, "api_responses"), landing_dir)
    files = landing.read_files(spark, landing_dir)
    return parse_landed_quotes(
        files.withColumn("file_name", landing.decode_file_name(F.col("file_name")))
    )
