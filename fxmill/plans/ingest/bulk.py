"""Bulk ingestion of full histories that are too large for a single JSON document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.pairs import (
    extract_base_currency,
    is_well_formed,
    extract_quote_currency,
)
from fxmill.functions.prices import finite_or_null
from fxmill.functions.times import EPOCH_SQL, seconds_between
from fxmill.plans.ingest.load import load_folder
from fxmill.sources.json_lines import write_landings
from fxmill.sources.landing import LINES_SUFFIX, decode_file_name, encode_file_name
from fxmill.sources.published import default_name
from fxmill.sources.quotes import with_fields
from fxmill.sources.raw_table import RawTable
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import TICK_ORDER
from fxmill.workspace import discarding_intermediates, new_folder


def land_ticks(ticks: DataFrame, landing_dir: str) -> None:
    """Write each pair's deduplicated ticks to ``PAIR.jsonl`` in ``TICK_ORDER``, using the service's quote schema.

    Ticks without a timestamp or a well-formed pair are skipped. Non-finite prices are omitted because JSON cannot
    represent them.
    """
    valid_ticks = ticks.filter(
        is_well_formed("pair") & F.isnotnull("quoted_at")
    ).select("pair", *TICK_ORDER, "bid", "ask")
    # Duplicates have identical prices. Adding prices to the grouping key would normalize -0.0 to 0.0.
    deduplicated = valid_ticks.groupBy("pair", *TICK_ORDER).agg(
        *[F.max(price).alias(price) for price in ("bid", "ask")]
    )
    quote = F.struct(
        "tick_id",
        extract_base_currency("pair").alias("code"),
        extract_quote_currency("pair").alias("codein"),
        F.floor(seconds_between(F.expr(EPOCH_SQL), "quoted_at"))
        .cast("bigint")
        .alias("timestamp"),
        *[finite_or_null(price).alias(price) for price in ("bid", "ask")],
    )
    landing_rows = deduplicated.withColumn(
        "landing", encode_file_name(F.concat("pair", F.lit(LINES_SUFFIX)))
    )
    write_landings(
        landing_rows,
        landing_dir,
        TICK_ORDER,
        F.to_json(quote, {"ignoreNullFields": "true"}),
    )


def land_bulk_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land each pair's full intraday history as JSON Lines, load it into a raw table, and return the table's rows."""
    output_dir = output_dir or new_folder(spark, "bulk")
    landing_dir = f"{output_dir}/landing"
    raw_table = RawTable(spark, f"{output_dir}/raw")
    with discarding_intermediates():
        land_ticks(read_table(spark, data_dir, "quote_ticks"), landing_dir)
        load_folder(spark, landing_dir, raw_table)
    raw_table.show_as(default_name(raw_table.path))
    fields = ("code", "codein", "bid", "ask", "epoch")
    tick_id = (
        F.get_json_object("raw_data", "$.tick_id").try_cast("bigint").alias("tick_id")
    )
    source_file = decode_file_name(F.col("source_file")).alias("source_file")
    return with_fields(raw_table.rows(), *fields).select(
        source_file, "source_pos", tick_id, *fields
    )
