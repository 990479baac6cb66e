"""Load landed files into the raw table, and audit pending and completed loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.documents import content_hash, count_json_records
from fxmill.operators.lookup import join_summary
from fxmill.sources import landing
from fxmill.sources.json_lines import write_line_rows
from fxmill.sources.landing import VERSION_ORDER
from fxmill.sources.published import default_name
from fxmill.sources.quotes import with_fields
from fxmill.sources.raw_table import PendingLoad, RawTable
from fxmill.sources.tables import read_table
from fxmill.workspace import materialize, new_folder


def write_pending_load(
    spark: SparkSession,
    landing_dir: str,
    raw_table: RawTable,
    loaded_at: datetime | None = None,
) -> PendingLoad:
    """Write the rows of a folder's new and changed documents without committing the load to the ledger."""
    files = landing.read_files(spark, landing_dir, except_ids=raw_table.entries())
    return raw_table.write_rows(files, names_repeat=False, loaded_at=loaded_at)


def load_folder(spark: SparkSession, landing_dir: str, raw_table: RawTable) -> None:
    """Load all that is new or has changed in a landing folder: first JSON Lines, then the other files."""
    listing = landing.list_landed_files(
        spark, landing_dir, except_ids=raw_table.entries()
    )
    if listing.line_files:
        raw_table.record(write_line_rows(listing, raw_table))
    if listing.documents:
        raw_table.record(
            raw_table.write_rows(landing.read_documents(listing), names_repeat=False)
        )


def classify_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file for loading as ``loaded_before``, ``unchanged``, ``malformed`` or ``load``."""
    join_keys = ["file_name", "content_hash"]
    file_stats = materialize(
        files.select(
            *VERSION_ORDER,
            "file_name",
            F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
            content_hash("file_bytes").alias("content_hash"),
            F.is_valid_utf8(F.col("file_bytes").cast("string")).alias("valid_utf8"),
            count_json_records("file_bytes").alias("elements"),
        )
    )
    first_ids = file_stats.groupBy(*join_keys).agg(
        F.min_by("file_id", F.struct(*VERSION_ORDER)).alias("first_id")
    )
    recorded = ledger.selectExpr(
        "source_file AS file_name", "content_hash", "true AS recorded"
    ).distinct()
    verdict = (
        F.when(F.col("recorded"), "loaded_before")
        .when(F.col("file_id") != F.col("first_id"), "unchanged")
        .when(F.col("elements").isNull(), "malformed")
        .otherwise("load")
    )
    return join_summary(
        file_stats,
        first_ids.join(recorded, join_keys, "left"),
        join_keys,
        spread_by="file_id",
    ).select(
        "file_id",
        "file_name",
        "size_bytes",
        "content_hash",
        "valid_utf8",
        "elements",
        verdict.alias("verdict"),
    )


def reconcile_row_counts(ledger: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Compare ledger and raw table row counts for each load.

    The ``status`` is ``ok``, ``unrecorded``, ``lost``, ``short`` or ``excess``.
    """
    load_keys = ["source_file", "loaded_at"]
    entries = ledger.select("load_id", *load_keys, "row_count").distinct()
    expected = entries.groupBy(*load_keys).agg(F.sum("row_count").alias("ledger_rows"))
    actual = raw_quotes.withColumnRenamed("inserted_at", "loaded_at").groupBy(
        *load_keys
    )
    actual = actual.agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("source_pos").alias("distinct_positions"),
    )
    status = (
        F.when(F.col("ledger_rows").isNull(), "unrecorded")
        .when(
            F.expr("raw_rows = ledger_rows AND distinct_positions = ledger_rows"), "ok"
        )
        .when(F.col("raw_rows") == 0, "lost")
        .when(F.expr("distinct_positions < ledger_rows"), "short")
        .otherwise("excess")
    )
    joined = expected.join(actual, load_keys, "full").fillna(
        0, ["raw_rows", "distinct_positions"]
    )
    return joined.withColumn("status", status)


def load_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append file versions that are not in the ledger to a raw table and return its rows."""
    raw_table = RawTable(spark, output_dir or new_folder(spark, "raw"))
    ledger = read_table(spark, data_dir, "load_ledger")
    raw_table.load(read_table(spark, data_dir, "landed_files"), earlier_ledger=ledger)
    if output_dir:
        raw_table.show_as(default_name(output_dir))
    fields = ("code", "name", "bid", "epoch")
    return with_fields(raw_table.rows(), *fields).select(
        "file_id", "source_file", "source_pos", *fields
    )


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and report how each landed file would be handled."""
    return classify_files(
        read_table(spark, data_dir, "landed_files"),
        read_table(spark, data_dir, "load_ledger"),
    )


def reconcile_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the raw table to flag missing, partial, duplicated or unrecorded loads."""
    return reconcile_row_counts(
        read_table(spark, data_dir, "load_ledger"),
        read_table(spark, data_dir, "raw_quotes"),
    )
