"""Quote redeliveries and corrections across loads."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from fxmill.functions.nulls import all_not_null
from fxmill.functions.times import start_of_day, truncate_to_month
from fxmill.operators.latest import keep_last
from fxmill.operators.runs import find_runs
from fxmill.operators.windows import with_window_columns, with_row_number
from fxmill.sources.published import PublishedTable
from fxmill.sources.quotes import (
    CURRENCY_QUOTE_KEY,
    LOAD_ORDER,
    PAIR_KEY,
    PAIR_QUOTE_KEY,
    select_keyed_rows,
    with_fields,
)
from fxmill.sources.tables import read_table
from fxmill.workspace import new_folder


def compacted(raw: DataFrame) -> DataFrame:
    """Deduplicate each pair's quotes, keeping the latest delivery, its original JSON and the number of copies.

    Rows without a code or timestamp cannot be matched by key, so only their exact duplicates are merged.
    """
    fallback_key = F.when(~all_not_null(*CURRENCY_QUOTE_KEY), F.struct(*LOAD_ORDER))
    deliveries = with_fields(raw, *PAIR_QUOTE_KEY).groupBy(
        *PAIR_QUOTE_KEY, fallback_key
    )
    deduplicated = deliveries.agg(
        F.max(F.struct(*LOAD_ORDER, "raw_data")).alias("latest"),
        F.count("*").alias("copies"),
        F.min("inserted_at").alias("first_inserted_at"),
    )
    return deduplicated.select("latest.*", "copies", "first_inserted_at")


def revisions(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each quote's bid and ask, with validity intervals based on load time."""
    price_cols = ("bid", "ask")
    latest_per_load = keep_last(
        select_keyed_rows(raw, PAIR_QUOTE_KEY, *price_cols),
        [*PAIR_QUOTE_KEY, "inserted_at"],
        LOAD_ORDER,
        price_cols,
    )
    versions = find_runs(
        latest_per_load, PAIR_QUOTE_KEY, ["inserted_at"], price_cols
    ).selectExpr(
        *PAIR_QUOTE_KEY,
        *price_cols,
        "first.inserted_at AS valid_from",
        "following.inserted_at AS valid_to",
        "length AS deliveries",
    )
    return with_row_number(versions, PAIR_QUOTE_KEY, ["valid_from"], "version").select(
        *PAIR_QUOTE_KEY,
        F.col("version").cast("int"),
        *price_cols,
        "valid_from",
        "valid_to",
        "deliveries",
    )


def compute_restatements(raw: DataFrame) -> DataFrame:
    """Compare each month's closing rate as of the accounting cutoff with its current value.

    The cutoff is the end of the first day of the following month.
    """
    quotes = (
        select_keyed_rows(raw, PAIR_QUOTE_KEY, "bid")
        .filter("bid > 0")
        .withColumn("month", truncate_to_month("quoted_at"))
    )
    cutoff = start_of_day(F.date_add(F.add_months("month", 1), 1))
    quote = F.struct("quoted_at", *LOAD_ORDER, "bid")
    closing_rates = quotes.groupBy(*PAIR_KEY, "month").agg(
        F.max(F.when(F.col("inserted_at") < cutoff, quote)).alias("known"),
        F.max(quote).alias("current"),
    )
    status = (
        F.when(F.isnull("known"), "unknown")
        .when(F.expr("known.quoted_at != current.quoted_at"), "late_quote")
        .when(F.expr("known.bid != current.bid"), "corrected")
        .otherwise("same")
    )
    return closing_rates.withColumn("status", status).selectExpr(
        *PAIR_KEY,
        "month",
        "known.quoted_at AS known_quoted_at",
        "known.bid AS known_bid",
        "current.quoted_at AS current_quoted_at",
        "current.bid AS current_bid",
        "status",
    )


def compute_load_overlap(raw: DataFrame) -> DataFrame:
    """Count each load's rows by category: missing key, new quote, changed bid or unchanged bid."""
    quotes = (
        with_fields(raw, *CURRENCY_QUOTE_KEY, "bid")
        .select(*CURRENCY_QUOTE_KEY, *LOAD_ORDER, "bid")
        .distinct()
    )

    def classify_delivery(window: WindowSpec) -> dict[str, Column]:
        return {
            "kind": F.when(~all_not_null(*CURRENCY_QUOTE_KEY), "keyless")
            .when(F.lag("inserted_at").over(window).isNull(), "new")
            .when(F.lag("bid").over(window).eqNullSafe(F.col("bid")), "repeated")
            .otherwise("changed")
        }

    loads = with_window_columns(
        quotes, CURRENCY_QUOTE_KEY, LOAD_ORDER, classify_delivery, before=1
    ).groupBy("inserted_at", "source_file")
    kinds = ("keyless", "new", "changed", "repeated")
    return loads.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in kinds],
    )


def compact_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw table without superseded deliveries. Readers see the old version until the write completes."""
    table = PublishedTable(spark, output_dir or new_folder(spark, "compacted"))
    return table.replace(compacted(read_table(spark, data_dir, "raw_quotes")))


def quote_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the revision history of every quote to a table."""
    table = PublishedTable(spark, output_dir or new_folder(spark, "revisions"))
    return table.replace(revisions(read_table(spark, data_dir, "raw_quotes")))


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which month-end rates changed after the accounting cutoff."""
    return compute_restatements(read_table(spark, data_dir, "raw_quotes"))


def load_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each load was new data."""
    return compute_load_overlap(read_table(spark, data_dir, "raw_quotes"))
