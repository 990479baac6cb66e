"""Reports on the rows and values that fail data tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.nulls import all_not_null
from fxmill.functions.pairs import MAJOR_CURRENCIES
from fxmill.functions.quote_fields import FIELDS, quote_id
from fxmill.operators.latest import keep_last
from fxmill.sources.quotes import (
    CURRENCY_QUOTE_KEY,
    LOAD_ORDER,
    PAIR_QUOTE_KEY,
    select_keyed_rows,
    with_fields,
)
from fxmill.sources.tables import read_table

# Maps each required staging column to its source field.
REQUIRED_FIELDS = {"currency_code": "code", "bid": "bid", "quoted_at": "quoted_at"}


def report_duplicate_quote_ids(raw: DataFrame) -> DataFrame:
    """Return each duplicate key with its number of rows, loads and distinct bids."""
    grouped = select_keyed_rows(raw, CURRENCY_QUOTE_KEY, "bid").groupBy(
        *CURRENCY_QUOTE_KEY
    )
    key_stats = grouped.agg(
        F.count("*").alias("copies"),
        F.count_distinct("inserted_at", "source_file").alias("loads"),
        F.count_distinct("bid").alias("distinct_bids"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    )
    return (
        key_stats.filter("copies > 1")
        .select(quote_id(), "*")
        .withColumnRenamed("code", "currency_code")
    )


def report_missing_values(raw: DataFrame) -> DataFrame:
    """Return one row for each raw row and required column that is null after parsing.

    The ``cause`` is ``no_object``, ``absent``, ``null`` or ``junk`` (a malformed value).
    """
    incomplete = with_fields(raw, *REQUIRED_FIELDS.values()).filter(
        ~all_not_null(*REQUIRED_FIELDS.values())
    )
    parsed = incomplete.withColumn(
        "keys", F.try_parse_json("raw_data").try_cast("map<string,variant>")
    )

    def diagnose_null(column: str, field: str) -> Column:
        value = F.try_element_at("keys", F.lit(FIELDS[field].key))
        cause = (
            F.when(F.isnotnull(field), None)
            .when(F.isnull("keys"), "no_object")
            .when(value.isNull(), "absent")
            .when(F.is_variant_null(value), "null")
            .otherwise("junk")
        )
        return F.struct(F.lit(column).alias("column_name"), cause.alias("cause"))

    null_causes = F.array(
        *[diagnose_null(column, field) for column, field in REQUIRED_FIELDS.items()]
    )
    return parsed.select(*LOAD_ORDER, F.inline(null_causes)).filter("cause IS NOT NULL")


def report_unaccepted_currencies(
    raw: DataFrame, accepted: tuple[str, ...] = MAJOR_CURRENCIES
) -> DataFrame:
    """Return each currency code not in ``accepted``, with counts of the affected rows, quotes and files."""
    failing = with_fields(raw, "code", "quoted_at").filter(
        ~F.col("code").isin(*accepted)
    )
    return failing.groupBy(F.col("code").alias("currency_code")).agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("quoted_at").alias("quotes"),
        F.count_distinct("source_file").alias("files"),
        F.min("quoted_at").alias("first_quoted_at"),
        F.max("quoted_at").alias("last_quoted_at"),
    )


def report_key_collisions(raw: DataFrame) -> DataFrame:
    """Return keys shared by multiple quote currencies, and the currency that the deduplicated fact table keeps."""
    per_pair = keep_last(
        select_keyed_rows(raw, PAIR_QUOTE_KEY), PAIR_QUOTE_KEY, LOAD_ORDER
    )
    per_key = per_pair.groupBy(*CURRENCY_QUOTE_KEY).agg(
        F.sort_array(F.collect_list("codein")).alias("quote_currencies"),
        F.max_by("codein", F.struct(*LOAD_ORDER)).alias("winning_currency"),
    )
    collisions = per_key.filter("size(quote_currencies) > 1")
    return collisions.select(quote_id(), "*").withColumnRenamed("code", "currency_code")


def find_duplicate_quote_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that fail the uniqueness test."""
    return report_duplicate_quote_ids(read_table(spark, data_dir, "raw_quotes"))


def find_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows that fail the not-null tests, with the cause of each failure."""
    return report_missing_values(read_table(spark, data_dir, "raw_quotes"))


def find_unaccepted_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currency codes that fail the accepted-values test."""
    return report_unaccepted_currencies(read_table(spark, data_dir, "raw_quotes"))


def find_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes of different pairs that the fact table merges because its key omits the quote currency."""
    return report_key_collisions(read_table(spark, data_dir, "raw_quotes"))
