"""Monthly data profiling of the schemaless raw table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmill.functions.documents import json_type
from fxmill.functions.nulls import all_not_null
from fxmill.functions.quote_fields import FIELDS, STAGED_FIELDS
from fxmill.functions.times import truncate_to_month
from fxmill.sources.quotes import CURRENCY_QUOTE_KEY, with_fields
from fxmill.sources.tables import read_table
from fxmill.workspace import materialize

# 2**16 HyperLogLog registers give a standard error of 0.4% in 32 KB.
SKETCH_BITS = 16


def detect_schema_drift(raw: DataFrame) -> DataFrame:
    """Return each top-level key and JSON type per month, with its share of rows and whether it is new."""
    json_map = F.try_parse_json("raw_data").try_cast("map<string,variant>")
    json_objects = raw.select(
        truncate_to_month("inserted_at").alias("month"),
        "source_file",
        F.explode(F.array(json_map)).alias("keys"),
    )
    entries = json_objects.filter("keys IS NOT NULL").select(
        "month",
        "source_file",
        F.posexplode_outer("keys").alias("place", "key_name", "value"),
    )
    # Count each object at its first entry (or its only row, if empty) to avoid a second scan.
    counts = materialize(
        entries.groupBy(
            "month", "key_name", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct("source_file").alias("files"),
            F.count_if(F.expr("coalesce(place, 0) = 0")).alias("objects"),
        )
    )
    monthly_totals = counts.groupBy("month").agg(F.sum("objects").alias("month_rows"))
    first_month = F.min("month").over(Window.partitionBy("key_name", "json_type"))
    return (
        counts.filter("key_name IS NOT NULL")
        .join(monthly_totals, "month")
        .select(
            "month",
            "key_name",
            "json_type",
            "raw_rows",
            F.expr("raw_rows / month_rows AS share"),
            "files",
            (F.col("month") == first_month).alias("is_new"),
            F.col("key_name")
            .isin(*[FIELDS[name].key for name in STAGED_FIELDS])
            .alias("staged"),
        )
    )


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct quote and currency counts per load month and overall (period ``all``).

    Monthly HyperLogLog sketches are merged for the total, so the table is scanned once and no keys are shuffled.
    """
    quote_hash = F.when(
        all_not_null(*CURRENCY_QUOTE_KEY), F.xxhash64(*CURRENCY_QUOTE_KEY)
    )
    currency_hash = F.when(F.isnotnull("code"), F.xxhash64("code"))
    monthly_sketches = (
        with_fields(raw, *CURRENCY_QUOTE_KEY)
        .groupBy(truncate_to_month("inserted_at").alias("month"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg(quote_hash, SKETCH_BITS).alias("quotes"),
            F.hll_sketch_agg(currency_hash, SKETCH_BITS).alias("currencies"),
        )
    )
    period_sketches = monthly_sketches.withColumn(
        "period", F.explode(F.expr("array(left(string(month), 7), 'all')"))
    )
    default_total = raw.sparkSession.range(1).selectExpr(
        "'all' AS period", "0L AS raw_rows"
    )
    return (
        period_sketches.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("quotes", True)).alias(
                "distinct_quotes"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("currencies", True)).alias(
                "distinct_currencies"
            ),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming JSON keys and types to detect upstream schema changes."""
    return detect_schema_drift(read_table(spark, data_dir, "raw_quotes"))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor duplication in the raw table using inexpensive approximate distinct counts."""
    return estimate_distinct_counts(read_table(spark, data_dir, "raw_quotes"))
