"""The input tables: one Parquet file or folder each, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "api_responses": (
        "response_id BIGINT, run_id BIGINT, attempt INT, pair STRING, requested_at TIMESTAMP_NTZ, "
        "status INT, body STRING"
    ),
    "landed_files": "file_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, file_bytes BINARY",
    "raw_quotes": "raw_data STRING, inserted_at TIMESTAMP_NTZ, source_file STRING, source_pos BIGINT",
    "load_ledger": (
        "load_id BIGINT, source_file STRING, content_hash STRING, loaded_at TIMESTAMP_NTZ, row_count BIGINT"
    ),
    "currency_pairs": "pair STRING, pair_name STRING",
    "pair_starts": "pair STRING, first_day DATE",
    "market_holidays": "currency STRING, holiday DATE, holiday_name STRING",
    "quote_ticks": (
        "tick_id BIGINT, pair STRING, quoted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "bid DOUBLE, ask DOUBLE"
    ),
    "tick_reviews": "review_id BIGINT, tick_id BIGINT, reviewed_at TIMESTAMP_NTZ, is_bad BOOLEAN",
    "foreign_payments": (
        "payment_id BIGINT, account_id BIGINT, currency STRING, amount DECIMAL(18,4), "
        "booked_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "quality_rules": (
        "rule_id BIGINT, table_name STRING, column_name STRING, rule_kind STRING, accepted ARRAY<STRING>"
    ),
}
_JSON_TABLES = ("api_responses", "landed_files", "raw_quotes")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return _repartition_if_small(df) if name in _JSON_TABLES else df


def _repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition small tables only. A few megabytes are read as one split, which would limit parsing to one core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
