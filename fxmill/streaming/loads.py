"""Streaming jobs that process landed files and raw quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.nulls import all_not_null
from fxmill.functions.pairs import MAJOR_CURRENCIES
from fxmill.functions.quote_fields import quote_id
from fxmill.functions.times import truncate_to_day, hours
from fxmill.operators.latest import keep_first
from fxmill.plans.ingest.extract import land_passing
from fxmill.plans.ingest.responses import filter_passing_attempts
from fxmill.plans.models.fact import FACT_KEY, METRIC_COLUMNS
from fxmill.plans.models.merge import StoredModels
from fxmill.sources import landing
from fxmill.sources.quotes import (
    CURRENCY_QUOTE_KEY,
    LOAD_ORDER,
    select_keyed_rows,
    with_fields,
)
from fxmill.sources.raw_table import FILE_KEY, RawTable
from fxmill.sources.tables import read_table
from fxmill.sources.versioned import KeyedTable, VersionedTable
from fxmill.streaming.job import StreamingJob
from fxmill.streaming.recent import RecentKeys
from fxmill.streaming.replay import DEFAULT_DELIVERIES, split_by_arrival_time, replay
from fxmill.workspace import discarding_intermediates, materialize, new_folder

# Thirty weekday quotes span about six weeks, so every regular redelivery falls within this limit.
MAX_QUOTE_AGE_DAYS = 60


class FileIngest(StreamingJob):
    """Loads files, deduplicated by name and content. Malformed files are recorded in ``raw`` without failing the job."""

    arrival_order = landing.VERSION_ORDER

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.raw = RawTable(spark, f"{folder}/raw")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.raw.load(batch_df, label)

    def read(self) -> DataFrame:
        return self.raw.rows()


class QuoteDeduplication(StreamingJob):
    """Deduplicates quotes, keeping the first occurrence of each. Rows must arrive in load order.

    Rows more than ``MAX_QUOTE_AGE_DAYS`` old at load time are dropped, so older keys can be evicted from state.
    """

    arrival_order = LOAD_ORDER

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = "currency_code STRING, quoted_at TIMESTAMP_NTZ"
        schema = f"quote_id STRING, {key_schema}, bid DOUBLE, inserted_at TIMESTAMP_NTZ, source_file STRING"
        self._quotes = VersionedTable(spark, f"{folder}/quotes", schema)
        self.remembered = RecentKeys(
            spark, f"{folder}/remembered", key_schema, FACT_KEY, "quoted_at"
        )
        self._max_age = hours(24 * MAX_QUOTE_AGE_DAYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quotes = select_keyed_rows(
            stream_df, CURRENCY_QUOTE_KEY, "bid"
        ).withColumnRenamed("code", "currency_code")
        return quotes.filter(F.col("quoted_at") >= F.col("inserted_at") - self._max_age)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_quotes = self.remembered.unseen(keep_first(batch_df, FACT_KEY, LOAD_ORDER))
        new_quotes = new_quotes.select(
            quote_id("currency_code"), *FACT_KEY, "bid", "inserted_at", "source_file"
        )
        self.remembered.remember(
            self._quotes.append(new_quotes, label),
            F.max("inserted_at") - self._max_age,
            label,
        )

    def read(self) -> DataFrame:
        return self._quotes.read()


class FactRefresh(StreamingJob):
    """Merges each batch into the deduplicated fact table. The result is independent of lateness and arrival order."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None):
        super().__init__(spark, folder)
        self._models = StoredModels(spark, folder, namespace)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._models.merge(batch_df, label)

    def read(self) -> DataFrame:
        return self._models.read()


class QualityMonitor(StreamingJob):
    """Counts row-level data quality failures per file and load day. Failures never stop the stream."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "source_file STRING, load_day DATE, raw_rows BIGINT, null_code BIGINT, null_bid BIGINT, "
            "null_time BIGINT, unaccepted BIGINT, incomplete BIGINT, passed BOOLEAN"
        )
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["source_file", "load_day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        required_fields = ("code", "bid", "quoted_at")
        counts = (
            with_fields(stream_df, *required_fields)
            .groupBy("source_file", truncate_to_day("inserted_at").alias("load_day"))
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(F.isnull("code")).alias("null_code"),
                F.count_if(F.isnull("bid")).alias("null_bid"),
                F.count_if(F.isnull("quoted_at")).alias("null_time"),
                F.count_if(~F.col("code").isin(*MAJOR_CURRENCIES)).alias("unaccepted"),
                F.count_if(~all_not_null(*required_fields)).alias("incomplete"),
            )
        )
        return counts.withColumn("passed", F.expr("incomplete = 0 AND unaccepted = 0"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Spark commits aggregation state only if the batch is consumed, so evaluate it even if already written.
        self._counts.upsert(
            materialize(batch_df) if self._counts.has(label) else batch_df, label
        )

    def read(self) -> DataFrame:
        return self._counts.read()


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed files into an empty raw table as they arrive."""
    raw_df = replay(
        FileIngest, read_table(spark, data_dir, "landed_files"), "landed_at", output_dir
    ).read()
    fields = ("code", "bid", "epoch")
    return with_fields(raw_df, *fields).select(*FILE_KEY, "source_pos", *fields)


def stream_extracted_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the logged responses in turn while a stream follows the landing folder and loads every version.

    The stream is restarted between the deliveries, so most files are replaced before it looks.
    """
    folder = output_dir or new_folder(spark, "followed")
    landing_dir = f"{folder}/landing"
    landing.enable_journal(spark, landing_dir)
    with discarding_intermediates():
        passing_attempts = materialize(
            filter_passing_attempts(read_table(spark, data_dir, "api_responses"))
        )
        for responses in split_by_arrival_time(
            passing_attempts, "requested_at", DEFAULT_DELIVERIES
        ):
            land_passing(responses, landing_dir)
            FileIngest(spark, folder).catch_up(landing.stream_files(spark, landing_dir))
    fields = ("code", "codein", "bid", "epoch")
    quotes = with_fields(FileIngest(spark, folder).read(), *fields).withColumnRenamed(
        "file_id", "response_id"
    )
    file_name = landing.decode_file_name(F.col("source_file")).alias("source_file")
    return quotes.select(file_name, "response_id", "source_pos", *fields)


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate quotes that are redelivered by overlapping extracts."""
    return replay(
        QuoteDeduplication,
        read_table(spark, data_dir, "raw_quotes"),
        "inserted_at",
        output_dir,
    ).read()


def stream_fact_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the deduplicated fact table, including late quotes and corrections."""
    job = replay(
        FactRefresh,
        read_table(spark, data_dir, "raw_quotes"),
        "inserted_at",
        output_dir,
    )
    return job.read().select(*METRIC_COLUMNS)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the row-level data quality checks on loads as they arrive."""
    return replay(
        QualityMonitor,
        read_table(spark, data_dir, "raw_quotes"),
        "inserted_at",
        output_dir,
    ).read()
