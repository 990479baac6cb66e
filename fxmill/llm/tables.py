"""Corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm.batches import BATCH_BYTES

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size for rows containing full texts. Affects memory usage, not results."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. Also applies ``configure_arrow_batch_size`` to the session, as corpus jobs need it."""
    configure_arrow_batch_size(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return whether a document is held out from classifier training. Rows with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold,
        F.lit(False),
    )
