"""Parquet folders used as streaming sources with size-limited micro-batches.

Spark adds files to a batch in modification time order until the batch is full. To preserve row order across
batches, files are range-partitioned by arrival order and given increasing modification times.
"""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxmill.sources.filesystem import Folder, without_wildcards

BATCH_BYTES_SETTING = "spark.fxmill.maxBatchBytes"
DEFAULT_BATCH_BYTES = 8 << 30


def stream_in_batches(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a folder in micro-batches capped by ``BATCH_BYTES_SETTING``. A larger file gets its own batch."""
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(without_wildcards(path))
    )


def append_in_order(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Append rows to be streamed in ``order_by`` order, after existing rows. An empty ``order_by`` skips the shuffle."""
    if not order_by:
        df.write.parquet(path, mode="append")
        return
    staging_name = f"_arriving-{uuid.uuid4().hex}"
    target = Folder(df.sparkSession, path)
    staging = Folder(df.sparkSession, f"{path}/{staging_name}")
    # Salt with the source partition ID to avoid skew from large numbers of exact duplicates.
    df.repartitionByRange(*order_by, F.spark_partition_id()).write.parquet(staging.uri)
    mtime_millis = 0
    for name in staging.names():
        if name.endswith(".parquet"):
            mtime_millis = max(mtime_millis + 1, time.time_ns() // 1_000_000)
            staging.date(name, mtime_millis)
            # The timestamp prefix breaks ties on file systems that have coarser mtimes or assign their own.
            target.rename(f"{staging_name}/{name}", f"{mtime_millis}-{name}")
    staging.remove()
