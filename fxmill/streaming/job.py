"""Base class for streaming jobs, providing checkpointing and idempotent micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fxmill.workspace import discarding_intermediates


class StreamingJob(ABC):
    """A job that stores its checkpoint and tables under ``folder``, so a new instance can resume from them.

    After a restart, Spark retries the unfinished batch. Every write uses the batch label as an idempotency
    key. A job writes the state for its next batch last, so a retry computes the same rows and writes only
    those that are missing.
    """

    output_mode = "append"
    # Columns by which the input must be ordered across batches; empty if order does not matter.
    arrival_order: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._progress = f"{folder}/progress"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query in the background. By default, each batch starts as soon as the previous one ends."""
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", self._progress)
        writer = writer.foreachBatch(self._run_batch)
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates():
            self.apply(batch_df, f"batch {batch_id}")
