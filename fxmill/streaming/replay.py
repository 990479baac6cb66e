"""Replay a stored table as a stream, for backfills and for testing a job on historical data."""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.times import epoch_micros, from_epoch_micros
from fxmill.sources.arrivals import append_in_order, stream_in_batches
from fxmill.sources.filesystem import Folder
from fxmill.streaming.job import StreamingJob
from fxmill.workspace import new_folder

DEFAULT_DELIVERIES = 2
# Larger tables are split into more deliveries, so file size does not grow with table size.
ROWS_PER_DELIVERY = 500_000_000


class Feed:
    """A streaming source backed by a folder of Parquet files, preserving ``order`` across micro-batches."""

    def __init__(self, template_df: DataFrame, folder: str, order: Sequence[str] = ()):
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._folder = folder
        self._order = order
        Folder(self._spark, folder).create()

    def deliver(self, df: DataFrame) -> None:
        append_in_order(df, self._folder, self._order)

    def stream(self) -> DataFrame:
        return stream_in_batches(self._spark, self._folder, self._schema)


def replay[Job: StreamingJob](
    job_factory: Callable[[SparkSession, str], Job],
    df: DataFrame,
    arrival_col: str,
    output_dir: str | None = None,
    min_deliveries: int = DEFAULT_DELIVERIES,
) -> Job:
    """Stream ``df`` through a job in equal time intervals of ``arrival_col`` and return the last job instance.

    Each delivery is processed by a new instance that resumes from the checkpoint, as a scheduled run would.
    ``output_dir`` must not contain an earlier replay.
    """
    spark = df.sparkSession
    folder = output_dir or new_folder(spark, "stream")
    if Folder(spark, folder).names():
        raise FileExistsError(
            f"A replay needs an empty folder, but {folder} is in use."
        )
    for delivery_df in split_by_arrival_time(df, arrival_col, min_deliveries):
        job = job_factory(spark, folder)
        feed = Feed(df, f"{folder}/feed", job.arrival_order)
        feed.deliver(delivery_df)
        job.catch_up(feed.stream())
    return job


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into at least ``num_splits`` equal time intervals of ``arrival_col``."""
    min_micros, max_micros, row_count = df.agg(
        epoch_micros(F.min(arrival_col)), epoch_micros(F.max(arrival_col)), F.count("*")
    ).first()
    if min_micros is None:
        return [df]
    num_splits = max(num_splits, math.ceil(row_count / ROWS_PER_DELIVERY))
    interval_micros = (max_micros - min_micros) // num_splits + 1
    bounds = [
        from_epoch_micros(min_micros + i * interval_micros)
        for i in range(num_splits + 1)
    ]
    return [
        df.filter((F.col(arrival_col) >= start) & (F.col(arrival_col) < end))
        for start, end in pairwise(bounds)
    ]
