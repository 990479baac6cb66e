"""Paginated listing of arbitrarily large folders, and size-based partitioning of their files."""

import math
import os
import stat
import time
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.times import EPOCH_SQL
from fxmill.operators.windows import with_running_sum
from fxmill.sources.filesystem import Folder
from fxmill.workspace import new_scratch_folder

PAGE_ENTRIES = 20_000
TASK_BYTES_SETTING = "spark.fxmill.maxTaskBytes"
DEFAULT_TASK_BYTES = 32 << 20
# Estimated cost of opening a file, in bytes read. Ensures that empty files are also distributed across tasks.
OPEN_COST_BYTES = 4096

# A file modified within this interval before being listed may change again without its mtime changing.
_MTIME_RESOLUTION_MICROS = 2_000_000
_ENTRY_TYPE = pa.struct(
    {"file_name": pa.string(), "size": pa.int64(), "modified_micros": pa.int64()}
)
_PAGE_SCHEMA = (
    "file_name STRING, size BIGINT, modified_micros BIGINT, listed_micros BIGINT"
)


def list_files(spark: SparkSession, uri: str, skipped_folder: str) -> DataFrame:
    """Return ``file_id, file_name, landed_at, size`` for every file under ``uri``, excluding ``skipped_folder``.

    ``file_id`` hashes the name, size and mtime. Materialize the result before reusing it, since the folder may change.
    """
    list_pages = _list_mounted_files if uri.startswith("file:") else _list_remote_files
    modified_micros = F.col("modified_micros")
    listed_micros = F.col("listed_micros")
    recent_change_salt = F.when(
        listed_micros - modified_micros < _MTIME_RESOLUTION_MICROS, listed_micros
    )
    file_id = F.xxhash64(
        "file_name", "size", modified_micros, recent_change_salt
    ).alias("file_id")
    landed_at = F.expr(
        f"{EPOCH_SQL} + modified_micros * INTERVAL '0.000001' SECOND"
    ).alias("landed_at")
    return list_pages(spark, uri, skipped_folder).select(
        file_id, "file_name", landed_at, "size"
    )


def get_max_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def repartition_by_size(
    files: DataFrame, key: str, row_count: int, total_bytes: int
) -> DataFrame:
    """Repartition materialized rows, capping each partition's total ``size`` at ``get_max_task_bytes`` plus one row."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    max_task_bytes = get_max_task_bytes(files.sparkSession)
    total_cost = total_bytes + row_count * OPEN_COST_BYTES
    if total_cost <= max_task_bytes:
        return files.repartition(parallelism)
    partition_bytes = min(max_task_bytes, math.ceil(total_cost / parallelism))
    single_group = files.withColumn("_series", F.lit(0))
    files_with_offsets = with_running_sum(
        single_group, ["_series"], [key], {"_before": F.col("size") + OPEN_COST_BYTES}
    )
    return files_with_offsets.repartitionById(
        math.ceil(total_cost / partition_bytes),
        F.expr(f"int(_before div {partition_bytes})"),
    ).select(files.columns)


def _list_mounted_files(
    spark: SparkSession, uri: str, skipped_folder: str
) -> DataFrame:
    """Stream the top-level entry names from one task, then stat them and walk subfolders in parallel."""
    root = uri.removeprefix("file:")
    page_size = PAGE_ENTRIES

    def iter_names(prefix: str) -> Iterator[str]:
        with os.scandir(f"{root}/{prefix}") as entries:
            yield from (
                prefix + entry.name
                for entry in entries
                if prefix + entry.name != skipped_folder
            )

    def stat_recursively(names: Iterable[str]) -> Iterator[tuple]:
        for name in names:
            with suppress(FileNotFoundError):
                status = os.stat(f"{root}/{name}")
                if stat.S_ISDIR(status.st_mode):
                    yield from stat_recursively(iter_names(f"{name}/"))
                elif stat.S_ISREG(status.st_mode):
                    yield name, status.st_size, status.st_mtime_ns // 1000

    def list_root_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch([pa.array(page)], names=["name"])
            for page in batched(iter_names(""), page_size)
        )

    def stat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _paginate_files(
            stat_recursively(
                name for batch in batches for name in batch["name"].to_pylist()
            ),
            page_size,
        )

    names = spark.range(1, numPartitions=1).mapInArrow(list_root_entries, "name STRING")
    return names.repartition(spark.sparkContext.defaultParallelism, "name").mapInArrow(
        stat_partition, _PAGE_SCHEMA
    )


def _list_remote_files(spark: SparkSession, uri: str, skipped_folder: str) -> DataFrame:
    """List remote files on the driver, writing each page to scratch storage as it arrives.

    Only Hadoop paginates remote listings, and it cannot be called from tasks.
    """
    scratch_dir = new_scratch_folder(spark)
    Folder(spark, scratch_dir).create()
    files = (
        file
        for file in Folder(spark, uri).walk()
        if not file[0].startswith(f"{skipped_folder}/")
    )
    for page in _paginate_files(files, PAGE_ENTRIES):
        spark.createDataFrame(pa.table(page)).coalesce(1).write.parquet(
            scratch_dir, mode="append"
        )
    return spark.read.schema(_PAGE_SCHEMA).parquet(scratch_dir)


def _paginate_files(files: Iterator[tuple], page_size: int) -> Iterator[pa.RecordBatch]:
    start_micros = time.time_ns() // 1000
    for page in batched(files, page_size):
        entries = pa.RecordBatch.from_struct_array(pa.array(page, _ENTRY_TYPE))
        yield entries.append_column("listed_micros", pa.repeat(start_micros, len(page)))
