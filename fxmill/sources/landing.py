"""The landing folder: one JSON document per pair, written, listed and read by the executors.

A file's name is its path within the folder, exactly as it stands there. Only what this module keeps for itself is
passed over: unfinished files, and the journal that holds every version of a file for the streams that follow it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.documents import content_hash
from fxmill.operators.latest import keep_first
from fxmill.sources.arrivals import append_in_order, stream_in_batches
from fxmill.sources.filesystem import Folder, resolve_filesystem, without_wildcards
from fxmill.sources.listing import repartition_by_size, list_files
from fxmill.sources.tables import SCHEMAS
from fxmill.workspace import discarding_intermediates, materialize_with_metric

JOURNAL_DIR = ".journal"
LINES_SUFFIX = ".jsonl"
VERSION_ORDER = ("landed_at", "file_id")

_TEMP_FILE_PATTERN = r"^[.][0-9a-f]{32}[.]tmp\z"
_JOURNAL_SCHEMA = f"{SCHEMAS['landed_files']}, content_hash STRING"
_BATCH_BYTES = 1 << 20


class Listing(NamedTuple):
    """A materialized ``list_files`` result. ``documents`` counts the files that are read whole (not JSON Lines)."""

    uri: str
    files: DataFrame
    documents: int
    document_bytes: int
    line_files: int


def require_folder(landing_dir: str | None) -> str:
    if not landing_dir or not landing_dir.strip():
        raise ValueError("A landing folder is required.")
    return landing_dir


def encode_file_name(name: Column) -> Column:
    """Percent-encode ``/``, NUL and ``%`` so that external input can be used as a single file name."""
    for character in "%/\0":
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return name


def decode_file_name(name: Column) -> Column:
    """Decode a name produced by ``encode_file_name``."""
    for character in "\0/%":
        name = F.replace(name, F.lit(f"%{ord(character):02X}"), F.lit(character))
    return name


def extract_jsonl_landing(file_name_column: str) -> Column:
    """Extract the JSON Lines landing (see ``json_lines``) from a file path, or an empty string for other files."""
    return F.regexp_extract(file_name_column, rf"(?s)^(.*?\{LINES_SUFFIX})(/|\z)", 1)


@contextmanager
def replacing_file(
    store: fs.FileSystem, root: str, name: str
) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing within a task, and move it to ``name`` on success."""
    temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    store.move(temp_path, f"{root}/{name}")


def write_files(files: DataFrame, landing_dir: str) -> None:
    """Write each row's ``file_bytes`` to its ``file_name``, which must be encoded with ``encode_file_name``.

    Other files are left untouched. Each write is atomic and idempotent, so tasks are safe to retry.
    """
    folder = Folder(files.sparkSession, require_folder(landing_dir))
    folder.create()
    uri = folder.uri

    def write_partition(rows: Iterator[Row]) -> None:
        store, root = resolve_filesystem(uri)
        for name, content in rows:
            if "/" in name:
                raise ValueError(f"{name!r} is not the name of one file.")
            with replacing_file(store, root, name) as stream:
                stream.write(content)

    # Iterate over rows so that workers receive a few files at a time rather than Arrow batches of thousands.
    files.select("file_name", "file_bytes").foreachPartition(write_partition)


def list_landed_files(
    spark: SparkSession, landing_dir: str, except_ids: DataFrame | None = None
) -> Listing:
    """List the landing folder recursively, excluding files whose ``file_id`` is in ``except_ids``."""
    uri = Folder(spark, require_folder(landing_dir)).uri
    files = list_files(spark, uri, JOURNAL_DIR).filter(
        ~F.col("file_name").rlike(_TEMP_FILE_PATTERN)
    )
    if except_ids is not None:
        files = files.join(except_ids.select("file_id"), "file_id", "left_anti")
    document_size = F.when(extract_jsonl_landing("file_name") == "", F.col("size"))
    files, totals = materialize_with_metric(
        files,
        F.struct(
            F.count(document_size), F.zeroifnull(F.sum(document_size)), F.count("*")
        ),
    )
    return Listing(uri, files, *totals[:2], totals[2] - totals[0])


def read_files(
    spark: SparkSession, landing_dir: str, except_ids: DataFrame | None = None
) -> DataFrame:
    """List a folder and read it with ``read_documents``. Files whose ID is in ``except_ids`` are never opened."""
    return read_documents(list_landed_files(spark, landing_dir, except_ids))


def read_documents(listing: Listing) -> DataFrame:
    """Return ``file_id, file_name, landed_at, file_bytes`` for every listed file that is not JSON Lines."""
    uri = listing.uri
    documents = listing.files.filter(extract_jsonl_landing("file_name") == "")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = resolve_filesystem(uri)
        for batch in batches:
            start, contents, buffered_bytes = 0, [], 0
            for end, name in enumerate(batch["file_name"].to_pylist(), 1):
                with store.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    contents.append(stream.read())
                if (
                    buffered_bytes := buffered_bytes + len(contents[-1])
                ) >= _BATCH_BYTES or end == len(batch):
                    yield batch[start:end].append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    start, contents, buffered_bytes = end, [], 0

    partitioned_documents = repartition_by_size(
        documents, "file_name", listing.documents, listing.document_bytes
    )
    return partitioned_documents.drop("size").mapInArrow(
        read_partition, SCHEMAS["landed_files"]
    )


def has_journal(spark: SparkSession, landing_dir: str) -> bool:
    """Return whether the folder has a journal, in which case every landing must update it."""
    return Folder(spark, _journal_path(landing_dir)).exists()


def enable_journal(spark: SparkSession, landing_dir: str) -> None:
    """Create the journal so that every subsequently landed file version is retained."""
    Folder(spark, _journal_path(require_folder(landing_dir))).create()


@discarding_intermediates()
def record_versions(files: DataFrame, landing_dir: str) -> None:
    """Deduplicate files by name and content hash, keeping the earliest, and append new versions to the journal."""
    dedup_keys = ["file_name", "content_hash"]
    hashed_files = files.select(
        "file_id",
        "file_name",
        "landed_at",
        "file_bytes",
        content_hash("file_bytes").alias(dedup_keys[1]),
    )
    existing_keys = _read_journal(files.sparkSession, landing_dir).select(*dedup_keys)
    new_versions = keep_first(hashed_files, dedup_keys, VERSION_ORDER).join(
        existing_keys, dedup_keys, "left_anti"
    )
    new_versions, count = materialize_with_metric(new_versions, F.count("*"))
    if count:
        append_in_order(new_versions, _journal_path(landing_dir), VERSION_ORDER)


def stream_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream every version of every document, including versions overwritten before the stream read them.

    Landings are journaled at write time, and files added any other way are journaled on each call. A backlog is
    read oldest first in size-limited micro-batches. JSON Lines files are too large to journal and need a batch load.
    """
    enable_journal(spark, landing_dir)
    record_versions(
        read_files(spark, landing_dir, except_ids=_read_journal(spark, landing_dir)),
        landing_dir,
    )
    return stream_in_batches(spark, _journal_path(landing_dir), SCHEMAS["landed_files"])


def _read_journal(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(_JOURNAL_SCHEMA).parquet(
        without_wildcards(_journal_path(landing_dir))
    )


def _journal_path(landing_dir: str) -> str:
    return f"{landing_dir}/{JOURNAL_DIR}/versions"
