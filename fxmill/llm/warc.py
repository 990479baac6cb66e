"""Write tables as WARC archives and read them back.

Output is byte-for-byte deterministic regardless of input partitioning: shard boundaries come from a hash-based
sample, and ids and dates are derived from the records. Task retries are therefore idempotent. Each file is renamed
to its final name once complete, and the manifest commits the archive.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm import warc_format as warc
from fxmill.llm.batches import BATCH_BYTES
from fxmill.llm.frames import seeded_hash, is_sampled, partition_count, store
from fxmill.llm.shards import arrow_schema
from fxmill.llm.tables import read_table
from fxmill.sources.filesystem import Folder, resolve_filesystem
from fxmill.workspace import discarding_intermediates, new_folder

MANIFEST_DIR = "manifest"

_SAMPLES_PER_SHARD = 16
_HEADER_BYTES = 500
_MANIFEST_SCHEMA = "file STRING, shard INT, records BIGINT, bytes BIGINT, sha256 STRING, first_id BIGINT, last_id BIGINT"
_RECORDS_SCHEMA = (
    "record_id BIGINT, url STRING, captured_at STRING, record_type STRING, warc_id STRING, refers_to_warc_id STRING, "
    "payload_digest STRING, payload BINARY, file STRING"
)


class ArchiveLayout(NamedTuple):
    """Shards hold about ``shard_bytes`` of payload, and their files at most ``file_bytes`` after compression."""

    shard_bytes: int = 1 << 30
    min_shards: int = 48
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 0
    content_type: str = "text/html; charset=utf-8"
    default_date: str = "1970-01-01T00:00:00Z"
    level: int = 6


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as a WARC archive, then read it back and return each record's metadata."""
    archive_dir = output_dir or new_folder(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    write_archive(
        pages.select(
            F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")
        ),
        archive_dir,
    )
    metadata = store(
        read_archive(spark, archive_dir)
        .withColumn("payload_bytes", F.length("payload"))
        .drop("payload")
    )
    return resolve_revisits(metadata, ["payload_bytes"]).select(
        F.col("record_id").alias("page_id"),
        F.col("payload_bytes").cast("long"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        "file",
    )


def write_archive(
    records: DataFrame, archive_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write rows of ``record_id, url, payload`` and optionally ``captured_at`` in id order and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is written as
    a response and the rest as revisits. Every row becomes a record, so exact duplicate rows become revisits too. A
    null payload is written as empty, a null URL as ``about:blank``, and a null id sorts first. A record larger than
    ``file_bytes`` gets its own file. Empty input produces an empty manifest. Raises ``FileExistsError`` if
    ``archive_dir`` already contains an archive.
    """
    spark = records.sparkSession
    target = Folder(spark, archive_dir)
    if MANIFEST_DIR in target.names():
        raise FileExistsError(f"{archive_dir} already holds an archive.")
    target.create()
    uri = target.uri
    keyed = _with_sort_key(records, layout)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first := next(rows, None)) is not None:
            entries = _write_shard(
                _iter_gzip_members(chain([first], rows), layout),
                uri,
                first["shard"],
                layout,
            )
            yield from (
                pa.RecordBatch.from_pylist([entry], arrow_schema(_MANIFEST_SCHEMA))
                for entry in entries
            )

    with discarding_intermediates():
        index = store(keyed.withColumn("size", F.length("payload")).drop("payload"))
        bounds = _shard_bounds(index, layout)

        @F.arrow_udf("int")
        def assign_shard(keys: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(bounds, np.array(keys.to_pylist(), dtype="S")),
                pa.int32(),
            )

        combined = keyed.unionByName(
            _duplicate_payload_markers(index, layout), allowMissingColumns=True
        )
        sharded = combined.withColumn("shard", assign_shard("key")).repartitionById(
            len(bounds) + 1, F.col("shard")
        )
        ordered = sharded.sortWithinPartitions(
            "key", F.desc("original_key"), F.desc("url"), F.desc("captured_at")
        )
        staging_dir = f".{MANIFEST_DIR}-{uuid.uuid4().hex}"
        ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{archive_dir}/{staging_dir}"
        )
    target.rename(staging_dir, MANIFEST_DIR)
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/{MANIFEST_DIR}")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the response and revisit records from the files in the manifest, one record at a time.

    A revisit's ``payload`` is null. The read fails if a file has corrupt or missing records.
    """
    uri = Folder(spark, archive_dir).uri
    manifest = read_manifest(spark, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_file(uri, entry):
                rows.append(row)
                if (
                    size := size + _HEADER_BYTES + len(row["payload"] or b"")
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(
                        rows, arrow_schema(_RECORDS_SCHEMA)
                    )
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema(_RECORDS_SCHEMA))

    return manifest.repartition(partition_count(spark, manifest.count(), 2)).mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Iterable[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its response, copying ``inherited_cols`` and adding its ``record_id`` as ``refers_to``."""
    inherited_cols = list(inherited_cols)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = responses.select(
        F.col("warc_id").alias("refers_to_warc_id"),
        F.col("record_id").alias("refers_to"),
        *inherited_cols,
    )
    revisits = (
        records.filter(is_revisit)
        .drop("refers_to", *inherited_cols)
        .join(originals, "refers_to_warc_id", "left")
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits
    )


def _with_sort_key(records: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Normalize the columns and add ``key``, a string that sorts in id order and ends in the payload's SHA-256."""
    record_id = F.col("record_id").cast("long")
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    sortable_id = F.lpad(F.hex(record_id.bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    key = F.concat(
        F.coalesce(sortable_id, F.lit("-")), F.lit(":"), F.sha2(payload, 256)
    )
    captured_at = F.coalesce(_warc_date(records), F.lit(layout.default_date))
    url = F.make_valid_utf8("url")
    return records.select(
        key.alias("key"),
        record_id.alias("record_id"),
        url.alias("url"),
        captured_at.alias("captured_at"),
        payload.alias("payload"),
    )


def _warc_date(records: DataFrame) -> Column:
    """Format ``captured_at`` as a WARC date. Timestamps without a time zone are treated as UTC."""
    dtype = dict(records.dtypes).get("captured_at")
    if dtype not in ("timestamp", "timestamp_ntz"):
        return F.lit(None).cast("string")
    timestamp = F.col("captured_at")
    if dtype == "timestamp":
        timestamp = F.timestamp_add(
            "MICROSECOND",
            F.unix_micros(timestamp),
            F.lit("1970-01-01").cast("timestamp_ntz"),
        )
    return F.concat(
        F.replace(F.left(timestamp.cast("string"), F.lit(19)), F.lit(" "), F.lit("T")),
        F.lit("Z"),
    )


def _shard_bounds(index: DataFrame, layout: ArchiveLayout) -> np.ndarray:
    """Return the last key of every shard except the final one. Collects about 16 keys per shard to the driver."""
    record_bytes = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    shard_count = max(layout.min_shards, math.ceil(total_bytes / layout.shard_bytes))
    sampled = index.filter(
        is_sampled(
            seeded_hash("key", seed=0),
            record_bytes * (_SAMPLES_PER_SHARD * shard_count / total_bytes),
        )
    )
    keys = np.sort(
        np.array(
            sampled.select("key").distinct().toArrow()["key"].to_pylist(), dtype="S"
        )
    )
    return keys[_SAMPLES_PER_SHARD - 1 :: _SAMPLES_PER_SHARD]


def _duplicate_payload_markers(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return a marker row for each key with a duplicate payload, identifying its response record.

    Markers sort ahead of their key's records, so payloads are shuffled only once, to their shards.
    """
    eligible = index.filter(F.col("size") >= layout.min_revisit_bytes)
    keys = eligible.withColumn("content", F.substring_index("key", ":", -1))
    original = F.max(F.struct("key", "url", "captured_at")).alias("original")
    duplicates = store(
        keys.groupBy("content")
        .agg(original, F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    markers = keys.select("key", "content").distinct().join(duplicates, "content")
    return markers.select(
        "key",
        F.col("original.key").alias("original_key"),
        "original.url",
        "original.captured_at",
    )


def _iter_gzip_members(
    rows: Iterator[dict], layout: ArchiveLayout
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the record id and compressed WARC record for each non-marker row. ``rows`` must be sorted."""
    key, occurrence, marker = None, 0, None
    for row in rows:
        if row["key"] != key:
            key, occurrence, marker = row["key"], 0, None
        if row["original_key"] is not None:
            marker = row
            continue
        is_revisit = marker is not None and (marker["original_key"], 0) != (
            key,
            occurrence,
        )
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": warc.make_record_uri(f"{key}#{occurrence}"),
            "WARC-Date": row["captured_at"],
            "WARC-Target-URI": warc.encode_target_uri(row["url"]),
            "WARC-Payload-Digest": warc.digest(row["payload"]),
            warc.SOURCE_ID: row["record_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            fields |= {
                "WARC-Profile": warc.REVISIT_PROFILE,
                "WARC-Refers-To": warc.make_record_uri(f"{marker['original_key']}#0"),
                "WARC-Refers-To-Target-URI": warc.encode_target_uri(marker["url"]),
                "WARC-Refers-To-Date": marker["captured_at"],
            }
        block = warc.build_http_header(layout.content_type, len(row["payload"])) + (
            b"" if is_revisit else row["payload"]
        )
        yield row["record_id"], warc.build_compressed_record(
            fields, block, layout.level
        )
        occurrence += 1


def _write_shard(
    members: Iterator[tuple[int | None, bytes]],
    uri: str,
    shard: int,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write the gzip members, rolling over to a new file at the size limit, and yield each file's manifest row."""
    fs, root = resolve_filesystem(uri)
    record_id, member = next(members, (None, None))
    file_index = 0
    while member is not None:
        filename = f"part-{shard:06d}-{file_index:04d}.warc.gz"
        staging_path = f"{root}/.{uuid.uuid4().hex}.open"
        warcinfo = _build_warcinfo_record(filename, layout)
        row = {
            "file": filename,
            "shard": shard,
            "records": 0,
            "bytes": len(warcinfo),
            "first_id": record_id,
        }
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            staging_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while member is not None and (
                not row["records"] or row["bytes"] + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                row |= {
                    "records": row["records"] + 1,
                    "bytes": row["bytes"] + len(member),
                    "last_id": record_id,
                }
                record_id, member = next(members, (None, None))
        fs.move(staging_path, f"{root}/{filename}")
        yield row | {"sha256": checksum.hexdigest()}
        file_index += 1


def _build_warcinfo_record(filename: str, layout: ArchiveLayout) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc.make_record_uri(filename),
        "WARC-Date": layout.default_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc.build_compressed_record(
        fields, b"software: fxmill\r\nformat: WARC File Format 1.1\r\n", layout.level
    )


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    fs, root = resolve_filesystem(uri)
    record_count = 0
    with fs.open_input_stream(
        f"{root}/{entry['file']}", compression=None
    ) as raw, gzip.open(raw) as stream:
        for fields, block in warc.parse_records(stream):
            if fields["warc-type"] in ("response", "revisit"):
                record_count += 1
                record_id = fields.get(warc.SOURCE_ID.lower())
                yield {
                    "record_id": record_id and int(record_id),
                    "url": fields["warc-target-uri"],
                    "captured_at": fields["warc-date"],
                    "record_type": fields["warc-type"],
                    "warc_id": fields["warc-record-id"],
                    "refers_to_warc_id": fields.get("warc-refers-to"),
                    "payload_digest": fields.get("warc-payload-digest"),
                    "payload": (
                        warc.extract_http_body(block)
                        if fields["warc-type"] == "response"
                        else None
                    ),
                    "file": entry["file"],
                }
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} holds {record_count} records, but the manifest lists {entry['records']}."
        )
