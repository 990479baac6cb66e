"""JSON Lines I/O for landings too large for one JSON document, written as ordered part files and read in splits.

A landing is either a ``.jsonl`` file or a ``.jsonl`` folder of part files ordered by name. Names starting with
``_`` or ``.`` are not treated as part files, so Spark's own JSON output is a valid landing.

A task does not know its split's starting line number, so loading takes two passes. The first counts, validates and
hashes each split's lines. The second reads only new landings and derives their line numbers from those counts.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxmill.operators.windows import with_row_number
from fxmill.sources.filesystem import Folder, resolve_filesystem
from fxmill.sources.landing import (
    Listing,
    extract_jsonl_landing,
    list_landed_files,
    replacing_file,
    require_folder,
)
from fxmill.sources.listing import repartition_by_size, get_max_task_bytes
from fxmill.sources.raw_table import FILE_KEY, PendingLoad, RawTable
from fxmill.workspace import (
    discarding_intermediates,
    materialize,
    materialize_with_metric,
)

LINES_PER_PART = 1_000_000

# Completion marker, which stays empty while the landing's part files are being written.
_MARKER = "_LANDED"
_PART_FILE_PATTERN = r"/part-[0-9]{9}[.]jsonl$"
_READ_AHEAD_BYTES = 1 << 16
_SPLIT_COLUMNS = ("file_name", "file_size", "start", "size")


@discarding_intermediates()
def write_landings(
    records: DataFrame, landing_dir: str, order: Sequence[str], line: Column
) -> None:
    """Write each record's ``line`` to its ``landing``, a ``.jsonl`` name encoded with ``encode_file_name``.

    ``order`` must uniquely identify a record within its landing. Part files are split by line number, so the output
    is deterministic. An existing landing with the same name is overwritten and its leftover part files are
    truncated. Loads skip a landing until all its part files are written.
    """
    spark = records.sparkSession
    Folder(spark, require_folder(landing_dir)).create()
    listing = list_landed_files(spark, landing_dir)
    numbered = with_row_number(records, ["landing"], order, "_line")
    landings = materialize(numbered.select("landing").distinct())

    def write_sorted(df: DataFrame, text: Column) -> None:
        sorted_df = df.repartition("file_name").sortWithinPartitions(
            "file_name", "_line"
        )
        _write_pieces(
            sorted_df.select("file_name", text.cast("binary").alias("piece")),
            listing.uri,
        )

    markers = landings.select(
        F.concat("landing", F.lit(f"/{_MARKER}")).alias("file_name"),
        F.lit(0).alias("_line"),
    )
    existing_parts = listing.files.filter(F.col("file_name").rlike(_PART_FILE_PATTERN))
    existing_parts = existing_parts.join(
        landings, extract_jsonl_landing("file_name") == F.col("landing"), "left_semi"
    )
    part_name = F.format_string(
        "%s/part-%09d.jsonl", "landing", F.expr(f"(_line - 1) div {LINES_PER_PART}")
    )
    part_rows = numbered.withColumn("file_name", part_name).unionByName(
        existing_parts.select("file_name"), allowMissingColumns=True
    )
    write_sorted(markers, F.lit(""))
    write_sorted(
        part_rows, F.when(F.isnull("_line"), "").otherwise(F.concat(line, F.lit("\n")))
    )
    write_sorted(markers, F.lit("complete\n"))


def write_line_rows(listing: Listing, raw: RawTable) -> PendingLoad:
    """Write one raw row per line for each complete landing whose name and content are not yet in the ledger.

    ``source_pos`` is the zero-based line number within the whole landing. Blank lines are numbered but produce no
    row. If any other line is not a single JSON value, the landing is malformed and none of it is loaded.
    """
    folder, ledger = raw.begin(), raw.entries()
    splits, partitioned_splits = _materialize_and_partition_splits(
        _plan_splits(listing.files, ledger)
    )
    is_record = F.col("text") != ""
    text = F.col("text")
    is_single_json_value = F.json_array_length(
        F.concat(F.lit("["), text, F.lit(",0]"))
    ).eqNullSafe(2)
    split_stats = _read_lines(
        partitioned_splits, listing.uri, ["split_id", "split_offset"]
    )
    split_stats = split_stats.withColumn(
        "offset", F.col("split_offset") + F.col("offset")
    ).groupBy("split_id")
    split_stats = split_stats.agg(
        F.count("*").alias("lines"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & ~is_single_json_value).alias("faults"),
        F.bit_xor(F.xxhash64("offset", text)).alias("low_digest"),
        F.bit_xor(F.xxhash64(text, "offset")).alias("high_digest"),
    )

    # The window has only one row per split. A landing's content hash is independent of part and split boundaries.
    landing_window = Window.partitionBy("source_file")
    digests = (
        F.bit_xor(name).over(landing_window).cast("string")
        for name in ("low_digest", "high_digest")
    )
    window_columns = {
        "first_line": F.sum("lines").over(landing_window.orderBy("file_name", "start"))
        - F.col("lines"),
        "row_count": F.when(
            F.sum("faults").over(landing_window) == 0,
            F.sum("records").over(landing_window),
        ),
        "content_hash": F.sha2(F.concat_ws(" ", *digests), 256),
    }
    existing_keys = ledger.select(*FILE_KEY, F.lit(True).alias("is_repeat")).distinct()
    splits = (
        splits.join(split_stats, "split_id", "left")
        .fillna(0, split_stats.columns)
        .withColumns(window_columns)
    )
    splits = materialize(splits.join(existing_keys, list(FILE_KEY), "left"))

    _, partitioned_splits = _materialize_and_partition_splits(
        splits.filter("row_count IS NOT NULL AND is_repeat IS NULL")
    )
    records = _read_lines(
        partitioned_splits, listing.uri, ["file_id", *FILE_KEY, "first_line"]
    ).filter(is_record)
    source_pos = F.col("first_line") + F.col("line")
    raw_data = F.nullif(text, F.lit("null"))
    records = records.select(
        "file_id", *FILE_KEY, source_pos.alias("source_pos"), raw_data.alias("raw_data")
    )
    return raw.write_records(
        folder,
        splits.select("file_id", *FILE_KEY, "row_count", "is_repeat").distinct(),
        records,
    )


def read_lines_in_range(
    file: pa.NativeFile, start: int, size: int
) -> tuple[np.ndarray, pa.Array]:
    """Return ``(offsets, lines)`` for the lines that begin in a byte range, with offsets relative to ``start``."""
    file.seek(max(start - 1, 0))
    # Include the byte before the range so that every line start is preceded by a newline.
    content = file.read(size + 1) if start else b"\n" + file.read(size)
    first_newline = content.find(b"\n", 0, size)
    if first_newline < 0:
        return np.empty(0, np.int64), pa.array([], pa.binary())
    chunks = [content[first_newline + 1 :]]
    while not chunks[-1].endswith(b"\n") and (chunk := file.read(_READ_AHEAD_BYTES)):
        chunks.append(chunk[: chunk.find(b"\n") + 1 or None])
    lines = pc.split_pattern(
        pa.array([b"".join(chunks).removesuffix(b"\n")]), b"\n"
    ).flatten()
    line_sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
    return first_newline + np.cumsum(line_sizes) - line_sizes, lines


def _plan_splits(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Plan byte-range splits for complete landings whose ``file_id`` (a hash of their files' IDs) is not in ``ledger``."""
    files = files.withColumn("source_file", extract_jsonl_landing("file_name")).filter(
        "source_file != ''"
    )
    relative_path = F.expr("substr(file_name, length(source_file) + 1)")
    landing_window = Window.partitionBy("source_file")
    is_in_progress = (
        (relative_path == f"/{_MARKER}") & (F.col("size") == 0)
    ) | relative_path.startswith("/_temporary/")
    is_open = F.bool_or(is_in_progress).over(landing_window)
    landing_id = F.xxhash64(F.bit_xor("file_id").over(landing_window))
    parts = files.withColumns({"is_open": is_open, "file_id": landing_id})
    parts = parts.filter(~F.col("is_open") & ~relative_path.rlike("/[_.]"))
    parts = parts.join(
        ledger.select("file_id"), "file_id", "left_anti"
    ).withColumnRenamed("size", "file_size")

    max_split_bytes = F.lit(get_max_task_bytes(files.sparkSession))
    file_size = F.col("file_size")
    splits = parts.withColumn(
        "start",
        F.explode(
            F.sequence(F.lit(0), F.greatest(file_size - 1, F.lit(0)), max_split_bytes)
        ),
    )
    splits = splits.withColumn(
        "size", F.least(max_split_bytes, file_size - F.col("start"))
    )
    offset = F.sum("size").over(landing_window.orderBy("file_name", "start")) - F.col(
        "size"
    )
    split_id = F.monotonically_increasing_id().alias("split_id")
    return splits.withColumn("split_offset", offset).select(
        "source_file", "file_id", *_SPLIT_COLUMNS, "split_offset", split_id
    )


def _materialize_and_partition_splits(splits: DataFrame) -> tuple[DataFrame, DataFrame]:
    splits, totals = materialize_with_metric(
        splits, F.struct(F.count("*"), F.zeroifnull(F.sum("size")))
    )
    return splits, repartition_by_size(splits, "split_id", *totals)


def _read_lines(
    splits: DataFrame, uri: str, passthrough_columns: list[str]
) -> DataFrame:
    """Return one row per line: ``passthrough_columns``, split-relative ``line`` and ``offset``, and trimmed ``text``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = resolve_filesystem(uri)
        for batch in batches:
            for row_index, (name, file_size, start, size) in enumerate(
                zip(*batch.select(_SPLIT_COLUMNS).to_pydict().values())
            ):
                with store.open_input_file(f"{root}/{name}") as file:
                    if file.size() != file_size:
                        raise OSError(f"{name} changed while it was being loaded.")
                    offsets, lines = read_lines_in_range(file, start, size)
                passthrough_arrays = [
                    pa.repeat(batch[column][row_index], len(lines))
                    for column in passthrough_columns
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, np.arange(len(lines)), offsets, lines],
                    names=schema.names,
                )

    schema = splits.selectExpr(
        *passthrough_columns,
        "start AS line",
        "start AS offset",
        "binary(file_name) AS text",
    ).schema
    text = F.btrim(F.make_valid_utf8(F.col("text").cast("string")), F.lit(" \t\r"))
    return (
        splits.select(*passthrough_columns, *_SPLIT_COLUMNS)
        .mapInArrow(read_partition, schema)
        .withColumn("text", text)
    )


def _write_pieces(pieces: DataFrame, uri: str) -> None:
    """Concatenate the rows for each ``file_name`` into one file. They must be contiguous within a single partition."""

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Scalar]]:
        for batch in batches:
            name_runs = pc.run_end_encode(batch["file_name"])
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(
                    [0, *name_runs.run_ends.to_pylist()], batch["piece"]
                ),
                b"",
            )
            yield from zip(name_runs.values.to_pylist(), chunks)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = resolve_filesystem(uri)
        for name, file_chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            landing, _ = name.split("/")
            store.create_dir(f"{root}/{landing}")
            with replacing_file(store, root, name) as stream:
                for _, content in file_chunks:
                    stream.write(content.as_buffer())
            yield pa.record_batch([[name]], names=["file_name"])

    pieces.mapInArrow(write_partition, "file_name STRING").write.format("noop").save(
        mode="append"
    )
