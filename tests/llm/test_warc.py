import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from fxmill.llm.warc import (
    ArchiveLayout,
    archive_pages,
    read_archive,
    resolve_revisits,
    write_archive,
)
from tests.llm.corpus import (
    as_multiset,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
)

SMALL_LAYOUT = ArchiveLayout(min_shards=3, file_bytes=4000)


def records(spark, rows, num_partitions=3):
    return spark.createDataFrame(
        rows, "record_id BIGINT, url STRING, payload STRING"
    ).repartition(num_partitions)


def pages(count):
    rng = random.Random(0)
    return [
        (
            i - 20,
            f"http://example.org/{i}",
            generate_text(rng, 100) if i % 3 else "the same page",
        )
        for i in range(count)
    ]


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def test_sample_round_trips_with_matching_digests(spark, sample_dir, tmp_path):
    rows = [
        (page_id, html.encode())
        for page_id, html in query(sample_dir, "SELECT page_id, html FROM pages")
    ]
    expected = [
        (
            page_id,
            len(html),
            base64.b32encode(hashlib.sha1(html).digest()).decode(),
            "response",
            None,
        )
        for page_id, html in rows
    ]
    archived_df = archive_pages(spark, sample_dir, str(tmp_path))
    assert as_multiset(
        archived_df.select(archived_df.columns[:5]).collect()
    ) == as_multiset(expected)


def test_duplicate_pages_become_revisits_of_highest_id(spark, tmp_path):
    rows = [
        (1, "a", "<p>same</p>"),
        (5, "b", "<p>same</p>"),
        (3, "c", "<p>other</p>"),
        (2, "d", None),
        (4, "e", ""),
    ]
    spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    archived_df = archive_pages(spark, str(tmp_path)).select(
        "page_id", "payload_bytes", "record_type", "refers_to"
    )
    responses = [
        (3, 12, "response", None),
        (4, 0, "response", None),
        (5, 11, "response", None),
    ]
    assert sorted(archived_df.collect()) == [
        (1, 11, "revisit", 5),
        (2, 0, "revisit", 4),
        *responses,
    ]


def test_edge_cases_with_conflicting_columns_round_trip(spark, tmp_path):
    # Include a synthetic payload that looks like the start of a WARC record.
    rows = [(doc_id, None, text) for doc_id, text in make_edge_case_rows()] + [
        (7, "http://x/a b\r\nEvil: é", "\r\n\r\nWARC/1.1\r\n")
    ]
    write_archive(
        with_conflicting_columns(records(spark, rows)), str(tmp_path), SMALL_LAYOUT
    )
    actual = resolve_revisits(read_archive(spark, str(tmp_path))).collect()
    assert as_multiset(
        (row.record_id, bytes(row.payload)) for row in actual
    ) == as_multiset((row[0], (row[2] or "").encode()) for row in rows)
    assert {row.url for row in actual} == {
        "about:blank",
        "http://x/a%20b%0D%0AEvil:%20%C3%A9",
    }
    revisits = [
        (row.record_id, row.refers_to) for row in actual if row.record_type == "revisit"
    ]
    assert as_multiset(revisits) == as_multiset(
        [(900, 901), (None, 901), (904, 904), (None, 904)]
    )
    assert len({row.warc_id for row in actual}) == len(rows)


def test_files_are_sorted_size_capped_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = sorted(
        write_archive(
            records(spark, pages(200), 1), str(tmp_path / "a"), SMALL_LAYOUT
        ).collect()
    )
    write_archive(
        records(spark, pages(200)[::-1], 7), str(tmp_path / "b"), SMALL_LAYOUT
    )
    files = read_archive_bytes(tmp_path / "a")
    assert files == read_archive_bytes(tmp_path / "b")
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert (
        1 < len({row.shard for row in manifest}) < len(manifest)
        and max(row.bytes for row in manifest) <= SMALL_LAYOUT.file_bytes
    )
    assert all(
        previous.last_id + 1 == current.first_id
        for previous, current in zip(manifest, manifest[1:])
    )
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )
    assert not list((tmp_path / "a").glob(".*"))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "large"), (4, "u", "large")]
    write_archive(
        records(spark, rows), str(tmp_path), ArchiveLayout(min_revisit_bytes=5)
    )
    assert [
        row.record_id
        for row in read_archive(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .collect()
    ] == [3]


def test_capture_times_are_written_in_utc(spark, tmp_path):
    rows = [(1, "u", "a", datetime(2024, 3, 10, 2, 30, 5, 7, UTC)), (2, "u", "b", None)]
    write_archive(
        spark.createDataFrame(
            rows, "record_id INT, url STRING, payload STRING, captured_at TIMESTAMP"
        ),
        str(tmp_path),
    )
    archived_df = read_archive(spark, str(tmp_path)).select("record_id", "captured_at")
    assert dict(archived_df.collect()) == {
        1: "2024-03-10T02:30:05Z",
        2: "1970-01-01T00:00:00Z",
    }


def test_ignores_uncommitted_files_but_does_not_overwrite_archive(spark, tmp_path):
    # Simulate files left by a write attempt that never committed.
    for name in ("part-000000-0000.warc.gz", "part-000099-0000.warc.gz", ".1234.open"):
        (tmp_path / name).write_bytes(b"broken")
    write_archive(records(spark, pages(5)), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 5
    with pytest.raises(FileExistsError):
        write_archive(records(spark, pages(5)), str(tmp_path))


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    (manifest_entry,) = write_archive(
        records(spark, [(1, "u", "original")]), str(tmp_path)
    ).collect()
    path = tmp_path / manifest_entry.file
    # Deliberately corrupt the stored payload.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"original", b"tampered")
        )
    )
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_archive(records(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
