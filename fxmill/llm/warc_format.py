"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field that stores the record's id in the source table.
SOURCE_ID = "Source-Record-ID"

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_record_uri(name: str) -> str:
    """Return a deterministic record id derived only from ``name``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode characters that are invalid in a URI to prevent header injection."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def build_http_header(content_type: str, length: int) -> bytes:
    return (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {length}".encode()
        + _DOUBLE_CRLF
    )


def extract_http_body(block: bytes) -> bytes:
    return block.partition(_DOUBLE_CRLF)[2]


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize and gzip a record, adding its block's digest and length. Fields set to ``None`` are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]),
        level,
        _GZIP_WBITS,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and its block. A corrupt record raises ``ValueError``."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {version[:20]!r}.")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        expected = fields.get("warc-block-digest", "")
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF or (
            expected.startswith("sha1:") and expected != digest(block)
        ):
            raise ValueError(
                f"WARC record {fields.get('warc-record-id')} is cut off or damaged."
            )
        yield fields, block
