"""Parsing of whole JSON documents: response bodies and landed files.

Documents are parsed with Python's JSON decoder. Spark's parser turns a document into a single value of at most
128 MiB and reformats its numbers, whereas a load must preserve every element of every file verbatim.

The UDFs disable Arrow, so documents reach Python in batches of 100 rows. An Arrow batch would contain 10,000
documents, of which a worker holds several copies while parsing, and the decoder does not benefit from columnar input.
"""

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON values treated as a missing currency code, as serialized by Spark.
_FALSY = ("null", '""', "0", "0.0", "-0.0", "false", "[]", "{}")
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_TRAILING_ZEROS = re.compile(r"(\.\d+?)0+$")


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def content_hash(content_col: str) -> Column:
    return F.sha2(content_col, 256)


def split_json_records(content_col: str) -> Column:
    """Split a file into raw JSON records: one per array element, or a single record for any other JSON value.

    Returns null for malformed JSON. A JSON null becomes a null record. Invalid UTF-8 is replaced with U+FFFD.
    """

    @F.udf("ARRAY<STRING>", useArrow=False)
    def split_records(content: bytes | None) -> list[str | None] | None:
        return _split_elements(_decode_utf8(content))

    return split_records(F.col(content_col).cast("binary"))


def count_json_records(content_col: str) -> Column:
    """Count the records that ``split_json_records`` would return, without serializing them back to the JVM."""

    @F.udf("BIGINT", useArrow=False)
    def count_records(content: bytes | None) -> int | None:
        elements = _split_elements(_decode_utf8(content))
        return None if elements is None else len(elements)

    return count_records(F.col(content_col).cast("binary"))


def json_array_length(content_col: str, objects_only: bool = False) -> Column:
    """Return a JSON array's length; null for other input or, with ``objects_only``, if any element is not an object."""

    @F.udf("BIGINT", useArrow=False)
    def get_array_length(content: bytes | None) -> int | None:
        document = _try_parse_json(_decode_utf8(content))
        is_array = isinstance(document, list) and (
            not objects_only or all(isinstance(item, dict) for item in document)
        )
        return len(document) if is_array else None

    return get_array_length(F.col(content_col).cast("binary"))


def fill_json_defaults(content_col: str, defaults: Mapping[str, Column]) -> Column:
    """Fill missing or falsy values from ``defaults`` in every object of a JSON array.

    The output is canonicalized so that equal documents are byte-identical: keys are sorted, and insignificant
    whitespace and trailing fractional zeros are removed.
    """
    keys = list(defaults)

    @F.udf("BINARY", useArrow=False)
    def fill_defaults(content: bytes | None, values: list[str]) -> bytes:
        quotes = _try_parse_json(_decode_utf8(content))
        for quote in quotes:
            quote.update(
                {
                    key: value
                    for key, value in zip(keys, values)
                    if _is_falsy(quote.get(key))
                }
            )
        # A lone surrogate cannot be encoded as UTF-8, so write it back as a JSON escape.
        return _to_canonical_json(quotes).encode("utf-8", "backslashreplace")

    return fill_defaults(F.col(content_col).cast("binary"), F.array(*defaults.values()))


def is_falsy(value: Column) -> Column:
    """Return true for a missing VARIANT, null, ``""``, zero, false, ``[]`` and ``{}``, but not ``" "`` or ``"0"``."""
    return F.coalesce(F.to_json(value).isin(*_FALSY), F.lit(True))


def json_type(value: Column) -> Column:
    """Return a VARIANT's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = F.create_map(
        *[F.lit(item) for entry in type_names.items() for item in entry]
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(lookup, spark_type), F.lit("number"))


def _decode_utf8(content: bytes | None) -> str:
    return str(content or b"", "utf-8", "replace")


def _build_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    return json.JSONDecoder(
        parse_float=_RawNumber, parse_int=_RawNumber, parse_constant=reject_constant
    )


def _try_parse_json(text: str) -> object:
    """Parse a JSON document, returning None if it is invalid."""
    try:
        return _build_decoder().decode(text)
    except (ValueError, RecursionError):
        return None


def _split_elements(text: str) -> list[str | None] | None:
    """Split JSON text into raw elements, holding only one parsed element in memory at a time."""
    decoder = _build_decoder()
    text = text.strip(" \t\n\r")
    is_array = text.startswith("[") and text.endswith("]")
    pos, end = (
        (_WHITESPACE.match(text, 1).end(), len(text) - 1)
        if is_array
        else (0, len(text))
    )
    if is_array and pos == end:
        return []
    elements = []
    while True:
        try:
            value, value_end = decoder.raw_decode(text, pos)
        except (ValueError, RecursionError):
            return None
        elements.append(None if value is None else text[pos:value_end])
        pos = _WHITESPACE.match(text, value_end).end()
        if pos == end:
            return elements
        if not is_array or not text.startswith(",", pos):
            return None
        pos = _WHITESPACE.match(text, pos + 1).end()


def _is_falsy(value: object) -> bool:
    return (
        not re.split("[eE]", value)[0].strip("-0.")
        if isinstance(value, _RawNumber)
        else not value
    )


def _to_canonical_json(value: object) -> str:
    if isinstance(value, _RawNumber):
        return _TRAILING_ZEROS.sub(r"\1", value)
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    if isinstance(value, list):
        return f"[{','.join(map(_to_canonical_json, value))}]"
    if isinstance(value, dict):
        return f"{{{','.join(f'{_to_canonical_json(key)}:{_to_canonical_json(value[key])}' for key in sorted(value))}}}"
    return json.dumps(value)
