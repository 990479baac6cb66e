"""Helpers for literals. Large arrays are passed as JSON because ``lit`` makes one JVM call per element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_array(values: Iterable[int]) -> Column:
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "ARRAY<BIGINT>"
    )


def text_sql(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
