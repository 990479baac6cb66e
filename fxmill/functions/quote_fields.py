"""Parsing and casting rules for the fields of a JSON quote.

Only top-level keys are read, and they are case-sensitive. A value that is missing, JSON null or invalid
for its type becomes null. The rules are SQL strings so that DataFrames and catalog views share one
definition. They expect the parsed keys as columns; see ``build_parse_sql``.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxmill.functions.times import EPOCH_SQL

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
_EPOCH_SECONDS_PATTERN = r"^[0-9]{1,10}\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Spark's parser drops the sign of the integer -0, which is not a valid timestamp. To detect this rare case, rows
# that contain "-0" and whose timestamp parses as 0 are parsed again with every -0 replaced by -1.
_IS_MINUS_ZERO = "contains(raw_data, '-0') AND get_json_object(replace(raw_data, '-0', '-1'), '$.timestamp') = '-1'"

_CAST_SQL_BY_KIND = {
    "text": lambda value: f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN cast({value} AS STRING) END",
    "number": lambda value: (
        f"CASE WHEN {value} RLIKE r'{_DECIMAL_PATTERN}' AND abs(try_cast({value} AS DOUBLE)) < double('inf') "
        f"THEN try_cast({value} AS DOUBLE) END"
    ),
    "seconds": lambda value: (
        f"CASE WHEN {value} = '0' AND {_IS_MINUS_ZERO} THEN NULL "
        f"WHEN {value} RLIKE r'{_EPOCH_SECONDS_PATTERN}' THEN try_cast({value} AS BIGINT) END"
    ),
    "time": lambda value: f"{EPOCH_SQL} + ({_CAST_SQL_BY_KIND['seconds'](value)}) * INTERVAL 1 SECOND",
}


@dataclass(frozen=True)
class Field:
    """A JSON key and its expected value type."""

    key: str
    kind: str

    @property
    def parsed(self) -> str:
        """Name of the column that holds the parsed value before casting."""
        return f"json_{self.key}"

    @property
    def parsed_type(self) -> str:
        """VARIANT for text, to distinguish it from numbers; otherwise STRING, as numbers may be quoted or unquoted."""
        return "VARIANT" if self.kind == "text" else "STRING"

    @property
    def value_sql(self) -> str:
        return _CAST_SQL_BY_KIND[self.kind](self.parsed)

    @property
    def is_given_sql(self) -> str:
        """SQL predicate that the key is present and not JSON null. Such a value is invalid if it casts to null."""
        if self.kind == "text":
            return f"({self.parsed} IS NOT NULL AND NOT is_variant_null({self.parsed}))"
        return f"{self.parsed} IS NOT NULL"


# Maps each typed column name to its source field in the quote API.
FIELDS = {
    "code": Field("code", "text"),
    "codein": Field("codein", "text"),
    "name": Field("name", "text"),
    "high": Field("high", "number"),
    "low": Field("low", "number"),
    "bid_change": Field("varBid", "number"),
    "source_pct_change": Field("pctChange", "number"),
    "bid": Field("bid", "number"),
    "ask": Field("ask", "number"),
    "epoch": Field("timestamp", "seconds"),
    "quoted_at": Field("timestamp", "time"),
}
STAGED_FIELDS = (
    "code",
    "high",
    "low",
    "bid_change",
    "source_pct_change",
    "bid",
    "ask",
    "quoted_at",
)


def build_parse_sql(
    columns: Iterable[str], source: str = "raw_data"
) -> tuple[str, str]:
    """Return a SQL generator that parses the JSON keys for ``columns`` from ``source``, and its output column names.

    Filters are not pushed down through a generator, so each row is parsed once regardless of how its fields are used.
    """
    fields = {FIELDS[column].key: FIELDS[column] for column in columns}.values()
    schema = ", ".join(f"`{field.key}` {field.parsed_type}" for field in fields)
    generator = (
        f"inline(array(from_json({source}, '{schema}', {_STRICT_JSON_OPTIONS})))"
    )
    return generator, ", ".join(field.parsed for field in fields)


def build_quote_id_sql(code: str, quoted_at: str) -> str:
    """Build SQL for the surrogate key: the MD5 of ``<code>-<epoch seconds>``, or null if either input is null."""
    return f"md5(concat({code}, '-', cast(cast({quoted_at} - {EPOCH_SQL} AS BIGINT) AS STRING)))"


def quote_id(code: str = "code", quoted_at: str = "quoted_at") -> Column:
    return F.expr(build_quote_id_sql(code, quoted_at)).alias("quote_id")
