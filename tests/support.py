"""Test helpers for building input tables and comparing results with SQL definitions or rows computed in Python."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fxmill.definitions import definition
from fxmill.sources.tables import SCHEMAS

NEW_YEAR_EPOCH_SECONDS = 1704067200
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(18,4)": pa.decimal128(18, 4),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def as_arrow(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(as_arrow(table_name, rows), SCHEMAS[table_name])


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            as_arrow(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_raw_row(position: int = 0, load_day: int = 1, **fields) -> tuple:
    return json.dumps(fields), datetime(2024, 2, load_day), "quotes.json", position


def quotes(
    spark: SparkSession,
    day_offsets: Iterable[int],
    code: str = "USD",
    bid: int = 5,
    load_day: int = 1,
) -> DataFrame:
    """Create one raw quote per day offset from 2024-01-01. The bid increases by one per day."""
    rows = [
        make_raw_row(
            day,
            load_day,
            code=code,
            bid=bid + day,
            timestamp=NEW_YEAR_EPOCH_SECONDS + 86400 * day,
        )
        for day in day_offsets
    ]
    return make_input_df(spark, "raw_quotes", rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_field(quote, key: str):
    """Extract and cast a field of a parsed JSON quote in plain Python. Return None if it is missing or invalid."""
    value = quote.get(key) if isinstance(quote, dict) else None
    if key in ("code", "codein", "name"):
        return value if isinstance(value, str) else None
    if key == "timestamp":
        return int(value) if re.fullmatch(r"[0-9]{1,10}", str(value)) else None
    is_number = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", str(value)
    )
    return float(value) if is_number and math.isfinite(float(value)) else None


def parse_file(content: bytes) -> list | None:
    """Parse a landed JSON file into records in plain Python. Return None if it is malformed."""
    try:
        document = json.loads(content.decode("utf-8", "replace"))
    except ValueError:
        return None
    return document if isinstance(document, list) else [document]


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table_name} AS FROM '{files}'")
    return connection.sql(sql)


def query_definition_rows(
    data_dir: str, definition_name: str, columns: str = "*"
) -> list[tuple]:
    return query(
        data_dir, f"SELECT {columns} FROM ({definition(definition_name)})"
    ).fetchall()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    table = query(data_dir, f"FROM {table_name}")
    return [dict(zip(table.columns, row)) for row in table.fetchall()]


def get_successful_responses(data_dir: str) -> list[dict]:
    """Return responses from fully successful attempts, in request order.

    Each includes its parsed ``quotes``, with missing currency codes filled in from the pair.
    """
    responses = sorted(
        read_table_rows(data_dir, "api_responses"),
        key=lambda row: (row["requested_at"], row["response_id"]),
    )
    failed_attempts = set()
    for row in responses:
        is_array = (row["body"] or "").lstrip().startswith("[")
        quotes = parse_file(row["body"].encode()) if is_array else None
        is_valid_body = quotes is not None and all(
            isinstance(quote, dict) for quote in quotes
        )
        if is_valid_body and row["status"] == 200 and row["pair"].count("-") == 1:
            defaults = dict(zip(("code", "codein"), row["pair"].split("-")))
            row["quotes"] = [
                quote | {key: quote.get(key) or code for key, code in defaults.items()}
                for quote in quotes
            ]
        else:
            failed_attempts.add((row["run_id"], row["attempt"]))
    return [
        row
        for row in responses
        if (row["run_id"], row["attempt"]) not in failed_attempts
    ]


def assert_matches_definition(
    actual_df: DataFrame, data_dir: str, definition_name: str
) -> None:
    expected = query(data_dir, definition(definition_name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual_rows = sorted(
        zip(*[column.to_pylist() for column in actual_df.toArrow().columns]),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        (value is None, f"{value + 0.0:.7e}" if isinstance(value, float) else "")
        for value in row
    ]
