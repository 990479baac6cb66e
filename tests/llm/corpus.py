"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm.tables import SCHEMAS

SYLLABLES = {
    "en": "th the ing er on an ed ly wh sh st".split(),
    "de": "sch ein ung keit ver ich ä ü tz pf".split(),
    "es": "ción ado que ña os rr ll í ez ja".split(),
}
STOPWORDS = {
    "en": "the of and to is".split(),
    "de": "der und die ist mit".split(),
    "es": "el la y los por".split(),
}

# Output and temporary column names used by operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "size name key group node count score row own quota parts place copies block word shard tokens repeats target "
    "lang_pred predicted category notices signatures fingerprint token_ids row_key source_key kept keep_id "
    "_result _row _row_key _own _quota _key"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(STOPWORDS[language])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(text: str, rng: random.Random, num_changes: int) -> str:
    words = text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering null, empty and very long texts, null and duplicate ids, duplicate rows and unusual characters."""
    text = generate_text(random.Random(1), 40)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "12345 !!!"),
        (904, text),
        (904, text),
        (904, "another text under the same id"),
        (None, text),
        (None, "a text without an id"),
        (None, None),
        (-5, "  Ünï cödé 漢字 \U0001f9ff\x00 END \x0b"),
        (2**62, generate_text(random.Random(2), 60_000)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id, text`` and optionally ``lang, source``."""
    column_names = ["doc_id", "text", "lang", "source"]
    schema = pa.schema(
        [
            (name, pa.int64() if name == "doc_id" else pa.string())
            for name in column_names
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows], schema)
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("unrelated") for name in CONFLICTING_COLUMNS}
    ).withColumn("a.b", F.create_map(F.lit(1), F.lit(2)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def as_multiset(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def query(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir, f'{name}.parquet')}'"
        )
    return connection.sql(sql).fetchall()


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
