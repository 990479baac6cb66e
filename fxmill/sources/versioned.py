"""Versioned Parquet tables with atomic commits, for jobs that may fail at any point.

Every write goes to a new folder under ``data/`` and becomes visible when an empty marker file under
``commits/`` references that folder. Nothing is overwritten, so an interrupted write leaves the table unchanged
and readers of earlier versions are unaffected. If two writes run concurrently, the second to commit fails.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fxmill.operators.latest import keep_last
from fxmill.sources.filesystem import Folder, without_wildcards

VERSION = "_version"
MAX_UNCOMPACTED_COMMITS = 32
_MARKER_SUFFIX = ".commit"


class ConcurrentWriteError(Exception):
    """Raised when another write commits after this one began. No data from the failed write is visible."""


class Commit(NamedTuple):
    number: int
    replaces: bool
    folder: str
    label: str


class CommitLog:
    """The ordered log of a table's committed writes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._data = f"{path}/data"
        self._markers = Folder(spark, f"{path}/commits")

    def commits(self) -> list[Commit]:
        parts = (
            name.removesuffix(_MARKER_SUFFIX).split(".", 3)
            for name in self._markers.names()
        )
        return [
            Commit(
                int(number), mode == "replace", f"{self._data}/{folder}", unquote(label)
            )
            for number, mode, folder, label in parts
        ]

    def folder_of(self, label: str | None) -> str | None:
        """Return the folder of the commit with this label, if any. Unlabelled commits never match."""
        return next(
            (
                commit.folder
                for commit in self.commits()
                if label and commit.label == label
            ),
            None,
        )

    def has(self, label: str | None) -> bool:
        return self.folder_of(label) is not None

    def next_number(self) -> int:
        return len(self._markers.names())

    def current_folders(self, version: int | None = None) -> list[str]:
        """Return the folders of the last replace and later appends, within the first ``version`` commits if given."""
        commits = self.commits()[:version]
        last_replace = max(
            (commit.number for commit in commits if commit.replaces), default=0
        )
        return [commit.folder for commit in commits[last_replace:]]

    def new_folder(self) -> str:
        """Return a folder path for a new write. Its name starts with the commit number the write will claim."""
        return f"{self._data}/{self.next_number()}-{uuid.uuid4().hex}"

    @staticmethod
    def number_of(folder: str) -> int:
        return int(folder.rsplit("/", 1)[-1].split("-")[0])

    def commit(
        self, folder: str, label: str | None = None, replaces: bool = False
    ) -> None:
        """Commit the folder under its number, then recheck the log and roll back if another writer also claimed it."""
        number = self.number_of(folder)
        mode = "replace" if replaces else "append"
        parts = (
            f"{number:012d}",
            mode,
            folder.rsplit("/", 1)[-1],
            quote(label or "", safe=""),
        )
        marker = ".".join(parts) + _MARKER_SUFFIX
        if self.next_number() == number:
            self._markers.touch(marker)
            if sum(commit.number == number for commit in self.commits()) == 1:
                return
            Folder(self._spark, f"{self._markers.uri}/{marker}").remove()
        raise ConcurrentWriteError(
            f"Another job committed to {self._markers.uri} during this write."
        )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    if not folders:
        return (
            spark.range(0)
            .select(F.lit(None).cast(schema.toNullable()).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*map(without_wildcards, folders))


class StagedWrite(NamedTuple):
    """Rows that are written but not yet committed to their table."""

    folder: str
    rows: DataFrame


class VersionedTable:
    """A table that supports atomic replace and append.

    A write with a ``label`` is idempotent: repeating it after a restart changes nothing. ``schema``
    is needed only to read a table that has not been written yet.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._log = CommitLog(spark, path)

    def has(self, label: str | None) -> bool:
        return self._log.has(label)

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._log.next_number()

    def last_label(self) -> str:
        return "".join(commit.label for commit in self._log.commits()[-1:])

    def folders(self) -> list[str]:
        """Return the plain Parquet folders that make up the current snapshot."""
        return self._log.current_folders()

    def read(self, version: int | None = None) -> DataFrame:
        folders = self._log.current_folders(version)
        if self._schema:
            return read_folders(self._spark, folders, self._schema)
        if not folders:
            raise FileNotFoundError(f"Nothing has been published at {self._path}.")
        return self._spark.read.parquet(*map(without_wildcards, folders))

    def begin(self) -> str:
        """Return a staging folder for ``draft``. Publishing it fails if another write commits first."""
        return self._log.new_folder()

    def draft(self, df: DataFrame, folder: str | None = None) -> StagedWrite:
        """Stage ``df`` without committing it, so that it can be validated first."""
        folder = folder or self.begin()
        df.write.parquet(folder)
        return StagedWrite(folder, read_folders(self._spark, [folder], df.schema))

    def publish(self, staged: StagedWrite, label: str | None = None) -> None:
        """Commit a staged write, replacing the table's contents."""
        self._log.commit(staged.folder, label, replaces=True)
        self._schema = staged.rows.schema

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the current snapshot."""
        if not self._log.has(label):
            self.publish(self.draft(df), label)
        return self.read()

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and return the appended rows, read back from storage."""
        if folder := self._log.folder_of(label):
            return read_folders(self._spark, [folder], df.schema)
        staged = self.draft(df)
        self._log.commit(staged.folder, label)
        return staged.rows


class StateTable(VersionedTable):
    """A small, frequently replaced table that holds one job's private state.

    Each instance deletes the versions it wrote once they are superseded.
    """

    _last_written: StagedWrite | None = None

    def publish(self, staged: StagedWrite, label: str | None = None) -> None:
        super().publish(staged, label)
        superseded, self._last_written = self._last_written, staged
        if superseded:
            Folder(self._spark, superseded.folder).remove()


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts append their rows; reads keep the latest version."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._key = tuple(key)
        self._log = CommitLog(spark, path)
        self._fields = DataType.fromDDL(schema).fields
        self._stored = VersionedTable(spark, path, f"{schema}, {VERSION} BIGINT")

    def has(self, label: str) -> bool:
        return self._log.has(label)

    def is_empty(self) -> bool:
        """Return True if the table has no commits yet."""
        return not self._log.current_folders()

    def versions(self) -> DataFrame:
        """Return every stored version of every row. Filter the result by key, then pass it to ``newest``."""
        return self._stored.read()

    def newest(self, versions: DataFrame) -> DataFrame:
        if len(self._log.current_folders()) > 1:
            return keep_last(versions, self._key, [VERSION]).drop(VERSION)
        return versions.drop(VERSION)

    def read(self) -> DataFrame:
        return self.newest(self.versions()).select(
            [field.name for field in self._fields]
        )

    def lookup(self, keys: DataFrame, time: str | None = None) -> DataFrame:
        """Return the rows that match ``keys``, a DataFrame of key columns.

        Pass a key column's name as ``time`` to let the scan skip files that contain only older rows.
        """
        versions = self.versions()
        if self.is_empty():
            return self.newest(versions)
        if time:
            versions = versions.filter(F.col(time) >= keys.agg(F.min(time)).scalar())
        return self.newest(versions.join(keys, keys.columns, "left_semi"))

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._stored.replace(self._stamped(df), label)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``df``, whose keys must be unique, and return the written rows, read back from storage."""
        written = self._stored.append(self._stamped(df), label)
        if len(self._log.current_folders()) > MAX_UNCOMPACTED_COMMITS:
            self.replace(self.read())
        return written.drop(VERSION)

    def _stamped(self, df: DataFrame) -> DataFrame:
        columns = [F.col(field.name).cast(field.dataType) for field in self._fields]
        return df.select(
            *columns, F.lit(self._log.next_number()).cast("bigint").alias(VERSION)
        )
