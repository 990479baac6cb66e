"""Published tables: immutable Parquet folders exposed through a catalog view.

Each write goes to a new folder and takes effect when the view is repointed, which is a single catalog operation.
Readers therefore see either the old or the new snapshot even if a job fails, and in-flight reads keep their files.
"""

import hashlib
import re
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fxmill.sources.filesystem import Folder, without_wildcards
from fxmill.sources.versioned import StagedWrite, VersionedTable, read_folders


class PublishedTable(VersionedTable):
    """A versioned table exposed as the view ``name``, which defaults to ``default_name(path)``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        name: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.name = name or default_name(path)

    def publish(self, staged: StagedWrite, label: str | None = None) -> None:
        super().publish(staged, label)
        self.show()

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        if self.has(label):
            self.show()
        return super().replace(df, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        appended = super().append(df, label)
        self.show()
        return appended

    def show(self) -> None:
        """Point the view at the current snapshot. Every write does this, so call it only for a new catalog."""
        create_or_alter_view(self._spark, self.name, self.query())

    def query(self) -> str:
        return build_select_query(self._spark, self._path, self.folders(), self._schema)


def create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Define ``view`` as ``query``. Avoids ``CREATE OR REPLACE``, which drops the view first and can break readers."""
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW {view} AS {query}")
    elif (
        not spark.sql(f"SHOW CREATE TABLE {view}")
        .collect()[0][0]
        .rstrip()
        .endswith(f"AS {query.strip()}")
    ):
        spark.sql(f"ALTER VIEW {view} AS {query}")


def build_select_query(
    spark: SparkSession, root: str, folders: Sequence[str], schema: StructType | str
) -> str:
    """Build a SELECT over Parquet ``folders`` under ``root``. ``schema`` is needed only if ``folders`` is empty."""
    if not folders:
        null_columns = (
            f"cast(NULL AS {dtype}) AS {column}"
            for column, dtype in read_folders(spark, [], schema).dtypes
        )
        return f"SELECT {', '.join(null_columns)} LIMIT 0"
    subpaths = ",".join(folder.removeprefix(f"{root}/") for folder in folders)
    return f"SELECT * FROM {parquet_relation(spark, root, f'/{{{subpaths}}}' if folders[1:] else f'/{subpaths}')}"


def parquet_relation(spark: SparkSession, root: str, pattern: str = "") -> str:
    """Return the SQL relation for a Parquet path. Files are listed per query, so no session sees a stale listing."""
    return f"parquet.{quote_identifier(without_wildcards(Folder(spark, root).uri) + pattern)}"


def default_name(path: str) -> str:
    """Build a view name from the table's folder name and a digest of its path, such as ``candles_0f3a5c7e9b1d``."""
    return quote_identifier(
        f"{re.sub(r'[^A-Za-z0-9]', '_', basename(path))[:40]}_{path_digest(path)}"
    )


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def path_digest(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:12]
