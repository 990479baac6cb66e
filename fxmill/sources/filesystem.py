"""Folder operations using the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Used in tasks, which have no JVM handle."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), location
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def without_wildcards(path: str) -> str:
    """Escape glob characters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the format Spark uses to report file paths."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        # Fetch all paths as one "{path,path}" string: a JVM call per entry would be slow for long-lived tables.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.uri}/")[1:])

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and mtime in microseconds, fetching pages lazily."""
        statuses = self._files.listFiles(self._path, True)
        prefix = f"{self.uri}/"
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString().removeprefix(
                prefix
            ), status.getLen(), 1000 * status.getModificationTime()

    def date(self, name: str, mtime_millis: int) -> None:
        """Set a file's modification time."""
        self._files.setTimes(self._path.suffix(f"/{name}"), mtime_millis, -1)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path.suffix(f"/{name}"), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder, failing if the target already exists."""
        target = self._path.suffix(f"/{new_name}")
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path.suffix(f"/{name}"), target
        ):
            raise FileExistsError(f"Cannot rename {name} to {new_name} in {self.uri}.")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
