"""The raw table, its ledger of loaded files, and the quarantine of withdrawn loads.

Each load or withdrawal writes its partitions and ledger entries to a new folder and commits them atomically. A failure
before the commit leaves the table unchanged, so retries neither lose nor duplicate rows. Committed folders are
immutable: a withdrawal rewrites a partition's remaining rows to a new folder, and the catalog is repointed to it.
"""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.documents import content_hash, split_json_records
from fxmill.functions.literals import text_sql
from fxmill.functions.times import format_year_month
from fxmill.operators.latest import keep_first
from fxmill.operators.lookup import broadcast_if_small
from fxmill.operators.windows import with_row_number
from fxmill.sources.filesystem import Folder
from fxmill.sources.landing import VERSION_ORDER
from fxmill.sources.published import create_or_alter_view, build_select_query
from fxmill.sources.quotes import LOAD_ORDER
from fxmill.sources.tables import SCHEMAS
from fxmill.sources.versioned import Commit, CommitLog, read_folders
from fxmill.workspace import (
    checkpoint_with_count,
    discarding_intermediates,
    materialize_with_metric,
)

FILE_KEY = ("source_file", "content_hash")
# Every load reads the ledger, so compact it once it reaches this many folders.
MAX_LEDGER_FOLDERS = 16

_ROW_SCHEMA = f"{SCHEMAS['raw_quotes']}, file_id BIGINT, content_hash STRING"
_LEDGER_SCHEMA = (
    "file_id BIGINT, source_file STRING, content_hash STRING, inserted_at TIMESTAMP_NTZ, row_count BIGINT, "
    "is_repeat BOOLEAN, stored_in STRING"
)
_QUARANTINE_SCHEMA = f"{SCHEMAS['raw_quotes']}, reason STRING"
_LEDGER = "ledger"
_WITHDRAWN = "withdrawn"
_STILL_WITHDRAWN = "still_withdrawn"
_RESET = "(reset)"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

_PUBLISHED_VERSION_PROPERTY = "fxmill.version"
_CREATE_TABLE_SQL = """
CREATE TABLE IF NOT EXISTS {table} (
  raw_data STRING COMMENT 'One quote as JSON, with whatever keys it came with',
  inserted_at TIMESTAMP_NTZ DEFAULT convert_timezone('UTC', localtimestamp()) COMMENT 'Load time in UTC',
  source_file STRING,
  source_pos BIGINT,
  load STRING DEFAULT 'inserted'
) USING parquet PARTITIONED BY (load) LOCATION {location}
"""

_logger = logging.getLogger(__name__)


class PendingLoad(NamedTuple):
    """A load whose rows are written but not yet committed."""

    folder: str
    files: int
    malformed: int


def load_key() -> Column:
    """Return the join key that identifies one load of one file. Using a struct makes the join null-safe."""
    return F.struct("inserted_at", "source_file").alias("load_key")


class RawTable:
    """The versioned table of raw quotes. Methods that take ``since`` cover only changes after that ``version``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        return self._log.next_number()

    def has(self, label: str | None) -> bool:
        return any(label and commit.label == label for commit in self._commits())

    def partitions(self, since: int = 0) -> dict[str, str]:
        """Map partition names to folders. Each name starts with the version at which the partition was loaded."""
        return {
            name: folder
            for name, folder in self._written(since).items()
            if int(name.split("_")[0]) >= since
        }

    def rows(self, since: int = 0) -> DataFrame:
        """Return the JSON text, load time, file and position of each loaded record, excluding withdrawn ones."""
        return read_folders(
            self._spark, list(self.partitions(since).values()), _ROW_SCHEMA
        )

    def has_withdrawals(self, since: int = 0) -> bool:
        return bool(self._set_aside(_WITHDRAWN, since))

    def withdrawals(self, since: int = 0) -> DataFrame:
        """Return withdrawn rows, including any that were later reinstated."""
        return read_folders(
            self._spark,
            list(self._set_aside(_WITHDRAWN, since).values()),
            _QUARANTINE_SCHEMA,
        )

    def quarantine(self) -> DataFrame:
        """Return the currently quarantined rows, each with its ``reason``."""
        return read_folders(self._spark, self._quarantine_folders(), _QUARANTINE_SCHEMA)

    def entries(self) -> DataFrame:
        """Return one ledger entry per processed file. ``row_count`` is null for malformed files."""
        return (
            self._entries()
            .drop("stored_in")
            .withColumnRenamed("inserted_at", "loaded_at")
        )

    def ledger(self) -> DataFrame:
        """Return one row per loaded file, with its record count."""
        return (
            self.entries()
            .filter("row_count IS NOT NULL AND is_repeat IS NOT TRUE")
            .drop("is_repeat")
        )

    def malformed_files(self) -> DataFrame:
        """Return the files that were skipped entirely because they were empty or not valid JSON."""
        return (
            self.entries()
            .filter("row_count IS NULL AND is_repeat IS NOT TRUE")
            .drop("row_count", "is_repeat")
        )

    def clear(self) -> None:
        """Reset the table to no rows and an empty ledger."""
        folder = self._log.new_folder()
        Folder(self._spark, f"{folder}/{_LEDGER}").create()
        self._log.commit(folder, _RESET, replaces=True)

    def adopt(self, history: DataFrame, label: str | None = "history") -> None:
        """Import the rows of another raw table, partitioned by load month. Idempotent when ``label`` is set."""
        if self.has(label):
            return
        folder = self._log.new_folder()
        partition = F.concat_ws(
            "_",
            F.lit(str(CommitLog.number_of(folder))),
            format_year_month("inserted_at"),
        )
        rows = history.select(
            "raw_data",
            *LOAD_ORDER,
            partition.alias("stored_in"),
            partition.alias("load"),
        )
        # Each task writes its own month partitions: shuffling the JSON would cost more than writing the table.
        rows.write.partitionBy("load").parquet(folder)
        loads = read_folders(self._spark, [folder], _LEDGER_SCHEMA).groupBy(
            "source_file", "inserted_at", "stored_in"
        )
        loads.agg(F.count("*").alias("row_count")).write.parquet(f"{folder}/{_LEDGER}")
        self._commit(folder, label)

    def load(
        self,
        files: DataFrame,
        label: str | None = None,
        earlier_ledger: DataFrame | None = None,
    ) -> None:
        """Load any new ``files``. Does nothing if ``label`` has already been committed."""
        if not self.has(label):
            self.record(self.write_rows(files, earlier_ledger=earlier_ledger), label)

    def begin(self) -> str:
        """Return a staging folder for ``write_records``. Committing the load fails if another commits first."""
        return self._log.new_folder()

    def write_rows(
        self,
        files: DataFrame,
        *,
        names_repeat: bool = True,
        loaded_at: datetime | None = None,
        earlier_ledger: DataFrame | None = None,
    ) -> PendingLoad:
        """Stage the records and ledger entries of ``files`` whose combination of name and content hash is new.

        ``earlier_ledger`` lists files already ingested by another loader. ``loaded_at`` defaults to the current
        time, advanced if needed to follow every earlier load. Set ``names_repeat`` to False when the files come
        from a folder, where names are unique.
        """
        folder = self.begin()
        processed_keys = self.entries().select(*FILE_KEY)
        if earlier_ledger is not None:
            processed_keys = processed_keys.unionByName(
                earlier_ledger.select(*FILE_KEY)
            )
        renamed = files.withColumnRenamed("file_name", "source_file")
        hashed = renamed.withColumn("content_hash", content_hash("file_bytes"))
        load_time_sql = f"TIMESTAMP_NTZ '{loaded_at or self._next_load_time()}'"
        if names_repeat:
            new_files = _deduplicate_versions(hashed, processed_keys)
            load_time_sql += f" + (revision - 1) * {_MICROSECOND}"
        else:
            new_files = hashed.join(processed_keys, list(FILE_KEY), "left_anti")

        parsed = new_files.withColumn("elements", split_json_records("file_bytes"))
        with_counts = parsed.withColumn(
            "row_count", F.array_size("elements").cast("bigint")
        )
        # Prepend a null placeholder to each file's records; its exploded row becomes the file's ledger entry.
        padded_records = F.concat(
            F.array(F.lit(None).cast("string")), F.coalesce("elements", F.array())
        )
        rows = with_counts.select(
            "*", F.posexplode(padded_records).alias("position", "raw_data")
        ).select(
            "raw_data",
            F.expr(load_time_sql).alias("inserted_at"),
            (F.col("position") - 1).cast("bigint").alias("source_pos"),
            "file_id",
            *FILE_KEY,
            "row_count",
        )
        return self._write_load(folder, rows, is_entry=F.col("source_pos") < 0)

    def write_records(
        self, folder: str, files: DataFrame, records: DataFrame
    ) -> PendingLoad:
        """Stage a load of already parsed files, using the current time as the load time.

        Both DataFrames have ``file_id`` and ``FILE_KEY``. ``records`` adds ``source_pos, raw_data``. ``files`` adds
        ``row_count`` and ``is_repeat``, which flags duplicate content under a new id so that it is not read again.
        """
        rows = records.unionByName(files, allowMissingColumns=True)
        rows = rows.withColumn(
            "inserted_at", F.expr(f"TIMESTAMP_NTZ '{self._next_load_time()}'")
        )
        return self._write_load(folder, rows, is_entry=F.isnull("source_pos"))

    def record(self, load: PendingLoad, label: str | None = None) -> None:
        """Commit a pending load. A load with no new files is committed only if it has a label."""
        if load.files or label:
            self._commit(load.folder, label)
        if load.malformed:
            _logger.warning(
                "Loaded nothing of %d malformed files; the raw table lists them.",
                load.malformed,
            )

    @discarding_intermediates()
    def withdraw(self, loads: DataFrame, label: str | None = None) -> None:
        """Move the rows of ``loads`` (``inserted_at, source_file``, optionally ``reason``) to the quarantine.

        Their ledger entries are removed, so the files can be reloaded. The ledger is used to read only the
        affected partitions, and no row is parsed. Loads that are not in the table are ignored.
        """
        if self.has(label):
            return
        folder = self._log.new_folder()
        reason = F.coalesce(
            F.min("reason") if "reason" in loads.columns else F.lit(None),
            F.lit(_WITHDRAWN),
        )
        entries = self._entries().select("*", load_key())
        matched = entries.join(
            loads.groupBy(load_key()).agg(reason.alias("reason")), "load_key"
        )
        matched = matched.select("load_key", "stored_in", "reason").distinct()
        matched, (count, partitions) = materialize_with_metric(
            matched, F.struct(F.count("*"), F.collect_set("stored_in"))
        )
        if not count:
            return
        matched = broadcast_if_small(matched, count)
        folders = self.partitions()
        rows = read_folders(
            self._spark,
            [folders[name] for name in partitions],
            f"{_ROW_SCHEMA}, stored_in STRING",
        )
        rows = (
            rows.select("*", load_key())
            .join(matched, ["load_key", "stored_in"], "left")
            .drop("load_key")
        )
        self._write_partitions(
            folder, rows, partitions, aside=_WITHDRAWN, is_aside=F.isnotnull("reason")
        )
        entries.join(matched, "load_key", "left_anti").drop("load_key").write.parquet(
            f"{folder}/{_LEDGER}"
        )
        self._log.commit(folder, label, replaces=True)

    @discarding_intermediates()
    def reinstate(self, loads: DataFrame, label: str | None = None) -> None:
        """Restore the rows of ``loads`` (``inserted_at, source_file``) from the quarantine to the table and ledger.

        Rows keep their original load time, so later loads still take precedence. A load whose file has since been
        reloaded stays quarantined, and loads with no quarantined rows are ignored.
        """
        if self.has(label):
            return
        folder = self._log.new_folder()
        partition = str(CommitLog.number_of(folder))
        entries = self._entries()
        rows = read_folders(
            self._spark, self._quarantine_folders(), f"{_ROW_SCHEMA}, reason STRING"
        ).select("*", load_key())
        to_restore = (
            rows.select("load_key", *FILE_KEY)
            .distinct()
            .join(loads.select(load_key()), "load_key", "left_semi")
        )
        to_restore = to_restore.join(self.ledger(), list(FILE_KEY), "left_anti")
        to_restore = (
            to_restore.join(entries.select(load_key()), "load_key", "left_anti")
            .select("load_key")
            .distinct()
        )
        to_restore, count = materialize_with_metric(
            to_restore.withColumn("stored_in", F.lit(partition)), F.count("*")
        )
        if not count:
            return
        rows = rows.join(
            broadcast_if_small(to_restore, count), "load_key", "left"
        ).drop("load_key")
        self._write_partitions(
            folder,
            rows,
            [partition],
            aside=_STILL_WITHDRAWN,
            is_aside=F.isnull("stored_in"),
        )
        files = read_folders(
            self._spark, [f"{folder}/load={partition}"], _LEDGER_SCHEMA
        )
        files = files.groupBy("file_id", *FILE_KEY, "inserted_at", "stored_in").agg(
            F.count("*").alias("row_count")
        )
        entries.unionByName(files, allowMissingColumns=True).write.parquet(
            f"{folder}/{_LEDGER}"
        )
        self._log.commit(folder, label, replaces=True)

    def show_as(self, table: str) -> None:
        """Register or update the catalog table for these rows. The table also accepts SQL inserts."""
        start = self._start()
        version = self.version()
        published_version = self._shown_version(table)
        if 0 <= published_version < start:
            # The table is external, so dropping it does not delete its files.
            self._spark.sql(f"DROP TABLE {table}")
        if published_version < version:
            root = Folder(self._spark, self.path).uri
            self._spark.sql(
                _CREATE_TABLE_SQL.format(
                    table=table, location=text_sql(f"{root}/inserted-{start}")
                )
            )
            folders = {
                "inserted": f"{self.path}/inserted-{start}/load=inserted"
            } | self._written(published_version)
            locations = {
                name: text_sql(root + folder.removeprefix(self.path))
                for name, folder in folders.items()
            }
            partition_specs = " ".join(
                f"PARTITION (load = '{name}') LOCATION {uri}"
                for name, uri in locations.items()
            )
            self._spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
            for name in (
                self._written(published_version).keys()
                - self.partitions(published_version).keys()
            ):
                self._spark.sql(
                    f"ALTER TABLE {table} PARTITION (load = '{name}') SET LOCATION {locations[name]}"
                )
            self._spark.sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES ('{_PUBLISHED_VERSION_PROPERTY}' = {version})"
            )

    def show_quarantine_as(self, view: str) -> None:
        query = build_select_query(
            self._spark, self.path, self._quarantine_folders(), _QUARANTINE_SCHEMA
        )
        create_or_alter_view(
            self._spark,
            view,
            f"SELECT raw_data, {', '.join(LOAD_ORDER)}, reason FROM ({query})",
        )

    def _shown_version(self, table: str) -> int:
        properties = (
            self._spark.catalog.tableExists(table)
            and self._spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
        )
        return int(dict(properties or []).get(_PUBLISHED_VERSION_PROPERTY, -1))

    def _start(self) -> int:
        """Return the first version after the last reset, or 0 if the table was never reset."""
        return max(
            (
                commit.number + 1
                for commit in self._log.commits()
                if commit.label == _RESET
            ),
            default=0,
        )

    def _commits(self, since: int = 0) -> list[Commit]:
        return self._log.commits()[max(since, self._start()) :]

    def _written(self, since: int) -> dict[str, str]:
        """Return the latest folder of each partition that was loaded or rewritten."""
        return {
            name.removeprefix("load="): f"{commit.folder}/{name}"
            for commit in self._commits(since)
            for name in Folder(self._spark, commit.folder).names()
            if name.startswith("load=")
        }

    def _set_aside(self, name: str, since: int = 0) -> dict[int, str]:
        """Return the side-output subfolders called ``name``, keyed by commit number."""
        folders = {
            commit.number: f"{commit.folder}/{name}"
            for commit in self._commits(since)
            if commit.replaces
        }
        return {
            number: folder
            for number, folder in folders.items()
            if Folder(self._spark, folder).exists()
        }

    def _quarantine_folders(self) -> list[str]:
        """Return the folders of rows still quarantined after the last reinstatement and of all later withdrawals."""
        since, remaining = max(
            self._set_aside(_STILL_WITHDRAWN).items(), default=(0, None)
        )
        later_withdrawals = list(self._set_aside(_WITHDRAWN, since).values())
        return (
            [remaining, *later_withdrawals]
            if remaining and Folder(self._spark, remaining).names()
            else later_withdrawals
        )

    def _entries(self) -> DataFrame:
        return read_folders(
            self._spark,
            [f"{folder}/{_LEDGER}" for folder in self._log.current_folders()],
            _LEDGER_SCHEMA,
        )

    def _write_load(
        self, folder: str, rows: DataFrame, is_entry: Column
    ) -> PendingLoad:
        observation = Observation()
        partition = str(CommitLog.number_of(folder))
        metrics = F.count_if(is_entry).alias("files"), F.count_if(
            is_entry & F.isnull("row_count")
        ).alias("malformed")
        rows = rows.withColumn("stored_in", F.lit(partition)).observe(
            observation, *metrics
        )
        self._write_partitions(
            folder, rows, [partition], aside=_LEDGER, is_aside=is_entry
        )
        return PendingLoad(folder, **observation.get)

    def _write_partitions(
        self,
        folder: str,
        rows: DataFrame,
        partitions: list[str],
        aside: str,
        is_aside: Column,
    ) -> None:
        """In one pass, write ``is_aside`` rows to subfolder ``aside`` and the rest to their ``stored_in`` partition."""
        target_partition = F.when(is_aside, aside).otherwise(F.col("stored_in"))
        rows.withColumn("load", target_partition).write.parquet(
            folder, partitionBy="load"
        )
        for name in (*partitions, aside):
            Folder(self._spark, f"{folder}/load={name}").create()
        Folder(self._spark, folder).rename(f"load={aside}", aside)

    def _commit(self, folder: str, label: str | None) -> None:
        self._log.commit(folder, label)
        if len(self._log.current_folders()) >= MAX_LEDGER_FOLDERS:
            compacted_folder = self._log.new_folder()
            self._entries().hint("rebalance").write.parquet(
                f"{compacted_folder}/{_LEDGER}"
            )
            self._log.commit(compacted_folder, replaces=True)

    def _next_load_time(self) -> datetime:
        now = datetime.now(UTC).replace(tzinfo=None)
        earliest_allowed = (
            self.version()
            and self.entries()
            .agg(F.expr(f"max(loaded_at) + {_MICROSECOND}"))
            .first()[0]
        )
        return max(now, earliest_allowed or now)


def _deduplicate_versions(files: DataFrame, processed_keys: DataFrame) -> DataFrame:
    """Keep the first version of each unprocessed name and content hash, with a ``revision`` number per file name.

    Revisions of a file get load times a microsecond apart, which keeps loads totally ordered. They are
    selected without shuffling the file contents.
    """
    first_versions = keep_first(files, FILE_KEY, VERSION_ORDER, VERSION_ORDER).join(
        processed_keys, list(FILE_KEY), "left_anti"
    )
    numbered = with_row_number(
        first_versions, ["source_file"], VERSION_ORDER, "revision"
    )
    revisions = broadcast_if_small(
        *checkpoint_with_count(numbered.select("file_id", *FILE_KEY, "revision"))
    )
    return files.select("file_id", *FILE_KEY, "file_bytes").join(
        revisions, ["file_id", *FILE_KEY]
    )
