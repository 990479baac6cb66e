"""Incrementally merge loads into the stored staging model and deduplicated fact table."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import chain
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.literals import text_sql
from fxmill.functions.nulls import all_not_null
from fxmill.functions.times import truncate_to_month
from fxmill.operators.lookup import broadcast_if_small, join_materialized_summary
from fxmill.plans.models.changes import (
    CURRENCY_MONTH,
    STORED_COLUMNS,
    changed_rows,
    diff_fact_rows,
    first_rows,
    find_affected_months,
)
from fxmill.plans.models.fact import FACT_COLUMNS, FACT_KEY, METRIC_COLUMNS
from fxmill.plans.models.partitions import (
    NUM_BUCKETS,
    PARTITION,
    PARTITIONS_SCHEMA,
    PartStore,
    currency_bucket,
    update_partition_manifest,
    with_partition_columns,
    drop_staging_parts,
)
from fxmill.plans.models.staging import STAGING_COLUMNS, stage
from fxmill.sources.filesystem import Folder
from fxmill.sources.published import (
    PublishedTable,
    quote_identifier,
    path_digest,
    create_or_alter_view,
)
from fxmill.sources.raw_table import load_key
from fxmill.sources.tables import read_table
from fxmill.sources.versioned import CommitLog, StagedWrite, read_folders
from fxmill.workspace import materialize, materialize_with_metric, new_folder

MODELS = ("staging", "fact")
DEFAULT_CUTOFF = date(2024, 5, 1)
# Each merge adds a part to the partitions it touches. Every N merges, partitions with at least N parts are compacted.
MAX_STAGING_PARTS = 100
FACT_SCHEMA = (
    "quote_id STRING, currency_code STRING, bid DOUBLE, prev_bid DOUBLE, bid_pct_change DOUBLE, "
    "bid_ma7 DOUBLE, ask DOUBLE, high DOUBLE, low DOUBLE, quoted_at TIMESTAMP_NTZ"
)

_STAGING_SCHEMA = (
    "quote_id STRING, currency_code STRING, high DOUBLE, low DOUBLE, bid_change DOUBLE, source_pct_change DOUBLE, "
    "bid DOUBLE, ask DOUBLE, quoted_at TIMESTAMP_NTZ, inserted_at TIMESTAMP_NTZ, source_file STRING, source_pos BIGINT"
)
# The broadcast side has at most one row per folder or partition. Spark uses it for dynamic partition pruning.
_CURRENT_STAGING_SQL = """SELECT /*+ BROADCAST(live) */ {columns}
FROM (SELECT DISTINCT explode(staging_parts) AS part FROM {partitions} WHERE size(staging_parts) > 0) live
JOIN {parts} stored ON stored.part = live.part"""
_CURRENT_FACT_SQL = """SELECT /*+ BROADCAST(live) */ {columns}
FROM (SELECT fact_part, bucket FROM {partitions} WHERE quotes > 0) live
JOIN {parts} stored ON stored.part = live.fact_part AND stored.bucket = live.bucket"""


class PendingMerge(NamedTuple):
    """A merge that is written but not yet visible to readers. See ``changed_rows`` for the format of ``changes``."""

    partitions: StagedWrite
    changes: DataFrame


class _ScanPlan(NamedTuple):
    """Materialized manifest entries, with the part names and statistics needed to scan their partitions."""

    rows: DataFrame
    size: int
    staging_parts: set[str]
    fact_parts: list[str]
    mean_quotes: float


def default_namespace(location: str) -> str:
    """Return a deterministic default namespace that is unique to ``location``."""
    return f"fx_{path_digest(location)}"


class StoredModels:
    """The staging and fact tables under ``location``. After each merge they match a full rebuild, in any load order.

    The ``staging`` and ``fact`` views expose the parts listed in the ``partitions`` manifest view. A merge commits
    by pointing that single view at the new manifest, so it is atomic across both models.

    Staging records each row's source load, so it also serves as the index from a quote to its deliveries. The fact
    table stores prices without lineage, so a fact partition is rewritten only when a price changes.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self._spark, self._location = spark, location
        self.namespace = quote_identifier(namespace or default_namespace(location))
        view = f"{self.namespace}.partitions"
        self.partitions = PublishedTable(
            spark, f"{location}/partitions", PARTITIONS_SCHEMA, view
        )
        self._staging = PartStore(spark, f"{location}/staging_parts", _STAGING_SCHEMA)
        self._fact = PartStore(
            spark, f"{location}/fact_parts", f"{FACT_SCHEMA}, frame_bids ARRAY<DOUBLE>"
        )

    def read(self, model: str = "fact") -> DataFrame:
        """Read a model from the catalog, registering its view first if it is missing."""
        if not self._spark.catalog.tableExists(f"{self.namespace}.{model}"):
            self.show()
        return self._spark.table(f"{self.namespace}.{model}")

    def merge(self, raw: DataFrame, label: str | None = None) -> DataFrame:
        """Merge raw rows and return the fact table changes. Merging an already committed ``label`` is a no-op."""
        if self.partitions.has(label):
            changes = _as_inserts(self._fact.read([]))
        else:
            self.commit(pending := self.prepare(raw), label)
            changes = pending.changes
        self.show()
        return changes

    def prepare(
        self, raw: DataFrame, withdrawn: DataFrame | None = None
    ) -> PendingMerge:
        """Write an uncommitted merge that adds ``raw`` and removes the entire loads that appear in ``withdrawn``."""
        folder = self.partitions.begin()
        run_id = basename(folder)[:20]
        version = self.partitions.version()
        manifest = self.partitions.read()
        min_inserted_at = F.min(F.struct("inserted_at"))["inserted_at"].cast("string")
        month_count_expr = F.size(F.collect_set(truncate_to_month("inserted_at")))
        row_count, month_count, min_load_time = raw.agg(
            F.count("*"), month_count_expr, min_inserted_at
        ).first()
        rows_per_partition = row_count / max(month_count, 1) / NUM_BUCKETS
        staged = touched_rows = self._staging.write(
            with_partition_columns(stage(raw, lineage=True)), run_id, rows_per_partition
        )
        if withdrawn is not None:
            withdrawn_rows = materialize(
                with_partition_columns(stage(withdrawn, lineage=True))
            )
            manifest, retained_rows = self._without_loads(
                manifest, withdrawn_rows, f"{run_id}w"
            )
            staged = staged.unionByName(retained_rows)
            touched_rows = touched_rows.drop("part").unionByName(withdrawn_rows)
        if version and version % MAX_STAGING_PARTS == 0:
            manifest, compacted_rows = self._compacted(manifest, f"{run_id}c")
            staged = staged.unionByName(compacted_rows)

        if version:
            min_load_time = min_load_time if withdrawn is None else None
            changes, fact = self._merge_fact(
                manifest,
                staged,
                touched_rows,
                run_id,
                rows_per_partition,
                min_load_time,
            )
        else:
            fact = self._fact.write(first_rows(staged), run_id, rows_per_partition)
            changes = _as_inserts(fact)
        manifest_draft = self.partitions.draft(
            update_partition_manifest(manifest, staged, changes, fact), folder
        )
        return PendingMerge(manifest_draft, changes.drop("fact_part"))

    def remember(self, pending: PendingMerge, label: str) -> None:
        """Create a marker recording that a merge is fully written, so that a restarted job can ``resume`` it."""
        Folder(
            self._spark,
            f"{self._prepared(label)}/{basename(pending.partitions.folder)}",
        ).create()

    def resume(self, label: str) -> PendingMerge | None:
        """Recover the pending merge recorded under ``label``.

        Returns None if there is no such merge, another has since committed, or any of its folders are missing.
        Its ``changes`` are recomputed from the stored rows, as in ``fact_changes``.
        """
        version = self.partitions.version()
        for name in Folder(self._spark, self._prepared(label)).names():
            folder = f"{self._location}/partitions/data/{name}"
            if (
                CommitLog.number_of(folder) == version
                and Folder(self._spark, folder).exists()
            ):
                manifest = read_folders(self._spark, [folder], PARTITIONS_SCHEMA)
                staging_parts = manifest.select(F.explode("staging_parts"))
                fact_parts = manifest.select("fact_part")
                if self._staging.holds(staging_parts) and self._fact.holds(fact_parts):
                    return PendingMerge(
                        StagedWrite(folder, manifest),
                        self._compared(self.partitions.read(version), manifest),
                    )
        return None

    def commit(self, pending: PendingMerge, label: str | None = None) -> None:
        """Commit a pending merge. Fails if another merge has committed since this one began."""
        self.create_namespace()
        self.partitions.publish(pending.partitions, label)

    def clear(self) -> None:
        self.create_namespace()
        self.partitions.replace(self.partitions.read().limit(0))

    def create_namespace(self) -> None:
        location = text_sql(Folder(self._spark, self._location).uri)
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {location}"
        )

    def show(self) -> None:
        """Create or update the catalog views to reflect the latest commit."""
        self.create_namespace()
        for name, query in self.views().items():
            create_or_alter_view(self._spark, f"{self.namespace}.{name}", query)

    def views(self) -> dict[str, str]:
        """Return the SQL definition of each view. Only the ``partitions`` definition ever changes."""
        return {
            "partitions": self.partitions.query(),
            "staging": self.staging_query(*STAGING_COLUMNS),
            "fact": self._query(_CURRENT_FACT_SQL, self._fact, ", ".join(FACT_COLUMNS)),
        }

    def staging_query(self, *columns: str) -> str:
        """Return SQL that selects ``columns`` from staging. Any stored column is allowed, including load order."""
        return self._query(_CURRENT_STAGING_SQL, self._staging, ", ".join(columns))

    def changed_between(
        self, old_version: int, new_version: int | PendingMerge
    ) -> Mapping[str, tuple[DataFrame, DataFrame]]:
        """Return, for each model, the partitions that differ between two manifest versions and their new rows."""
        old_manifest = self.partitions.read(old_version).selectExpr(
            *PARTITION, "staging_parts AS staged", "fact_part AS measured"
        )
        new_manifest = (
            new_version.partitions.rows
            if isinstance(new_version, PendingMerge)
            else self.partitions.read(new_version)
        )
        joined = new_manifest.join(old_manifest, PARTITION, "full")
        staging_changed = F.expr("NOT staged <=> staging_parts")
        fact_changed = F.expr("NOT measured <=> fact_part")
        change_cols = {
            "staging": staging_changed,
            "fact": fact_changed,
            "fact_part": F.when(fact_changed, F.col("fact_part")),
        }
        plan = _build_scan_plan(
            joined.filter(staging_changed | fact_changed).withColumns(change_cols),
            MODELS,
            F.col("staging"),
        )
        staging_partitions, fact_partitions = (
            F.broadcast(plan.rows.filter(model).select(*PARTITION, "fact_part"))
            for model in MODELS
        )
        return {
            "staging": (
                staging_partitions,
                self._staging.read(plan.staging_parts).join(
                    staging_partitions, PARTITION, "left_semi"
                ),
            ),
            "fact": (
                fact_partitions,
                self._fact_rows(plan).join(
                    fact_partitions, ["fact_part", "bucket"], "left_semi"
                ),
            ),
        }

    def fact_at(self, version: int) -> DataFrame:
        """Read the fact table as of ``version``. Time travel works only while that version's folders are retained."""
        return self._listed_fact(self._partitions_at(version)).select(*FACT_COLUMNS)

    def fact_changes(self, old_version: int, new_version: int) -> DataFrame:
        """Diff two versions of the fact table with ``diff_fact_rows``, reading only the partitions that differ."""
        return self._compared(
            self._partitions_at(old_version), self._partitions_at(new_version)
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List part folders not referenced by the last ``keep_versions``. Delete them only while no merge runs."""
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept.")
        retained_versions = range(self.partitions.version() + 1)[-keep_versions:]
        partitions = reduce(
            DataFrame.union, map(self.partitions.read, retained_versions)
        )
        staging_parts = partitions.select(F.explode("staging_parts"))
        fact_parts = partitions.select("fact_part")
        return self._staging.folders_besides(
            staging_parts
        ) + self._fact.folders_besides(fact_parts)

    def _query(self, template: str, parts: PartStore, columns: str) -> str:
        return template.format(
            columns=columns, partitions=self.partitions.name, parts=parts.relation()
        )

    def _prepared(self, label: str) -> str:
        return f"{self._location}/partitions/prepared/{label}"

    def _compared(self, before: DataFrame, after: DataFrame) -> DataFrame:
        old_rows, new_rows = (
            self._listed_fact(left.join(right, [*PARTITION, "fact_part"], "left_anti"))
            for left, right in ((before, after), (after, before))
        )
        return diff_fact_rows(old_rows, new_rows)

    def _partitions_at(self, version: int) -> DataFrame:
        if not 0 <= version <= self.partitions.version():
            raise ValueError(
                f"The models at {self._location} have no version {version}."
            )
        return self.partitions.read(version)

    def _listed_fact(self, partitions: DataFrame) -> DataFrame:
        plan = _build_scan_plan(partitions.filter("quotes > 0"), reads_staging=False)
        return self._fact_rows(plan).join(
            F.broadcast(plan.rows), ["fact_part", "bucket"], "left_semi"
        )

    def _fact_rows(self, plan: _ScanPlan) -> DataFrame:
        """Read the plan's fact parts. A row is current only if its partition still references its ``fact_part``."""
        return self._fact.read(plan.fact_parts).withColumnRenamed("part", "fact_part")

    def _without_loads(
        self, partitions: DataFrame, withdrawn_rows: DataFrame, run_id: str
    ) -> tuple[DataFrame, DataFrame]:
        """Drop the staging parts that contain withdrawn loads from the manifest and rewrite their remaining rows."""
        plan = _build_scan_plan(
            partitions.join(
                F.broadcast(withdrawn_rows.select(*PARTITION).distinct()),
                PARTITION,
                "left_semi",
            )
        )
        load_keys = broadcast_if_small(
            *materialize_with_metric(
                withdrawn_rows.select(load_key()).distinct(), F.count("*")
            )
        )
        matched_rows = (
            self._staging.read(plan.staging_parts)
            .select("part", load_key())
            .join(load_keys, "load_key", "left_semi")
        )
        parts_to_drop = [
            part for (part,) in matched_rows.select("part").distinct().collect()
        ]
        retained_rows = (
            self._staging.read(parts_to_drop)
            .select("*", load_key())
            .join(load_keys, "load_key", "left_anti")
        )
        return drop_staging_parts(partitions, parts_to_drop), self._staging.rewrite(
            retained_rows.drop("load_key"), run_id
        )

    def _compacted(
        self, partitions: DataFrame, run_id: str
    ) -> tuple[DataFrame, DataFrame]:
        """Compact partitions with too many staging parts and drop the old parts from the manifest."""
        plan = _build_scan_plan(
            partitions.filter(F.size("staging_parts") >= MAX_STAGING_PARTS)
        )
        rows = self._staging.read(plan.staging_parts)
        compacted_rows = self._staging.write(
            rows, run_id, rows.count() / max(plan.size, 1)
        )
        return drop_staging_parts(partitions, plan.staging_parts), compacted_rows

    def _merge_fact(
        self,
        partitions: DataFrame,
        staged: DataFrame,
        touched_rows: DataFrame,
        run_id: str,
        rows_per_partition: float,
        min_load_time: str | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute the currency months of ``touched_rows`` from their existing and newly ``staged`` deliveries.

        An append-only merge passes its earliest load time as ``min_load_time``. Earlier deliveries are skipped:
        any new delivery supersedes them, and the fact table already holds the latest of them.

        Returns the changes and the rows of the rewritten partitions.
        """
        touched_rows = touched_rows.filter(all_not_null(*FACT_KEY))
        candidate_partitions = partitions.join(
            F.broadcast(touched_rows.select("bucket").distinct()), "bucket", "left_semi"
        )
        months = find_affected_months(
            candidate_partitions.select("month", F.inline("currencies")), touched_rows
        )
        months = months.withColumn("bucket", currency_bucket()).join(
            partitions, PARTITION, "left"
        )
        plan = _build_scan_plan(
            months,
            ["currency_code", "is_touched", "is_context"],
            reads_staging=F.col("is_touched"),
        )

        months = plan.rows.drop("bucket")
        stored = self._fact_rows(plan)
        deliveries = self._staging.read(plan.staging_parts).unionByName(staged)
        if min_load_time:
            deliveries = deliveries.filter(
                f"inserted_at >= TIMESTAMP_NTZ '{min_load_time}'"
            )
        deliveries = join_materialized_summary(
            deliveries,
            months.filter("is_touched"),
            plan.size,
            CURRENCY_MONTH,
            "quoted_at",
        )
        affected_rows = join_materialized_summary(
            stored, months, plan.size, [*CURRENCY_MONTH, "fact_part"], "quoted_at"
        )
        changes, change_count = materialize_with_metric(
            changed_rows(affected_rows, deliveries, only_latest=bool(min_load_time)),
            F.count("*"),
        )
        if not change_count:
            return changes, self._fact.read([])

        changed_partitions = F.broadcast(
            changes.select("fact_part", "bucket").distinct()
        )
        retained_rows = stored.join(
            changed_partitions, changed_partitions.columns, "left_semi"
        )
        retained_rows = retained_rows.join(
            broadcast_if_small(changes.select(*FACT_KEY), change_count),
            list(FACT_KEY),
            "left_anti",
        )
        merged_rows = retained_rows.select(*STORED_COLUMNS).union(
            changes.filter("action != 'delete'").select(*STORED_COLUMNS)
        )
        return changes, self._fact.write(
            merged_rows, run_id, plan.mean_quotes + rows_per_partition
        )


def _as_inserts(fact: DataFrame) -> DataFrame:
    return fact.selectExpr(
        *STORED_COLUMNS, "double(NULL) AS old_bid", "'insert' AS action"
    )


def _build_scan_plan(
    partitions: DataFrame,
    extra_cols: Sequence[str] = (),
    reads_staging: Column | bool = True,
) -> _ScanPlan:
    """Materialize manifest entries and collect the part names they reference in the same pass."""
    observation = Observation()
    observed = partitions.observe(
        observation,
        F.count("*").alias("size"),
        F.collect_set(F.when(F.lit(reads_staging), F.col("staging_parts"))).alias(
            "staging_parts"
        ),
        F.collect_set("fact_part").alias("fact_parts"),
        F.coalesce(F.avg("quotes"), F.lit(0.0)).alias("mean_quotes"),
    )
    plan = _ScanPlan(
        materialize(observed.select(*PARTITION, "fact_part", *extra_cols)),
        **observation.get,
    )
    return plan._replace(staging_parts=set(chain.from_iterable(plan.staging_parts)))


def upsert_rate_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    namespace: str | None = None,
) -> DataFrame:
    """Build the fact table from loads before ``cutoff``, upsert the rest, and return the inserts and updates."""
    raw = read_table(spark, data_dir, "raw_quotes")
    is_before_cutoff = F.expr(f"inserted_at < TIMESTAMP_NTZ '{cutoff}'")
    models = StoredModels(
        spark, output_dir or new_folder(spark, "merged-fact"), namespace
    )
    models.merge(raw.filter(is_before_cutoff), f"before {cutoff}")
    changes = models.merge(raw.filter(~is_before_cutoff), f"from {cutoff}")
    return changes.filter("action IN ('insert', 'update')").select(
        *METRIC_COLUMNS, "action"
    )
