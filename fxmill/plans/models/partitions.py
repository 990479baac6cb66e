"""Partition the stored models by quote month and currency hash bucket.

Each run writes its partitions to new, immutable folders called parts, which are never moved. A large partition gets
its own part, while small ones share a part. A manifest with one row per partition lists the parts that hold its
current rows.
"""

from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.literals import text_sql
from fxmill.functions.quote_fields import quote_id
from fxmill.functions.times import format_year_month, truncate_to_month
from fxmill.plans.models.fact import FACT_KEY
from fxmill.sources.filesystem import Folder, without_wildcards
from fxmill.sources.published import parquet_relation
from fxmill.sources.versioned import read_folders

# Ten-digit epoch timestamps limit the number of months, so the partition count is bounded regardless of row count.
NUM_BUCKETS = 1024
PARTITION = ["month", "bucket"]
PARTITIONS_SCHEMA = (
    "month DATE, bucket INT, staging_parts ARRAY<STRING>, fact_part STRING, quotes BIGINT, "
    "currencies ARRAY<STRUCT<currency_code: STRING, quotes: BIGINT>>"
)
PART_ROWS_SETTING = "spark.fxmill.partRows"
DEFAULT_PART_ROWS = 1_000_000
# Sentinel month for rows with a null timestamp. No quote predates 1970, so it cannot collide with real data.
UNDATED_MONTH = date(1969, 12, 1)

_EMPTY = "empty"


def currency_bucket() -> Column:
    return F.pmod(F.xxhash64("currency_code"), F.lit(NUM_BUCKETS)).cast("int")


def with_partition_columns(quotes: DataFrame) -> DataFrame:
    month = F.coalesce(
        truncate_to_month("quoted_at"), F.expr(f"DATE '{UNDATED_MONTH}'")
    )
    return quotes.withColumns({"month": month, "bucket": currency_bucket()})


class PartStore:
    """Storage for one model under ``run=<run>/part=<run>_<name>``. Reads include the partition columns and ``part``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path = spark, path
        self._schema = f"{schema}, month DATE, bucket INT, part STRING"

    def write(self, df: DataFrame, run_id: str, rows_per_partition: float) -> DataFrame:
        """Write ``df`` to new parts. The ``rows_per_partition`` estimate sets how many partitions share a part."""
        target_part_rows = int(
            self._spark.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS))
        )
        buckets_per_part = max(1, int(target_part_rows / max(rows_per_partition, 1)))
        return self._write(
            df,
            run_id,
            F.concat_ws(
                "_",
                format_year_month("month"),
                F.expr(f"string(bucket div {buckets_per_part})"),
            ),
        )

    def rewrite(self, df: DataFrame, run_id: str) -> DataFrame:
        """Rewrite stored rows into one new part per source part."""
        return self._write(df, run_id, F.md5("part"))

    def read(self, parts: Iterable[str]) -> DataFrame:
        """Read the given parts without listing the files of any other part."""
        if folders := [
            without_wildcards(self._folder(part)) for part in sorted(set(parts))
        ]:
            return (
                self._spark.read.schema(self._schema)
                .option("basePath", self._path)
                .parquet(*folders)
                .drop("run")
            )
        return read_folders(self._spark, [], self._schema)

    def folders_besides(self, parts: DataFrame) -> list[str]:
        """Return the folders of all parts not listed in the single-column DataFrame ``parts``."""
        referenced_parts = {_EMPTY, *(part for (part,) in parts.distinct().collect())}
        return [
            self._folder(part) for part in self._names() if part not in referenced_parts
        ]

    def holds(self, parts: DataFrame) -> bool:
        """Return whether a folder still exists for every part listed in the single-column DataFrame ``parts``."""
        return {part for (part,) in parts.dropna().distinct().collect()} <= set(
            self._names()
        )

    def relation(self) -> str:
        """Return the SQL relation for all parts. If none exist, write an empty one so Spark can infer the schema."""
        if not any(self._names()):
            self.read([]).drop("part").write.parquet(
                f"{self._path}/run={_EMPTY}/_draft", mode="append"
            )
            Folder(self._spark, f"{self._path}/run={_EMPTY}").rename(
                "_draft", f"part={_EMPTY}"
            )
        return parquet_relation(self._spark, self._path)

    def _folder(self, part: str) -> str:
        return f"{self._path}/run={part.split('_')[0]}/part={part}"

    def _names(self) -> Iterator[str]:
        for run_folder in Folder(self._spark, self._path).names():
            names = Folder(self._spark, f"{self._path}/{run_folder}").names()
            yield from (
                name.removeprefix("part=") for name in names if name.startswith("part=")
            )

    def _write(self, df: DataFrame, run_id: str, part_suffix: Column) -> DataFrame:
        folder = f"{self._path}/run={run_id}"
        df = df.withColumn("part", F.concat(F.lit(f"{run_id}_"), part_suffix))
        # quote_id is an incompressible hash, so drop it before the shuffle and sort and recompute it afterwards.
        sorted_df = (
            df.drop("quote_id")
            .hint("rebalance", "part")
            .sortWithinPartitions("part", *FACT_KEY)
        )
        sorted_df = sorted_df.withColumn("quote_id", quote_id(*FACT_KEY)).select(
            df.columns
        )
        sorted_df.write.parquet(folder, partitionBy="part")
        return read_folders(self._spark, [folder], self._schema)


def drop_staging_parts(
    partitions: DataFrame, parts_to_drop: Iterable[str]
) -> DataFrame:
    """Remove the given staging parts from the partition manifest."""
    part_names_sql = ", ".join(map(text_sql, [_EMPTY, *parts_to_drop]))
    return partitions.withColumn(
        "staging_parts",
        F.expr(f"filter(staging_parts, part -> part NOT IN ({part_names_sql}))"),
    )


def update_partition_manifest(
    manifest: DataFrame, staged: DataFrame, changes: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return the manifest with the ``staged`` parts added and the partitions in ``changes`` replaced by ``fact``."""
    updates = [
        staged.selectExpr(*PARTITION, "part AS staging_part"),
        changes.selectExpr(*PARTITION, "true AS is_changed"),
        fact.selectExpr(
            *PARTITION, "true AS is_changed", "part AS fact_part", "currency_code"
        ),
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    updates = reduce(union_by_name, updates)
    counts = updates.groupBy(updates.columns).agg(F.count("*").alias("quotes"))
    entries = union_by_name(
        counts,
        manifest.selectExpr(
            *PARTITION, "staging_parts", "(fact_part, quotes, currencies) AS old"
        ),
    )

    is_fact_entry = F.isnotnull("fact_part")
    new_fact_entry = F.struct(
        F.max("fact_part").alias("fact_part"),
        F.zeroifnull(F.sum(F.when(is_fact_entry, F.col("quotes")))).alias("quotes"),
        F.collect_list(
            F.when(is_fact_entry, F.struct("currency_code", "quotes"))
        ).alias("currencies"),
    )
    partitions = entries.groupBy(*PARTITION).agg(
        F.expr(
            "sort_array(flatten(collect_list(staging_parts)) || collect_list(staging_part)) AS staging_parts"
        ),
        F.coalesce(
            F.when(F.count("is_changed") == 0, F.first("old", ignorenulls=True)),
            new_fact_entry,
        ).alias("fact"),
    )
    return partitions.filter(F.size("staging_parts") > 0).select(
        *PARTITION, "staging_parts", "fact.*"
    )
