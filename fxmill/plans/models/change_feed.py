"""Change data feed for systems that replicate the fact table and cannot reload its full history after every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.times import truncate_to_day
from fxmill.plans.models.merge import FACT_SCHEMA, StoredModels
from fxmill.sources.published import PublishedTable
from fxmill.sources.tables import read_table
from fxmill.workspace import discarding_intermediates, new_folder


class ChangeFeed:
    """The ``fact_changes`` table at ``path``, which records the fact table's row changes for each ``version``.

    The feed is derived from the stored model versions, so it adds no overhead to a run and can lag behind for as
    long as their folders are retained. It captures loads, withdrawals and resets. Applying its rows in version
    order, keyed by ``quote_id``, reconstructs the fact table.
    """

    def __init__(self, spark: SparkSession, path: str, models: StoredModels):
        self._models = models
        schema = f"version BIGINT, {FACT_SCHEMA}, old_bid DOUBLE, action STRING"
        self._changes = PublishedTable(
            spark, path, schema, f"{models.namespace}.fact_changes"
        )

    def catch_up(self) -> DataFrame:
        """Append each missing version atomically and exactly once, even across job failures, and return the feed."""
        self._models.create_namespace()
        for version in range(
            self._changes.version() + 1, self._models.partitions.version() + 1
        ):
            with discarding_intermediates():
                changes = self._models.fact_changes(version - 1, version)
                self._changes.append(
                    changes.select(F.lit(version).cast("long").alias("version"), "*"),
                    str(version),
                )
        self._changes.show()
        return self._changes.read()


def follow_fact_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Merge the raw history in quarterly batches and publish each batch's fact table changes."""
    output_dir = output_dir or new_folder(spark, "followed-fact")
    models = StoredModels(spark, output_dir, namespace)
    raw = read_table(spark, data_dir, "raw_quotes")
    load_quarter = F.trunc(truncate_to_day("inserted_at"), "quarter")
    for (quarter,) in sorted(raw.select(load_quarter).distinct().dropna().collect()):
        with discarding_intermediates():
            models.merge(raw.filter(load_quarter == quarter), str(quarter))
    return ChangeFeed(spark, f"{output_dir}/fact_changes", models).catch_up()
