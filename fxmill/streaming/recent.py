"""State for deduplicating redelivered rows across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.sources.versioned import StateTable

# Duplicates of a tick or payment share an arrival time, so they can only span batches whose arrival
# times overlap. This is the maximum supported overlap.
REDELIVERY_HOURS = 1


class RecentKeys:
    """Tracks processed keys that could still be redelivered.

    Spark's ``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate and shuffles all rows for a key to
    one task. Instead, each batch is deduplicated with a regular aggregation and then anti-joined to this table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], time: str
    ):
        self._table = StateTable(spark, path, schema)
        self._key, self._time = list(key), time

    def read(self) -> DataFrame:
        return self._table.read()

    def unseen(self, df: DataFrame) -> DataFrame:
        return df.join(self.read(), self._key, "left_anti")

    def remember(
        self, processed_df: DataFrame, cutoff_expr: Column, label: str
    ) -> None:
        """Add the keys of ``processed_df`` and evict keys older than ``cutoff_expr``, an aggregate over those rows."""
        seen_keys = self.read()
        cutoff = processed_df.agg(cutoff_expr).scalar()
        is_recent = F.coalesce(F.col(self._time) >= cutoff, F.lit(True))
        self._table.replace(
            seen_keys.unionByName(processed_df.select(seen_keys.columns)).filter(
                is_recent
            ),
            label,
        )
