"""Simulate interrupted runs to show what warehouse readers see before and after recovery."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.functions.times import truncate_to_day
from fxmill.plans.models.merge import MODELS
from fxmill.plans.models.warehouse import Warehouse
from fxmill.sources.tables import read_table
from fxmill.sources.versioned import VersionedTable
from fxmill.workspace import discarding_intermediates, new_folder

_SNAPSHOT_SCHEMA = "run_quarter DATE, phase STRING, model STRING, row_count BIGINT, newest_quote TIMESTAMP_NTZ, mean_bid DOUBLE"
_SNAPSHOT_SQL = """
SELECT DATE '{quarter}' AS run_quarter, '{phase}' AS phase, '{model}' AS model,
  count(*) AS row_count, max(quoted_at) AS newest_quote, avg(bid) AS mean_bid
FROM {name}
"""


def publish_while_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load the raw history by quarter and return reader snapshots taken after each interrupted and completed run.

    Each run is first aborted after writing all its data but before publishing, then restarted from on-disk state
    alone. The reader uses a separate session and accesses the models only by name.
    """
    output_dir = output_dir or new_folder(spark, "rehearsal")
    open_warehouse = partial(Warehouse, spark, namespace, output_dir)
    reader = spark.newSession()
    snapshots = VersionedTable(spark, f"{output_dir}/readings", _SNAPSHOT_SCHEMA)
    raw_quotes = read_table(spark, data_dir, "raw_quotes")
    run_quarter = F.trunc(truncate_to_day("inserted_at"), "quarter")

    @discarding_intermediates()
    def run_and_snapshot(quarter: date, phase: str) -> DataFrame:
        warehouse = open_warehouse()
        warehouse.raw.adopt(raw_quotes.filter(run_quarter == quarter), str(quarter))
        pending = warehouse.prepare()
        if phase == "done":
            warehouse.publish(pending)
        render_sql = partial(_SNAPSHOT_SQL.format, quarter=quarter, phase=phase)
        return reader.sql(
            "UNION ALL".join(
                render_sql(model=model, name=warehouse.name_of(model))
                for model in MODELS
            )
        )

    initial_warehouse = open_warehouse()
    initial_warehouse.publish(
        None if initial_warehouse.stores_models() else initial_warehouse.prepare()
    )
    for (quarter,) in sorted(
        raw_quotes.select(run_quarter).distinct().dropna().collect()
    ):
        for phase in ("stopped", "done"):
            if not snapshots.has(f"{quarter} {phase}"):
                snapshots.append(run_and_snapshot(quarter, phase), f"{quarter} {phase}")
    return snapshots.read()
