"""SparkSession setup for the CLI. Library functions use the session provided by the caller."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily run overflows the default codegen cache of 100 classes, which would force the next run to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on ``cores`` local cores, or on the master configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("fxmill").config(map=DEFAULTS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
