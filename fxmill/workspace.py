"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Everything cut from its lineage is written there, so losing an executor loses no work.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxmill.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="fxmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/fxmill/{label}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path, registered for cleanup by the enclosing ``discarding_intermediates`` block, if any."""
    folder = new_folder(spark, "step")
    if (scratch_folders := _scoped_folders.get()) is not None:
        scratch_folders.append(Folder(spark, folder))
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to avoid recomputing results that are used several times.

    Downstream reads get column pruning, and the planner gets accurate size statistics. The result is bound to
    ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark)
    rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = Folder(spark, folder)
    return materialized_df


def discard(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. It must not be read afterwards."""
    _materialized_folders.pop(materialized_df).remove()


def materialize_with_metric(
    rows: DataFrame, metric_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric_expr.alias("value"))),
        observation.get["value"],
    )


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the intermediates materialized inside the block. Final results must be written before then."""
    scratch_folders = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows``, preserving partitioning and ordering."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(
    rows: DataFrame, metric_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, metric_expr.alias("value"))),
        observation.get["value"],
    )


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return checkpoint_with_metric(rows, F.count("*"))
