"""Skew-tolerant joins against a summary table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmill.workspace import checkpoint_with_count

BROADCAST_ROWS_SETTING = "spark.fxmill.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000
SALT_BUCKETS = 16


def can_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast threshold, which assumes narrow rows."""
    return row_count <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if can_broadcast(df, row_count) else df


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``summary_df``, which has one row per key.

    A small summary is broadcast. A large one uses a salted join, with the salt hashed from ``spread_by``.
    Besides splitting hot keys, the salt prevents downstream stages from reusing the join's partitioning, which
    lets adaptive query execution split skewed partitions further.
    """
    return join_materialized_summary(
        df, *checkpoint_with_count(summary_df), join_keys, spread_by, how
    )


def join_materialized_summary(
    df: DataFrame,
    summary_df: DataFrame,
    row_count: int,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``join_summary``, for an already materialized summary with at most ``row_count`` rows."""
    if can_broadcast(summary_df, row_count):
        return df.join(F.broadcast(summary_df), list(join_keys), how)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(SALT_BUCKETS)))
    replicated_df = summary_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
