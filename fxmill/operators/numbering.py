"""Global row numbering without shuffling the data into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmill.functions.literals import int_array
from fxmill.workspace import checkpoint, materialize

# monotonically_increasing_id stores the per-partition row index in these low bits and the partition ID above them.
_ROW_INDEX_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort the rows and number them from 1. The output partitions preserve the sort order."""
    # Duplicate rows are interchangeable; a unique tiebreaker lets range partitioning split them across partitions.
    with_tiebreaker = materialize(
        df.withColumn("_copy", F.monotonically_increasing_id())
    )
    sorted_df = with_tiebreaker.orderBy(*order_by, "_copy").drop("_copy")
    sorted_df = checkpoint(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_id", _ROW_INDEX_BITS).cast("int")
    row_index = F.col("_id").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)

    # Collects only one count per shuffle partition.
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return sorted_df.withColumn(
        output_col, F.get(int_array(offsets), partition_id) + row_index + 1
    ).drop("_id")
