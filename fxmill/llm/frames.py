"""DataFrame helpers shared by the corpus operators."""

import contextvars
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, wraps
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.operators.lookup import broadcast_if_small
from fxmill.workspace import (
    discarding_intermediates,
    materialize,
    materialize_with_metric,
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory and clean up the upstream shuffle files."""
    with session_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        return materialize(rows)


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete everything materialized in this context, except results stored via the yielded function."""
    outer_context = contextvars.copy_context()
    with discarding_intermediates():
        yield partial(outer_context.run, store)


def stores_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``build`` to materialize its result and then delete its materialized intermediates."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch() as store_output:
            return store_output(build(*args, **kwargs))

    return wrapper


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to an aggregate with one row per join key.

    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle, so the
    aggregate is materialized first.
    """
    return rows.join(store(agg_df), list(join_keys), how)


def partition_count(spark: SparkSession, num_items: int, max_per_partition: int) -> int:
    """Return the session's shuffle partition count, raised if partitions would exceed ``max_per_partition`` items."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_items / max_per_partition),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def sanitized_text(col_name: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def row_key(digest: Column) -> Column:
    """Build a document key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), digest
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns."""
    temp_col = unique_column_name(rows, "_result")
    return (
        rows.withColumn(temp_col, struct_col)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def filter_by_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per kept document. ``keep_flags`` holds the ``row_key`` and keep flag of every row.

    Dropped keys are removed with an anti join, which avoids shuffling text if they are few enough to broadcast.
    Only rows known to have duplicates are deduplicated.
    """
    key_col = unique_column_name(docs, "_row_key")
    keys = (
        keep_flags.toDF(key_col, "kept")
        .groupBy(key_col)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    keys = keys.filter("NOT kept OR rows > 1")
    keys, (num_keys, num_duplicate_keys) = materialize_with_metric(
        keys, F.struct(F.count("*"), F.count_if("kept"))
    )
    keyed_docs = docs.withColumn(key_col, row_key(text_digest()))
    result = keyed_docs.join(
        broadcast_if_small(keys.select(key_col), num_keys), key_col, "left_anti"
    )
    if num_duplicate_keys:
        duplicates = keyed_docs.join(
            broadcast_if_small(keys.filter("kept").select(key_col), num_duplicate_keys),
            key_col,
            "left_semi",
        )
        result = result.union(duplicates.dropDuplicates([key_col]))
    return result.drop(key_col)


def seeded_hash(*columns: Column | str, seed: int) -> Column:
    """Return a deterministic, seeded hash of the columns in the range 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def is_sampled(hash_value: Column, fraction: Column | float) -> Column:
    """Return whether a ``seeded_hash`` value falls within the given sampling fraction."""
    return hash_value / 2.0**63 < fraction


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``. Collects only a histogram of a few hundred buckets."""
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= limit
    ]
    return counts.filter(bucket.isin(top_buckets))
