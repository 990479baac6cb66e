"""Compare currency pairs by their return profiles.

A profile is an L2-normalised vector of a pair's daily log returns, indexed by date, with zeros for missing days.
"""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.operators.neighbours import find_nearest_neighbours
from fxmill.operators.vectors import (
    to_list_array,
    as_matrix,
    count_by_key,
    fit_centroids,
    compute_top_eigenvectors,
    sum_vectors_by_key,
    with_batch_column,
    with_nearest_centroid,
)
from fxmill.sources.tables import read_table
from fxmill.sources.ticks import compute_return_series
from fxmill.workspace import materialize

MIN_RETURNS = 30
KMEANS_STARTS = 3


class ReturnProfiles(NamedTuple):
    """Profile vectors: ``rows`` has ``pair, return_count, vector``; ``days`` holds the date of each dimension."""

    rows: DataFrame
    days: list[date]


def build_return_profiles(
    ticks: DataFrame, min_returns: int = MIN_RETURNS
) -> ReturnProfiles:
    series = materialize(compute_return_series(ticks, min_returns))
    # Safe to collect: the size is bounded by the date range, regardless of the number of pairs.
    days = sorted(
        row.day
        for row in series.select(F.explode("days").alias("day")).distinct().collect()
    )
    date_index = np.array(days, dtype="datetime64[D]")

    def build_dense_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.zeros((len(batch), len(date_index)))
            row_indices = np.repeat(
                np.arange(len(batch)), batch["return_count"].to_numpy()
            )
            col_indices = np.searchsorted(
                date_index, batch["days"].flatten().to_numpy(zero_copy_only=False)
            )
            matrix[row_indices, col_indices] = batch["returns"].flatten().to_numpy()
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            yield batch.select(["pair", "return_count"]).append_column(
                "vector", to_list_array(matrix)
            )

    vectors = series.mapInArrow(
        build_dense_vectors, "pair STRING, return_count BIGINT, vector ARRAY<DOUBLE>"
    )
    return ReturnProfiles(materialize(vectors), days)


def find_most_similar(
    profiles: ReturnProfiles, num_neighbours: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Find ``num_neighbours`` approximate nearest neighbours for each pair.

    Their mean similarity is within about ``tolerance`` of that of the exact nearest neighbours.
    """
    return find_nearest_neighbours(profiles.rows, "pair", num_neighbours, tolerance)


def cluster_profiles(profiles: ReturnProfiles, num_clusters: int = 6) -> DataFrame:
    """Assign each pair to one of ``num_clusters`` non-empty k-means clusters, with its distance to the centroid."""
    num_pairs = profiles.rows.count()
    if num_pairs > num_clusters:
        centroids = fit_centroids(profiles.rows, num_clusters, KMEANS_STARTS)
        assignments = materialize(
            with_nearest_centroid(profiles.rows, "cluster", centroids)
        )
    else:
        assignments = profiles.rows.withColumn("cluster", F.lit(0))
    assignments, sizes = _fill_empty_clusters(assignments, min(num_clusters, num_pairs))
    sums = sum_vectors_by_key(assignments, "cluster")
    means = np.array([sums[cluster] / size for cluster, size in enumerate(sizes)])

    def compute_distances(batch: pa.RecordBatch) -> np.ndarray:
        return np.linalg.norm(
            as_matrix(batch) - means[batch["cluster"].to_numpy()], axis=1
        )

    return with_batch_column(assignments, "distance", "DOUBLE", compute_distances).drop(
        "vector"
    )


def _fill_empty_clusters(
    assignments: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[int]]:
    """Move a pair from the largest cluster into each empty one. This never increases the sum of squared distances."""
    sizes = count_by_key(assignments, "cluster", num_clusters).tolist()
    while 0 in sizes:
        empty = sizes.index(0)
        largest = sizes.index(max(sizes))
        moved_pair = (
            assignments.filter(F.col("cluster") == largest)
            .agg(F.max("pair"))
            .first()[0]
        )
        assignments = assignments.withColumn(
            "cluster",
            F.when(F.col("pair") == moved_pair, empty).otherwise(F.col("cluster")),
        )
        sizes[empty], sizes[largest] = 1, sizes[largest] - 1
    return assignments, sizes


def extract_common_factors(profiles: ReturnProfiles, num_factors: int = 3) -> DataFrame:
    """Return the daily weights and explained share of the top ``num_factors`` common factors (eigenvectors).

    Each factor's sign is chosen so that its largest-magnitude weight is positive.
    """
    rows = []
    if profiles.days:
        factors, eigenvalues = compute_top_eigenvectors(
            profiles.rows, len(profiles.days), num_factors
        )
        explained_shares = np.maximum(eigenvalues, 0) / profiles.rows.count()
        for factor_id, (weights, share) in enumerate(
            zip(factors, explained_shares), start=1
        ):
            weights = weights * np.sign(weights[np.abs(weights).argmax()])
            rows += [
                (factor_id, day, float(weight), float(share))
                for day, weight in zip(profiles.days, weights)
            ]
    schema = "factor INT, day DATE, weight DOUBLE, explained_share DOUBLE"
    return profiles.rows.sparkSession.createDataFrame(rows, schema)


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar pairs for each pair, to use as proxies when its feed fails."""
    return find_most_similar(
        build_return_profiles(read_table(spark, data_dir, "quote_ticks"))
    )


def cluster_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pairs into six clusters with similar returns."""
    return cluster_profiles(
        build_return_profiles(read_table(spark, data_dir, "quote_ticks"))
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors from the daily returns of all pairs."""
    return extract_common_factors(
        build_return_profiles(read_table(spark, data_dir, "quote_ticks"))
    )
