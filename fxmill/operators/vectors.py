"""Distributed linear algebra on a ``vector`` column of equal-length arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_DENSE_WIDTH = 2048
_ROWS_PER_BATCH = 1024
_BLOCK_WIDTH = 32
_MAX_ITERATIONS = 500


def as_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = rows["vector"]
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(rows), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def with_batch_column(
    rows: DataFrame,
    name: str,
    data_type: str,
    batch_fn: Callable[[pa.RecordBatch], object],
) -> DataFrame:
    """Add a column of type ``data_type`` by applying ``batch_fn`` to each Arrow batch."""

    def append_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                sub_batch = batch.slice(start, _ROWS_PER_BATCH)
                yield sub_batch.append_column(name, pa.array(batch_fn(sub_batch)))

    return rows.mapInArrow(
        append_column, StructType.fromDDL(f"{rows.schema.toDDL()}, {name} {data_type}")
    )


def sum_vectors_by_key(rows: DataFrame, key: str) -> dict[int, np.ndarray]:
    """Sum vectors element-wise by a low-cardinality integer key and collect the results."""
    sums = rows.groupBy(key).agg(Summarizer.sum(array_to_vector("vector")))
    return {key_value: total.toArray() for key_value, total in sums.collect()}


def fit_centroids(
    rows: DataFrame, num_clusters: int, num_inits: int = 1, max_passes: int = 20
) -> np.ndarray:
    """Return up to ``num_clusters`` centroids from the best of ``num_inits`` k-means runs.

    ``rows`` must not be empty.
    """
    min_vector, max_vector = rows.agg(F.min("vector"), F.max("vector")).first()
    # MLlib cannot fit a model when all points are identical.
    if min_vector == max_vector:
        return np.array([min_vector])
    features = rows.select(array_to_vector("vector").alias("features"))
    models = [
        KMeans(k=num_clusters, maxIter=max_passes, seed=seed).fit(features)
        for seed in range(num_inits)
    ]
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


def rank_centroids(
    rows: pa.RecordBatch | pa.Table, centroids: np.ndarray
) -> np.ndarray:
    """Return all centroid indices for each vector, ordered from nearest to farthest."""
    return np.argsort(
        (centroids**2).sum(axis=1) - 2 * as_matrix(rows) @ centroids.T, axis=1
    )


def with_nearest_centroid(
    rows: DataFrame, name: str, centroids: np.ndarray
) -> DataFrame:
    return with_batch_column(
        rows,
        name,
        "INT",
        lambda batch: rank_centroids(batch, centroids)[:, 0].astype(np.int32),
    )


def count_by_key(rows: DataFrame, key: str, num_keys: int) -> np.ndarray:
    """Count the rows for each integer key from 0 to ``num_keys - 1``."""
    counts = dict(rows.groupBy(key).count().collect())
    return np.array(
        [counts.get(key_value, 0) for key_value in range(num_keys)], dtype=int
    )


def compute_top_eigenvectors(
    rows: DataFrame,
    width: int,
    num_components: int,
    max_dense_width: int = MAX_DENSE_WIDTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix's top ``num_components`` orthonormal eigenvectors (as rows) and their eigenvalues.

    A small Gram matrix is computed in a single pass. Above ``max_dense_width``, subspace iteration is used
    instead, so only a narrow block is collected from the executors.
    """
    if width <= max_dense_width:
        eigenvalues, eigenvectors = np.linalg.eigh(
            _multiply_by_gram_matrix(rows, np.eye(width))
        )
        return eigenvectors.T[::-1][:num_components], eigenvalues[::-1][:num_components]

    block = np.random.default_rng(0).standard_normal(
        (width, min(max(_BLOCK_WIDTH, 2 * num_components), width))
    )
    prev_eigenvalues = 0.0
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(block).Q
        block = _multiply_by_gram_matrix(rows, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ block)
        if np.allclose(
            eigenvalues[-num_components:],
            prev_eigenvalues,
            rtol=1e-11,
            atol=1e-13 * eigenvalues[-1],
        ):
            return (basis @ rotation).T[::-1][:num_components], eigenvalues[::-1][
                :num_components
            ]
        prev_eigenvalues = eigenvalues[-num_components:]
    raise ArithmeticError(
        f"The leading directions did not settle within {_MAX_ITERATIONS} passes."
    )


def _multiply_by_gram_matrix(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for matrix in map(as_matrix, batches):
            total += matrix.T @ (matrix @ basis)
        yield pa.record_batch(
            [np.arange(len(total)), to_list_array(total)], ["line", "vector"]
        )

    product_rows = sum_vectors_by_key(
        rows.select("vector").mapInArrow(
            multiply_partition, "line BIGINT, vector ARRAY<DOUBLE>"
        ),
        "line",
    )
    return np.array([product_rows[i] for i in range(len(basis))])
