"""Approximate nearest neighbour search by dot product over unit vectors.

Vectors are partitioned into cells around k-means centroids, and each query probes only its nearest cells.
The number of cells to probe (nprobe) depends on the data, so it is calibrated: a few hundred sampled vectors
are searched exhaustively, and nprobe is increased until their results are close enough to the exact ones.
Similarities are computed as matrix products of bounded blocks, and each task emits only the top k per query.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fxmill.functions.literals import int_array
from fxmill.operators.vectors import (
    as_matrix,
    rank_centroids,
    count_by_key,
    fit_centroids,
    with_batch_column,
    with_nearest_centroid,
)
from fxmill.workspace import materialize

CELL_ROWS = 2000
# Minimum recall on the calibration sample, including a margin for sampling error.
MIN_RECALL = 0.95
_TRAINING_ROWS_PER_CELL = 100
_CALIBRATION_QUERIES = 500
# Limits the dot products a task holds at once to 4 MB, regardless of block size.
_DOT_PRODUCTS_PER_BATCH = 1 << 19

_logger = logging.getLogger(__name__)


class _CellAssignment(NamedTuple):
    """Vectors with their assigned ``cell``, and the row count of each cell."""

    rows: DataFrame
    sizes: np.ndarray


def find_nearest_neighbours(
    df: DataFrame, id_col: str, k: int, tolerance: float, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return ``<id_col>, place, neighbour, similarity`` for ``k`` neighbours per row, with exact similarities.

    ``tolerance`` is the maximum drop in mean similarity compared with an exact search, measured on a
    sample that must also reach ``MIN_RECALL``. ``df`` has a unique string column ``id_col`` and a
    ``vector`` column, and is scanned several times.
    """
    df = df.select(F.col(id_col).alias("name"), "vector")
    row_count = df.count()
    if row_count <= cell_rows:
        queries = members = _CellAssignment(
            df.withColumn("cell", F.lit(0)), np.array([row_count])
        )
    else:
        queries, members = _assign_cells(df, row_count, k, tolerance, cell_rows)
    _logger.info(
        "Comparing each of %d vectors with %d candidates.",
        row_count,
        queries.sizes @ members.sizes // max(row_count, 1),
    )

    tiles = _group_by_tile(
        queries, "query_block", members, "member_block", cell_rows
    ).cogroup(
        _group_by_tile(members, "member_block", queries, "query_block", cell_rows)
    )
    candidates = tiles.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k),
        "name STRING, neighbour STRING, similarity DOUBLE",
    )
    rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("similarity"), "neighbour")
    )
    top_k = candidates.withColumn("place", rank).filter(F.col("place") <= k)
    return top_k.select(F.col("name").alias(id_col), "place", "neighbour", "similarity")


def _assign_cells(
    df: DataFrame, row_count: int, k: int, tolerance: float, cell_rows: int
) -> tuple[_CellAssignment, _CellAssignment]:
    """Assign each vector to the cells it probes as a query, and to the single cell it is a member of."""
    cell_count = math.ceil(row_count / cell_rows)
    training_df = df.sample(
        min(1.0, cell_count * _TRAINING_ROWS_PER_CELL / row_count), seed=1
    )
    centroids = fit_centroids(training_df, cell_count, max_passes=8)
    members = materialize(with_nearest_centroid(df, "cell", centroids))
    cell_sizes = count_by_key(members, "cell", len(centroids))
    nprobe = _calibrate_nprobe(members, row_count, centroids, k, tolerance)

    def select_probe_cells(batch: pa.RecordBatch) -> list[np.ndarray]:
        ranked_cells = rank_centroids(batch, centroids).astype(np.int32)
        min_probes = (np.cumsum(cell_sizes[ranked_cells], axis=1) <= k).sum(axis=1) + 1
        return [
            cells[: max(nprobe, required)]
            for cells, required in zip(ranked_cells, min_probes)
        ]

    probes = materialize(
        with_batch_column(df, "cells", "ARRAY<INT>", select_probe_cells)
    )
    queries = probes.select("name", "vector", F.explode("cells").alias("cell"))
    return _CellAssignment(
        queries, count_by_key(queries, "cell", len(centroids))
    ), _CellAssignment(members, cell_sizes)


def _group_by_tile(
    side: _CellAssignment,
    block_col: str,
    other_side: _CellAssignment,
    other_block_col: str,
    cell_rows: int,
) -> GroupedData:
    """Split oversized cells into blocks, replicate each row to the other side's blocks, and group by tile."""

    def count_blocks(cell_sizes: np.ndarray) -> Column:
        return F.get(
            int_array(np.maximum(np.ceil(cell_sizes / (2 * cell_rows)), 1)),
            F.col("cell"),
        ).cast("int")

    df = side.rows.withColumn(
        block_col, F.pmod(F.hash("name"), count_blocks(side.sizes))
    )
    df = df.withColumn(
        other_block_col,
        F.explode(F.sequence(F.lit(0), count_blocks(other_side.sizes) - 1)),
    )
    return df.groupBy("cell", "query_block", "member_block")


def _iter_similarity_batches(
    queries: pa.Table, members: pa.RecordBatch | pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the offset and dot product matrix of each query batch, with self-matches masked to ``-inf``."""
    if not len(members):
        return
    member_matrix = as_matrix(members).T
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(members))
    index_by_name = {
        name: index for index, name in enumerate(members["name"].to_pylist())
    }
    for offset in range(0, len(queries), batch_size):
        batch = queries.slice(offset, batch_size)
        scores = as_matrix(batch) @ member_matrix
        for row, name in enumerate(batch["name"].to_pylist()):
            if name in index_by_name:
                scores[row, index_by_name[name]] = -np.inf
        yield offset, scores


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``k`` largest finite entries in each row."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
    rows = np.repeat(np.arange(len(scores)), k)
    is_finite = np.isfinite(scores[rows, columns])
    return rows[is_finite], columns[is_finite]


def _top_k_in_tile(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for offset, scores in _iter_similarity_batches(queries, members):
        rows, columns = _top_k_indices(scores, k)
        matches.append((offset + rows, columns, scores[rows, columns]))
    rows, columns, similarities = map(np.concatenate, zip(*matches))
    arrays = [queries["name"].take(rows), members["name"].take(columns), similarities]
    return pa.table(arrays, ["name", "neighbour", "similarity"])


def _calibrate_nprobe(
    members: DataFrame, row_count: int, centroids: np.ndarray, k: int, tolerance: float
) -> int:
    """Return the smallest tested nprobe that meets both ``tolerance`` and ``MIN_RECALL`` on a sample."""
    sample = members.sample(
        min(1.0, _CALIBRATION_QUERIES / row_count), seed=2
    ).toArrow()
    cell_ranks = np.argsort(rank_centroids(sample, centroids), axis=1)
    nprobe_grid = sorted({math.ceil(len(centroids) / 1.5**step) for step in range(24)})

    def find_top_k_per_nprobe(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, scores in _iter_similarity_batches(sample, batch):
                ranks = cell_ranks[
                    offset : offset + len(scores), batch["cell"].to_numpy()
                ]
                for nprobe in nprobe_grid:
                    rows, columns = _top_k_indices(
                        np.where(ranks < nprobe, scores, -np.inf), k
                    )
                    arrays = [
                        np.full(len(rows), nprobe),
                        offset + rows,
                        scores[rows, columns],
                    ]
                    yield pa.record_batch(arrays, ["width", "query", "similarity"])

    candidates = members.mapInArrow(
        find_top_k_per_nprobe, "width BIGINT, query BIGINT, similarity DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("width", "query").orderBy(F.desc("similarity"))
    )
    top_k = candidates.withColumn("place", rank).filter(F.col("place") <= k)
    cutoff = F.min(F.when(F.col("width") == len(centroids), F.col("similarity"))).over(
        Window.partitionBy("query")
    )
    by_nprobe = top_k.withColumn("is_true", F.col("similarity") >= cutoff).groupBy(
        "width"
    )
    # Shift by 1 so that a missing neighbour counts as the lowest possible similarity.
    mean_score = F.sum(F.col("similarity") + 1) / (len(sample) * k)
    metrics = sorted(by_nprobe.agg(mean_score, F.count_if("is_true")).collect())
    _, exact_score, exact_hits = metrics[-1]
    return next(
        nprobe
        for nprobe, score, hits in metrics
        if exact_score - score <= tolerance and hits >= MIN_RECALL * exact_hits
    )
