"""GARCH(1,1) models of volatility clustering, one per pair.

The variance is initialised to the mean squared return, then updated as
``omega + alpha * previous return ** 2 + beta * previous variance``.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fxmill.sources.tables import read_table
from fxmill.sources.ticks import compute_return_series

MIN_RETURNS = 60
_PAIRS_PER_BATCH = 128
_GRID_STEPS = 20
_REFINEMENTS = 5
_MAX_PERSISTENCE = 0.999
_RESULT_COLUMNS = ("omega", "alpha", "beta", "log_likelihood", "next_volatility")


def fit_garch_models(ticks: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit a GARCH(1,1) model per pair and return its parameters, log likelihood and next-day volatility forecast."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_BATCH):
                chunk = batch.slice(start, _PAIRS_PER_BATCH)
                results = _fit_by_grid_search(
                    chunk["returns"].flatten().to_numpy(),
                    chunk["return_count"].to_numpy(),
                )
                yield pa.record_batch(
                    {name: chunk[name] for name in ("pair", "return_count")} | results
                )

    schema = "pair STRING, return_count BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in _RESULT_COLUMNS
    )
    return (
        compute_return_series(ticks, min_returns)
        .drop("days")
        .mapInArrow(fit_batches, schema)
    )


def _fit_by_grid_search(
    returns: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Maximise each pair's log likelihood with a coarse-to-fine grid search, vectorised across pairs.

    Each candidate is ``(alpha, beta, log(long-run variance / mean squared return))``.
    """
    mask = np.arange(counts.max()) < counts[:, None]
    squared_returns = np.zeros(mask.shape)
    squared_returns[mask] = returns**2
    mean_square = squared_returns.sum(axis=1, keepdims=True) / counts[:, None]

    grid = [
        (a, b, 0)
        for a, b in product(range(_GRID_STEPS), repeat=2)
        if a + b < _GRID_STEPS
    ]
    candidates = np.broadcast_to(
        np.array(grid) / _GRID_STEPS, (len(counts), len(grid), 3)
    )
    offsets = np.array(list(product((0, -1, 1), repeat=3))) * (
        1 / _GRID_STEPS,
        1 / _GRID_STEPS,
        0.5,
    )
    pair_indices = np.arange(len(counts))
    for refinement in range(_REFINEMENTS + 1):
        alpha = np.clip(candidates[..., 0], 0, _MAX_PERSISTENCE)
        beta = np.clip(candidates[..., 1], 0, _MAX_PERSISTENCE - alpha)
        omega = mean_square * np.exp(candidates[..., 2]) * (1 - alpha - beta)
        log_likelihood, variance = _log_likelihood(
            squared_returns, mask, mean_square, omega, alpha, beta
        )
        best_index = pair_indices, log_likelihood.argmax(axis=1)
        centre = np.stack(
            [alpha[best_index], beta[best_index], candidates[..., 2][best_index]],
            axis=1,
        )
        candidates = centre[:, None, :] + offsets * 0.6 ** (refinement + 1)
    results = omega, alpha, beta, log_likelihood, np.sqrt(variance)
    return {name: values[best_index] for name, values in zip(_RESULT_COLUMNS, results)}


def _log_likelihood(
    squared_returns: np.ndarray,
    mask: np.ndarray,
    mean_square: np.ndarray,
    omega: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood and one-step-ahead variance for each pair (rows) and candidate (columns)."""
    variance = np.broadcast_to(mean_square, omega.shape)
    total = np.zeros(omega.shape)
    for squared_return, has_return in zip(
        squared_returns.T[:, :, None], mask.T[:, :, None]
    ):
        total += has_return * (np.log(2 * np.pi * variance) + squared_return / variance)
        variance = np.where(
            has_return, omega + alpha * squared_return + beta * variance, variance
        )
    return -total / 2, variance


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pair's volatility model and forecast its next-day volatility."""
    return fit_garch_models(read_table(spark, data_dir, "quote_ticks"))
