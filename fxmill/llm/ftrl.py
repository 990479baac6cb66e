"""Distributed sparse logistic regression using FTRL-Proximal (McMahan et al., 2013).

Features are binary and identified by 64-bit hashes. Each has its own learning rate, which decays as its gradients
accumulate, and its weight stays exactly zero until its accumulated gradient exceeds the L1 penalty. Features are
scaled by their absolute log-count ratio between the classes (Wang and Manning, 2012), so that the thousands of
uninformative features in a long text do not outweigh a discriminative one.

In each epoch, every partition trains on its examples sequentially, starting from the same broadcast state. Spark
then sums the partitions' gradients by feature, and they are applied to the state as one delayed update.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import select_most_frequent, store
from fxmill.workspace import discarding_intermediates

EXAMPLES_PER_SHARE = 2000

_STEP_FIELDS = ("gradient", "squares", "pull", "anchor")
_FILTER_BITS = 20


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Training uses at most the ``max_features`` most frequent features that occur in at least ``min_examples``
    examples, which bounds the state held by each task. ``smoothing`` is the number of class-neutral pseudo-examples
    added to each feature's counts.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    passes: int = 8
    smoothing: float = 4.0
    min_examples: int = 3
    max_features: int = 1_000_000


class SparseModel(NamedTuple):
    """A logistic regression model that stores only non-zero weights, sorted by feature."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(
        self, features: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each row. Duplicate features within a row count once."""
        # Few features have a weight, so prefilter on the leading hash bits to skip most binary searches.
        prefix_filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        prefix_filter[self.features >> 64 - _FILTER_BITS] = True
        candidates = np.flatnonzero(prefix_filter[features >> 64 - _FILTER_BITS])
        weight_indices = B.look_up(
            self.features, np.arange(1, len(self.features) + 1), features[candidates]
        )
        row_indices, weight_indices = np.divmod(
            np.unique(row_indices[candidates].astype(np.int64) << 32 | weight_indices),
            1 << 32,
        )
        return _sigmoid(
            self.intercept
            + np.bincount(
                row_indices, np.append(0.0, self.weights)[weight_indices], num_rows
            )
        )


class FtrlState(NamedTuple):
    """Per-coordinate accumulators: ``z`` sums gradients minus proximal terms, and ``n`` sums squared gradients."""

    z: np.ndarray
    n: np.ndarray

    def weights(self, settings: FtrlSettings) -> np.ndarray:
        thresholded_z = self.z - self.z.clip(-settings.l1, settings.l1)
        return -thresholded_z / (
            (settings.beta + np.sqrt(self.n)) / settings.alpha + settings.l2
        )

    def pull(
        self, squared_gradients: np.ndarray | float, settings: FtrlSettings
    ) -> np.ndarray:
        """Return sigma, the increase in proximal strength (inverse learning rate) from adding ``squared_gradients``."""
        return (np.sqrt(self.n + squared_gradients) - np.sqrt(self.n)) / settings.alpha

    def learn(
        self,
        examples: Iterable[tuple],
        feature_scales: np.ndarray,
        settings: FtrlSettings,
    ) -> np.ndarray:
        """Train a copy of the state sequentially on ``(coordinates, label)`` examples.

        Returns the accumulated update, with one row per field of ``_STEP_FIELDS``.
        """
        z = self.z.copy()
        n = self.n.copy()
        gradients = np.zeros(len(self.z))
        for coordinates, label in examples:
            active_state = FtrlState(z[coordinates], n[coordinates])
            inputs = feature_scales[coordinates]
            weights = active_state.weights(settings)
            gradient = (_sigmoid(weights @ inputs) - label) * inputs
            z[coordinates] = (
                active_state.z
                + gradient
                - active_state.pull(gradient**2, settings) * weights
            )
            n[coordinates] = active_state.n + gradient**2
            gradients[coordinates] += gradient
        return np.array(
            [
                gradients,
                n - self.n,
                self.pull(n - self.n, settings),
                self.z + gradients - z,
            ]
        )

    def after(self, update: np.ndarray, settings: FtrlSettings) -> "FtrlState":
        """Return the state after applying a sum of ``learn`` updates.

        The proximal term is centred on the mean of the weights at which the gradients were computed.
        """
        gradients, squared_gradients, sigma, weighted_sum = update
        mean_weights = np.divide(
            weighted_sum, sigma, out=np.zeros(len(sigma)), where=sigma > 0
        )
        return FtrlState(
            self.z + gradients - self.pull(squared_gradients, settings) * mean_weights,
            self.n + squared_gradients,
        )


def fit_ftrl(
    examples: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> SparseModel:
    """Fit a model on rows with distinct ``features``, a ``label`` of 0 or 1, and a non-negative sort key ``lot``.

    The model depends only on those columns, not on the input partitioning. With empty input it always predicts 0.5.
    """
    num_examples, num_positives = examples.agg(
        F.count("*"), F.zeroifnull(F.sum("label"))
    ).first()
    with discarding_intermediates():
        features, feature_scales = _select_features(
            examples, (num_positives + 1) / (num_examples + 2), settings
        )
        num_partitions = max(1, math.ceil(num_examples / EXAMPLES_PER_SHARE))
        train_df = store(_index_features(examples, features)).repartitionById(
            num_partitions, (F.col("lot") % num_partitions).cast("int")
        )
        state = FtrlState(*np.zeros((2, len(features) + 1)))
        for epoch in range(settings.passes):
            state = state.after(
                _run_epoch(
                    train_df, state, np.append(feature_scales, 1.0), settings, epoch
                ),
                settings,
            )
    weights = state.weights(settings)
    nonzero = np.flatnonzero(weights[:-1])
    return SparseModel(
        features[nonzero],
        weights[nonzero] * feature_scales[nonzero],
        float(weights[-1]),
    )


def write_model(spark: SparkSession, model: SparseModel, path: str) -> None:
    """Write ``feature, weight`` rows to a new Parquet directory. The row with a null feature holds the intercept."""
    features = pa.array([*model.features, None], pa.int64())
    weights = np.append(model.weights, model.intercept)
    spark.createDataFrame(pa.table({"feature": features, "weight": weights})).coalesce(
        1
    ).write.parquet(path)


def read_model(spark: SparkSession, path: str) -> SparseModel:
    """Load a model saved by ``write_model``. Its size is bounded by the ``max_features`` used in training."""
    table = spark.read.parquet(path).toArrow().sort_by("feature")
    weights = table["weight"].to_numpy()
    return SparseModel(
        table["feature"].drop_null().to_numpy(), weights[:-1], float(weights[-1])
    )


def _select_features(
    examples: DataFrame, prior: float, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted training features and their absolute log-count ratios, given the ``prior`` of label 1."""
    counts = examples.select(F.explode("features").alias("feature"), "label").groupBy(
        "feature"
    )
    counts = counts.agg(F.count("*").alias("count"), F.sum("label").alias("positives"))
    selected = select_most_frequent(
        store(counts.filter(F.col("count") >= settings.min_examples)),
        settings.max_features,
    )
    positive = F.col("positives") / prior + settings.smoothing
    negative = (F.col("count") - F.col("positives")) / (1 - prior) + settings.smoothing
    selected = (
        selected.select("feature", F.abs(F.log(positive / negative)).alias("value"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["value"].to_numpy()


def _index_features(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Replace feature hashes with their indices in ``features``, dropping those that were not selected."""

    @F.arrow_udf("ARRAY<INT>")
    def to_indices(feature_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(feature_lists.flatten(), pa.array(features))
        is_selected = indices.is_valid().to_numpy(zero_copy_only=False)
        return B.list_array(
            indices.drop_null(),
            B.segment_sums(is_selected, pc.list_value_length(feature_lists).to_numpy()),
        )

    return examples.select("lot", "label", to_indices("features").alias("coordinates"))


def _run_epoch(
    train_df: DataFrame,
    state: FtrlState,
    feature_scales: np.ndarray,
    settings: FtrlSettings,
    seed: int,
) -> np.ndarray:
    """Return the sum of all partitions' updates. It has one column per state coordinate, with the intercept last."""
    broadcast_state = train_df.sparkSession.sparkContext.broadcast(
        (*state, feature_scales)
    )
    intercept_index = len(feature_scales) - 1

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list).sort_by(
                [("lot", "ascending"), ("label", "ascending")]
            )
            table = table.take(np.random.default_rng(seed).permutation(len(table)))
            coordinates = (
                np.append(indices.values.to_numpy(), intercept_index)
                for indices in table["coordinates"]
            )
            z, n, scales = broadcast_state.value
            update = FtrlState(z, n).learn(
                zip(coordinates, table["label"].to_numpy()), scales, settings
            )
            nonzero = np.flatnonzero(update.any(axis=0))
            yield pa.record_batch(
                [nonzero, *update[:, nonzero]], names=["coordinate", *_STEP_FIELDS]
            )

    updates = train_df.mapInArrow(
        train_partition,
        "coordinate BIGINT, " + ", ".join(f"{name} DOUBLE" for name in _STEP_FIELDS),
    )
    coordinates, *sums = (
        column.to_numpy()
        for column in updates.groupBy("coordinate").sum(*_STEP_FIELDS).toArrow().columns
    )
    broadcast_state.destroy()
    total_update = np.zeros((len(_STEP_FIELDS), len(state.z)))
    total_update[:, coordinates] = sums
    return total_update


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)
