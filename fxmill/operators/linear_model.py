"""Linear models that are fitted with MLlib, stored as a table of weights and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.sources.versioned import VersionedTable

INTERCEPT = "intercept"
# Distributed floating-point sums vary slightly between runs, so weights are rounded for reproducibility.
_DECIMALS = 6
_REWEIGHTINGS = 5


@dataclass(frozen=True)
class LinearModel:
    """Model weights keyed by feature column, with an optional ``intercept``."""

    weights: Mapping[str, float]

    def apply(self) -> Column:
        prediction = F.lit(self.weights.get(INTERCEPT, 0.0))
        for feature in sorted(self.weights.keys() - {INTERCEPT}):
            prediction += F.col(feature) * self.weights[feature]
        return prediction

    def save(self, spark: SparkSession, path: str) -> None:
        weights = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        VersionedTable(spark, path).replace(spark.createDataFrame(weights).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            dict(
                VersionedTable(spark, path, "feature STRING, weight DOUBLE")
                .read()
                .collect()
            )
        )


def fit_least_absolute(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, floor: float
) -> LinearModel:
    """Minimise absolute error by iteratively reweighted least squares, using squared loss below ``floor``."""
    model = LinearModel(dict.fromkeys(feature_cols, 0.0))
    if df.isEmpty():
        return model
    training_df = _assemble_features(df, feature_cols)
    # Features share the label's unit, so a small unstandardised L2 penalty regularises the rare ones.
    regression = LinearRegression(
        labelCol=label_col,
        weightCol="weight",
        fitIntercept=False,
        solver="normal",
        standardization=False,
        regParam=1e-9,
    )
    for _ in range(_REWEIGHTINGS):
        abs_error = F.abs(F.col(label_col) - model.apply())
        fitted = regression.fit(
            training_df.withColumn(
                "weight", floor / F.greatest(abs_error, F.lit(floor))
            )
        )
        model = _build_rounded_model(feature_cols, fitted.coefficients)
    return model


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a model of the log odds of the boolean ``label_col``. Both classes must be present."""
    training_df = _assemble_features(df, feature_cols).withColumn(
        "label", F.col(label_col).cast("double")
    )
    fitted = LogisticRegression(regParam=0.01, maxIter=40).fit(training_df)
    return _build_rounded_model(
        [*feature_cols, INTERCEPT], [*fitted.coefficients, fitted.intercept]
    )


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _build_rounded_model(names: Sequence[str], weights: Sequence[float]) -> LinearModel:
    return LinearModel(
        {name: round(float(weight), _DECIMALS) for name, weight in zip(names, weights)}
    )
