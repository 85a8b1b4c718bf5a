"""Linear models trained with MLlib and scored as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.sources.parquet import get_cached_row_count
from tidyvault.sources.scratch import materialize


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def margin(self, features: Mapping[str, Column]) -> Column:
        """Return the intercept plus the weighted sum of the features, treating nulls as 0."""
        terms = [
            _as_number(features[name]) * weight for name, weight in self.weights.items()
        ]
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return a logistic model's predicted probability, the sigmoid of its margin."""
        return 1 / (1 + F.exp(-self.margin(features)))


def fit_logistic(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column | None = None,
    reg_param: float = 0.001,
) -> LinearModel:
    """Fit an L2-regularized logistic regression on the boolean ``label``."""
    estimator = LogisticRegression(regParam=reg_param, weightCol="weight", tol=1e-5)
    return _fit(estimator, df, features, label, weight)


def fit_linear(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    reg_param: float = 0.001,
) -> LinearModel:
    """Fit a ridge regression in a single pass over the data."""
    estimator = LinearRegression(
        regParam=reg_param, weightCol="weight", solver="normal"
    )
    return _fit(estimator, df, features, label, None)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column | None,
) -> LinearModel:
    """Fit ``estimator``, or return an all-zero model if the training set is empty."""
    training_df = materialize(
        df.select(
            F.array(*[_as_number(feature) for feature in features.values()]).alias(
                "features"
            ),
            label.cast("double").alias("label"),
            _as_number(F.lit(1) if weight is None else weight).alias("weight"),
        )
    )
    if not get_cached_row_count(training_df):
        return LinearModel(0.0, dict.fromkeys(features, 0.0))
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(F.col("features")))
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LinearModel(float(model.intercept), weights)


def _as_number(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
