"""Logistic regression on low-cardinality features, in a single pass over the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, lit, zeroifnull

from varve.session import materialize

RIDGE_PENALTY = 1e-3
MAX_ITERATIONS = 50
TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: named feature expressions, their weights and an intercept."""

    features: Mapping[str, Column]
    weights: Mapping[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the predicted probability as a native column expression that is never null."""
        terms = (
            _number(self.features[name]) * weight
            for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def one_hot_bins(
    prefix: str, value: Column, bin_edges: Sequence[int]
) -> dict[str, Column]:
    """One-hot encode an integer value into [low, high) bins between consecutive edges."""
    return {
        f"{prefix}_{low}": value.between(low, high - 1)
        for low, high in pairwise(bin_edges)
    }


def fit_logistic(
    examples: DataFrame, label: str, features: Mapping[str, Column]
) -> LogisticModel:
    """Fit a logistic regression for the boolean column `label`. Null features are treated as 0.

    Features must be boolean or low-cardinality. Examples are grouped by feature values and label,
    with the counts used as weights, so the training set does not grow with the data. Counts are
    exact and read in a fixed order, which makes the fit deterministic.
    """
    columns = [*features, label]
    encoded = examples.select(
        *(_number(feature).alias(name) for name, feature in features.items()),
        col(label).cast("double"),
    )
    counts = encoded.groupBy(columns).agg(count("*").alias("n_examples"))
    counts = materialize(counts.repartition(1).sortWithinPartitions(columns))
    label_counts = dict(counts.groupBy(label).sum("n_examples").collect())
    if len(label_counts) < 2:
        return LogisticModel(
            {}, {}, log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
        )

    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(counts)
    model = LogisticRegression(
        labelCol=label,
        weightCol="n_examples",
        regParam=RIDGE_PENALTY,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(assembled)
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LogisticModel(features, weights, model.intercept)


def _number(feature: Column) -> Column:
    return zeroifnull(feature.cast("double"))
