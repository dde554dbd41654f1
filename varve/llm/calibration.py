"""Sample training examples and calibrate score thresholds from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, floor, when

from varve.functions.draws import seeded_uniform
from varve.llm.arrays import arrow_lists_to_matrix
from varve.llm.sharing import store
from varve.llm.statistics import compute_text_statistics
from varve.operators.joins import lookup_join

BAD, GOOD = 0, 1
MAX_PER_LABEL = 25_000


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute and materialise text statistics, with each document's `quality` as its `label`.

    The label is null if it is missing or if the id has conflicting labels.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("int")
    ).dropna()
    min_quality = F.min("quality")
    max_quality = F.max("quality")
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        when(min_quality == max_quality, min_quality).alias("label")
    )
    return store(lookup_join(compute_text_statistics(docs), resolved_labels, "doc_id"))


def sample_by_key(
    df: DataFrame, key_columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows by key. The rows and their order do not depend on partitioning."""
    random_value = seeded_uniform(seed, *key_columns)
    # Prefilter to about twice the sample size to avoid sorting or shuffling the remaining rows.
    return (
        df.where(random_value * df.count() < 2 * size + 100)
        .orderBy(random_value, *key_columns)
        .limit(size)
    )


def sample_feature_matrix(
    statistics: DataFrame, label: int, features: Sequence[Column], size: int, seed: int
) -> np.ndarray:
    """Return the feature matrix for a sample of up to `size` rows with the given label."""
    class_rows = statistics.where(col("label") == label)
    sample = sample_by_key(class_rows, ["doc_id", "text_hash"], size, seed).select(
        array(*features)
    )
    return arrow_lists_to_matrix(sample.toArrow().column(0), len(features))


@dataclass(frozen=True)
class Histogram:
    """A score histogram that omits empty bins. Bin `n` covers `[n * step, (n + 1) * step)`."""

    step: float
    bins: np.ndarray
    n_rows: np.ndarray
    n_good: np.ndarray
    n_bad: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, score: Column, step: float) -> Histogram:
        """Count rows by score bin and `label`. The score must be bounded to limit the bin count."""
        counts = df.groupBy(floor(score / step)).agg(
            count("*"), *(count_if(col("label") == label) for label in (GOOD, BAD))
        )
        return cls(step, *np.array(sorted(counts.collect()), np.int64).reshape(-1, 4).T)

    def quantile(self, fraction: float) -> float:
        """Return a threshold midway between the lowest-scoring `fraction` of rows and the rest.

        Bins are never split: if the quantile falls within a bin, that bin is above the threshold.
        """
        if not len(self.bins):
            return 0.0
        n_bins_below = np.searchsorted(self._shares_under(), fraction, side="right") - 1
        edges = np.concatenate([self.bins[:1] - 1, self.bins, self.bins[-1:] + 1])
        return float(edges[n_bins_below] + 1 + edges[n_bins_below + 1]) / 2 * self.step

    def best_share_to_reject(self, cost_of_losing_good: float = 0.5) -> float:
        """Return the fraction of lowest-scoring rows to reject to minimise misclassification cost.

        Keeping a bad row costs `1 - cost_of_losing_good`. Ties are broken by the widest score gap
        at the threshold. Returns 0 unless both good and bad labels are present.
        """
        if not (self.n_good.any() and self.n_bad.any()):
            return 0.0
        false_rejects = np.concatenate([[0], np.cumsum(self.n_good)])
        false_accepts = self.n_bad.sum() - np.concatenate([[0], np.cumsum(self.n_bad)])
        cost = (
            cost_of_losing_good * false_rejects
            + (1 - cost_of_losing_good) * false_accepts
        )
        gap = np.concatenate([[0], np.diff(self.bins), [0]])
        return float(self._shares_under()[np.lexsort((-gap, cost))[0]])

    def _shares_under(self) -> np.ndarray:
        """Return the cumulative fraction of rows by bin, with a leading 0."""
        return np.concatenate([[0], np.cumsum(self.n_rows)]) / self.n_rows.sum()
