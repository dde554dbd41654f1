"""Learn a document quality score from pairwise preferences with the Bradley-Terry model.

A document's merit is a weighted sum of its features, and the odds that it is preferred to another
are the exponential of the difference in merit. This ranks documents but provides no acceptance
cutoff, so the threshold is a quantile of the merits across the whole corpus.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, sqrt

from varve.functions.draws import DEFAULT_SEED
from varve.llm.arrays import arrow_lists_to_matrix, sigmoid
from varve.llm.calibration import (
    BAD,
    GOOD,
    MAX_PER_LABEL,
    Histogram,
    sample_feature_matrix,
    labelled_statistics,
    sample_by_key,
)
from varve.llm.statistics import text_ratios
from varve.operators.joins import lookup_join

PASS_SCORE = 0.3
PAIRS_PER_EXAMPLE = 8
RIDGE_PENALTY = 1e-4
MAX_NEWTON_STEPS = 50
SCORE_QUANTIZATION_STEP = 2**-8
# Word count at which ratio features get half the weight they have in a very long text.
HALF_EVIDENCE_WORDS = 30


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    preferences: DataFrame | None = None,
    reject_share: float | None = None,
    pass_score: float = PASS_SCORE,
    max_per_label: int = MAX_PER_LABEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each row of `docs` using only its text. Returns `doc_id`, `text_hash`, and:

        merit: the Bradley-Terry strength, on the log-odds scale.
        score: the merit mapped to [0, 1], so that the threshold maps to `pass_score`.
        accepted: whether the score is at least `pass_score`.

    `labels` has `doc_id` and `quality`; a document labelled 1 is preferred to one labelled 0. The
    weights are fitted on pairs sampled from at most `max_per_label` documents per class, plus at
    most eight times that many explicit `preferences`, each with a `better_id` and a `worse_id`.
    If there are no pairs, all merits are 0.

    The threshold is the `reject_share` quantile of all merits; ties at the threshold are all
    accepted. `reject_share` defaults to the value that agrees best with all the labels, or 0 unless
    both classes are present.

    Null text is scored as empty text. Duplicate rows are preserved, and rows with a null ID are
    scored but never used for training. Texts are not truncated, other columns are ignored, and
    empty input produces empty output. Pass the rejected rows to `documents.exclude_documents` to
    drop them.
    """
    statistics = labelled_statistics(docs, labels)
    features = _features()
    good, bad = (
        sample_feature_matrix(statistics, label, features, max_per_label, seed)
        for label in (GOOD, BAD)
    )
    differences = [_sampled_pair_differences(good, bad, seed)]
    if preferences is not None:
        pairs = preferences.select("better_id", "worse_id").dropna()
        pairs = sample_by_key(
            pairs, pairs.columns, PAIRS_PER_EXAMPLE * max_per_label, seed
        )
        differences.append(_labelled_pair_differences(pairs, statistics, features))
    weights = fit_bradley_terry(np.concatenate(differences))
    merit = sum(feature * weight for feature, weight in zip(features, weights.tolist()))
    scored = statistics.select("doc_id", "text_hash", "label", merit.alias("merit"))

    histogram = Histogram.of(scored, col("merit"), SCORE_QUANTIZATION_STEP)
    if reject_share is None:
        reject_share = histogram.best_share_to_reject(
            cost_of_losing_good=1 - pass_score
        )
    midpoint = histogram.quantile(reject_share) - math.log(
        pass_score / (1 - pass_score)
    )
    # The epsilon prevents rounding error from rejecting a merit exactly at the threshold.
    score = 1 / (1 + exp(midpoint - 1e-9 - col("merit")))
    return scored.drop("label").withColumns(
        {"score": score, "accepted": score >= pass_score}
    )


def fit_bradley_terry(
    differences: np.ndarray, penalty: float = RIDGE_PENALTY
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised mean logistic loss, using Newton's method.

    Each row of `differences` is the preferred document's features minus the other's.
    """
    n_pairs = max(len(differences), 1)
    n_features = differences.shape[1]
    weights = np.zeros(n_features)
    for _ in range(MAX_NEWTON_STEPS):
        residuals = sigmoid(-(differences @ weights))
        gradient = penalty * weights - residuals @ differences / n_pairs
        hessian = (
            (differences.T * (residuals * (1 - residuals))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + penalty * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _sampled_pair_differences(
    better: np.ndarray, worse: np.ndarray, seed: int
) -> np.ndarray:
    """Pair each row with several random rows of the other class and return `better - worse`."""
    if not (len(better) and len(worse)):
        return better[:0]
    rng = np.random.default_rng(seed)
    n_pairs = PAIRS_PER_EXAMPLE * max(len(better), len(worse))
    better_idx = np.arange(n_pairs) % len(better)
    worse_idx = rng.permutation(n_pairs) % len(worse)
    return better[better_idx] - worse[worse_idx]


def _labelled_pair_differences(
    pairs: DataFrame, statistics: DataFrame, features: list[Column]
) -> np.ndarray:
    """Return the feature difference (better - worse) for each pair where both documents exist."""
    features_by_id = statistics.groupBy("doc_id").agg(F.max(array(*features)))
    for side in ("better", "worse"):
        pairs = lookup_join(
            pairs, features_by_id.toDF(f"{side}_id", side), f"{side}_id", how="inner"
        )
    table = pairs.toArrow().sort_by(
        [("better_id", "ascending"), ("worse_id", "ascending")]
    )
    return arrow_lists_to_matrix(
        table["better"], len(features)
    ) - arrow_lists_to_matrix(table["worse"], len(features))


def _features() -> list[Column]:
    """Build feature columns in [0, 1], down-weighting ratios in short texts, where they are noisy."""
    length_weight = col("n_words") / (col("n_words") + HALF_EVIDENCE_WORDS)
    return [
        length_weight,
        *(sqrt(ratio) * length_weight for ratio in text_ratios().values()),
    ]
