"""Quality filtering with two fixed rules, plus an isolation forest to detect other anomalies."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit

from varve.functions.draws import DEFAULT_SEED
from varve.llm.arrays import arrow_lists_to_matrix
from varve.llm.calibration import (
    GOOD,
    MAX_PER_LABEL,
    Histogram,
    sample_feature_matrix,
    labelled_statistics,
)
from varve.llm.isolation_forest import IsolationForest, grow_forest
from varve.llm.sharing import store
from varve.llm.statistics import text_ratios

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
N_TREES = 100
TREE_SIZE = 256
ANOMALY_QUANTIZATION_STEP = 2**-12
ROWS_PER_TASK = 10_000


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    n_trees: int = N_TREES,
    max_examples: int = MAX_PER_LABEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate each row of `docs`. Returns the columns of `compute_text_statistics`, and:

        base_failed: whether it has too few words, or too many words in repeated phrases.
        anomaly: the isolation forest's anomaly score in [0, 1], based on its `text_ratios`.
        kept: whether it passes the fixed rules and its anomaly score is within the threshold.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. The forest is trained only on
    good documents, at most `max_examples`, since common low-quality text would otherwise look
    normal. The threshold minimises misclassifications among all labelled rows that pass the fixed
    rules. Unless those rows include both classes, the forest rejects nothing; if none is good, the
    anomaly score is 0.

    Null or empty text has no words and fails. Duplicate rows are preserved, identical texts get
    the same result, and rows with a null ID are evaluated but never used for training. Pass the
    rejected rows to `documents.exclude_documents` to filter the documents. Texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | is_repetitive
    statistics = labelled_statistics(docs, labels).withColumn(
        "base_failed", base_failed
    )
    features = list(text_ratios().values())

    examples = sample_feature_matrix(
        statistics.where("NOT base_failed"), GOOD, features, max_examples, seed
    )
    anomaly = lit(0.0)
    if len(examples):
        anomaly = _anomaly_score(
            grow_forest(examples, n_trees, TREE_SIZE, seed), features
        )
    # Rows are small but expensive to score, so partition by row count rather than data size.
    n_partitions = statistics.count() // ROWS_PER_TASK + 1
    scored = store(statistics.repartition(n_partitions).withColumn("anomaly", anomaly))

    histogram = Histogram.of(
        scored.where("NOT base_failed"), -col("anomaly"), ANOMALY_QUANTIZATION_STEP
    )
    reject_share = histogram.best_share_to_reject()
    threshold = -histogram.quantile(reject_share) if reject_share else math.inf
    passes_rules = ~col("base_failed") & (col("anomaly") <= threshold)
    return scored.withColumn("kept", passes_rules).drop("label")


def _anomaly_score(forest: IsolationForest, features: list[Column]) -> Column:
    n_features = len(features)

    @arrow_udf("double")
    def anomaly_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(arrow_lists_to_matrix(vectors, n_features)))

    return anomaly_udf(array(*features))
