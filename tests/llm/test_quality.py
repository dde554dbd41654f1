"""Text statistics are exact, and both quality models separate held-out junk from prose."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows
from varve.llm.arrays import sigmoid
from varve.llm.calibration import Histogram
from varve.llm.isolation_forest import grow_forest
from varve.llm.quality_classifier import fit_bradley_terry, score_quality
from varve.llm.quality_rules import apply_rules

N_LABELLED = 300
EDGE_CASE_LABELS = [(None, 1), (1, None), (2, 1), (9004, 0), (9004, 1), (123_456, 0)]


def is_good(doc_id):
    return doc_id % 5 != 0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    text_generators = (prose if is_good(n) else junk for n in range(2 * N_LABELLED))
    return list(
        enumerate(generate(rng, rng.randint(60, 300)) for generate in text_generators)
    )


def create_labels_df(spark, labels):
    return with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id bigint, quality int").coalesce(1)
    )


@pytest.fixture(scope="module")
def labels(spark):
    return create_labels_df(
        spark, [(n, int(is_good(n))) for n in range(N_LABELLED)] + EDGE_CASE_LABELS
    )


def rule_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + i
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(9)
    fragments = [
        "a",
        "A",
        "b#",
        "<é>",
        "c",
        "d",
        "e",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=3 * n))) for n in range(150)
    ]
    rows += [(n, "x y z " * n + prose(rng, 30)) for n in (9, 10, 11)]
    verdicts_df = apply_rules(documents(spark, rows), create_labels_df(spark, []))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = verdicts_df.select("doc_id", *count_cols, "base_failed").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (n, *rule_statistics(text)) for n, text in rows
    )
    assert verdicts_df.where("kept = base_failed").count() == 0


def test_isolation_forest_rejects_held_out_junk_and_keeps_prose(spark, rows, labels):
    verdicts = apply_rules(documents(spark, rows + EDGE_CASE_ROWS), labels).collect()
    held_out = [row for row in verdicts if row.doc_id in range(N_LABELLED, len(rows))]
    assert sum(row.kept != is_good(row.doc_id) for row in held_out) <= 0.01 * len(
        held_out
    )
    assert sum(not (row.kept or row.base_failed) for row in held_out) >= 50
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_classifier_predicts_held_out_rows_and_scores_edge_cases(spark, rows, labels):
    scored = score_quality(documents(spark, rows + EDGE_CASE_ROWS), labels).collect()
    held_out = [row for row in scored if row.doc_id in range(N_LABELLED, len(rows))]
    assert all(row.accepted == is_good(row.doc_id) for row in held_out)
    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.3) for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (9001, 9002, 9003)}) == 1


def test_reject_share_is_applied_regardless_of_partitioning(spark, rows, labels):
    single_partition_rows, repartitioned_rows = (
        collect_sorted_rows(
            score_quality(docs_df, labels, reject_share=0.1, max_per_label=40)
        )
        for docs_df in (
            documents(spark, rows).coalesce(1),
            documents(spark, rows).repartition(5),
        )
    )
    assert single_partition_rows == repartitioned_rows
    assert (
        0.09 * len(rows)
        <= sum(not accepted for *_, accepted in single_partition_rows)
        <= 0.1 * len(rows)
    )


def test_pairwise_preferences_with_reject_share_require_no_labels(spark, rows):
    pairs = [(n, n // 5 * 5) for n in range(N_LABELLED)] + [
        (None, 5),
        (1, 123_456),
        (5, 1),
    ]
    preferences_df = spark.createDataFrame(pairs, "better_id bigint, worse_id bigint")
    scored_df = score_quality(
        documents(spark, rows), create_labels_df(spark, []), preferences_df, 0.2
    )
    assert collect_sorted_rows(scored_df, "doc_id", "accepted") == [
        (n, is_good(n)) for n, _ in rows
    ]


@pytest.mark.parametrize("given", [[], [(9004, 0)], [(9004, 1)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, given):
    scored_df = score_quality(
        documents(spark, EDGE_CASE_ROWS[:-1]), create_labels_df(spark, given)
    )
    assert scored_df.where("accepted").count() == len(EDGE_CASE_ROWS) - 1


@pytest.mark.parametrize("operator", [apply_rules, score_quality])
def test_empty_input_returns_no_rows(spark, labels, operator):
    assert operator(documents(spark, []), labels).count() == 0


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_anomaly_score_increases_with_distance():
    points = np.random.default_rng(0).normal(size=(1000, 3)) * [1, 1, 0]
    forest = grow_forest(points, n_trees=50, tree_size=128, seed=0)
    query_points = np.array(
        [[0, 0, 0], [2, 0, 0], [5, 0, 0], [50, 0, 0], [50, 0, 1]], float
    )
    assert np.all(np.diff(forest.anomaly(query_points)) > 0)


def test_threshold_falls_in_widest_gap_consistent_with_labels():
    bins, n_good, n_bad = np.array(
        [[0, 1, 2, 10, 11], [0, 0, 0, 0, 3], [2, 0, 0, 0, 0]]
    )
    histogram = Histogram(0.5, bins, np.full(5, 4), n_good, n_bad)
    assert histogram.best_share_to_reject() == 0.6
    assert [histogram.quantile(share) for share in (0, 0.1, 0.6, 0.7, 1)] == [
        0,
        0,
        3.25,
        3.25,
        6,
    ]
