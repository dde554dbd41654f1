"""Tests for building SCD Type 2 history from state records and querying it with as-of joins."""

import random
from itertools import groupby

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, count_shuffled_rows
from varve.operators import history

STATE_SCHEMA = "key int, day int, value string, note string"
HISTORY_COLUMNS = ("valid_from", "valid_to", "value")


def test_full_history_creates_one_version_per_state(spark):
    states_df = spark.createDataFrame(
        [(1, 1, "A", ""), (1, 5, "A", ""), (1, 7, "B", "")], STATE_SCHEMA
    )
    versions_df = history.build_full_history(states_df, ["key"], "day")
    assert collect_sorted_rows(versions_df, *HISTORY_COLUMNS) == [
        (1, 5, "A"),
        (5, 7, "A"),
        (7, None, "B"),
    ]


def test_change_history_versions_only_changes_using_null_safe_equality(spark):
    rows = [
        (1, day, value, None)
        for day, value in enumerate([None, None, "A", "B", "A", "A"])
    ]
    versions_df = history.build_change_history(
        spark.createDataFrame(rows, STATE_SCHEMA), ["key"], "day"
    )
    assert collect_sorted_rows(
        versions_df, "version_no", *HISTORY_COLUMNS, "n_states"
    ) == [
        (1, 0, 2, None, 2),
        (2, 2, 3, "A", 1),
        (3, 3, 4, "B", 1),
        (4, 4, None, "A", 2),
    ]


def test_untracked_columns_are_overwritten_even_by_null(spark):
    states_df = spark.createDataFrame(
        [(1, 1, "A", "x"), (1, 2, "A", None), (1, 3, "B", "y")], STATE_SCHEMA
    )
    versions_df = history.build_change_history(
        states_df, ["key"], "day", untracked=["note"]
    )
    assert collect_sorted_rows(versions_df, *HISTORY_COLUMNS, "note") == [
        (1, 3, "A", None),
        (3, None, "B", "y"),
    ]
    with pytest.raises(ValueError, match="typo"):
        history.build_change_history(states_df, ["key"], "day", untracked=["typo"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("change_rate", [0, 0.01, 0.6])
def test_skewed_history_merges_versions_across_partitions(spark, change_rate):
    rng, states, expected = random.Random(3), [], []
    for key, length in enumerate([3, 600, 1, 90]):
        values = ["A"]
        while len(values) < length:
            values.append(
                rng.choice(["A", "B", None])
                if rng.random() < change_rate
                else values[-1]
            )
        states += [(key, day, value, None) for day, value in enumerate(values)]
        start = 0
        for value, run in groupby(values):
            end = start + len(list(run))
            expected.append(
                (key, start, end if end < length else None, value, end - start)
            )
            start = end
    versions_df = history.build_skewed_change_history(
        spark.createDataFrame(states, STATE_SCHEMA), ["key"], "day"
    )
    assert_same_rows(
        collect_sorted_rows(versions_df, "key", *HISTORY_COLUMNS, "n_states"), expected
    )


def test_as_of_join_is_start_inclusive_and_keeps_unmatched_rows(spark):
    states_df = spark.createDataFrame(
        [(1, 10, "old", ""), (1, 20, "new", "")], STATE_SCHEMA
    )
    facts_df = spark.createDataFrame(
        [(1, 9), (1, 10), (1, 19), (1, 20), (None, 21)], "key int, at int"
    )
    result_df = history.as_of(
        facts_df, history.build_full_history(states_df, ["key"], "day"), "key", at="at"
    )
    assert collect_sorted_rows(result_df, "at", "value") == [
        (9, None),
        (10, "old"),
        (19, "old"),
        (20, "new"),
        (21, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_splits_long_history_into_time_buckets(spark):
    single_key_expr = "id DIV 10000 AS key"
    versions_df = spark.range(1000).selectExpr(
        single_key_expr, "id * 3 valid_from", "id * 3 + 2 valid_to"
    )
    facts_df = spark.range(6000).selectExpr(single_key_expr, "id DIV 2 AS at")
    result_df = history.as_of(facts_df, versions_df, "key", at="at")
    expected = [(at, at // 3 * 3 if at % 3 < 2 else None) for at in range(3000)]
    assert_same_rows(collect_sorted_rows(result_df, "at", "valid_from"), expected * 2)
    n_time_buckets = (
        count_shuffled_rows(history.as_of(facts_df, versions_df, "key", at="at"))
        - 6000
        - 1000
    )
    assert n_time_buckets == 32
