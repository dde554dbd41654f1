"""Ordering operators match a plain Python sort, even when a group spans many partitions."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, collect_sorted_rows
from varve.operators import ordering

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "team string, score int, id int, places bigint"
CAPACITY_BY_TEAM = {
    None: 7,
    "big": 170,
    "free": None,
    "shut": -3,
    "tiny": 0,
    "wide": 10**6,
}
ORDER = ["score", "id"]


@pytest.fixture(scope="module")
def requests():
    """Return sorted request rows, skewed toward one team and with mostly tied scores."""
    rng = random.Random(7)
    teams = rng.choices([*CAPACITY_BY_TEAM, *["big"] * 8], k=500)
    rows = [
        (team, rng.choice([None, 1, 1, 1, 2]), n, CAPACITY_BY_TEAM[team])
        for n, team in enumerate(teams)
    ]
    return sorted(rows, key=lambda row: (row[0] or "", row[1] or 0, row[2]))


@pytest.fixture
def frame(spark, requests):
    return spark.createDataFrame(requests, SCHEMA).repartition(5)


def group_requests_by_team(requests):
    return [list(rows) for _, rows in groupby(requests, key=lambda row: row[0])]


def test_large_group_is_spread_across_partitions(frame):
    partition_sizes = (
        ordering.range_partition(frame, ["team", *ORDER])
        .groupBy(ordering.PARTITION_ID)
        .count()
        .collect()
    )
    assert len(partition_sizes) == 8 and max(size for _, size in partition_sizes) < 100


def test_rows_are_numbered_within_their_group(frame, requests):
    numbered_df = ordering.with_row_number(frame, ORDER, "n", by=["team"], size="size")
    expected = [
        (row[2], n, len(group))
        for group in group_requests_by_team(requests)
        for n, row in enumerate(group, 1)
    ]
    assert_same_rows(collect_sorted_rows(numbered_df, "id", "n", "size"), expected)


def test_rows_are_numbered_globally(frame):
    numbered_df = ordering.with_row_number(frame, [desc("id")], "n")
    assert collect_sorted_rows(numbered_df, "id", "n") == [
        (n, 500 - n) for n in range(500)
    ]


def test_running_total_crosses_partition_boundaries(frame):
    totals_df = ordering.with_running_total(frame, ["id"], "id", "total")
    assert collect_sorted_rows(totals_df, "id", "total") == list(
        enumerate(accumulate(range(500)))
    )


def test_lag_crosses_partition_boundaries_including_nulls(frame, requests):
    lagged_df = ordering.with_lag(frame, ["team"], ["id"], "score", "before")
    expected = []
    for group in group_requests_by_team(requests):
        group.sort(key=lambda row: row[2])
        expected += zip((row[2] for row in group), [None, *(row[1] for row in group)])
    assert_same_rows(collect_sorted_rows(lagged_df, "id", "before"), expected)


def test_capacity_is_allocated_in_sort_order(frame, requests):
    allocated_df = ordering.allocate_capacity(frame, ["team"], ORDER, "places")
    expected, serial_counters = [], Counter()
    for group in group_requests_by_team(requests):
        for queue_no, (_, _, request_id, capacity) in enumerate(group, 1):
            admitted = capacity is None or queue_no <= capacity
            serial_counters[admitted] += 1
            expected.append((request_id, queue_no, admitted, serial_counters[admitted]))
    assert_same_rows(
        collect_sorted_rows(allocated_df, "id", "queue_no", "admitted", "serial_no"),
        expected,
    )


def test_empty_input_returns_no_rows(frame):
    assert ordering.with_row_number(frame.limit(0), ORDER, "n").count() == 0
    assert (
        ordering.allocate_capacity(
            frame.where("id < 0"), ["team"], ORDER, "places"
        ).count()
        == 0
    )
