"""Period operators match a brute-force, day-by-day reference implementation."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from varve.functions.dates import inclusive_date_range
from varve.operators import periods

BASE_DATE = date(2024, 1, 1)
SCHEMA = "key int, start_date date, end_date date, id int"


@pytest.fixture(scope="module")
def stays():
    rng = random.Random(5)
    starts = [BASE_DATE + timedelta(rng.randrange(25) * 4) for _ in range(120)]
    return [
        (rng.choice([1, 1, 1, 2]), start, start + timedelta(rng.randrange(6)), n)
        for n, start in enumerate(starts)
    ]


def count_covered_days(rows):
    return Counter(
        (key, day)
        for key, start, end, *_ in rows
        for day in inclusive_date_range(start, end)
    )


def test_merged_periods_preserve_coverage_without_overlap_or_adjacency(spark, stays):
    merged = periods.merge_periods(spark.createDataFrame(stays, SCHEMA), ["key"])
    merged = collect_sorted_rows(merged, "key", "start_date", "end_date")
    assert count_covered_days(merged) == Counter(set(count_covered_days(stays)))
    assert not any(
        (key, end + timedelta(1)) in count_covered_days(stays) for key, _, end in merged
    )


def test_daily_counts(spark, stays):
    counts_df = periods.count_by_day(
        spark.createDataFrame(stays, SCHEMA), ["key"], "day", "n"
    )
    assert_same_rows(
        collect_sorted_rows(counts_df),
        [(*day, n) for day, n in count_covered_days(stays).items()],
    )


def test_selects_covering_period_with_latest_start(spark, stays):
    stays = [*stays, (2, BASE_DATE + timedelta(60), None, -1)]
    days = [(key, BASE_DATE + timedelta(n)) for key in (1, 2, None) for n in range(110)]
    result_df = periods.find_covering_period(
        spark.createDataFrame(days, "key int, day date"),
        spark.createDataFrame(stays, SCHEMA),
        "key",
        day="day",
        tie_break="id",
    )

    def find_expected_period_id(key, day):
        candidates = [
            (start, n)
            for k, start, end, n in stays
            if k == key and start <= day <= (end or day)
        ]
        return max(candidates)[1] if candidates else None

    assert_same_rows(
        collect_sorted_rows(result_df, "key", "day", "id"),
        [(*day, find_expected_period_id(*day)) for day in days],
    )


@pytest.mark.parametrize("max_paired", [0, 10, periods.MAX_PAIRED_PERIODS])
def test_pairwise_and_tree_lookups_agree_on_nested_open_ended_and_invalid_periods(
    spark, as_if_large, max_paired
):
    rng = random.Random(9)
    period_rows, days = [], []
    for n_days, key in enumerate([*range(40), None]):
        days += [(key, BASE_DATE + timedelta(n)) for n in rng.sample(range(60), n_days)]
        days += [(key, None)] * (n_days % 2)
        for _ in range(rng.randrange(12)):
            start = BASE_DATE + timedelta(rng.randrange(-5, 60))
            end = rng.choice(
                [None, *(start + timedelta(n) for n in (-3, -1, 0, 2, 9, 30, 70))]
            )
            period_rows.append(
                (key, start if rng.random() > 0.05 else None, end, len(period_rows))
            )
    result_df = periods.find_covering_period(
        spark.createDataFrame(days, "key int, day date"),
        spark.createDataFrame(period_rows * 2, SCHEMA),
        "key",
        day="day",
        tie_break="id",
        max_paired=max_paired,
    )

    def find_expected_period(key, day):
        key_periods = [
            row
            for row in period_rows
            if None not in (key, day, row[1]) and row[0] == key
        ]
        candidates = [
            (start, n, end)
            for _, start, end, n in key_periods
            if start <= day <= (end or day)
        ]
        return max(candidates, default=(None, None, None))

    columns = ("key", "day", "start_date", "id", "end_date")
    assert_same_rows(
        collect_sorted_rows(result_df, *columns),
        [(*day, *find_expected_period(*day)) for day in days],
    )


def test_intersect_periods_clips_to_each_interval_of_long_history(spark, stays):
    stays = [
        *stays,
        (1, BASE_DATE - timedelta(9), BASE_DATE + timedelta(400), -1),
        (3, BASE_DATE, BASE_DATE, -2),
    ]
    starts = [
        (key, BASE_DATE + timedelta(n))
        for key in (1, 2)
        for n in range(0, 300, 3 * key)
    ]
    intervals = [(key, start, start + timedelta(1), 0) for key, start in starts]
    intersections_df = periods.intersect_periods(
        spark.createDataFrame(stays, SCHEMA),
        spark.createDataFrame(intervals, SCHEMA),
        "key",
    )
    expected = [
        (key, max(start, interval_start), min(end, interval_end), n)
        for key, start, end, n in stays
        for interval_key, interval_start, interval_end, _ in intervals
        if key == interval_key and start <= interval_end and interval_start <= end
    ]
    assert_same_rows(collect_sorted_rows(intersections_df), expected)
