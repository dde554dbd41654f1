"""Joins and deduplication return correct results, and their query plans handle key skew."""

import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from varve.operators.dedup import latest_per_key
from varve.operators.joins import semi_join, lookup_join, anti_join, upsert_rows
from varve.reports.competitions import surrogate_key_star_join
from varve.sources.buckets import BUCKETS_SETTING


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 75% of the rows have key 0."""
    return spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id"
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(skewed):
    plan = get_physical_plan(latest_per_key(skewed, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.usefixtures("as_if_large")
def test_aqe_skew_join_applies_between_deduplication_and_aggregation(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    latest_df = latest_per_key(skewed, ["key"], ["id"]).withColumnRenamed(
        "id", "latest"
    )
    totals_df = lookup_join(skewed, latest_df, "key").groupBy("key").sum("id", "latest")
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_side_is_not_shuffled_without_hot_keys(spark, lake, configure):
    configure({BUCKETS_SETTING: "8"})
    bucketed_df = lake.table("test", "bucketed", ["id"]).overwrite(spark.range(100))
    assert (
        get_physical_plan(
            lookup_join(spark.range(50), bucketed_df, "id", hot=False)
        ).count("Exchange")
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_star_join_reuses_deduplication_shuffles(spark, small_dir):
    assert (
        get_physical_plan(surrogate_key_star_join(spark, small_dir)).count("Exchange")
        <= 13
    )


def test_null_keys_never_match_and_duplicate_keys_match_once(spark):
    left_df = spark.createDataFrame([(1,), (2,), (None,)], "key bigint")
    right_df = spark.createDataFrame([(1,), (1,), (None,)], "key bigint")
    assert collect_sorted_rows(semi_join(left_df, right_df, "key")) == [(1,)]
    assert collect_sorted_rows(anti_join(left_df, right_df, "key")) == [(None,), (2,)]


def test_join_keys_of_different_integer_types_match(spark):
    left_df = spark.createDataFrame([(1,), (2,)], "key int")
    lookup_df = spark.createDataFrame([(1, "one")], "key bigint, name string")
    assert collect_sorted_rows(lookup_join(left_df, lookup_df, "key")) == [
        (1, "one"),
        (2, None),
    ]


def test_upsert_replaces_whole_rows(spark):
    target_df = spark.createDataFrame([(1, "a"), (2, "b")], "key int, value string")
    updates_df = spark.createDataFrame([(2, None), (3, "c")], "key int, value string")
    assert collect_sorted_rows(upsert_rows(target_df, updates_df, "key")) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
