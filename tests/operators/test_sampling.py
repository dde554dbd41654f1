"""Sampling is exact, unbiased and independent of partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import collect_sorted_rows
from varve.operators import choosing


def test_sample_alternative_is_uniform(spark):
    town_by_home = {1: "a", 2: "a", 3: "a", 4: "b", 5: "c", 6: "c"}
    options_df = spark.createDataFrame(town_by_home.items(), "home int, town string")
    df = spark.range(12_002).selectExpr(
        "id", "CASE id WHEN 0 THEN 4 WHEN 1 THEN 99 ELSE 1 END AS home"
    )
    same_town = col("id") % 2 == 0
    samples = choosing.sample_alternative(
        df, options_df, "id", "home", "town", same_town, 1
    ).collect()
    proportions = {
        key: n / 6000
        for key, n in Counter((row.id % 2, row.choice) for row in samples).items()
    }
    assert len(samples) == 12_000
    assert proportions == pytest.approx(
        {(0, 2): 0.5, (0, 3): 0.5, (1, 4): 0.5, (1, 5): 0.25, (1, 6): 0.25}, abs=0.025
    )


def test_sample_from_catalogue_is_independent_of_page_size(spark, monkeypatch):
    def collect_samples():
        catalogue_df = spark.range(20).toDF("item")
        weight = col("item") + 1
        return collect_sorted_rows(
            choosing.sample_from_catalogue(
                spark.range(50), catalogue_df, "id", "item", weight, 3, 1
            )
        )

    single_page_samples = collect_samples()
    monkeypatch.setattr(choosing, "CATALOGUE_PAGE_SIZE", 3)
    monkeypatch.setattr(choosing, "MAX_BROADCAST_OPTIONS", 3)
    assert len(single_page_samples) == 150 and collect_samples() == single_page_samples


def test_sample_from_pool_is_proportional_to_weights(spark):
    df = spark.range(400).withColumn("places", lit(10))
    pool_df = spark.range(5000).toDF("item")
    weight = when(col("item") % 2 == col("id") % 2, 1.0).otherwise(0.25)
    samples = choosing.sample_from_pool(
        df, pool_df, "id", "item", "places", weight, 1
    ).collect()
    assert len({(row.id, row.item) for row in samples}) == len(samples) == 4000
    assert sum(row.item % 2 == row.id % 2 for row in samples) / 4000 == pytest.approx(
        0.8, abs=0.025
    )


@pytest.mark.parametrize("max_broadcast", [3, 1000])
def test_sample_from_pool_returns_all_items_when_pool_is_too_small(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(choosing, "MAX_BROADCAST_OPTIONS", max_broadcast)
    df = spark.createDataFrame([(1, 100), (2, 0), (3, None)], "id int, places int")
    pool_df = spark.range(12).toDF("item")
    sampled_df = choosing.sample_from_pool(
        df, pool_df, "id", "item", "places", lit(0.2), 1
    )
    assert collect_sorted_rows(sampled_df, "id", "item") == [
        (1, item) for item in range(12)
    ]
