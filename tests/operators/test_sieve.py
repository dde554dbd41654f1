"""The Bloom filter has no false negatives, even when saturated."""

import pytest

from tests.support import collect_sorted_rows
from varve.operators import sieve


@pytest.mark.parametrize("block_bits", [1, sieve.BLOCK_BITS])
def test_split_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(sieve, "BLOCK_BITS", block_bits)
    df = spark.range(-500, 500).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(-500, 500, 10).selectExpr("int(nullif(id, 0)) AS id")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(df, keys_df, ["id"])
    assert set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(candidates_df))
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
