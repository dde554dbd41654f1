"""Bloom filter pre-filtering, to avoid shuffling wide rows that have no matching key.

The filter is a blocked Bloom filter stored as a DataFrame, with a bounded size regardless of key
count. It has no false negatives, and a false positive rate of about 4% at 20 million keys.
Candidates are then compared exactly, so a saturated filter affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from varve.operators.shape import union_all
from varve.session import materialize

BLOCK_BITS = 19
WORDS_PER_BLOCK = 4


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches. Matching is null-safe."""
    key_schema = rows.select(*on).union(keys.select(*on)).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in key_schema)
    ).alias("_hash")
    block_id = shiftrightunsigned("_hash", 64 - BLOCK_BITS)
    masks = [
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(WORDS_PER_BLOCK)
    ]
    words = (expr(f"bit_or({mask}) AS _word{i}") for i, mask in enumerate(masks))
    bloom_filter = keys.select(key_hash).groupBy(block_id.alias("_block")).agg(*words)

    probed = rows.select("*", key_hash).join(
        broadcast(bloom_filter), block_id == col("_block"), "left"
    )
    all_bits_set = " AND ".join(
        f"(_word{i} & {mask}) != 0" for i, mask in enumerate(masks)
    )
    might_match = expr(f"coalesce({all_bits_set}, false)")
    temp_cols = ("_hash", *bloom_filter.columns)
    return probed.where(might_match).drop(*temp_cols), probed.where(~might_match).drop(
        *temp_cols
    )


def split_possible_duplicates(
    rows: DataFrame, key: Sequence[str], *other_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates and rows whose key is definitely unique.

    Keys are counted across `rows` and `other_dfs`. Only the key columns are shuffled.
    """
    keys = union_all(df.select(*key) for df in (rows, *other_dfs))
    key_counts = keys.groupBy(*key).agg(count("*").alias("_rows"))
    return split_by_bloom_filter(
        rows, materialize(key_counts.where("_rows > 1").select(*key), gather=True), key
    )
