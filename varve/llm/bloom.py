"""A Bloom filter built with Spark that supports vectorised lookups inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from varve.llm.sharing import broadcast

BITS_PER_HASH = 64
MIN_USEFUL_BITS_PER_HASH = 4
MAX_BITS = 1 << 28
# Each probe derives its bit index by shifting the hash right by one of these amounts.
PROBE_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_column: str) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes, capping its size at `MAX_BITS`."""
        n_bits = min(BITS_PER_HASH << rows.count().bit_length(), MAX_BITS)
        probes = (
            shiftrightunsigned(hash_column, shift).bitwiseAND(n_bits - 1)
            for shift in PROBE_SHIFTS
        )
        bits = rows.select(explode(array(*probes)).alias("bit"))
        nonzero_words = bits.groupBy(expr("bit DIV 64")).agg(
            expr("bit_or(shiftleft(1L, bit % 64))")
        )
        word_indices, word_values = (
            column.to_numpy() for column in nonzero_words.toArrow().columns
        )
        words = np.zeros(n_bits // 64, np.uint64)
        words[word_indices] = word_values.view(np.uint64)
        return cls(words)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes present in the filter, plus any false positives."""
        candidates = np.arange(len(hashes))
        for shift in PROBE_SHIFTS:
            bits = (hashes[candidates] >> shift) & (64 * len(self.words) - 1)
            candidates = candidates[(self.words[bits >> 6] >> (bits & 63)) & 1 == 1]
        return candidates


def bloom_might_contain(keys: DataFrame, *on: str) -> Column:
    """Return a predicate testing whether a row's `on` columns may be in the materialised `keys`.

    False positives are possible but false negatives are not, so wide rows that fail the test can
    skip the join shuffle. The predicate is always true if there are too many keys for the largest
    filter to be selective.
    """
    if keys.count() * MIN_USEFUL_BITS_PER_HASH > MAX_BITS:
        return lit(True)
    key_hash = xxhash64(*on).alias("hash")
    bloom_filter = broadcast(
        keys.sparkSession, BloomFilter.of(keys.select(key_hash), "hash")
    )

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[bloom_filter.value.find(hashes.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return might_contain(key_hash)
