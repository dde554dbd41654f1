"""Deterministic pseudorandom expressions.

Each value is derived from a hash of a seed and the row's key. Unlike `rand()`, the result is
unaffected by partitioning, row order and task retries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    nullif,
    pmod,
    substring,
    xxhash64,
)

Seed = int | str | date | Column

DEFAULT_SEED = 42


def digest(seed: Seed, *key_cols: str) -> Column:
    """Return the MD5 hex digest of the seed and key columns, joined by colons."""
    parts = [lit(seed), *(col(name) for name in key_cols)]
    return md5(concat_ws(":", *(part.cast("string") for part in parts)))


def digest_word(hex_digest: Column, index: int = 0) -> Column:
    """Extract one of a digest's four unsigned 32-bit words by zero-based index."""
    return conv(substring(hex_digest, 8 * index + 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: Seed, *key_cols: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return digest_word(digest(seed, *key_cols)) / float(2**32)


def weighted_sample_key(weight: Column, seed: Seed, *key_cols: str) -> Column:
    """Return a sort key in [0, 1]; the largest keys form a weighted sample without replacement.

    See Efraimidis and Spirakis, "Weighted random sampling with a reservoir".
    """
    return F.pow(seeded_uniform(seed, *key_cols), 1.0 / weight)


def seeded_index(size: Column, seed: Seed, *key_cols: str) -> Column:
    """Return a uniformly distributed integer in [0, `size`), or null if `size` is 0."""
    return pmod(xxhash64(lit(seed), *key_cols), nullif(size, lit(0)))
