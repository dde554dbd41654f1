"""Data-skipping predicates that limit a scan of a sorted table to a batch's key ranges."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, sign
from pyspark.sql.types import IntegralType

MAX_RANGES = 16
BANDS_PER_DOUBLING = 64

FEW_KEYS = 250_000
"""Maximum number of keys to broadcast directly."""


def key_range_filter(df: DataFrame, key_col: str) -> Column:
    """Build a predicate of up to `MAX_RANGES` ranges covering all non-null `key_col` values in `df`.

    The predicate can be pushed down to Parquet row group and page statistics. Integer keys are
    first aggregated into at most a few thousand logarithmic buckets, and the ranges exclude the
    widest gaps between buckets. Any other type gets a single range.
    """
    return key_range_filter_and_count(df, key_col)[0]


def key_range_filter_and_count(df: DataFrame, key_col: str) -> tuple[Column, int]:
    """Compute `key_range_filter` and the number of rows with a non-null key in a single pass."""
    key, bucket = col(key_col), lit(0.0)
    if isinstance(df.schema[key_col].dataType, IntegralType):
        bucket = sign(key) * floor(
            log2(F.abs(key.cast("double")) + 1) * BANDS_PER_DOUBLING
        )
    by_bucket = df.where(key.isNotNull()).groupBy(bucket)
    bucket_stats = by_bucket.agg(F.min(key), F.max(key), count("*")).collect()
    ranges = sorted((min_key, max_key) for _, min_key, max_key, _ in bucket_stats)
    if not ranges:
        return lit(False), 0
    indexes_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = [0, *sorted(indexes_by_gap[: MAX_RANGES - 1]), len(ranges)]
    predicate = reduce(
        or_, (key.between(ranges[a][0], ranges[b - 1][1]) for a, b in pairwise(splits))
    )
    return predicate, sum(n_rows for *_, n_rows in bucket_stats)
