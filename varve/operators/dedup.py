"""Deduplication and top-N selection by key.

Spark plans a `row_number` filtered by a small constant as a window group limit and applies it to
each input partition before the shuffle. Even for a heavily skewed key, the downstream task
receives only a few rows from each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, max_by, row_number, struct


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`."""
    window = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(
        f"{rank_col} <= {n}"
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null is treated as a key value."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order_by` descending with nulls last."""
    return first_per_key(df, key, [desc(name) for name in order_by])


def latest_with_aggregates(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `latest_per_key`, with named aggregates over all of the key's rows, in one shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        df.groupBy(*key).agg(latest, *agg_exprs).select(*key, "_latest.*", *aggregates)
    )
