"""Joins that tolerate skewed keys.

None of them forces a broadcast: Spark broadcasts a side that it measures to be small, and
shuffles otherwise. In a shuffle join, adaptive query execution (AQE) splits skewed partitions
across tasks, but only if both sides come directly from a shuffle and nothing downstream relies on
the join's partitioning. Deduplicating by the join key just before the join, or grouping by it
afterwards, silently disables this optimization. These joins therefore add an auxiliary join key,
which leaves the result unchanged but gives the join its own shuffles for AQE to split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_AUX_JOIN_KEY = "_route"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *on: str, how: str = "left", hot: bool = True
) -> DataFrame:
    """Join `df` to a lookup table with one row, or a small bounded number of rows, per key.

    Pass `hot=False` to skip skew handling when `df` is also nearly unique by the join key. This
    avoids reshuffling a side that is already partitioned or bucketed by that key.
    """
    if not hot:
        return df.join(lookup_df, list(on), how)
    return (
        _with_aux_join_key(df, on)
        .join(_with_aux_join_key(lookup_df, on), [*on, _AUX_JOIN_KEY], how)
        .drop(_AUX_JOIN_KEY)
    )


def conditional_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *on: str, condition: Column, how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, with an extra join `condition`. Non-key column names must not overlap."""
    right_key_names = {name: f"_their_{name}" for name in (*on, _AUX_JOIN_KEY)}
    lookup_df = _with_aux_join_key(lookup_df, on).withColumnsRenamed(right_key_names)
    key_conditions = [
        col(left) == col(right) for left, right in right_key_names.items()
    ]
    joined = _with_aux_join_key(df, on).join(
        lookup_df, [*key_conditions, condition], how
    )
    return joined.drop(_AUX_JOIN_KEY, *right_key_names.values())


def semi_join(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose key exists in `other`, which may contain duplicate keys."""
    return lookup_join(df, other.select(*on).distinct(), *on, how="left_semi")


def anti_join(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose key does not exist in `other`. Null keys never match."""
    return lookup_join(df, other.select(*on).distinct(), *on, how="left_anti")


def upsert_rows(df: DataFrame, updates: DataFrame, *on: str) -> DataFrame:
    """Upsert `updates` into `df`, replacing matched rows. Both inputs must be unique by key."""
    unchanged = df.join(updates, list(on), "left_anti")
    return updates.unionByName(unchanged, allowMissingColumns=True)


def _with_aux_join_key(df: DataFrame, on: tuple[str, ...]) -> DataFrame:
    """Add the auxiliary join key. It is always 0, but Spark cannot constant-fold it."""
    return df.withColumn(_AUX_JOIN_KEY, F.hash(on[0]).bitwiseAND(0))
