"""Skew-resistant alternatives to ordered window functions.

A window function processes each group in a single task. These operators instead range-partition
the rows into materialized partitions of similar size, so a large group spans many partitions. Most
of the work is then partition-local. Cross-partition values are computed from a summary with one
row per run, where a run is the contiguous rows of one group within one partition.

The sort order must be unique within each group; otherwise ties are broken arbitrarily.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from varve.functions.values import element_at_index
from varve.session import materialize

SortOrder = Sequence[Column | str]

PARTITION_ID = "_slice"
SEQUENCE = "_sequence"


def range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding `PARTITION_ID` and a `SEQUENCE` number.

    `SEQUENCE` is consecutive within each partition. Partition boundaries are sampled, so the result
    is materialized to ensure that downstream readers and retried tasks see the same boundaries.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        PARTITION_ID: spark_partition_id(),
        SEQUENCE: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`, and optionally the group size as `size`."""
    partitioned = range_partition(df, [*by, *order])
    with_stats = (
        _join_runs(partitioned, _summarise_runs(partitioned, by), by)
        if by
        else _with_global_run_stats(partitioned)
    )
    new_cols = [_row_number_from_offset("_ahead").alias(output_col)]
    if size:
        new_cols.append(col("_group_size").alias(size))
    return with_stats.select(*df.columns, *new_cols)


def with_running_total(
    df: DataFrame, order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the inclusive running total of `value_col`, which must not contain nulls."""
    with_sums = _with_prefix_sums(
        range_partition(df, order), SEQUENCE, _before=value_col
    )
    return with_sums.select(
        *df.columns, (col("_before") + col(value_col)).alias(output_col)
    )


def with_lag(
    df: DataFrame, by: Sequence[str], order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the value of `value_col` in the previous row of the same group."""
    partitioned = range_partition(df, [*by, *order]).withColumn(
        "_value", struct(value_col)
    )
    boundary_values = (
        partitioned.groupBy(*by, PARTITION_ID)
        .agg(max_by("_value", SEQUENCE).alias("_handed"))
        .withColumn(
            "_handed",
            lag("_handed").over(Window.partitionBy(*by).orderBy(PARTITION_ID)),
        )
        .where(isnotnull("_handed"))
    )
    run_window = Window.partitionBy(*by, PARTITION_ID).orderBy(SEQUENCE)
    lagged = partitioned.withColumn("_lagged", lag("_value").over(run_window))
    # Only a partition's first run can continue a group, so at most one row per partition is broadcast.
    joined = _join_runs(lagged, broadcast(boundary_values), by, "left")
    return joined.select(
        *df.columns, coalesce("_lagged", "_handed")[value_col].alias(output_col)
    )


def allocate_capacity(
    requests: DataFrame, by: Sequence[str], order: SortOrder, places: str
) -> DataFrame:
    """Admit each group's requests in order until its capacity is reached.

    `places` names the capacity column, which is constant within a group; null means unlimited. Adds:
        queue_no: the request's 1-based position within its group.
        admitted: whether the request fits within the capacity.
        serial_no: a 1-based number across all groups, counted separately for admitted and rejected
            requests, ordered by group and then by queue position.
    """
    partitioned = range_partition(requests, [*by, *order])
    # `least` skips nulls, so the whole run is admitted when capacity is unlimited.
    remaining_capacity = greatest("_places", "_ahead") - col("_ahead")
    n_admitted = least(when(isnotnull("_places"), remaining_capacity), "_size")
    runs = _summarise_runs(partitioned, by, F.max(places).alias("_places")).withColumns(
        {"_admitted": n_admitted, "_refused": col("_size") - n_admitted}
    )
    runs = _with_prefix_sums(
        runs, "_first", _admitted_ahead="_admitted", _refused_ahead="_refused"
    )
    is_admitted = col(SEQUENCE) - col("_first") < col("_admitted")
    serial_no = when(is_admitted, _row_number_from_offset("_admitted_ahead")).otherwise(
        _row_number_from_offset("_refused_ahead") - col("_admitted")
    )
    return _join_runs(partitioned, runs, by).select(
        *requests.columns,
        _row_number_from_offset("_ahead").alias("queue_no"),
        is_admitted.alias("admitted"),
        serial_no.alias("serial_no"),
    )


def _summarise_runs(
    partitioned: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute each run's `_first` sequence, `_size`, offset in its group (`_ahead`) and `_group_size`."""
    runs = partitioned.groupBy(*by, PARTITION_ID).agg(
        F.min(SEQUENCE).alias("_first"), count("*").alias("_size"), *aggregates
    )
    group_window = Window.partitionBy(*by)  # A group has at most one run per partition.
    return runs.withColumns(
        {
            "_ahead": F.sum("_size").over(group_window.orderBy(PARTITION_ID))
            - col("_size"),
            "_group_size": F.sum("_size").over(group_window),
        }
    )


def _with_global_run_stats(partitioned: DataFrame) -> DataFrame:
    """Add run statistics to each row without a join, treating all rows as a single group."""
    first_sequences, sizes = _collect_partition_aggregates(
        partitioned, F.min(SEQUENCE), count("*")
    )
    return partitioned.withColumns(
        {
            "_first": element_at_index(first_sequences, PARTITION_ID),
            "_ahead": element_at_index(accumulate(sizes, initial=0), PARTITION_ID),
            "_group_size": lit(sum(sizes)).cast("bigint"),
        }
    )


def _join_runs(
    partitioned: DataFrame, runs: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its run's summary using a null-safe join key."""
    join_key = struct(*by, PARTITION_ID)
    return partitioned.withColumn("_run", join_key).join(
        runs.withColumn("_run", join_key).drop(*by, PARTITION_ID), "_run", how
    )


def _row_number_from_offset(offset_col: str) -> Column:
    """Return a 1-based row number, where `offset_col` counts the rows preceding the run."""
    return col(offset_col) + (col(SEQUENCE) - col("_first")) + 1


def _with_prefix_sums(
    partitioned: DataFrame, order_col: str, **value_cols: str
) -> DataFrame:
    """Add an exclusive prefix sum for each `output_col=value_col` keyword argument."""
    totals = _collect_partition_aggregates(
        partitioned, *map(F.sum, value_cols.values())
    )
    partition_window = Window.partitionBy(PARTITION_ID).orderBy(order_col)
    prefix_sums = {}
    for (output_col, value_col), partition_totals in zip(value_cols.items(), totals):
        offset = element_at_index(accumulate(partition_totals, initial=0), PARTITION_ID)
        prefix_sums[output_col] = (
            offset + F.sum(value_col).over(partition_window) - col(value_col)
        )
    return partitioned.withColumns(prefix_sums)


def _collect_partition_aggregates(
    partitioned: DataFrame, *aggregates: Column
) -> list[list[int]]:
    """Collect each aggregate as a list indexed by partition ID, with 0 for empty partitions.

    The result size is bounded by the number of shuffle partitions, regardless of row count.
    """
    stats = {
        pid: row
        for pid, *row in partitioned.groupBy(PARTITION_ID).agg(*aggregates).collect()
    }
    partition_ids = range(max(stats, default=0) + 1)
    return [
        [stats[pid][i] if pid in stats else 0 for pid in partition_ids]
        for i in range(len(aggregates))
    ]
