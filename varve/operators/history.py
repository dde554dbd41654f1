"""SCD Type 2 history construction and point-in-time lookups.

A state holds a key's values at one point in its sequence, and is unique by key and sequence value.
A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, or null if open-ended).

The window functions process all of a key's states in one task. With a date sequence, that is at
most one row per day, however often the key was delivered. For finer-grained sequences, use
`build_skewed_change_history`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from varve.operators.joins import conditional_lookup_join
from varve.operators.ordering import PARTITION_ID, range_partition
from varve.operators.periods import bucket_spans

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
VERSION_NO = "version_no"
N_STATES = "n_states"
VERSION_METADATA_COLUMNS = (VALID_FROM, VALID_TO, "_state_no", "_continues")


def build_full_history(
    states: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Build one version per state, whether or not any value changed."""
    versions = states.withColumn(
        VALID_TO, lead(sequence_col).over(_history_window(key, sequence_col))
    )
    return versions.withColumnRenamed(sequence_col, VALID_FROM)


def build_change_history(
    states: DataFrame,
    key: Sequence[str],
    sequence_col: str,
    untracked: Sequence[str] = (),
    persist_states: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Collapse consecutive identical states into versions, with `version_no` and `n_states`.

    Change detection is null-safe and compares all columns except `key`, `sequence_col` and
    `untracked`. Untracked columns take their values from the version's last state.

    To save the states too, pass `persist_states`. It receives them with `VERSION_METADATA_COLUMNS`
    added and returns the stored DataFrame, from which the versions' validity intervals and values
    are derived without a shuffle.
    """
    if unknown_cols := set(untracked) - set(states.columns):
        raise ValueError(
            f"cannot leave unknown columns untracked: {sorted(unknown_cols)}"
        )
    value_cols = [name for name in states.columns if name not in (*key, sequence_col)]
    tracked = struct(*(name for name in value_cols if name not in untracked))
    window = _history_window(key, sequence_col)
    annotated = states.withColumns(
        {
            VALID_TO: lead(sequence_col).over(window),
            "_state_no": row_number().over(window).cast("bigint"),
            "_continues": lead(tracked).over(window).eqNullSafe(tracked),
        }
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    last_change = F.max(when(~col("_continues"), col(VALID_TO))).over(preceding_window)
    first_seen = first(sequence_col).over(window)
    annotated = annotated.withColumn(VALID_FROM, coalesce(last_change, first_seen))
    last_states = (persist_states(annotated) if persist_states else annotated).where(
        "NOT _continues"
    )
    return last_states.select(
        *key,
        row_number().over(window).alias(VERSION_NO),
        VALID_FROM,
        VALID_TO,
        (col("_state_no") - lag("_state_no", default=0).over(window)).alias(N_STATES),
        *value_cols,
    )


def build_skewed_change_history(
    states: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Like `build_change_history`, without `version_no`, for keys too large for a single task.

    Versions are first built within each range partition. Only a key's first and last versions in a
    partition can cross a partition boundary, so only those are shuffled and merged.
    """
    value_cols = [name for name in states.columns if name not in (*key, sequence_col)]
    partitioned = range_partition(states, [*key, sequence_col]).select(
        *states.columns, PARTITION_ID
    )
    local_versions = build_change_history(
        partitioned, [*key, PARTITION_ID], sequence_col
    )
    is_first_in_partition = col(VERSION_NO) == 1
    is_boundary = is_first_in_partition | isnull(VALID_TO)

    window = _history_window(key, VALID_FROM)
    is_continuation = is_first_in_partition & ~_differs_from_previous(
        value_cols, window
    )
    merged = (
        local_versions.where(is_boundary)
        .withColumn("_opens", ~is_continuation)
        .withColumn("_version", count_if("_opens").over(window))
        .groupBy(*key, "_version", *value_cols)
        .agg(
            F.min(VALID_FROM).alias(VALID_FROM),
            F.max(VALID_TO).alias(VALID_TO),
            F.sum(N_STATES).alias(N_STATES),
        )
        .withColumn(VALID_TO, coalesce(VALID_TO, lead(VALID_FROM).over(window)))
    )
    columns = [*key, VALID_FROM, VALID_TO, *value_cols, N_STATES]
    return (
        local_versions.where(~is_boundary).select(columns).union(merged.select(columns))
    )


def find_transitions(
    states: DataFrame, key: Sequence[str], sequence_col: str, column: str
) -> DataFrame:
    """Return states where `column` changed, with `old_value` and its start time, `old_since`."""
    window = _history_window(key, sequence_col)
    is_run_start = _differs_from_previous([column], window)
    run_starts = states.withColumn("_opens", is_run_start).where("_opens")
    return run_starts.select(
        *states.columns,
        lag(column).over(window).alias("old_value"),
        lag(sequence_col).over(window).alias("old_since"),
    ).where(isnotnull("old_since"))


def build_change_log(
    states: DataFrame, key: Sequence[str], sequence_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per column change between consecutive states, with values cast to string."""
    previous = lag(struct(sequence_col, *columns)).over(
        _history_window(key, sequence_col)
    )

    def diff_column(name: str) -> Column:
        old, new = col("_previous")[name], col(name)
        change = struct(
            lit(name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return when(~old.eqNullSafe(new), change)

    return (
        states.withColumn("_previous", previous)
        .where(isnotnull("_previous"))
        .select(
            *key,
            col(sequence_col).alias("changed_on"),
            inline(array(*(diff_column(name) for name in columns))),
            col("_previous")[sequence_col].alias("previous_on"),
        )
        .where(isnotnull("column_name"))
    )


def valid_at(time_col: str, version: Column | None = None) -> Column:
    """Return a predicate for whether `version` (default: the row itself) is valid at `time_col`."""
    at = col(time_col)
    start, end = (
        col(n) if version is None else version[n] for n in (VALID_FROM, VALID_TO)
    )
    return (start <= at) & (end.isNull() | (at < end))


def as_of(df: DataFrame, history: DataFrame, *on: str, at: str) -> DataFrame:
    """Left join each row to the version of its key that was valid at the time in column `at`.

    A key's n versions are split into about sqrt(n) buckets of about sqrt(n) versions each. A row
    joins to the bucket covering its time and searches only that bucket, so 1,000 versions cost 64
    comparisons per row and no extra shuffle.
    """
    buckets = bucket_spans(history, on, VALID_FROM, VALID_TO, into="_versions")
    valid_versions = F.filter("_versions", lambda version: valid_at(at, version))
    joined = conditional_lookup_join(df, buckets, *on, condition=valid_at(at))
    return joined.withColumn("_version", get(valid_versions, 0)).select(
        *df.columns, "_version.*"
    )


def snapshots_as_of(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the versions valid on each of `dates`, with the date in a leading `as_of` column."""
    snapshot_date = explode(lit(sorted(set(dates))).cast("array<date>")).alias("as_of")
    return history.select(snapshot_date, "*").where(valid_at("as_of"))


def _history_window(key: Sequence[str], sequence_col: str) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(sequence_col)


def _differs_from_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return a null-safe predicate for whether `columns` differ from the previous row.

    Also true for a key's first row, because a struct of nulls is not itself null.
    """
    state = struct(*columns)
    return ~lag(state).over(window).eqNullSafe(state)
