"""Operators for date intervals (periods) from `start_date` to `end_date`, inclusive.

Periods are aggregated by day before any window or join. This limits skew: the data a task holds
for a key is bounded by the date range rather than by the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from varve.functions.values import is_true
from varve.operators.dedup import latest_per_key
from varve.operators.joins import semi_join, conditional_lookup_join, anti_join
from varve.operators.shape import union_all
from varve.session import materialize

START = "start_date"
END = "end_date"
MAX_PAIRED_PERIODS = 64


def aggregate_by_start_day(
    periods: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by group and start date, adding `gap_days` since the latest end of earlier periods.

    The gap is 0 for adjacent periods, negative for overlapping ones, and null for the first start
    date. A period with a null end date is open-ended.
    """
    daily = periods.groupBy(*by, START).agg(
        F.max(END).alias(END), bool_or(isnull(END)).alias("_endless"), *aggregates
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(START)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    raw_gap = datediff(START, F.max(END).over(preceding_window)) - 1
    gap_days = when(bool_or("_endless").over(preceding_window), -1).otherwise(raw_gap)
    return daily.withColumn("gap_days", gap_days).drop("_endless")


def merge_periods(
    periods: DataFrame, by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Merge each group's adjacent and overlapping periods into continuous intervals (spells).

    All periods must have an end date. Each spell gets a 1-based `spell_no`, the `gap_days` since
    the previous spell, and the sum of each named amount over its periods.
    """
    daily = aggregate_by_start_day(
        periods, by, *(F.sum(value).alias(name) for name, value in amounts.items())
    )
    n_gaps = count_if(is_true(col("gap_days") > 0)).over(
        Window.partitionBy(*by).orderBy(START)
    )
    return (
        daily.withColumn("spell_no", (n_gaps + 1).cast("int"))
        .groupBy(*by, "spell_no")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            *(F.sum(name).alias(name) for name in amounts),
            F.max(when(col("gap_days") > 0, col("gap_days"))).alias("gap_days"),
        )
    )


def bucket_spans(
    spans: DataFrame, on: Sequence[str], start_col: str, end_col: str, into: str
) -> DataFrame:
    """Group each key's n non-overlapping spans into about sqrt(n) buckets of about sqrt(n) spans.

    Each bucket holds its spans in the array column `into`, with the start of its first span and
    the end of its last. A range join then searches only the matching buckets instead of comparing
    each row with every span.
    """
    span_cols = [name for name in spans.columns if name not in on]
    window = Window.partitionBy(*on).orderBy(start_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_id = ceil(row_number().over(window) / sqrt(count("*").over(full_window)))
    buckets = (
        spans.withColumn("_era", bucket_id)
        .groupBy(*on, "_era")
        .agg(
            F.min(start_col).alias(start_col),
            max_by(end_col, start_col).alias(end_col),
            collect_list(struct(*span_cols)).alias(into),
        )
    )
    return buckets.drop("_era")


def intersect_periods(periods: DataFrame, spells: DataFrame, *on: str) -> DataFrame:
    """Intersect each period with the spells for its key. The spells must not overlap each other."""

    def overlaps(start: Column, end: Column) -> Column:
        return (col(START) <= end) & (start <= col(END))

    bounds = spells.select(*on, col(START).alias("_from"), col(END).alias("_through"))
    buckets = bucket_spans(bounds, on, "_from", "_through", into="_spells")
    overlaps_bucket = overlaps(col("_from"), col("_through"))
    overlapping_spells = F.filter(
        "_spells", lambda spell: overlaps(spell["_from"], spell["_through"])
    )
    return (
        conditional_lookup_join(
            periods, buckets, *on, condition=overlaps_bucket, how="inner"
        )
        .select(*periods.columns, inline(overlapping_spells))
        .withColumns({START: greatest(START, "_from"), END: least(END, "_through")})
        .select(periods.columns)
    )


def count_by_day(
    periods: DataFrame, by: Sequence[str], day: str, count_col: str
) -> DataFrame:
    """Count the active periods per group and `day` as `count_col`, omitting days with none.

    Only the +1/-1 deltas at period boundaries are shuffled; the days between are filled in last.
    """
    deltas = array(
        struct(col(START).alias(day), lit(1).alias("_step")),
        struct(date_add(END, 1).alias(day), lit(-1).alias("_step")),
    )
    window = Window.partitionBy(*by).orderBy(day)
    running_counts = (
        periods.select(*by, inline(deltas))
        .groupBy(*by, day)
        .agg(F.sum("_step").alias("_step"))
        .withColumns(
            {
                count_col: F.sum("_step").over(window),
                "_length": datediff(lead(day).over(window), day),
            }
        )
        .where(col(count_col) > 0)
    )
    offsets = explode(sequence(lit(0), col("_length") - 1))
    return running_counts.withColumn("_offset", offsets).select(
        *by, date_add(day, "_offset").alias(day), count_col
    )


def find_covering_period(
    days: DataFrame,
    periods: DataFrame,
    *on: str,
    day: str,
    tie_break: str,
    max_paired: int = MAX_PAIRED_PERIODS,
) -> DataFrame:
    """Point-in-time join each key and `day` to its covering period, or to nulls if there is none.

    `days` must be unique by key and `day`. If several periods match, the one with the latest start
    date is chosen, with ties broken by the highest `tie_break`.

    Keys with at most `max_paired` periods use a range join. Keys with more use a segment tree,
    which gives the same result but is more expensive for short histories.
    """
    skewed_keys = materialize(
        periods.groupBy(*on).count().where(col("count") > max_paired)
    )
    inputs = (days, _prune_dominated_periods(periods, on, tie_break))
    if skewed_keys.isEmpty():
        return _cover_by_range_join(*inputs, on, day, tie_break)
    regular_df = _cover_by_range_join(
        *(anti_join(df, skewed_keys, *on) for df in inputs), on, day, tie_break
    )
    skewed_df = _cover_by_segment_tree(
        *(semi_join(df, skewed_keys, *on) for df in inputs), on, day, tie_break
    )
    return regular_df.unionByName(skewed_df)


def _cover_by_range_join(
    days: DataFrame, periods: DataFrame, on: Sequence[str], day: str, tie_break: str
) -> DataFrame:
    covers_day = (col(START) <= col(day)) & (isnull(END) | (col(day) <= col(END)))
    matches = conditional_lookup_join(days, periods, *on, condition=covers_day)
    return latest_per_key(matches, [*on, day], [START, tie_break])


def _cover_by_segment_tree(
    days: DataFrame, periods: DataFrame, on: Sequence[str], day: str, tie_break: str
) -> DataFrame:
    """Find covering periods using a segment tree whose leaves are a key's n days.

    Each period is a candidate at the roughly 2 log n nodes that cover its range. Each day selects
    the highest-ranked candidate on the path from its leaf to the root.
    """
    period_cols = [name for name in periods.columns if name not in on]
    candidate = struct(START, tie_break, struct(*period_cols).alias("period")).alias(
        "_bid"
    )
    candidates = periods.select(*on, START, END, candidate)
    nodes = _day_ranges(days, candidates, on, day).withColumn(
        "_node", explode(_segment_tree_nodes())
    )
    best_per_node = F.max("_bid").over(Window.partitionBy(*on, "_node"))
    day_candidates = nodes.withColumn("_bid", best_per_node).where(isnotnull("_day"))
    best_per_day = day_candidates.groupBy(*on, "_day").agg(F.max("_bid").alias("_bid"))
    return best_per_day.select("_day.*", "_bid.period.*")


def _prune_dominated_periods(
    periods: DataFrame, on: Sequence[str], tie_break: str
) -> DataFrame:
    """Drop invalid periods and those always outranked by another with the same start date."""
    valid = periods.dropna(subset=[*on, START]).where(~is_true(col(END) < col(START)))
    deduplicated = latest_per_key(valid, [*on, START, END], [tie_break])
    # Among periods with the same start date, keep a shorter one only if it outranks all longer ones.
    longest_first = Window.partitionBy(*on, START).orderBy(desc_nulls_first(END))
    return (
        deduplicated.withColumn("_best", F.max(tie_break).over(longest_first))
        .where(col(tie_break) == col("_best"))
        .drop("_best")
    )


def _day_ranges(
    days: DataFrame, candidates: DataFrame, on: Sequence[str], day: str
) -> DataFrame:
    """Map days and candidate periods to 0-based indexes into each key's `_n_days` sorted days.

    Returns one row per day (`_day`) and one per candidate (`_bid`). A candidate covers the
    half-open range [`_first`, `_stop`), and a day's index is `_stop` - 1.
    """

    def make_event(date_col: str, sort_rank: Column | int) -> Column:
        return struct(col(date_col).alias("_date"), lit(sort_rank).alias("_turn"))

    # Within a date, starts sort before the day and ends after it. A null day sorts after open ends.
    day_event = make_event(day, when(isnull(day), 3).otherwise(1))
    events = union_all(
        [
            days.select(*on, struct("*").alias("_day"), inline(array(day_event))),
            candidates.select(
                *on, "_bid", inline(array(make_event(START, 0), make_event(END, 2)))
            ),
        ]
    )
    window = Window.partitionBy(*on).orderBy(asc_nulls_last("_date"), "_turn")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_events = events.withColumns(
        {
            "_n_passed": count("_day").over(window),
            "_n_days": count("_day").over(full_window),
        }
    )
    ranges = indexed_events.groupBy(*on, "_day", "_bid", "_n_days").agg(
        F.min("_n_passed").alias("_first"), F.max("_n_passed").alias("_stop")
    )
    return ranges.where("_day IS NOT NULL OR _first < _stop")


def _segment_tree_nodes() -> Column:
    """Return a day's leaf and ancestors, or each level's outermost nodes within a candidate's range.

    The leaf of day i is node n + i, and the parent of node k is k // 2.
    """
    levels = "sequence(0, CAST(ceil(log2(_n_days)) AS int))"
    path_to_root = (
        f"transform({levels}, level -> shiftright(_n_days + _stop - 1, level))"
    )
    left = "shiftright(_n_days + _first - 1, level) + 1"
    right = "shiftright(_n_days + _stop, level) - 1"
    boundary_nodes = (
        f"if({left} <= {right}, array_distinct(array({left}, {right})), array())"
    )
    return expr(
        f"if(_bid IS NULL, {path_to_root}, flatten(transform({levels}, level -> {boundary_nodes})))"
    )
