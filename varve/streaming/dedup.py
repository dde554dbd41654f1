"""Streaming deduplication into append-only tables.

Spark's `dropDuplicates` keeps an arbitrary row per key in a batch and retains every key in a state
store indefinitely. This module keeps the first landed row and uses a stored table as its state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    isnull,
    lit,
    struct,
    to_date,
)

from varve.functions.ingest import landing_delay_days
from varve.model.feeds import (
    DROP_DATE,
    DROP_ROW,
    LANDED_AT,
    LANDING_ORDER_COLUMNS,
    PARTICIPATION,
    PAYMENTS,
    WEATHER_READINGS,
    Feed,
)
from varve.operators.dedup import first_per_key
from varve.operators.pruning import FEW_KEYS
from varve.operators.shape import union_with_label
from varve.session import materialize
from varve.sources.archive import FeedArchive, drop_null_keys
from varve.sources.lakehouse import Lakehouse
from varve.sources.replay import replay
from varve.sources.tables import AppendOnlyTable, Commit
from varve.streaming.batches import process_available_batches

MAX_DELAY_DAYS = 7


def prune_stored_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return `stored` pruned to the incoming key ranges (nulls kept) and the incoming row count."""
    min_max_exprs = (struct(F.min(name), F.max(name)) for name in key)
    n_incoming, *ranges = incoming.agg(count("*"), *min_max_exprs).first()
    for name, (min_value, max_value) in zip(key, ranges):
        stored = stored.where(col(name).between(min_value, max_value) | isnull(name))
    return stored, n_incoming


def find_stored_matches(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows that share a key with `incoming`, using null-safe equality.

    Only files within the incoming key ranges are read. For a small batch, the incoming keys are
    broadcast to avoid shuffling the stored rows.
    """
    candidates, n_incoming = prune_stored_rows(incoming, stored, key)
    join_key = struct(*key).alias("_key")
    lookup_keys = incoming.select(join_key)
    lookup_keys = broadcast(lookup_keys) if n_incoming <= FEW_KEYS else lookup_keys
    return candidates.select("*", join_key).join(lookup_keys, "_key", "left_semi")


def deduplicate_batch(
    batch: DataFrame,
    target: AppendOnlyTable,
    key: Sequence[str],
    lookup_commits: Sequence[Commit] | None = None,
) -> DataFrame:
    """Return the first landed row for each key that is not already in `target`.

    If `lookup_commits` is given, only those commits are checked for existing keys.
    """
    incoming = first_per_key(batch, key, LANDING_ORDER_COLUMNS)
    if not (commits := target.commits() if lookup_commits is None else lookup_commits):
        return incoming
    incoming = materialize(incoming, gather=True)
    existing_keys = find_stored_matches(
        incoming, target.read_commits(*commits), key
    ).select("_key")
    return incoming.join(existing_keys, struct(*key) == col("_key"), "left_anti")


class StreamDeduplicator:
    """Deduplicates by key over the entire lifetime of a stream."""

    def __init__(self, lake: Lakehouse, name: str, key: Sequence[str]) -> None:
        self.key = key
        self.kept = lake.log("deduplicated", name)
        self._checkpoint = lake.checkpoint("deduplicated", name)

    def consume(self, stream: DataFrame) -> None:
        process_available_batches(stream, self._checkpoint, self.apply)

    def apply(self, batch: DataFrame, tag: str) -> None:
        self.kept.append(deduplicate_batch(batch, self.kept, self.key), tag)


class BoundedDeduplicator:
    """Deduplicates by key and drop date, keeping state only for drops that can still receive rows.

    Rows that land more than `max_delay_days` after their drop go to a late-data table without
    deduplication. A drop's state therefore expires once the stream is that far past it. The stream
    must be in arrival order. Keys are not stored twice: `remembered` only maps each open drop to
    the commits in `kept` that contain it, and each batch is checked against those commits.
    """

    def __init__(
        self, lake: Lakehouse, feed: Feed, max_delay_days: int = MAX_DELAY_DAYS
    ) -> None:
        self.feed = feed
        self.max_delay_days = max_delay_days
        self.key = [*feed.key, DROP_DATE]
        self.kept = lake.log("on_time", feed.name)
        self.late = lake.log("late", feed.name)
        self.remembered = lake.table("remembered", feed.name, [DROP_DATE])
        self._checkpoint = lake.checkpoint("on_time", feed.name)

    def consume(self, stream: DataFrame) -> None:
        process_available_batches(
            drop_null_keys(stream, self.feed), self._checkpoint, self.apply
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        is_late = landing_delay_days() > self.max_delay_days
        late_rows = self.late.append(batch.where(is_late), tag)
        new_rows = deduplicate_batch(
            batch.where(~is_late), self.kept, self.key, self._open_writes()
        )
        on_time_rows = self.kept.append(new_rows, tag)

        max_arrival_date = (
            on_time_rows.union(late_rows).select(to_date(F.max(LANDED_AT))).scalar()
        )
        is_open = coalesce(
            datediff(max_arrival_date, DROP_DATE) <= self.max_delay_days, lit(True)
        )
        new_drops = on_time_rows.select(DROP_DATE, lit(tag).alias("write")).distinct()
        drops = self.remembered.read_or_empty(like=new_drops).union(new_drops)
        self.remembered.overwrite(drops.where(is_open).coalesce(1), tag)

    def _open_writes(self) -> list[Commit]:
        rows = self.remembered.read().collect() if self.remembered.exists() else []
        tags = {row.write for row in rows}
        return [commit for commit in self.kept.commits() if commit.tag in tags]


def stream_dedup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first landed reading per day and club, discarding later ones, even corrections."""
    deduplicated = _replay_with_deduplication(
        FeedArchive(spark, data_dir), WEATHER_READINGS
    )
    return deduplicated.select(
        *WEATHER_READINGS.key,
        LANDED_AT,
        DROP_DATE,
        "station_id",
        "avg_temp_c",
        "precip_mm",
    )


def stream_dedup_key_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first landed row per entry and drop date.

    Re-exported duplicates are removed, while updates from other days are kept.
    """
    deduplicated = _replay_with_deduplication(
        FeedArchive(spark, data_dir), PARTICIPATION, DROP_DATE
    )
    return deduplicated.select(
        "participation_id",
        DROP_DATE,
        LANDED_AT,
        DROP_ROW,
        "competition_id",
        "member_id",
        "status",
    )


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments with bounded state and label each row with its `route`.

    The route is 'kept' (one row per ID and drop date) or 'late' (delayed by more than a week).
    """
    lake = Lakehouse.temporary(spark)
    dedup = BoundedDeduplicator(lake, PAYMENTS)
    for _ in replay(FeedArchive(spark, data_dir), lake.landing, [PAYMENTS]):
        dedup.consume(lake.landing.stream(PAYMENTS).select(*PAYMENTS.landed_columns))
    routed = union_with_label(
        "route", {"kept": dedup.kept.read(), "late": dedup.late.read()}
    )
    return routed.select("payment_id", DROP_DATE, "route", LANDED_AT)


def _replay_with_deduplication(
    archive: FeedArchive, feed: Feed, *extra_key_columns: str
) -> DataFrame:
    lake = Lakehouse.temporary(archive.spark)
    dedup = StreamDeduplicator(lake, feed.name, [*feed.key, *extra_key_columns])
    for _ in replay(archive, lake.landing, [feed]):
        dedup.consume(lake.landing.stream(feed).select(*feed.landed_columns))
    return dedup.kept.read()
