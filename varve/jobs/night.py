"""Shared context for the daily jobs: base tables, incoming drops and idempotent writes.

A job first computes its changes and writes them to its journal, then publishes them from the
journal. Each step runs at most once per run date, so resuming or rerunning a job produces the
same tables and exports, even though its inputs have changed in the meantime.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from varve.functions.dates import timestamp_ntz_literal
from varve.model.calendar import RUN_DATE, end_of_day
from varve.model.feeds import (
    ADDRESSES,
    CLUBS,
    COMPETITIONS,
    DROP_DATE,
    DROP_ORDER_COLUMNS,
    MEMBERS,
    RESULTS,
    WEATHER_READINGS,
    Feed,
)
from varve.operators.dedup import first_per_key, latest_with_aggregates
from varve.operators.shape import conform_to_schema
from varve.session import run_concurrently
from varve.sources.archive import FeedArchive, current_rows, drop_null_keys
from varve.sources.lakehouse import Lakehouse

CHANGE_KIND = "change_kind"

# Feeds whose run-date drop is ingested by a job, either as a full upsert or as inserts only.
FULL_UPSERT_FEEDS = (MEMBERS, RESULTS, WEATHER_READINGS)
INSERT_ONLY_FEEDS = (ADDRESSES, CLUBS, COMPETITIONS)


def run_time(run_date: date) -> Column:
    """Return the audit timestamp for rows changed by the jobs on `run_date`."""
    return timestamp_ntz_literal(end_of_day(run_date))


@dataclass(frozen=True)
class NightlyRun:
    """Execution context for the daily jobs on one run date."""

    lake: Lakehouse
    archive: FeedArchive
    run_date: date

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str, *feeds: Feed) -> NightlyRun:
        """Create a run for the default run date in a temporary lakehouse with `feeds` loaded."""
        night = cls(Lakehouse.temporary(spark), FeedArchive(spark, data_dir), RUN_DATE)
        night.load(*feeds)
        return night

    def load(self, *feeds: Feed) -> None:
        """Bootstrap any missing base tables for `feeds` from the archive."""
        missing_feeds = [feed for feed in feeds if not self.lake.base(feed).exists()]
        run_concurrently(
            self.lake.spark,
            lambda feed: self.lake.base(feed).overwrite(self.opening_rows(feed)),
            missing_feeds,
        )

    def load_current(self, feed: Feed) -> None:
        """Overwrite a base table with the archive's current records, including the run date's."""
        self.lake.base(feed).overwrite(self.archive.current(feed))

    def opening_rows(self, feed: Feed) -> DataFrame:
        """Return a feed's initial snapshot, excluding records left for the daily job to ingest."""
        df = drop_null_keys(self.archive.checked_rows(feed), feed)
        if feed in INSERT_ONLY_FEEDS:
            snapshot = _latest_with_first_drop(df, feed).where(
                col("first_drop") < self.run_date
            )
        elif feed in FULL_UPSERT_FEEDS:
            snapshot = current_rows(df.where(col(DROP_DATE) < self.run_date), feed)
        else:
            snapshot = current_rows(df, feed)
        return snapshot.select(*feed.columns)

    def current(self, feed: Feed) -> DataFrame:
        """Read a feed's base table, falling back to the archive if the table does not exist."""
        table = self.lake.base(feed)
        return table.read() if table.exists() else self.archive.current(feed)

    def intake(self, feed: Feed) -> DataFrame:
        """Return the latest row and `first_drop` per key, from drops on or after the run date."""
        df = self.archive.checked_rows(feed).where(col(DROP_DATE) >= self.run_date)
        return _latest_with_first_drop(drop_null_keys(df, feed), feed)

    def new_records(self, feed: Feed) -> DataFrame:
        """Return records delivered on the run date whose keys are not yet in the base table."""
        incoming = self.intake(feed).where(col("first_drop") == self.run_date)
        existing = self.lake.base(feed).read_keys_of(incoming)
        return incoming.join(existing, list(feed.key), "left_anti")

    def decide(self, job: str, compute_changes: Callable[[], DataFrame]) -> DataFrame:
        """Return the job's journalled changes for this date, computing and saving any missing."""
        journal = self.lake.journal(job)
        tag = self.run_date.isoformat()
        saved_changes = journal.written_as(tag)
        return (
            journal.append(compute_changes(), tag)
            if saved_changes is None
            else saved_changes
        )

    def publish(
        self,
        job: str,
        feed: Feed,
        df: DataFrame,
        owner: str | None = None,
        precedence: Sequence[str] = (),
    ) -> None:
        """Upsert full rows into a base table and export them. Empty input is a no-op.

        If changes can share a key, `precedence` lists their kinds, highest priority first, for
        deduplication. `owner` defaults to the job name if the run date's folder already has owners.
        """
        if df.isEmpty():
            return
        if precedence:
            rank = array_position(lit(list(precedence)), col(CHANGE_KIND))
            df = first_per_key(df, feed.key, [rank, *feed.columns])
        conformed = conform_to_schema(df, feed.stored_columns(df), required=feed.key)
        upserted = self.lake.base(feed).upsert(conformed, f"{job}.{self.run_date}")
        if not owner and self.lake.landing.owners(feed, self.run_date):
            owner = job
        self.lake.landing.export(
            feed, upserted, self.run_date, owner, even_if_empty=True
        )

    def record_ids(self, feed: Feed, df: DataFrame, owner: str) -> None:
        """Record the range of the new rows' preassigned IDs in the ledger."""
        self.lake.ledger.record(feed.name, owner, self.run_date, df.select(feed.id))

    def allocate_ids(
        self, feed: Feed, n_rows: int, owner: str, existing: DataFrame
    ) -> int:
        """Reserve `n_rows` IDs above those in `existing`; return the first reserved ID minus 1."""
        ids = existing.select(feed.id)
        return self.lake.ledger.allocate(feed.name, owner, self.run_date, n_rows, ids)


def _latest_with_first_drop(df: DataFrame, feed: Feed) -> DataFrame:
    return latest_with_aggregates(
        df, feed.key, DROP_ORDER_COLUMNS, first_drop=F.min(DROP_DATE)
    )
