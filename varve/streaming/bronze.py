"""Bronze layer: raw landed rows, deduplicated and stored in append-only tables."""

from __future__ import annotations

import logging
import math
from datetime import date, datetime
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_date

from varve.functions.ingest import ingest_time
from varve.model.feeds import DROP_DATE, DROP_ROW, FOLDER_DATE, LANDED_AT, Feed
from varve.operators.dedup import latest_per_key
from varve.operators.expectations import broken_rules
from varve.operators.shape import union_all
from varve.operators.sieve import split_possible_duplicates
from varve.session import SINGLE_PARTITION_MAX_BYTES, coalesce_if_small, materialize
from varve.sources.lakehouse import Lakehouse
from varve.sources.layouts import SchemaDrift, SchemaGroup, group_files_by_schema
from varve.streaming.batches import process_available_batches, create_empty_batch
from varve.streaming.dedup import (
    deduplicate_batch,
    find_stored_matches,
    prune_stored_rows,
)

INGEST_TS = "_ingest_ts"
INGEST_DATE = "_ingest_date"
WARNINGS = "_warnings"
IS_CORRECTION = "_is_correction"

POSITION_IN_DROP = (DROP_ROW, LANDED_AT)
"""Sort order for selecting a key's latest row within a drop. A re-exported drop lands later."""

log = logging.getLogger(__name__)


def with_ingest_columns(rows: DataFrame, clock: datetime) -> DataFrame:
    """Add the ingest timestamp and date columns, derived from each row's landing folder date."""
    timestamped = rows.withColumn(INGEST_TS, ingest_time(col(FOLDER_DATE), clock)).drop(
        FOLDER_DATE
    )
    return timestamped.withColumn(INGEST_DATE, to_date(INGEST_TS))


class BronzeTable:
    """The bronze table for a single feed.

    Keeps the first landed row per key or, for a versioned feed, one row per key and drop.
    `keep_repeats` disables deduplication. Rows that violate a rule are kept, with the rule's name
    in `_warnings`.

    An incoming row may supersede the one stored for its drop. Stored rows are immutable, so it is
    appended as a correction, which silver applies and `read` excludes.

    Schema drift (renamed, retyped, missing or added columns) is recorded in `drift`. New columns
    are added to the table and are null for existing rows.
    """

    def __init__(self, lake: Lakehouse, feed: Feed, keep_repeats: bool = False) -> None:
        self.feed = feed
        self.keep_repeats = keep_repeats
        self.log = lake.log("bronze", feed.name)
        self.receipts = lake.log("receipts", feed.name)
        self.drift = lake.log("drift", feed.name)
        self._landing = lake.landing
        self._checkpoint = lake.checkpoint("bronze", feed.name)

    def ingest(self, clock: datetime, max_bytes_per_batch: int | None = None) -> None:
        """Ingest the landing zone's new files. The table is created even if there are none.

        A large backlog is split by arrival date rather than by file, since one file may span many
        arrival dates. This keeps the deduplication result independent of the split.
        """

        def ingest_files(files: DataFrame, tag: str) -> None:
            file_sizes = dict(files.collect())
            schema_groups = group_files_by_schema(self._landing.spark, list(file_sizes))
            n_bytes = sum(file_sizes.values())
            rows = coalesce_if_small(
                self._landing.unite(self.feed, schema_groups), n_bytes
            )
            is_large = n_bytes > SINGLE_PARTITION_MAX_BYTES
            self._report_drift(schema_groups, tag)
            n_batches = math.ceil(n_bytes / (max_bytes_per_batch or math.inf))
            if (n_batches := min(n_batches, len(file_sizes))) <= 1:
                self.apply(rows, tag, clock, is_large)
                return
            for start_date, end_date in _split_arrival_date_ranges(rows, n_batches):
                batch = rows.where(to_date(LANDED_AT).between(start_date, end_date))
                self.apply(batch, f"{tag}-{start_date}-{end_date}", clock, is_large)

        process_available_batches(
            self._landing.new_files(self.feed), self._checkpoint, ingest_files
        )
        if not self.log.exists():
            self.apply(self._landing.unite(self.feed, []), "empty", clock)

    def consume(self, stream: DataFrame, clock: datetime) -> None:
        """Like `ingest`, but for an external stream that already has the feed's schema."""
        process_available_batches(
            stream, self._checkpoint, lambda batch, tag: self.apply(batch, tag, clock)
        )
        if not self.log.exists():
            self.apply(create_empty_batch(stream), "empty", clock)

    def apply(
        self, batch: DataFrame, tag: str, clock: datetime, is_large: bool = False
    ) -> None:
        """Append a batch's new rows and record its input row counts by drop date in `receipts`.

        If `is_large` is set, only rows with a potentially duplicate key are shuffled.
        """
        self.receipts.append(
            batch.groupBy(DROP_DATE).agg(F.count("*").alias("landed_rows")), tag
        )
        new_rows = self._admit_many(batch) if is_large else self._admit(batch)
        with_warnings = new_rows.withColumn(WARNINGS, broken_rules(self.feed.rules))
        output = with_ingest_columns(with_warnings, clock)
        if commits := self.log.commits():
            # Reads use the latest commit's schema, so it must include all existing columns.
            output = union_all([self.log.read_commits(commits[-1]).limit(0), output])
        self.log.append(output, tag)

    def read(self) -> DataFrame:
        return self.log.read().where(~col(IS_CORRECTION)).drop(IS_CORRECTION)

    def _report_drift(self, schema_groups: list[SchemaGroup], tag: str) -> None:
        changes = [
            drift for group in schema_groups for drift in group.drift(self.feed.carrier)
        ]
        for file, column, change, _ in changes:
            log.warning(
                "%s: column %s is %s in %s", self.feed.name, column, change, file
            )
        if changes:
            schema = ", ".join(f"{name} string" for name in SchemaDrift._fields)
            self.drift.append(
                self._landing.spark.createDataFrame(changes, schema).coalesce(1), tag
            )

    def _admit(self, batch: DataFrame) -> DataFrame:
        if self.feed.versioned and not self.keep_repeats:
            return self._new_states(batch)
        new_rows = (
            batch
            if self.keep_repeats
            else deduplicate_batch(batch, self.log, self.feed.key)
        )
        return new_rows.withColumn(IS_CORRECTION, lit(False))

    def _admit_many(self, batch: DataFrame) -> DataFrame:
        if self.keep_repeats:
            return self._admit(batch)
        key = [*self.feed.key, DROP_DATE] if self.feed.versioned else self.feed.key
        stored = (
            [prune_stored_rows(batch, self.log.read(), key)[0]]
            if self.log.exists()
            else []
        )
        possible_duplicates, unique_rows = split_possible_duplicates(
            batch, key, *stored
        )
        return unique_rows.withColumn(IS_CORRECTION, lit(False)).unionByName(
            self._admit(possible_duplicates)
        )

    def _new_states(self, batch: DataFrame) -> DataFrame:
        key = [*self.feed.key, DROP_DATE]
        states = latest_per_key(batch, key, POSITION_IN_DROP)
        if not self.log.exists():
            return states.withColumn(IS_CORRECTION, lit(False))
        states = materialize(states, gather=True)
        position = struct(*POSITION_IN_DROP)
        stored_positions = (
            find_stored_matches(states, self.log.read(), key)
            .groupBy("_key")
            .agg(F.max(position).alias("_position"))
        )
        return (
            states.join(stored_positions, struct(*key) == col("_key"), "left")
            .where(isnull("_position") | (position > col("_position")))
            .select(*states.columns, isnotnull("_position").alias(IS_CORRECTION))
        )


def _split_arrival_date_ranges(
    rows: DataFrame, n_batches: int
) -> list[tuple[date, date]]:
    """Return up to `n_batches` inclusive arrival date ranges with roughly equal row counts."""
    daily_counts = sorted(rows.groupBy(to_date(LANDED_AT)).count().collect())
    *offsets, n_rows = accumulate((count for _, count in daily_counts), initial=0)
    batch_by_day = {
        day: n_batches * offset // n_rows
        for (day, _), offset in zip(daily_counts, offsets)
    }
    day_groups = (list(days) for _, days in groupby(batch_by_day, batch_by_day.get))
    return [(days[0], days[-1]) for days in day_groups]
