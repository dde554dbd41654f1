"""Streaming entry counts by competition and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, try_subtract

from varve.functions.federation import has_status, counts_toward_capacity
from varve.functions.values import is_true
from varve.model.feeds import COMPETITIONS, DROP_ORDER_COLUMNS, PARTICIPATION
from varve.sources.archive import FeedArchive, current_rows
from varve.sources.lakehouse import Lakehouse
from varve.sources.replay import replay
from varve.streaming.batches import process_available_batches

STATUSES = ("registered", "checked_in", "dns", "cancelled")
STATE_COLUMNS = ("competition_id", "status")


class OccupancyAggregator:
    """Tracks each entry's latest state and incrementally updates the counts when it changes.

    Each batch's deltas are partially aggregated before the shuffle and added to the stored counts.
    Counts are never recomputed from scratch, so the cost does not depend on competition size.
    """

    def __init__(self, lake: Lakehouse) -> None:
        self.entries = lake.table("occupancy", "entries", PARTICIPATION.key)
        self.counts = lake.table("occupancy", "counts", ["competition_id"])
        self._checkpoint = lake.checkpoint("occupancy", "counts")

    def consume(self, stream: DataFrame) -> None:
        process_available_batches(
            stream.select(*PARTICIPATION.key, *STATE_COLUMNS, *DROP_ORDER_COLUMNS),
            self._checkpoint,
            self.apply,
        )
        for table in (self.entries, self.counts):
            table.compact_if_due()

    def apply(self, batch: DataFrame, tag: str) -> None:
        updated_entries = self.entries.replace_groups(self._newer_states(batch), tag)
        changelog = updated_entries.selectExpr("state.*", "1 AS step").union(
            updated_entries.where(isnotnull("retracted")).selectExpr(
                "retracted.*", "-1 AS step"
            )
        )
        count_conditions = _build_count_conditions()
        deltas = changelog.select(
            "competition_id",
            *(
                (col("step") * condition.cast("bigint")).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        totals = (
            deltas.unionByName(self.counts.read_keys_of(deltas))
            .groupBy("competition_id")
            .agg(*(F.sum(name).alias(name) for name in count_conditions))
        )
        self.counts.replace_groups(totals, tag)

    def report(self, competitions: DataFrame) -> DataFrame:
        """Return the status counts, capacity and free spots for each competition with entries."""
        return (
            self.counts.read()
            .where("n_entries > 0")
            .join(
                competitions.select("competition_id", "capacity"),
                "competition_id",
                "left",
            )
            .withColumn("free_spots", try_subtract("capacity", "n_active"))
            .drop("n_entries", "n_active")
        )

    def _newer_states(self, batch: DataFrame) -> DataFrame:
        """Return the batch's new or updated entries, with any previous state in `retracted`."""
        incoming = current_rows(batch, PARTICIPATION).select(
            *PARTICIPATION.key,
            struct(*STATE_COLUMNS).alias("state"),
            struct(*DROP_ORDER_COLUMNS).alias("as_of"),
        )
        stored = self.entries.read_keys_of(incoming).selectExpr(
            *PARTICIPATION.key, "state AS retracted", "as_of AS stored_as_of"
        )
        return (
            incoming.join(stored, PARTICIPATION.id, "left")
            .where("stored_as_of IS NULL OR as_of > stored_as_of")
            .drop("stored_as_of")
        )


def stream_competition_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competition's status counts and free spots from the change stream."""
    archive = FeedArchive(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    occupancy = OccupancyAggregator(lake)
    for _ in replay(archive, lake.landing, [PARTICIPATION]):
        occupancy.consume(lake.landing.stream(PARTICIPATION))
    return occupancy.report(archive.current(COMPETITIONS))


def _build_count_conditions() -> dict[str, Column]:
    """Map each count column to the condition an entry must meet to be counted."""
    return {
        **{f"n_{status}": is_true(has_status(status)) for status in STATUSES},
        "n_other": ~is_true(has_status(*STATUSES)),
        "n_active": is_true(counts_toward_capacity()),
        "n_entries": lit(True),
    }
