"""Medallion pipeline that loads entities from landed files into bronze, silver and gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from varve.functions.values import sum_or_zero
from varve.model.calendar import RUN_DATE, end_of_day
from varve.model.entities import ENTITIES, Entity
from varve.model.feeds import ADDRESSES, DELIVERED_FEEDS, DROP_DATE, DROP_ROW, Feed
from varve.operators.expectations import passes_all
from varve.operators.shape import union_with_label, row_count, combine_totals, union_all
from varve.session import run_concurrently, light_planning
from varve.sources.archive import FeedArchive
from varve.sources.lakehouse import Lakehouse
from varve.streaming.bronze import INGEST_DATE, INGEST_TS, BronzeTable
from varve.streaming.gold import GoldTable
from varve.streaming.silver import SilverTable

DEFAULT_CLOCK = end_of_day(RUN_DATE)

ENTITY_FEEDS = tuple(dict.fromkeys(entity.feed.carrier for entity in ENTITIES))
"""The source feeds that the entities are read from."""


class Medallion:
    """The bronze, silver and gold tables of one entity.

    Each layer commits independently and tracks its own progress, so the next refresh resumes an
    interrupted one.
    """

    def __init__(self, lake: Lakehouse, entity: Entity) -> None:
        self.bronze = BronzeTable(lake, entity.feed)
        self.silver = SilverTable(lake, entity)
        self.gold = GoldTable(lake, entity)

    def refresh(self, clock: datetime, max_bytes_per_batch: int | None = None) -> None:
        """Ingest new files from the landing zone and propagate the changes to silver and gold."""
        self.bronze.ingest(clock, max_bytes_per_batch)
        self.follow_bronze()

    def follow_bronze(self) -> None:
        self.silver.follow(self.bronze.log)
        self.gold.follow(self.silver.table)
        for table in filter(
            None, (self.silver.states, self.silver.table, self.gold.table)
        ):
            table.compact_if_due()

    def row_counts(self) -> DataFrame:
        """Return one row of counts from the stored tables, for reconciling the landed rows."""
        bronze_df = self.bronze.read()
        return combine_totals(
            self.bronze.receipts.read().agg(
                sum_or_zero("landed_rows").alias("landed_rows")
            ),
            row_count(bronze_df, "bronze_rows"),
            row_count(
                self.silver.quarantine.read_or_empty(like=bronze_df), "rejected_rows"
            ),
            row_count(self.silver.read(), "silver_rows"),
            row_count(self.gold.read(), "gold_rows"),
        )


def ingest(
    lake: Lakehouse,
    feeds: Sequence[Feed],
    clock: datetime,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Ingest new files from the landing zone into each feed's bronze table."""

    def ingest_feed(feed: Feed) -> None:
        BronzeTable(lake, feed).ingest(clock, max_bytes_per_batch)

    with light_planning(lake.spark):
        run_concurrently(lake.spark, ingest_feed, feeds)


def refresh(
    lake: Lakehouse,
    clock: datetime,
    entities: Sequence[Entity] = ENTITIES,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Refresh all layers from the landing zone.

    Foreign keys are hashed, so an entity depends only on the parents that it looks up.
    """

    def refresh_entity(entity: Entity) -> None:
        Medallion(lake, entity).refresh(clock, max_bytes_per_batch)

    with light_planning(lake.spark):
        for depth in sorted({entity.depth for entity in entities}):
            entities_at_depth = [entity for entity in entities if entity.depth == depth]
            run_concurrently(lake.spark, refresh_entity, entities_at_depth)


def deliver_and_refresh(
    lake: Lakehouse,
    archive: FeedArchive,
    condition: Column,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Deliver archived rows matching `condition` to their drop folders and refresh the entities."""

    def deliver_feed(feed: Feed) -> None:
        lake.landing.deliver(feed, archive.rows(feed).where(condition))

    run_concurrently(
        lake.spark, deliver_feed, {entity.feed.carrier for entity in entities}
    )
    refresh(lake, DEFAULT_CLOCK, entities)


def layer_counts(lake: Lakehouse, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Return the landed, bronze, rejected, silver and gold row counts for each entity."""
    return union_with_label(
        "entity",
        {entity.name: Medallion(lake, entity).row_counts() for entity in entities},
    )


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all drops, refresh every layer and return the row counts per entity and layer."""
    lake = _build_landed_lakehouse(spark, data_dir, ENTITY_FEEDS)
    refresh(lake, DEFAULT_CLOCK)
    return layer_counts(lake)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows, ingested rows and ingested rows with a missing key, per feed and drop."""
    lake = _build_landed_lakehouse(spark, data_dir, DELIVERED_FEEDS)
    ingest(lake, DELIVERED_FEEDS, DEFAULT_CLOCK)

    def read_audit_rows(feed: Feed) -> DataFrame:
        bronze = BronzeTable(lake, feed)
        ingested_df = bronze.read().select(
            DROP_DATE, passes_all(feed.key_rules).alias("has_key")
        )
        return union_all([bronze.receipts.read(), ingested_df])

    return (
        union_with_label(
            "table_name", {feed.name: read_audit_rows(feed) for feed in DELIVERED_FEEDS}
        )
        .groupBy("table_name", DROP_DATE)
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            count("has_key").alias("bronze_rows"),
            count_if(~col("has_key")).alias("warned_rows"),
        )
    )


def bronze_ingest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed address row with its source folder and path-derived ingest time."""
    lake = _build_landed_lakehouse(spark, data_dir, [ADDRESSES])
    bronze = BronzeTable(lake, ADDRESSES, keep_repeats=True)
    bronze.ingest(DEFAULT_CLOCK)
    source_folder = lake.landing.source_folder(ADDRESSES).alias("source_folder")
    return bronze.read().select(
        "address_id", DROP_ROW, source_folder, INGEST_DATE, INGEST_TS
    )


def _build_landed_lakehouse(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> Lakehouse:
    """Create a temporary lakehouse with all archived drops of `feeds` in its landing zone."""
    archive = FeedArchive(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    run_concurrently(
        spark, lambda feed: lake.landing.deliver(feed, archive.rows(feed)), feeds
    )
    return lake
