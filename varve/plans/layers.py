"""Build a single entity's silver or gold table directly from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.model import entities
from varve.model.entities import Entity
from varve.plans.medallion import DEFAULT_CLOCK, Medallion
from varve.sources.archive import FeedArchive
from varve.sources.lakehouse import Lakehouse


def build_layers(spark: SparkSession, data_dir: str, entity: Entity) -> Medallion:
    """Stream an entity's archived feed through all three layers of a temporary lakehouse."""
    layers = Medallion(Lakehouse.temporary(spark), entity)
    layers.bronze.consume(
        FeedArchive(spark, data_dir).stream(entity.feed), DEFAULT_CLOCK
    )
    layers.follow_bronze()
    return layers


def build_history(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Build an entity's silver and gold tables in a temporary lakehouse and return silver.

    Silver already deduplicates rows within a drop, so versioned feeds can skip bronze.
    """
    if not entity.feed.versioned:
        return build_layers(spark, data_dir, entity).silver.read()
    layers = Medallion(Lakehouse.temporary(spark), entity)
    layers.silver.consume(FeedArchive(spark, data_dir).stream(entity.feed))
    layers.gold.follow(layers.silver.table)
    return layers.silver.read()


def silver_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full member history, including address and name changes."""
    return build_history(spark, data_dir, entities.MEMBER)


def silver_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full affiliation history. Closing an affiliation adds an open-ended version."""
    return build_history(spark, data_dir, entities.AFFILIATION)


def silver_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of each membership period, from active to expired."""
    return build_history(spark, data_dir, entities.MEMBERSHIP)


def silver_membership_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full payment attempt history, including settlements, failures and refunds."""
    return build_history(spark, data_dir, entities.PAYMENT)


def silver_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of each entry, from registration to check-in or cancellation."""
    return build_history(spark, data_dir, entities.ENTRY)


def silver_competition_waitlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full waitlist history, with a foreign key to the resulting entry if promoted."""
    return build_history(spark, data_dir, entities.WAITLIST_ENTRY)


def silver_club_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club-sport pair, effective from its first ingested listing."""
    return build_history(spark, data_dir, entities.CLUB_SPORT)


def gold_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every member."""
    return build_layers(spark, data_dir, entities.MEMBER).gold.read()


def gold_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address dimension: each address as first ingested, across all owners."""
    return build_layers(spark, data_dir, entities.ADDRESS).gold.read()


def gold_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the club dimension: each club as first ingested, with a foreign key to its address."""
    return build_layers(spark, data_dir, entities.CLUB).gold.read()


def gold_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition as first ingested, with address, host club and sport foreign keys."""
    return build_layers(spark, data_dir, entities.COMPETITION).gold.read()


def gold_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result as first ingested, with a foreign key to its entry."""
    return build_layers(spark, data_dir, entities.RESULT).gold.read()
