"""Silver SCD Type 2 pipelines for entities with untracked columns or parent lookups."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.model.entities import (
    END_AT,
    ENTRY,
    MEMBER,
    MEMBERSHIP,
    PAYMENT,
    START_AT,
    Entity,
)
from varve.operators.shape import union_with_label
from varve.plans.medallion import DEFAULT_CLOCK, deliver_and_refresh, refresh
from varve.sources.archive import FeedArchive
from varve.sources.lakehouse import Lakehouse
from varve.sources.replay import landed_between, replay
from varve.streaming.silver import SilverTable

SECOND_REFRESH_FROM = date(2025, 2, 15)

# Contact details and bib numbers are stored, but their change history is not needed.
ENTITIES_WITH_EXCLUSIONS = (
    replace(MEMBER, untracked=("email", "phone")),
    replace(ENTRY, untracked=("bib_number",)),
    MEMBERSHIP,
)

CHECKED_MEMBERSHIP = replace(MEMBERSHIP, looked_up=("member_id",))
CHECKED_PAYMENT = replace(
    PAYMENT,
    parents={"member_id": MEMBER, "membership_id": CHECKED_MEMBERSHIP},
    looked_up=("member_id", "membership_id"),
)


def silver_history_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member, entry and membership history without versioning contact or bib changes."""
    lake = Lakehouse.temporary(spark)
    feeds = [entity.feed for entity in ENTITIES_WITH_EXCLUSIONS]
    for _ in replay(FeedArchive(spark, data_dir), lake.landing, feeds):
        refresh(lake, DEFAULT_CLOCK, ENTITIES_WITH_EXCLUSIONS)

    def read_versions(entity: Entity) -> DataFrame:
        output_cols = ("address_id", "email", "phone", "status", "bib_number")
        available_cols = (name for name in output_cols if name in entity.silver_names)
        return _versions(
            lake, entity, {name: entity.silver_names[name] for name in available_cols}
        )

    return union_with_label(
        "entity",
        {entity.name: read_versions(entity) for entity in ENTITIES_WITH_EXCLUSIONS},
    )


def silver_dependency_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return membership and payment history with the parent versions resolved at load time."""
    archive = FeedArchive(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    children = (CHECKED_MEMBERSHIP, CHECKED_PAYMENT)
    for arrival_range in ((None, SECOND_REFRESH_FROM), (SECOND_REFRESH_FROM, None)):
        deliver_and_refresh(
            lake, archive, landed_between(*arrival_range), (*children, MEMBER)
        )

    def read_versions(entity: Entity) -> DataFrame:
        column_mapping = {}
        for column in entity.looked_up:
            parent = column.removesuffix("_id")
            column_mapping[f"{parent}_rk"] = entity.foreign_keys[column]
            column_mapping[f"{parent}_valid_from"] = entity.parent_since(column)
        return _versions(lake, entity, column_mapping)

    return union_with_label(
        "entity", {entity.name: read_versions(entity) for entity in children}
    )


def _versions(
    lake: Lakehouse, entity: Entity, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read each version's record ID, validity interval and the requested silver columns.

    `column_mapping` maps output names to silver column names.
    """
    validity_cols = {"valid_from": START_AT, "valid_to": END_AT}
    columns = {
        "record_id": entity.silver_names[entity.feed.id],
        **validity_cols,
        **column_mapping,
    }
    return SilverTable(lake, entity).read().select(*columns.values()).toDF(*columns)
