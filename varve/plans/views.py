"""Expose the lakehouse tables as Spark SQL views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, xxhash64

from varve.files import HadoopFileSystem
from varve.model.entities import ENTITIES, RANKED_RESULT, Entity
from varve.model.feeds import CLUB_SPORTS, DELIVERED_FEEDS, WEATHER_EXPORTS
from varve.operators.shape import union_with_label
from varve.plans.medallion import deliver_and_refresh
from varve.session import run_concurrently
from varve.sources.archive import FeedArchive
from varve.sources.lakehouse import Lakehouse
from varve.sources.replay import landed_between
from varve.streaming.bronze import BronzeTable
from varve.streaming.gold import GoldTable
from varve.streaming.silver import SilverTable

PUBLISHED_ENTITIES = (*ENTITIES, RANKED_RESULT)
SECOND_REFRESH_FROM = date(2025, 3, 2)


def register_views(lake: Lakehouse) -> list[str]:
    """Create a temporary view `<layer>_<name>` for each existing table and return the view names.

    Each view is a snapshot of its table. Call this again to pick up later writes.
    """
    sources = {}
    for feed in (*DELIVERED_FEEDS, CLUB_SPORTS, *WEATHER_EXPORTS):
        base = lake.base(feed)
        bronze = BronzeTable(lake, feed)
        sources[f"base_{feed.name}"] = (base, base.read)
        sources[f"bronze_{feed.name}"] = (bronze.log, bronze.read)
        sources[f"drift_{feed.name}"] = (bronze.drift, bronze.drift.read)
    for entity in PUBLISHED_ENTITIES:
        silver = SilverTable(lake, entity)
        gold = GoldTable(lake, entity)
        sources[f"silver_{entity.name}"] = (silver.table, silver.read)
        sources[f"quarantine_{entity.name}"] = (
            silver.quarantine,
            silver.quarantine.read,
        )
        sources[f"gold_{entity.name}"] = (gold.table, gold.read)

    views = {name: read() for name, (table, read) in sources.items() if table.exists()}
    views["ledger"] = lake.ledger.read()
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def publish_gold(
    lake: Lakehouse, schema: str, entities: Sequence[Entity] = PUBLISHED_ENTITIES
) -> None:
    """Register a snapshot of each existing gold table in the catalog as `<schema>.<entity>`.

    Each is a permanent view in plain SQL over the table's Parquet folders, so readers do not need
    this library and no data is copied. Call this again after a refresh. The folders are immutable
    and each view is replaced atomically, so readers see either the old or the new snapshot.
    """
    spark = lake.spark
    quoted_schema = f"`{schema.replace('`', '``')}`"
    schema_location = HadoopFileSystem(spark, lake.root).absolute(
        f"{lake.root}/catalog"
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted_schema} LOCATION :folder",
        {"folder": schema_location},
    )

    def publish_view(entity: Entity) -> None:
        table = GoldTable(lake, entity).table
        view_name = f"{quoted_schema}.{entity.name}"
        if table.exists():
            ddl_command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
            spark.sql(f"{ddl_command} VIEW {view_name} AS {table.as_sql()}")

    run_concurrently(spark, publish_view, entities)


def gold_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an incremental refresh's gold inserts and updates via the catalog in a new session."""
    archive = FeedArchive(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    schema, snapshots = f"gold_{uuid4().hex}", []
    try:
        for date_range in ((None, SECOND_REFRESH_FROM), (SECOND_REFRESH_FROM, None)):
            deliver_and_refresh(lake, archive, landed_between(*date_range))
            publish_gold(lake, schema)
            statements = [
                f"SELECT * FROM {schema}.{entity.name}" for entity in ENTITIES
            ]
            snapshots.append(
                run_concurrently(spark, spark.newSession().sql, statements)
            )
        changes = {
            entity.name: _count_changes(entity, *dfs)
            for entity, *dfs in zip(ENTITIES, *snapshots)
        }
        return lake.log("reports", "gold_changes").append(
            union_with_label("entity", changes)
        )
    finally:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")


def _count_changes(
    entity: Entity, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    key = [entity.gold_name(name) for name in entity.feed.key]
    return (
        _hash_rows(before_df, key, "old")
        .join(_hash_rows(after_df, key, "new"), key, "full")
        .selectExpr(
            "count(old) AS rows_before",
            "count(new) AS rows_after",
            "count_if(old IS NULL) AS inserted_rows",
            "count_if(old != new) AS updated_rows",
        )
    )


def _hash_rows(df: DataFrame, key: Sequence[str], hash_column: str) -> DataFrame:
    """Return each row's key and 64-bit hash, including null flags since xxhash64 skips nulls."""
    hash_inputs = (
        expr for column in df.columns for expr in (isnull(column), col(column))
    )
    return df.select(*key, xxhash64(*hash_inputs).alias(hash_column))
