"""Gold layer: the current silver records, with business column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from varve.model.entities import END_AT, Entity
from varve.sources.lakehouse import Lakehouse
from varve.sources.tables import COMPACTED, SNAPSHOT, KeyedTable


def get_current_records(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the current record per key: hashed keys first, then attributes with business names."""
    attribute_exprs = (
        f"`{silver_name}` AS `{entity.gold_name(name)}`"
        for name, silver_name in entity.silver_names.items()
        if silver_name in history.columns
    )
    current = history.where(isnull(END_AT))
    return current.selectExpr(
        entity.surrogate_key, *entity.foreign_keys.values(), *attribute_exprs
    )


class GoldTable:
    """The current-state table for a single entity."""

    def __init__(self, lake: Lakehouse, entity: Entity) -> None:
        self.entity = entity
        key = [entity.gold_name(name) for name in entity.feed.key]
        self.table = lake.table("gold", entity.name, key)

    def follow(self, silver: KeyedTable) -> None:
        """Apply unprocessed silver commits to the gold table.

        A silver snapshot overwrites the table. A change set contains the full history of its keys,
        so their current versions replace only those keys. Compacting silver causes no gold writes.
        """
        for commit, tag in silver.unseen_by(self.table):
            rows = get_current_records(silver.read_commits(commit), self.entity)
            is_snapshot = commit.kind in (SNAPSHOT, COMPACTED)
            (self.table.overwrite if is_snapshot else self.table.replace_groups)(
                rows, tag
            )

    def read(self) -> DataFrame:
        return self.table.read()
