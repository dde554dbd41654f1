"""Silver layer: the cleaned, renamed and keyed history of an entity, versioned by drop date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from varve.functions.keys import foreign_key, surrogate_key
from varve.model.entities import END_AT, START_AT, Entity
from varve.model.feeds import DROP_DATE
from varve.operators.dedup import latest_per_key
from varve.operators.expectations import enforce_rules, split_valid_invalid
from varve.operators.history import (
    VALID_FROM,
    VALID_TO,
    VERSION_METADATA_COLUMNS,
    as_of,
    build_change_history,
    build_full_history,
)
from varve.operators.pruning import key_range_filter
from varve.operators.shape import clean_text
from varve.session import materialize, scratch_scope
from varve.sources.lakehouse import Lakehouse
from varve.sources.tables import AppendOnlyTable
from varve.streaming.batches import process_available_batches, create_empty_batch
from varve.streaming.bronze import IS_CORRECTION, POSITION_IN_DROP


def with_hashed_keys(df: DataFrame, entity: Entity) -> DataFrame:
    """Prepend the surrogate key column and a foreign key column for each parent."""
    surrogate_key_col = surrogate_key(*entity.feed.key).alias(entity.surrogate_key)
    foreign_key_cols = (
        foreign_key(column).alias(name) for column, name in entity.foreign_keys.items()
    )
    return df.select(surrogate_key_col, *foreign_key_cols, "*")


def transform_to_silver(
    df: DataFrame, entity: Entity, *passthrough_columns: str
) -> DataFrame:
    """Clean source values, prepend hashed keys and rename columns to their silver names.

    Mapped columns missing from `df` are skipped. Unmapped columns are dropped unless listed in
    `passthrough_columns`.
    """
    column_mapping = {
        name: entity.silver_names[name]
        for name in df.columns
        if name in entity.silver_names
    }
    cleaned = clean_text(df.select(*column_mapping, *passthrough_columns))
    return with_hashed_keys(cleaned, entity).withColumnsRenamed(column_mapping)


class SilverTable:
    """The SCD Type 2 history table for one entity.

    A version is valid from its drop date, `__START_AT`, until the key's next version starts,
    `__END_AT`. Each batch rebuilds history only for the keys it contains, so late, duplicate and
    out-of-order drops are safe.

    If the entity has untracked columns, drops that change no tracked column share a version. A
    late row can then split a version or merge two, so per-drop states are stored in a separate
    table.
    """

    def __init__(self, lake: Lakehouse, entity: Entity) -> None:
        self.entity = entity
        # The business key keeps files sorted by ID and separates composite keys whose hashes collide.
        business_key = [entity.silver_names[name] for name in entity.feed.key]
        self.table = lake.table("silver", entity.name, business_key)
        self.states = (
            lake.table("silver_states", entity.name, business_key)
            if entity.untracked
            else None
        )
        self.quarantine = lake.log("quarantine", entity.name)
        self._parents = {
            name: SilverTable(lake, entity.parents[name]) for name in entity.looked_up
        }
        self._checkpoint = lake.checkpoint("silver", entity.name)

    def consume(self, stream: DataFrame) -> None:
        """Merge the stream's new rows. The table is created even if there are none."""
        process_available_batches(stream, self._checkpoint, self.apply)
        if not self.table.exists():
            self.apply(create_empty_batch(stream), "empty")

    def follow(self, bronze: AppendOnlyTable) -> None:
        """Merge each unprocessed bronze commit into silver."""
        for commit, tag in bronze.unseen_by(self.table):
            with scratch_scope():
                self.apply(bronze.read_commits(commit), tag, few_repeats=True)

    def apply(self, batch: DataFrame, tag: str, few_repeats: bool = False) -> None:
        """Merge one batch, failing if a row that was not quarantined lacks its business key.

        Keys are normally deduplicated within each drop in a separate shuffle. Set `few_repeats`
        when duplicates are known to be rare, as in bronze output. A single shuffle then serves
        every step and, on the initial load, gives the files non-overlapping key ranges.
        """
        validated = enforce_rules(
            self._without_keyless(batch, tag), self.entity.feed.key_rules
        )
        incoming = transform_to_silver(
            validated, self.entity, DROP_DATE, *POSITION_IN_DROP
        )
        incoming = self._with_parents(incoming.withColumnRenamed(DROP_DATE, START_AT))
        existing = (
            (self.states or self.table)
            .read_keys_of(incoming)
            .drop(END_AT, *VERSION_METADATA_COLUMNS)
        )
        combined = incoming.unionByName(existing, allowMissingColumns=True)
        hashed_keys = self._hashed_keys()
        candidates = combined.drop(*hashed_keys)
        if few_repeats:
            repartition = (
                candidates.repartition
                if self.table.exists()
                else candidates.repartitionByRange
            )
            candidates = repartition(*self.table.key)
        states = latest_per_key(
            candidates, [*self.table.key, START_AT], POSITION_IN_DROP
        )
        versions = self._versions(states, tag).withColumns(hashed_keys)
        history = versions.withColumnsRenamed({VALID_FROM: START_AT, VALID_TO: END_AT})
        self.table.replace_groups(history.select(*combined.columns, END_AT), tag)

    def read(self) -> DataFrame:
        return self.table.read().drop(*POSITION_IN_DROP)

    def look_up(
        self, df: DataFrame, join_key: str, date_column: str, *columns: str
    ) -> DataFrame:
        """Add silver `columns` to `df` with a point-in-time join on `join_key` as of `date_column`."""
        id_column = self.entity.silver_names[self.entity.feed.id]
        pruned = self.read().where(
            key_range_filter(df.select(col(join_key).alias(id_column)), id_column)
        )
        versions = pruned.selectExpr(
            f"{id_column} AS {join_key}",
            f"{START_AT} AS {VALID_FROM}",
            f"{END_AT} AS {VALID_TO}",
            *columns,
        )
        return as_of(df, versions, join_key, at=date_column).drop(VALID_FROM, VALID_TO)

    def _hashed_keys(self) -> dict[str, Column]:
        """Return expressions for the hashed keys that can be derived from a row's IDs.

        Hashes do not compress, so these columns are added last.
        """
        entity = self.entity
        return {entity.surrogate_key: surrogate_key(*self.table.key)} | {
            name: foreign_key(entity.silver_names[column])
            for column, name in entity.foreign_keys.items()
            if column not in entity.looked_up
        }

    def _with_parents(self, incoming: DataFrame) -> DataFrame:
        """Look up parent versions as of each row's drop date and null out unmatched foreign keys."""
        for column, parent in self._parents.items():
            parent_start_column = self.entity.parent_since(column)
            fk_column = self.entity.foreign_keys[column]
            join_key = self.entity.silver_names[column]
            joined = parent.look_up(
                incoming, join_key, START_AT, f"{START_AT} AS {parent_start_column}"
            )
            incoming = materialize(
                joined.withColumn(
                    fk_column, when(isnotnull(parent_start_column), col(fk_column))
                )
            )
        return incoming

    def _versions(self, states: DataFrame, tag: str) -> DataFrame:
        if self.states is None:
            return build_full_history(states, self.table.key, START_AT)
        entity = self.entity
        untracked = list(POSITION_IN_DROP)
        for column in entity.untracked:
            untracked.append(entity.silver_names[column])
            untracked += (
                [entity.foreign_keys[column]] if column in entity.looked_up else []
            )
        untracked += map(entity.parent_since, entity.looked_up)
        write_states = partial(self.states.replace_groups, tag=tag)
        return build_change_history(
            states, self.table.key, START_AT, untracked, write_states
        )

    def _without_keyless(self, batch: DataFrame, tag: str) -> DataFrame:
        if not self.entity.feed.key_may_be_null:
            return batch
        valid, invalid = split_valid_invalid(batch, self.entity.feed.key_rules)
        if IS_CORRECTION in batch.columns:
            invalid = invalid.where(~col(IS_CORRECTION)).drop(IS_CORRECTION)
        self.quarantine.append(invalid, tag)
        return valid
