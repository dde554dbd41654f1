"""Change-only SCD Type 2 history that handles late-arriving and out-of-order data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from varve.model.feeds import DROP_DATE, DROP_ROW, MEMBERS, Feed
from varve.operators.dedup import latest_per_key
from varve.operators.history import VALID_FROM, VALID_TO, build_change_history
from varve.sources.archive import FeedArchive, drop_null_keys
from varve.sources.lakehouse import Lakehouse
from varve.sources.replay import replay
from varve.streaming.batches import process_available_batches


class ChangeHistory:
    """Creates a version only when a `tracked` column changes; `untracked` columns are overwritten.

    Versions alone are not enough to apply late rows: if A on days 1 and 5 is stored as one version,
    inserting B for day 3 would lose the change back to A. The daily states are therefore stored as
    well, and each batch uses them to rebuild the versions of the affected keys.
    """

    def __init__(
        self,
        lake: Lakehouse,
        feed: Feed,
        tracked: Sequence[str],
        untracked: Sequence[str] = (),
    ) -> None:
        self.feed = feed
        self.values = [*tracked, *untracked]
        self.untracked = untracked
        self.states = lake.table("states", feed.name, feed.key)
        self.versions = lake.table("history", feed.name, feed.key)
        self._checkpoint = lake.checkpoint("history", feed.name)

    def consume(self, stream: DataFrame) -> None:
        projected = stream.select(*self.feed.key, DROP_DATE, DROP_ROW, *self.values)
        process_available_batches(
            drop_null_keys(projected, self.feed), self._checkpoint, self.apply
        )
        for table in (self.states, self.versions):
            table.compact_if_due()

    def apply(self, batch: DataFrame, tag: str) -> None:
        key = self.feed.key
        candidates = batch.unionByName(self.states.read_keys_of(batch))
        states = latest_per_key(candidates, [*key, DROP_DATE], [DROP_ROW])
        states = self.states.replace_groups(states, tag).drop(DROP_ROW)
        versions = build_change_history(states, key, DROP_DATE, self.untracked)
        self.versions.replace_groups(
            versions.select(*key, VALID_FROM, VALID_TO, *self.values), tag
        )


def scd2_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the SCD Type 2 history of member addresses and marketing consent."""
    lake = Lakehouse.temporary(spark)
    history = ChangeHistory(lake, MEMBERS, tracked=["address_id", "marketing_opt_in"])
    for _ in replay(FeedArchive(spark, data_dir), lake.landing, [MEMBERS]):
        history.consume(lake.landing.stream(MEMBERS))
    return history.versions.read()
