"""Storage layout of the lakehouse under a single root path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from varve.files import HadoopFileSystem
from varve.model.feeds import Feed
from varve.session import create_scratch_folder
from varve.sources.landing import LandingZone
from varve.sources.ledger import IdRangeLedger
from varve.sources.tables import AppendOnlyTable, KeyedTable


class Lakehouse:
    """Tables under `<root>/<layer>/<name>`, with their landing zone, ledger and checkpoints.

    The root must be on storage that all executors share and that supports atomic folder renames,
    which Structured Streaming checkpoints also require. Folders are created on demand.
    """

    def __init__(
        self, spark: SparkSession, root: str, landing_root: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)
        self._keyed: dict[str, KeyedTable] = {}
        self._logs: dict[str, AppendOnlyTable] = {}
        self.landing = LandingZone(spark, landing_root or f"{self.root}/landing")
        self.ledger = IdRangeLedger(self.log("runs", "ledger"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in shared scratch storage, deleted by application exit."""
        return cls(spark, create_scratch_folder(spark))

    def table(self, layer: str, name: str, key: Sequence[str]) -> KeyedTable:
        folder = f"{self.root}/{layer}/{name}"
        return self._keyed.setdefault(folder, KeyedTable(self.spark, folder, key))

    def log(self, layer: str, name: str) -> AppendOnlyTable:
        folder = f"{self.root}/{layer}/{name}"
        return self._logs.setdefault(folder, AppendOnlyTable(self.spark, folder))

    def base(self, feed: Feed) -> KeyedTable:
        """Return the operational table maintained by the daily jobs, with one row per key."""
        return self.table("base", feed.name, feed.key)

    def journal(self, job: str) -> AppendOnlyTable:
        """Return the write-ahead log where a job records changes before applying them."""
        return self.log("runs/journal", job)

    def checkpoint(self, layer: str, name: str) -> str:
        """Return the checkpoint folder of the stream that writes a table."""
        return f"{self.root}/checkpoints/{layer}/{name}"

    def finished(self, task: str) -> set[str]:
        """Return the ids of a task's completed runs, such as run dates."""
        return set(self._files.names(f"{self.root}/runs/finished/{task}"))

    def mark_finished(self, task: str, run_id: str) -> None:
        self._files.make_folder(f"{self.root}/runs/finished/{task}/{run_id}")
