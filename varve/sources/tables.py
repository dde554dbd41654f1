"""Parquet tables with atomic writes that are safe to retry.

A table is a folder of numbered Parquet folders, one per commit. Each write is staged in a hidden
folder and renamed into place once complete, so readers never see partial writes. Committed
folders are immutable, so a DataFrame always reflects the table as of the time it was read.

A tag, such as a run date or micro-batch ID, makes a write idempotent: a second write with the same
tag is a no-op that returns the rows of the first. Each table supports one writer at a time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count
from pyspark.sql.types import StructType

from varve.files import COMPRESSION, HadoopFileSystem
from varve.operators.pruning import FEW_KEYS, key_range_filter_and_count
from varve.operators.shape import union_all
from varve.operators.sieve import split_by_bloom_filter
from varve.session import coalesce_if_small
from varve.sources.buckets import configured_buckets, read_bucketed, write_bucketed

SNAPSHOT = "snapshot"
CHANGES = "changes"
APPENDED = "appended"
# Compaction commits change no data: FOLDED merges the change sets, COMPACTED writes a new snapshot.
FOLDED = "folded"
COMPACTED = "compacted"

MAX_CHANGE_SETS = 10
"""Maximum number of change sets on top of a snapshot before they are merged into one."""

# Compaction is worthwhile once the changes reach both this fraction of the snapshot and this size.
COMPACTION_THRESHOLD_RATIO = 0.25
MIN_COMPACTION_BYTES = 16 << 20

FEW_CHANGES_BYTES = 4 << 20
"""Maximum total size of the change sets for their keys to be broadcast on read."""

MAX_BROADCAST_KEYS = 2_000_000
"""Maximum number of change set keys for which the generated SQL includes a broadcast hint."""

FILE_COMMIT_NUMBER_EXPR = (
    "int(substring_index(substring_index(_metadata.file_path, '/', -2), '-', 1))"
)


class InvalidKeysError(ValueError):
    """The rows to upsert contain duplicate or null keys."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table while this write was in progress."""


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write."""

    number: int
    kind: str
    tag: str
    n_buckets: int = 0

    @classmethod
    def from_folder_name(cls, name: str) -> Commit:
        number, layout, *tag = name.split("-")
        kind, _, n_buckets = layout.partition("_")
        return cls(int(number), kind, "-".join(tag), int(n_buckets or 0))

    @property
    def folder_name(self) -> str:
        layout = f"{self.kind}_{self.n_buckets}" if self.n_buckets else self.kind
        return "-".join(filter(None, (f"{self.number:08d}", layout, self.tag)))


class BaseTable(ABC):
    """Shared read and commit logic for append-only and keyed tables."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self._files = HadoopFileSystem(spark, folder)
        self._schemas: dict[Commit, StructType] = {}
        self._sizes: dict[Commit, int] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit.from_folder_name(name) for name in self._files.names(self.folder)
        ]

    def live_commits(self) -> list[Commit]:
        """Return the active commits: the latest snapshot, if any, and the changes after it."""
        live = _get_commits_since_last(self.commits(), SNAPSHOT, COMPACTED)
        return live[:1] + _get_commits_since_last(live[1:], FOLDED)

    def unseen_by(self, downstream: BaseTable) -> list[tuple[Commit, str]]:
        """Return the commits `downstream` has not processed, each with the tag to write it under.

        Compaction commits are included only for the initial load of a downstream table.
        """
        tag_parts = (commit.tag.partition("from-") for commit in downstream.commits())
        last_processed = max(
            (int(number) for prefix, _, number in tag_parts if number and not prefix),
            default=0,
        )
        commits = (
            _exclude_compaction_commits(
                _get_commits_since_last(self.commits(), SNAPSHOT)
            )
            if last_processed
            else self.live_commits()
        )
        return [
            (commit, f"from-{commit.number}")
            for commit in commits
            if commit.number > last_processed
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current state of the table."""

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table or, if it is missing, return an empty DataFrame with `like`'s schema."""
        return self.read() if self.exists() else like.limit(0)

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read the given commits using the schema of the last one."""
        if not commits:
            raise FileNotFoundError(f"no table at {self.folder}")
        last = commits[-1]
        if len(commits) == 1 and last.n_buckets:
            folder = self._files.absolute(self._path(last))
            return read_bucketed(
                self.spark, folder, self._schema(last), self.key, last.n_buckets
            )
        return coalesce_if_small(self._scan(*commits), self._size(*commits))

    def written_as(self, tag: str) -> DataFrame | None:
        """Return the rows committed under `tag`, or None if there is no such commit."""
        matches = [commit for commit in self.commits() if tag and commit.tag == tag]
        return self.read_commits(*matches) if matches else None

    def _path(self, commit: Commit) -> str:
        return f"{self.folder}/{commit.folder_name}"

    def _schema(self, commit: Commit) -> StructType:
        if commit not in self._schemas:
            self._schemas[commit] = self.spark.read.parquet(self._path(commit)).schema
        return self._schemas[commit]

    def _size(self, *commits: Commit) -> int:
        for commit in commits:
            if commit not in self._sizes:
                self._sizes[commit] = self._files.size(self._path(commit))
        return sum(self._sizes[commit] for commit in commits)

    def _scan(self, *commits: Commit) -> DataFrame:
        return self.spark.read.schema(self._schema(commits[-1])).parquet(
            *map(self._path, commits)
        )

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        tag: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        prior_commits = self.commits()
        if matches := [commit for commit in prior_commits if tag and commit.tag == tag]:
            return self.read_commits(*matches)
        if kind == CHANGES and not prior_commits:
            kind = SNAPSHOT
        number = prior_commits[-1].number + 1 if prior_commits else 1
        staging_path = self._files.temporary_folder(f"{self.folder}/_staging")
        commit = Commit(number, kind, tag, self._write(rows, staging_path, kind))
        if validate:
            staged_rows = self.spark.read.schema(rows.schema).parquet(staging_path)
            validate(coalesce_if_small(staged_rows, self._files.size(staging_path)))
        if self.commits() != prior_commits:
            raise ConcurrentWriteError(f"{self.folder} was written to in the meantime")
        self._files.move(staging_path, self._path(commit))
        self._schemas[commit] = rows.schema
        return self.read_commits(commit)

    def _write(self, rows: DataFrame, folder: str, kind: str) -> int:
        """Write rows to an empty folder and return the bucket count, or 0 if unbucketed."""
        if kind in (SNAPSHOT, COMPACTED) and (
            n_buckets := configured_buckets(self.spark)
        ):
            write_bucketed(rows, self._files.absolute(folder), self.key, n_buckets)
            if self._files.names(folder):
                return n_buckets
            rows = rows.limit(
                0
            )  # Empty buckets produce no files, so write one to keep the schema.
        elif kind == FOLDED:
            rows = rows.repartitionByRange(*self.key)
        if self.key:
            rows = rows.sortWithinPartitions(*self.key)
        rows.write.mode("append").parquet(folder, compression=COMPRESSION)
        return 0


class AppendOnlyTable(BaseTable):
    """A table whose rows are never updated or deleted."""

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append rows and return them as stored."""
        return self._commit(rows, APPENDED, tag)

    def read(self) -> DataFrame:
        return self.read_commits(*self.commits())

    def stream(self) -> DataFrame:
        """Read the table as a file stream that delivers each commit once to downstream jobs."""
        reader = self.spark.readStream.schema(self.read().schema)
        return reader.option("recursiveFileLookup", True).parquet(self.folder)


class KeyedTable(BaseTable):
    """A merge-on-read table whose rows are replaced by key.

    A merge writes only the incoming rows, as a change set, regardless of table size. Reads apply
    the change sets to the latest snapshot. Files are sorted by key, so selective lookups skip most
    of the data. If bucketing is configured for the session, snapshots are bucketed by key and only
    the changes are shuffled for the join.
    """

    def overwrite(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table, including its schema, and return the rows as stored."""
        return self._commit(rows, SNAPSHOT, tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Upsert rows by key and return them as stored.

        Creates the table if it is missing and adds any new columns to its schema. Duplicate or
        null keys raise `InvalidKeysError` and leave the table unchanged.
        """
        return self._merge(rows, tag, self._refuse_invalid_keys)

    def replace_groups(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Like `upsert`, but a key may have multiple rows, which replace all its existing rows."""
        return self._merge(rows, tag)

    def read(self) -> DataFrame:
        live = self.live_commits()
        return self._with_changes(self.read_commits(*live[:1]), live[1:])

    def as_sql(self) -> str:
        """Build a path-based SQL query that is equivalent to `read` and runs in any session."""
        live = self.live_commits()
        columns = self.read().columns
        paths = (self._files.absolute(self._path(commit)) for commit in live)
        sources = [f"parquet.`{path.replace('`', '``')}`" for path in paths]
        join_condition = " AND ".join(
            f"later.`{name}` = own.`{name}`" for name in self.key
        )
        should_broadcast = (
            len(live) > 1 and self.read_commits(*live[1:]).count() <= MAX_BROADCAST_KEYS
        )
        queries = []
        for index, commit in enumerate(live):
            hint = (
                "/*+ BROADCAST(later) */ "
                if should_broadcast and commit != live[-1]
                else ""
            )
            commit_columns = self.read_commits(commit).columns
            select_exprs = (
                f"`{name}`" if name in commit_columns else f"NULL AS `{name}`"
                for name in columns
            )
            anti_joins = (
                f" ANTI JOIN {later} later ON {join_condition}"
                for later in sources[index + 1 :]
            )
            from_clause = f"{sources[index]} own{''.join(anti_joins)}"
            queries.append(f"SELECT {hint}{', '.join(select_exprs)} FROM {from_clause}")
        return "\nUNION ALL\n".join(queries)

    def keep_current(self, subset: DataFrame) -> Callable[[], DataFrame]:
        """Return a function that applies all subsequent merges to a subset of the table's rows.

        This lets a multi-step job on a small subset scan the full table only once.
        """
        n_commits = len(self.commits())
        return lambda: self._with_changes(
            subset, _exclude_compaction_commits(self.commits()[n_commits:])
        )

    def read_keys_of(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose key is in `rows`, scanning only the relevant key ranges."""
        if not (live := self.live_commits()):
            return rows.limit(0)
        range_filter, n_keys = key_range_filter_and_count(rows, self.key[0])
        candidates = self._numbered(live).where(range_filter)
        lookup_keys = rows.select(self.key)
        if n_keys <= FEW_KEYS:
            lookup_keys = broadcast(lookup_keys)
        else:
            candidates, _ = split_by_bloom_filter(candidates, lookup_keys, self.key)
            lookup_keys = lookup_keys.distinct()
        matched = candidates.join(lookup_keys, self.key, "left_semi")
        return (self._last_written(matched) if len(live) > 1 else matched).drop(
            "_commit"
        )

    def keys(self) -> DataFrame:
        """Return all keys, possibly with duplicates. Cheaper than `read` as it needs no join."""
        return self.read_commits(*self.live_commits()).select(self.key)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, which is cheaper to read.

        Rows are written by the tasks that read them, which preserves the files' key ranges.
        """
        if len(self.live_commits()) > 1:
            self._commit(self.read(), COMPACTED, "")

    def compact_if_due(self) -> None:
        """Compact if the change sets have reached the size threshold. Call this between batches."""
        snapshot_size, *change_set_sizes = list(
            map(self._size, self.live_commits())
        ) or [0]
        if sum(change_set_sizes) >= max(
            COMPACTION_THRESHOLD_RATIO * snapshot_size, MIN_COMPACTION_BYTES
        ):
            self.compact()

    def _numbered(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, adding the commit number as a `_commit` column.

        Consecutive commits with the same schema and bucket count share a scan.
        """
        scans = []
        for _, group in groupby(
            commits, lambda c: (c.n_buckets, self._schema(c).simpleString())
        ):
            first, *rest = group
            if rest:
                rows = self._scan(first, *rest).selectExpr(
                    "*", f"{FILE_COMMIT_NUMBER_EXPR} AS _commit"
                )
                scans.append(coalesce_if_small(rows, self._size(first, *rest)))
            else:
                scans.append(
                    self.read_commits(first).selectExpr(
                        "*", f"{first.number} AS _commit"
                    )
                )
        return union_all(scans)

    def _last_written(self, rows: DataFrame) -> DataFrame:
        """Return each key's rows from the latest commit that contains the key."""
        latest_commit = F.max("_commit").over(Window.partitionBy(*self.key))
        return (
            rows.withColumn("_last", latest_commit)
            .where("_commit = _last")
            .drop("_last")
        )

    def _with_changes(self, rows: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return rows
        changes = latest_changes = self._numbered(commits)
        is_small = self._size(*commits) <= FEW_CHANGES_BYTES
        if len(commits) > 1 and is_small:
            latest_changes = self._last_written(changes.dropna(subset=self.key))
        elif len(commits) > 1:
            latest_commits = changes.groupBy(*self.key).agg(
                F.max("_commit").alias("_commit")
            )
            latest_changes = changes.join(
                latest_commits, [*self.key, "_commit"], "left_semi"
            )
        if is_small:
            unchanged = rows.join(broadcast(changes), self.key, "left_anti")
        else:
            candidates, unmatched = split_by_bloom_filter(rows, changes, self.key)
            unchanged = unmatched.unionByName(
                candidates.join(changes, self.key, "left_anti")
            )
        return union_all(
            [unchanged.select(rows.columns), latest_changes.drop("_commit")]
        )

    def _merge(
        self,
        rows: DataFrame,
        tag: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        stored = self._commit(rows, CHANGES, tag, validate)
        _, *change_sets = self.live_commits()
        if len(change_sets) > MAX_CHANGE_SETS:
            self._commit(self._with_changes(stored.limit(0), change_sets), FOLDED, "")
        return stored

    def _refuse_invalid_keys(self, rows: DataFrame) -> None:
        has_null = " OR ".join(f"`{name}` IS NULL" for name in self.key)
        counts = rows.groupBy(*self.key).agg(count("*").alias("_rows"))
        if (
            invalid_key := counts.where(f"_rows > 1 OR {has_null}")
            .drop("_rows")
            .first()
        ):
            raise InvalidKeysError(
                f"repeated or null key for {self.folder}: {invalid_key.asDict()}"
            )


def _get_commits_since_last(commits: list[Commit], *kinds: str) -> list[Commit]:
    return commits[
        max(
            (i for i, commit in enumerate(commits) if commit.kind in kinds), default=0
        ) :
    ]


def _exclude_compaction_commits(commits: list[Commit]) -> list[Commit]:
    return [commit for commit in commits if commit.kind not in (FOLDED, COMPACTED)]
