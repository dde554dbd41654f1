"""The landing zone: Parquet files under `<root>/<table>/<yyyy-mm-dd>/[<owner>/]`.

The path encodes each row's drop date and owner, so files may omit those columns. Files are written
to a staging folder and renamed into place when complete. Rerunning an export deletes nothing: the
replaced files are archived under `<root>/_replaced/`, which readers ignore.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    lit,
    regexp_extract,
    size,
    spark_partition_id,
    split,
    substring_index,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from varve.files import COMPRESSION, HadoopFileSystem
from varve.functions.ingest import parse_folder_date
from varve.functions.values import is_true
from varve.model.feeds import (
    DROP_DATE,
    DROP_OWNER,
    DROP_ROW,
    FOLDER_DATE,
    LANDED_AT,
    SOURCE_FILE,
    Feed,
)
from varve.operators.shape import to_ddl, union_all
from varve.session import run_concurrently
from varve.sources.layouts import SchemaGroup, group_files_by_schema

MAX_ROW_NUMBER = 2**63 - 1
"""Default for a missing row number, so a job's export takes precedence within its drop date."""

MAX_FILE_AGE = "36500d"
"""By default a stream skips files a week older than its newest file, which could miss late drops."""

MIN_ROWS_PER_FILE = 5000
"""Drops averaging fewer rows per partition are rebalanced before writing, to avoid small files."""

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def resolve_owner(feed: Feed) -> Column:
    """Return a delivered row's owner subfolder, or null if it is not one of the feed's owners."""
    if not feed.owners:
        return lit(None).cast("string")
    return when(col(DROP_OWNER).isin(*feed.owners), col(DROP_OWNER))


class LandingZone:
    """Writes drops to dated folders, and reads them back as a batch or as a stream."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)

    def folder(self, feed: Feed, day: date, owner: str | None = None) -> str:
        return "/".join(filter(None, (self.root, feed.name, day.isoformat(), owner)))

    def owners(self, feed: Feed, day: date) -> list[str]:
        """List the owners that have a subfolder for `day`."""
        return self._subfolders(self.folder(feed, day))

    def source_folder(self, feed: Feed) -> Column:
        """Return a row's source folder relative to the root, such as addresses/2025-01-19/clubs."""
        path = concat(lit(f"{feed.name}/"), self._below_table(feed))
        return regexp_extract(path, "^(.*)/", 1)

    def export(
        self,
        feed: Feed,
        df: DataFrame,
        day: date,
        owner: str | None = None,
        even_if_empty: bool = False,
    ) -> None:
        """Overwrite one date or owner folder. Empty input is skipped unless `even_if_empty`."""
        if even_if_empty or not df.isEmpty():
            staged = self._files.temporary_folder(f"{self.root}/_staging")
            df.write.mode("append").parquet(staged, compression=COMPRESSION)
            self._swap_in(staged, self.folder(feed, day, owner))

    def export_drops(
        self, feed: Feed, df: DataFrame, owner: Column | None = None
    ) -> None:
        """Like `export`, but for every drop date and owner in `df`, in a single write.

        Folders with no matching rows are left unchanged.
        """
        for staged, target in self._stage(feed, df, owner):
            self._swap_in(staged, target)

    def deliver(self, feed: Feed, df: DataFrame) -> None:
        """Append rows to their drop date and owner folders, keeping existing files."""
        for staged, target in self._stage(feed, df, resolve_owner(feed), DROP_OWNER):
            self._move_in(staged, target)

    def read(self, feed: Feed, since: date | None = None) -> DataFrame:
        """Read a feed's landed rows with their landing columns, source file and folder date.

        Files are read with the feed's declared schema. Folders dated before `since` are skipped.
        """
        folders = [table_folder := self._table_folder(feed)]
        if since:
            folders = [
                f"{table_folder}/{day}"
                for day in self._files.names(table_folder)
                if day >= str(since)
            ]
        return self._load(self.spark.read, feed, folders)

    def stream(self, feed: Feed) -> DataFrame:
        """Like `read`, but as a stream that processes each file once."""
        return self._load(self._stream_reader(), feed, [self._table_folder(feed)])

    def new_files(self, feed: Feed) -> DataFrame:
        """Return a stream that emits the `path` and `length` of each of a feed's files once."""
        return self._list(self._stream_reader(), feed)

    def unite(self, feed: Feed, schema_groups: Sequence[SchemaGroup]) -> DataFrame:
        """Like `read`, but conform the given schema groups to the feed and union them."""
        dfs = [
            self._located(group.conformed(feed.carrier), feed.carrier)
            for group in schema_groups
        ]
        return (
            feed.unpack(union_all(dfs))
            if dfs
            else self._load(self.spark.read, feed, [])
        )

    def read_drifted(self, feed: Feed) -> DataFrame:
        """Read all landed rows into the feed's schema, tolerating schema drift between files."""
        paths = [file.path for file in self._list(self.spark.read, feed).collect()]
        return self.unite(feed, group_files_by_schema(self.spark, paths)).select(
            *feed.landed_columns
        )

    def _table_folder(self, feed: Feed) -> str:
        self._files.make_folder(folder := f"{self.root}/{feed.carrier.name}")
        return folder

    def _stream_reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)

    def _list(
        self, reader: DataFrameReader | DataStreamReader, feed: Feed
    ) -> DataFrame:
        reader = reader.schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
        return reader.load(self._table_folder(feed), "binaryFile").select(
            "path", "length"
        )

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        feed: Feed,
        folders: Sequence[str],
    ) -> DataFrame:
        source_feed = feed.carrier
        reader = reader.schema(
            to_ddl({**source_feed.landed_columns, **source_feed.computed})
        )
        df = reader.option("recursiveFileLookup", True).parquet(*folders)
        return feed.unpack(self._located(df, source_feed))

    def _located(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Fill in missing landing columns from each row's file path and modification time."""
        modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
        with_metadata = (
            df.withColumn(LANDED_AT, coalesce(LANDED_AT, modified_at))
            .withColumn(SOURCE_FILE, col("_metadata.file_path"))
            .withColumn(FOLDER_DATE, parse_folder_date(self._below_table(feed)))
        )
        landing_columns = {
            DROP_DATE: coalesce(DROP_DATE, FOLDER_DATE, to_date(LANDED_AT)),
            DROP_ROW: coalesce(DROP_ROW, lit(MAX_ROW_NUMBER)),
        }
        if feed.owners:
            subfolder = get(split(self.source_folder(feed), "/"), 2)
            owner = when(subfolder.isin(*feed.owners), subfolder)
            landing_columns[DROP_OWNER] = coalesce(DROP_OWNER, owner)
        return with_metadata.withColumns(landing_columns)

    def _below_table(self, feed: Feed) -> Column:
        table_path = self._files.uri_path(f"{self.root}/{feed.name}")
        return substring_index(SOURCE_FILE, f"{table_path}/", -1)

    def _stage(
        self, feed: Feed, df: DataFrame, owner: Column | None, *excluded_columns: str
    ) -> list[tuple[str, str]]:
        """Write `df` to staging and return (staged folder, target folder) pairs.

        Drops are written with their existing partitioning. Only those that would produce several
        small files are shuffled.
        """
        staging = self._files.temporary_folder(f"{self.root}/_staging")
        partition_key = concat_ws("+", col(DROP_DATE).cast("string"), lit(owner))
        keyed = df.withColumn("drop", partition_key)
        if fragmented_dates := _find_fragmented_dates(df):
            needs_rebalance = col(DROP_DATE).isin(fragmented_dates)
            rebalanced = keyed.where(needs_rebalance).hint("rebalance", "drop")
            keyed = keyed.where(~is_true(needs_rebalance)).union(rebalanced)
        output = keyed.drop(DROP_DATE, *excluded_columns)
        output.write.mode("append").partitionBy("drop").parquet(
            staging, compression=COMPRESSION
        )
        table_folder = f"{self.root}/{feed.name}"
        return [
            (
                f"{staging}/{name}",
                f"{table_folder}/{name.removeprefix('drop=').replace('+', '/', 1)}",
            )
            for name in self._files.names(staging)
        ]

    def _move_in(self, staged: str, target: str) -> None:
        """Move staged files into `target`. File names are unique per write job, so none collide."""

        def move_file(name: str) -> None:
            self._files.move(f"{staged}/{name}", f"{target}/{name}")

        if self._files.exists(target):
            run_concurrently(self.spark, move_file, self._files.names(staged))
        else:
            self._files.move(staged, target)

    def _swap_in(self, staged: str, target: str) -> None:
        """Replace `target` with a staged folder, archiving the old contents under `_replaced`."""
        if owners := self._subfolders(target):
            raise FileExistsError(
                f"{target} is shared with {', '.join(owners)}; name an owner"
            )
        if self._files.exists(target):
            timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
            relative_path = target.removeprefix(f"{self.root}/")
            self._files.move(
                target, f"{self.root}/_replaced/{relative_path}/{timestamp}"
            )
        self._files.move(staged, target)

    def _subfolders(self, folder: str) -> list[str]:
        return [
            name for name in self._files.names(folder) if not name.endswith(".parquet")
        ]


def _find_fragmented_dates(df: DataFrame) -> list[date]:
    """Return the drop dates that span multiple partitions with too few rows per partition."""
    row_partitions = df.select(DROP_DATE, spark_partition_id().alias("part")).dropna()
    date_stats = row_partitions.groupBy(DROP_DATE).agg(
        count("*").alias("n_rows"), size(collect_set("part")).alias("n_parts")
    )
    fragmented = date_stats.where(
        f"n_parts > 1 AND n_rows / n_parts < {MIN_ROWS_PER_FILE}"
    )
    return [day for day, *_ in fragmented.collect()]
