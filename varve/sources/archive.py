"""Read delivered feeds from an archive folder that stores each one as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from varve.files import HadoopFileSystem
from varve.functions.dates import timestamp_ntz_literal
from varve.model.feeds import (
    DROP_DATE,
    DROP_ORDER_COLUMNS,
    DROP_ROW,
    FOLDER_DATE,
    LANDED_AT,
    LANDING_ORDER_COLUMNS,
    SOURCE_FILE,
    Feed,
)
from varve.operators.dedup import latest_per_key
from varve.operators.history import build_full_history
from varve.operators.shape import conform_to_schema, to_ddl
from varve.session import coalesce_if_small


def drop_null_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.where(" AND ".join(rule.condition for rule in feed.key_rules))


def current_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest row for each non-null key, by drop order."""
    return latest_per_key(drop_null_keys(df, feed), feed.key, DROP_ORDER_COLUMNS)


def conform_to_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Conform landed rows to the feed's schema, raising if a required column is missing."""
    required = (*feed.key, *feed.required, *LANDING_ORDER_COLUMNS)
    return conform_to_schema(df, feed.landed_columns, required, feed.aliases)


@dataclass(frozen=True)
class FeedArchive:
    """Reader for all delivered record versions, with optional drop and arrival date cutoffs."""

    spark: SparkSession
    folder: str
    last_drop: date | None = None
    last_arrival: date | None = None
    _schemas: dict[tuple, StructType] = field(
        default_factory=dict, compare=False, repr=False
    )

    def until(self, day: date) -> FeedArchive:
        """Return a view of the archive that excludes drops after `day`."""
        return replace(self, last_drop=min(day, self.last_drop or day))

    def landed_by(self, day: date) -> FeedArchive:
        """Return a view of the archive that excludes rows that arrived after `day`."""
        return replace(self, last_arrival=min(day, self.last_arrival or day))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def rows(self, feed: Feed) -> DataFrame:
        """Read all delivered rows, including duplicates, with the feed's declared schema."""
        reader = self.spark.read.schema(to_ddl(feed.carrier.landed_columns))
        return feed.unpack(self._visible(reader.parquet(self.path(feed.carrier.name))))

    def checked_rows(self, feed: Feed) -> DataFrame:
        """Like `rows`, but infer the schema from the files, then validate and conform it."""
        return self._visible(
            conform_to_feed(self._as_written(self.path(feed.name)), feed)
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Like `rows`, but as a file stream with each row's source file and a null folder date."""
        reader = self.spark.readStream.schema(to_ddl(feed.carrier.landed_columns))
        # A streaming source path cannot be a single file, but a glob matches a file or a folder.
        pattern = self.path(f"{{{feed.carrier.name}}}")
        metadata_columns = {
            SOURCE_FILE: col("_metadata.file_path"),
            FOLDER_DATE: lit(None).cast("date"),
        }
        return feed.unpack(
            self._visible(reader.parquet(pattern).withColumns(metadata_columns))
        )

    def current(self, feed: Feed, *columns: str) -> DataFrame:
        """Return each record's latest version: its key and `columns`, or else all feed columns."""
        return current_rows(self.rows(feed), feed).select(
            *_columns_to_select(feed, columns)
        )

    def daily_states(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the latest row for each key and `drop_date`."""
        states = latest_per_key(
            drop_null_keys(self.rows(feed), feed), [*feed.key, DROP_DATE], [DROP_ROW]
        )
        return states.select(*_columns_to_select(feed, columns), DROP_DATE)

    def versions(self, feed: Feed, *columns: str) -> DataFrame:
        """Build a version history where each daily state is valid until the record's next drop."""
        return build_full_history(
            self.daily_states(feed, *columns), feed.key, DROP_DATE
        )

    def _as_written(self, path: str) -> DataFrame:
        """Read the files with their inferred schema, which is cached until they change."""
        fs = HadoopFileSystem(self.spark, path)
        if not fs.exists(path):
            return self.spark.read.parquet(
                path
            )  # May be a glob; otherwise let Spark raise.
        n_bytes = fs.size(path)
        if (cache_key := (path, n_bytes, fs.modified(path))) not in self._schemas:
            self._schemas[cache_key] = self.spark.read.parquet(path).schema
        return coalesce_if_small(
            self.spark.read.schema(self._schemas[cache_key]).parquet(path), n_bytes
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        if self.last_arrival:
            df = df.where(
                col(LANDED_AT) < timestamp_ntz_literal(self.last_arrival + timedelta(1))
            )
        return df.where(col(DROP_DATE) <= self.last_drop) if self.last_drop else df


def _columns_to_select(feed: Feed, columns: tuple[str, ...]) -> list[str]:
    return [*feed.key, *columns] if columns else list(feed.columns)
