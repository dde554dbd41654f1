"""Bootstrap a lakehouse from the initial full load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from varve.jobs.intake import last_arrivals, taken_in
from varve.model.calendar import SEED_DATE
from varve.model.feeds import DELIVERED_FEEDS, DROP_DATE, Feed
from varve.operators.shape import row_count, combine_totals, union_all
from varve.session import run_concurrently
from varve.sources.archive import FeedArchive, current_rows
from varve.sources.lakehouse import Lakehouse


def bootstrap(
    lake: Lakehouse, archive: FeedArchive, seed_date: date = SEED_DATE
) -> DataFrame:
    """Overwrite each base table with its `seed_date` drop and export it to that date's folder.

    Returns each table's export folder, seed row count and row count read back from the export.
    """

    def seed_table(feed: Feed) -> DataFrame:
        seed_df = archive.rows(feed).where(col(DROP_DATE) == seed_date)
        base_df = lake.base(feed).overwrite(
            current_rows(seed_df, feed).select(*feed.columns)
        )
        lake.landing.export(feed, base_df, seed_date, even_if_empty=True)
        taken_in(lake, feed).overwrite(last_arrivals(seed_df))
        folder = lake.landing.folder(feed, seed_date)
        exported_df = lake.spark.read.schema(base_df.schema).parquet(folder)
        counts = combine_totals(
            row_count(seed_df, "seed_rows"), row_count(exported_df, "exported_rows")
        )
        return counts.select(
            lit(feed.name).alias("table_name"),
            lit(f"{feed.name}/{seed_date}").alias("folder"),
            "*",
        )

    return union_all(run_concurrently(lake.spark, seed_table, DELIVERED_FEEDS))


def bootstrap_landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a temporary lakehouse and return each table's seed and exported row counts."""
    return bootstrap(Lakehouse.temporary(spark), FeedArchive(spark, data_dir))
