"""Recovery drills that simulate a rerun and a restart on real drops in a temporary lakehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
)

from varve.functions.ingest import landing_delay_days
from varve.functions.values import sum_or_zero
from varve.model import entities
from varve.model.entities import END_AT, START_AT, Entity
from varve.model.feeds import ADDRESSES, LANDED_AT
from varve.operators.shape import union_with_label, row_count, combine_totals, union_all
from varve.plans.medallion import DEFAULT_CLOCK, Medallion
from varve.session import run_concurrently
from varve.sources.archive import FeedArchive
from varve.sources.lakehouse import Lakehouse
from varve.sources.landing import resolve_owner
from varve.sources.replay import landed_between

# Arrival date range [start, end) of the new rows for each refresh. The last run has no new data.
ARRIVALS_BY_RUN = {
    1: (None, date(2025, 2, 1)),
    2: (date(2025, 2, 1), date(2025, 2, 15)),
    3: (date(2025, 2, 15), None),
    4: None,
}
INTERRUPTED_RUN = 2


def landing_export_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the address exports for all owners except clubs and return statistics per folder.

    The first export excludes late-arriving rows. The rerun includes them and is executed twice.
    """
    addresses = FeedArchive(spark, data_dir).rows(ADDRESSES)
    landing = Lakehouse.temporary(spark).landing
    owner = coalesce(resolve_owner(ADDRESSES), lit("seed"))
    rerun_df = addresses.where(owner != "clubs")
    for batch in (addresses.where(landing_delay_days() <= 0), rerun_df, rerun_df):
        landing.export_drops(ADDRESSES, batch, owner)
    return (
        landing.read(ADDRESSES)
        .groupBy(landing.source_folder(ADDRESSES).alias("folder"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("address_id").alias("n_ids"),
            F.max(LANDED_AT).alias("last_landed_at"),
        )
    )


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member and entry totals after each of four refreshes, one interrupted and restarted."""
    archive = FeedArchive(spark, data_dir)
    lake = Lakehouse.temporary(spark)

    def run_refreshes(entity: Entity) -> DataFrame:
        feed, totals_by_run = entity.feed, {}
        for run_no, arrival_range in ARRIVALS_BY_RUN.items():
            if arrival_range:
                lake.landing.deliver(
                    feed, archive.rows(feed).where(landed_between(*arrival_range))
                )
            if run_no == INTERRUPTED_RUN:
                Medallion(lake, entity).bronze.ingest(DEFAULT_CLOCK)
            layers = Medallion(lake, entity)
            layers.refresh(DEFAULT_CLOCK)
            totals_by_run[run_no] = _snapshot_totals(layers)
        return union_with_label("run_no", totals_by_run).withColumn(
            "table_name", lit(entity.name)
        )

    run_totals = union_all(
        run_concurrently(spark, run_refreshes, (entities.MEMBER, entities.ENTRY))
    )
    window = Window.partitionBy("table_name").orderBy("run_no")
    new_rows = col("landed_rows") - lag("landed_rows", default=0).over(window)
    return run_totals.select(
        "table_name",
        "run_no",
        new_rows.alias("new_rows"),
        "silver_rows",
        "gold_rows",
        "closed_days",
    )


def _snapshot_totals(layers: Medallion) -> DataFrame:
    """Return totals for the current table snapshots, unaffected by later writes."""
    return combine_totals(
        layers.bronze.receipts.read().agg(
            sum_or_zero("landed_rows").alias("landed_rows")
        ),
        layers.silver.read().agg(
            count("*").alias("silver_rows"),
            sum_or_zero(datediff(END_AT, START_AT)).alias("closed_days"),
        ),
        row_count(layers.gold.read(), "gold_rows"),
    )
