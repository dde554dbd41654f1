"""Land the full weather history and ingest it into bronze without a complete nightly run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.jobs.night import NightlyRun
from varve.jobs.weather import (
    STATION_RUN_DATES,
    add_stations,
    describe_weather,
    publish_weather,
)
from varve.model.calendar import end_of_day
from varve.model.feeds import (
    ADDRESSES,
    CLUB_WEATHER,
    CLUBS,
    DROP_DATE,
    MONITORING,
    STATIONS,
    WEATHER_EXPORTS,
    WEATHER_READINGS,
)
from varve.operators.joins import lookup_join
from varve.plans.medallion import ingest
from varve.sources.archive import FeedArchive
from varve.sources.lakehouse import Lakehouse
from varve.streaming.bronze import BronzeTable


def land_weather(nightly_run: NightlyRun) -> None:
    """Store, land and ingest the monitoring settings, new stations, and new or changed readings.

    All readings are compared with the stored ones regardless of age, because a newly monitored
    club needs its full history backfilled.
    """
    clubs = nightly_run.current(CLUBS)
    readings = nightly_run.archive.current(WEATHER_READINGS)
    enriched_df = describe_weather(readings, clubs, nightly_run.current(ADDRESSES))
    base_table = nightly_run.lake.base(CLUB_WEATHER)
    publish_weather(
        nightly_run,
        enriched_df.subtract(base_table.read()) if base_table.exists() else enriched_df,
    )
    if not base_table.exists():
        base_table.overwrite(enriched_df.limit(0))
    settings = clubs.select(*MONITORING.columns)
    nightly_run.lake.base(MONITORING).overwrite(
        settings, nightly_run.run_date.isoformat()
    )
    add_stations(nightly_run)
    ingest(nightly_run.lake, WEATHER_EXPORTS, end_of_day(nightly_run.run_date))


def weather_history_ingest(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = STATION_RUN_DATES
) -> DataFrame:
    """Return each bronze reading with the dates it, its station and its club first landed."""
    archive = FeedArchive(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    for run_date in run_dates:
        land_weather(NightlyRun(lake, archive.until(run_date), run_date))

    output_columns = (
        "station_id",
        "avg_temp_c",
        "precip_mm",
        "condition",
        "municipality_name",
    )
    readings = BronzeTable(lake, CLUB_WEATHER).read()
    df = readings.select(
        *CLUB_WEATHER.key, col(DROP_DATE).alias("landed_on"), *output_columns
    )
    for feed, date_column in (
        (STATIONS, "station_landed_on"),
        (MONITORING, "monitoring_landed_on"),
    ):
        landing_dates = (
            BronzeTable(lake, feed)
            .read()
            .select(feed.id, col(DROP_DATE).alias(date_column))
        )
        df = lookup_join(df, landing_dates, feed.id).select(*df.columns, date_column)
    return df
