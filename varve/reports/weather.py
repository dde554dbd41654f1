"""Weather reports: seasonal temperature anomalies and no-show rates by weather condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from varve.functions.federation import has_status
from varve.functions.values import finite_or_null
from varve.functions.weather import condition, seasonal_baseline
from varve.jobs.places import with_club_latitude
from varve.model.feeds import (
    ADDRESSES,
    CLUBS,
    COMPETITIONS,
    PARTICIPATION,
    WEATHER_READINGS,
)
from varve.operators.joins import lookup_join
from varve.sources.archive import FeedArchive


def read_temperatures(archive: FeedArchive) -> DataFrame:
    """Return each reading's date, club, latitude and temperature (null if not finite)."""
    readings = archive.current(WEATHER_READINGS).withColumn(
        "avg_temp_c", finite_or_null("avg_temp_c")
    )
    enriched = with_club_latitude(
        readings, archive.current(CLUBS), archive.current(ADDRESSES)
    )
    return enriched.select(*WEATHER_READINGS.key, "latitude", "avg_temp_c")


def weather_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature reading with the fixed baseline for its date and latitude."""
    return (
        read_temperatures(FeedArchive(spark, data_dir))
        .withColumn("baseline_c", seasonal_baseline("weather_date", col("latitude")))
        .withColumn("anomaly_c", col("avg_temp_c") - col("baseline_c"))
        .drop("avg_temp_c")
    )


def weather_no_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the did-not-start rate by weather at the host club and indoor/outdoor setting."""
    archive = FeedArchive(spark, data_dir)
    turnout = (
        archive.current(PARTICIPATION)
        .where(has_status("checked_in", "dns"))
        .groupBy("competition_id")
        .agg(count("*").alias("n_entries"), count_if(has_status("dns")).alias("n_dns"))
        .join(archive.current(COMPETITIONS), "competition_id")
    )
    weather = archive.current(WEATHER_READINGS).select(
        col("club_id").alias("host_club_id"),
        col("weather_date").alias("start_date"),
        condition().alias("condition"),
    )
    is_outdoor = col("is_outdoor")
    return (
        lookup_join(turnout, weather, "host_club_id", "start_date")
        .withColumn("setting", when(is_outdoor, "outdoor").when(~is_outdoor, "indoor"))
        .fillna("unknown", ["condition", "setting"])
        .groupBy("condition", "setting")
        .agg(
            count("*").alias("n_competitions"),
            F.sum("n_entries").alias("n_entries"),
            F.sum("n_dns").alias("n_dns"),
        )
        .withColumn("dns_rate", col("n_dns") / col("n_entries"))
    )
