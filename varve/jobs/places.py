"""Address-based location lookups for members and clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, avg, coalesce, collect_set, count, lit

from varve.functions.values import finite_or_null
from varve.functions.weather import ASSUMED_LATITUDE
from varve.operators.joins import lookup_join

LOCATION_COLUMNS = ("municipality_name", "county_name")


def with_address_columns(
    df: DataFrame, addresses: DataFrame, *columns: str
) -> DataFrame:
    """Add address columns by joining on `address_id`. Defaults to municipality and county."""
    return lookup_join(
        df, addresses.select("address_id", *(columns or LOCATION_COLUMNS)), "address_id"
    )


def with_club_latitude(
    df: DataFrame, clubs: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Add the club's `latitude`, falling back to `ASSUMED_LATITUDE` if missing or non-finite."""
    latitudes = with_address_columns(clubs, addresses, "latitude").select(
        "club_id", "latitude"
    )
    latitude = coalesce(finite_or_null("latitude"), lit(ASSUMED_LATITUDE))
    return lookup_join(df, latitudes, "club_id").withColumn("latitude", latitude)


def profile_municipalities(addresses: DataFrame) -> DataFrame:
    """Compute the address count, centroid and postal codes of each named municipality.

    Municipalities with the same name in different counties are treated as distinct.
    """
    return (
        addresses.dropna(subset=list(LOCATION_COLUMNS))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            count("*").alias("n_addresses"),
            avg(finite_or_null("latitude")).alias("mean_latitude"),
            avg(finite_or_null("longitude")).alias("mean_longitude"),
            F.min("postal_code").alias("first_postal_code"),
            array_sort(collect_set("postal_code")).alias("postal_codes"),
        )
    )
