"""A least-squares baseline of temperature by season and latitude."""

from __future__ import annotations

from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    dayofyear,
    isnotnull,
    lit,
    regr_sxx,
    regr_sxy,
    sin,
)

from varve.functions.weather import degrees_north, season_angle
from varve.reports.weather import read_temperatures
from varve.session import materialize
from varve.sources.archive import FeedArchive

SINGULAR_VALUE_CUTOFF = 1e-12


def fit_baseline(readings: DataFrame) -> Column:
    """Fit an intercept, an annual harmonic and a latitude slope; return the fitted temperature.

    Readings on the same day of the year share their seasonal terms, so the squared error
    decomposes exactly into a count-weighted term for the daily means and a within-day term for
    the slope. Spark aggregates the readings to at most 366 rows, and the resulting system is
    solved on the driver. If it is rank-deficient, the minimum-norm solution is used.
    """
    angle = season_angle(dayofyear("weather_date"))
    terms = [lit(1.0), sin(angle), cos(angle), degrees_north(col("latitude"))]
    latitude_term = terms[-1]
    daily_stats = (
        readings.dropna(subset="avg_temp_c")
        .groupBy(dayofyear("weather_date").alias("day"))
        .agg(
            count("*").alias("n"),
            array(*map(avg, terms)).alias("terms"),
            avg("avg_temp_c").alias("temperature"),
            regr_sxx("avg_temp_c", latitude_term).alias("spread"),
            regr_sxy("avg_temp_c", latitude_term).alias("covariation"),
        )
        .collect()
    )
    if not daily_stats:
        return lit(None).cast("double")

    daily_stats.sort(key=lambda row: row.day)
    equations = [
        sqrt(row.n) * np.array([*row.terms, row.temperature]) for row in daily_stats
    ]
    if sqrt_sxx := sqrt(sum(row.spread for row in daily_stats)):
        equations.append(
            [0, 0, 0, sqrt_sxx, sum(row.covariation for row in daily_stats) / sqrt_sxx]
        )
    system = np.array(equations)
    coefficients, *_ = np.linalg.lstsq(
        system[:, :-1], system[:, -1], SINGULAR_VALUE_CUTOFF
    )
    return sum(
        term * coefficient for term, coefficient in zip(terms, coefficients.tolist())
    )


def temperature_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted temperature for every reading, including those with no measured value."""
    readings = materialize(read_temperatures(FeedArchive(spark, data_dir)))
    return readings.select(
        "weather_date",
        "club_id",
        isnotnull("avg_temp_c").alias("used_in_fit"),
        fit_baseline(readings).alias("fitted_c"),
    )
