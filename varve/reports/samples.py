"""Deterministic samples of members, entries and sports. The same seed returns the same rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.dates import age_on
from varve.functions.draws import DEFAULT_SEED, seeded_uniform
from varve.functions.federation import (
    has_status,
    is_starter,
    participation_weight,
    popularity,
)
from varve.functions.values import bucketize
from varve.model.calendar import RUN_DATE
from varve.model.feeds import CLUBS, MEMBERS, PARTICIPATION, SPORT_TYPES
from varve.operators import sampling
from varve.operators.choosing import sample_from_catalogue
from varve.operators.sampling import PICK_NO
from varve.sources.archive import FeedArchive

# Eligible age range for a last name change, and the sampling rate by upper age bound.
NAME_CHANGE_AGES = (20, 55)
NAME_CHANGE_RATE_UNDER_AGE = {28: 0.035, 41: 0.1}
OLDEST_NAME_CHANGE_RATE = 0.025

WEIGHTED_SAMPLE_PERCENT = 10
CANCELLATION_CANDIDATES = 50_000
FINISHER_PERCENT = 85

# Number of sports a club offers, keyed by cumulative probability.
N_SPORTS_BY_CUMULATIVE_PROBABILITY = {0.25: 1, 0.65: 2, 0.90: 3}
MAX_SPORTS = 4


def sample_stratified(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample candidates for a name change, with a different rate for each age band."""
    age = col("age")
    candidates = (
        FeedArchive(spark, data_dir)
        .current(MEMBERS)
        .select("member_id", age_on(run_date).alias("age"))
        .where(age.between(*NAME_CHANGE_AGES))
        .withColumn(
            "rate", bucketize(age, NAME_CHANGE_RATE_UNDER_AGE, OLDEST_NAME_CHANGE_RATE)
        )
    )
    return sampling.sample_by_rate(candidates, "member_id", col("rate"), seed)


def sample_weighted(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly 10% of members with a birth date, using age-based participation weights."""
    members = FeedArchive(spark, data_dir).current(MEMBERS).dropna(subset="birth_date")
    weighted = members.select(
        "member_id", participation_weight(age_on(run_date)).alias("weight")
    )
    size = sampling.percent(WEIGHTED_SAMPLE_PERCENT)
    return sampling.sample_by_weight(weighted, "member_id", col("weight"), size, seed)


def sample_top_n(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to a fixed number of active registrations as candidates for cancellation."""
    entries = (
        FeedArchive(spark, data_dir)
        .current(PARTICIPATION)
        .where(has_status("registered"))
    )
    candidates = entries.select("participation_id", "competition_id", "member_id")
    size = sampling.at_most(CANCELLATION_CANDIDATES)
    sampled = sampling.sample_exact(candidates, "participation_id", size, seed)
    return sampled.withColumn(PICK_NO, col(PICK_NO).cast("int"))


def sample_share_per_group(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact percentage of each competition's starters, with a minimum of one."""
    starters = FeedArchive(spark, data_dir).current(PARTICIPATION).where(is_starter())
    sampled = sampling.sample_per_group(
        starters.select("participation_id", "competition_id"),
        "participation_id",
        by=["competition_id"],
        share=FINISHER_PERCENT,
        seed=seed,
    )
    return sampled.withColumnRenamed("group_size", "n_starters")


def club_sport_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign one to four distinct sports to each club, weighted by popularity."""
    archive = FeedArchive(spark, data_dir)
    clubs = archive.current(CLUBS)
    sports = archive.current(SPORT_TYPES)
    sampled = sample_from_catalogue(
        clubs, sports, "club_id", "sport_type_id", popularity(), MAX_SPORTS, seed
    )
    n_sports = bucketize(
        seeded_uniform(seed, "club_id"), N_SPORTS_BY_CUMULATIVE_PROBABILITY, MAX_SPORTS
    )
    return sampled.where(col(PICK_NO) <= n_sports)
