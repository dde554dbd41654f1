"""The federation's business rules: prices, rates, weights, statuses and date windows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_sub, lit, when

from varve.functions.dates import within_days
from varve.functions.values import bucketize, finite_or_null, is_true, map_with_default

# Membership types by exclusive upper age bound, with their annual prices and renewal rates.
DEFAULT_AGE = 30
TYPE_UNDER_AGE = {19: "youth", 67: "adult"}
OLDEST_TYPE = "senior"
PRICE_NOK = {"youth": 550, "adult": 1250, "senior": 850, "family": 2200}
DEFAULT_PRICE_NOK = 1200
RENEWAL_RATE = {"youth": 0.80, "adult": 0.80, "senior": 0.74, "trial": 0.62}
DEFAULT_RENEWAL_RATE = 0.65

# Participation and club transfer weights, keyed by each age bucket's exclusive upper bound.
PARTICIPATION_WEIGHT_UNDER_AGE = {13: 0.25, 19: 1.25, 36: 1.10, 56: 0.90}
OLDEST_PARTICIPATION_WEIGHT = 0.65
TRANSFER_WEIGHT_UNDER_AGE = {18: 0.3, 36: 2.2, 61: 1.0}
OLDEST_TRANSFER_WEIGHT = 0.4

# The months of each season, and the (in-season, off-season) factors by a sport's peak season.
SEASON_MONTHS = {"winter": (11, 12, 1, 2, 3), "summer": (5, 6, 7, 8, 9)}
SEASON_FACTORS = {"winter": (3.2, 0.55), "summer": (3.0, 0.65)}
ALL_YEAR_FACTOR = 1.15
OUTDOORS_IN_WINTER_FACTOR = 0.8

# Date windows used by the daily jobs, in days.
UPCOMING_DAYS = 14
RESULT_WAIT_DAYS = 3
PROTEST_DAYS = 7
INVOICE_GRACE_DAYS = 2


def membership_type_for(age: Column) -> Column:
    return bucketize(coalesce(age, lit(DEFAULT_AGE)), TYPE_UNDER_AGE, OLDEST_TYPE)


def membership_price(membership_type: Column) -> Column:
    return map_with_default(membership_type, PRICE_NOK, DEFAULT_PRICE_NOK).cast(
        "bigint"
    )


def renewal_rate(membership_type: Column) -> Column:
    return map_with_default(membership_type, RENEWAL_RATE, DEFAULT_RENEWAL_RATE)


def participation_weight(age: Column) -> Column:
    return bucketize(age, PARTICIPATION_WEIGHT_UNDER_AGE, OLDEST_PARTICIPATION_WEIGHT)


def transfer_weight(age: Column) -> Column:
    return bucketize(age, TRANSFER_WEIGHT_UNDER_AGE, OLDEST_TRANSFER_WEIGHT)


def popularity() -> Column:
    """Return a sport's popularity weight if it is positive and finite, otherwise 1."""
    weight = finite_or_null("popularity_weight")
    return when(weight > 0, weight).otherwise(1.0)


def season_weight(month: Column) -> Column:
    """Return the likelihood of a sport being held in `month`, relative to other sports."""
    peak = col("season_peak")
    factor = lit(ALL_YEAR_FACTOR)
    for season, (in_season, off_season) in SEASON_FACTORS.items():
        season_factor = when(month.isin(*SEASON_MONTHS[season]), in_season).otherwise(
            off_season
        )
        factor = when(peak == season, season_factor).otherwise(factor)
    has_winter_penalty = (
        month.isin(*SEASON_MONTHS["winter"])
        & col("is_outdoor")
        & ~is_true(peak == "winter")
    )
    return (
        popularity()
        * factor
        * when(has_winter_penalty, OUTDOORS_IN_WINTER_FACTOR).otherwise(1.0)
    )


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def counts_toward_capacity() -> Column:
    """Check whether an entry counts toward competition capacity. A null status does not count."""
    return col("status") != "cancelled"


def is_starter() -> Column:
    """Check whether an entry is eligible for a ranked result."""
    return has_status("checked_in", "registered")


def is_upcoming(as_of_date: date) -> Column:
    """Check whether a scheduled competition starts soon enough for waitlist promotion."""
    return has_status("scheduled") & within_days(
        "start_date", as_of_date, 0, UPCOMING_DAYS
    )


def awaits_results(as_of_date: date) -> Column:
    """Check whether a completed competition is still within the result ingestion window."""
    return has_status("completed") & within_days(
        "end_date", as_of_date, -RESULT_WAIT_DAYS, -1
    )


def is_official(as_of_date: date) -> Column:
    """Check whether the protest period for a competition's results has expired."""
    return col("end_date") < as_of_date - timedelta(PROTEST_DAYS)


def finishing_order() -> Column:
    """Return a sort key where lower is better: the time if timed, otherwise the negated score."""
    time_key = when(col("is_timed"), col("time_seconds").cast("bigint"))
    return time_key.otherwise(-col("score").cast("bigint"))


def is_pending_invoice() -> Column:
    return has_status("pending") & (col("method") == "invoice")


def is_collectable(as_of_date: date | Column) -> Column:
    """Check whether a payment is a pending invoice past its grace period."""
    cutoff = date_sub(lit(as_of_date), INVOICE_GRACE_DAYS).cast("timestamp_ntz")
    return is_pending_invoice() & (col("created_at") < cutoff)
