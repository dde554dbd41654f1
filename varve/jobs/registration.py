"""Sample entrants for each competition and register them up to its capacity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    datediff,
    floor,
    isnull,
    lit,
    when,
)

from varve.functions.dates import age_on
from varve.functions.draws import DEFAULT_SEED
from varve.functions.federation import (
    DEFAULT_AGE,
    PARTICIPATION_WEIGHT_UNDER_AGE,
    has_status,
    is_upcoming,
    participation_weight,
    counts_toward_capacity,
)
from varve.functions.values import bucketize, is_true, map_with_default
from varve.jobs.entries import PROMOTION_SOURCE, with_counts
from varve.jobs.members import active_members
from varve.jobs.night import NightlyRun, run_time
from varve.jobs.places import with_address_columns
from varve.model.calendar import RUN_DATE
from varve.model.feeds import (
    ADDRESSES,
    AFFILIATIONS,
    COMPETITIONS,
    MEMBERS,
    MEMBERSHIPS,
    PARTICIPATION,
    WAITLIST,
)
from varve.operators.choosing import sample_from_pool
from varve.operators.dedup import latest_per_key
from varve.operators.joins import lookup_join, anti_join
from varve.operators.ordering import with_row_number, allocate_capacity
from varve.operators.sampling import PICK_NO
from varve.operators.shape import union_all
from varve.session import materialize
from varve.sources.archive import FeedArchive

JOB = "registration"
SOURCE = "club_admin"

# Target entrant count by competition level, percentage registered by days until the start,
# and propensity multipliers for competitions in a member's own municipality or county.
FIELD_SIZE_BY_LEVEL = {"Local": 45, "Regional": 80, "National": 140}
PERCENT_ENTERED_UNDER_DAYS = {8: 85, 31: 55}
EARLIEST_PERCENT_ENTERED = 25
SAME_MUNICIPALITY_FACTOR = 1.35
SAME_COUNTY_FACTOR = 1.12


def sample_entrants(
    competitions: DataFrame,
    members: DataFrame,
    memberships: DataFrame,
    addresses: DataFrame,
    run_date: date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample distinct active members for each competition, with the sampling order in `pick_no`.

    Sample size depends on the competition's level and the days until it starts. Members are
    weighted by age on the start date, with a higher weight in their own municipality or county.
    """
    venues = with_address_columns(competitions, addresses).select(
        "competition_id",
        coalesce("start_date", lit(run_date)).alias("starts_on"),
        "level",
        col("municipality_name").alias("venue_municipality"),
        col("county_name").alias("venue_county"),
    )
    return sample_from_pool(
        venues.withColumn("field_size", _field_size(run_date)),
        active_members(members, memberships, addresses),
        key="competition_id",
        item="member_id",
        places="field_size",
        appeal=_entry_propensity(),
        seed=seed,
    )


def is_open_for_registration(as_of_date: date) -> Column:
    """Check that a competition is upcoming and not past its registration deadline, if any."""
    return is_upcoming(as_of_date) & ~is_true(col("registration_deadline") < as_of_date)


def queue_candidates(
    candidates: DataFrame,
    competitions: DataFrame,
    entries: DataFrame,
    waitlist: DataFrame,
) -> DataFrame:
    """Allocate remaining capacity to waitlisted members first, then to new candidates.

    Candidates already registered or waitlisted are excluded. The rest have a null `waitlist_id`.
    """
    capacities = competitions.select("competition_id", "capacity")
    registered, waitlisted = (
        materialize(lookup_join(df, capacities, "competition_id", how="left_semi"))
        for df in (
            entries.where(counts_toward_capacity()),
            waitlist.where(has_status("waiting")),
        )
    )
    remaining_capacity = with_counts(capacities, n_active=registered).selectExpr(
        "competition_id",
        "if(capacity < n_active, 0, capacity - n_active) AS free_spots",
    )
    new_candidates = anti_join(
        candidates, union_all([registered, waitlisted]), "competition_id", "member_id"
    )
    queue = waitlisted.select(
        "competition_id", "member_id", "club_id", "waitlist_id", "added_at"
    )
    return allocate_capacity(
        lookup_join(
            union_all([queue, new_candidates]), remaining_capacity, "competition_id"
        ),
        by=["competition_id"],
        order=[asc_nulls_first(PICK_NO), "added_at", "waitlist_id"],
        places="free_spots",
    )


def register_fields(night: NightlyRun, owner: str | None = None) -> DataFrame:
    """Fill open competitions from their waitlists, then from sampled candidates.

    New entrants register under their current club and are waitlisted once capacity is reached.
    Upserts and exports the participation and waitlist changes, and returns them with an `outcome`
    of 'promoted', 'registered' or 'waiting'.
    """

    def compute_changes() -> DataFrame:
        open_competitions = materialize(
            night.current(COMPETITIONS).where(is_open_for_registration(night.run_date))
        )
        member_tables = map(night.current, (MEMBERS, MEMBERSHIPS, ADDRESSES))
        active_affiliations = night.current(AFFILIATIONS).where(isnull("end_date"))
        clubs = latest_per_key(
            active_affiliations, ["member_id"], ["start_date", "affiliation_id"]
        )
        candidates = sample_entrants(open_competitions, *member_tables, night.run_date)
        candidates = lookup_join(
            candidates, clubs.select("member_id", "club_id"), "member_id"
        )
        registration_tables = map(night.current, (PARTICIPATION, WAITLIST))
        changes = queue_candidates(
            candidates, open_competitions, *registration_tables
        ).where("admitted OR waitlist_id IS NULL")
        order_cols = ["competition_id", "queue_no"]
        return with_row_number(
            changes.drop("serial_no"), order_cols, "serial_no", by=["admitted"]
        )

    changes = night.decide(JOB, compute_changes)

    def assign_ids(feed: Feed, is_new: Column) -> Column:
        n_rows = changes.where(is_new).count()
        id_offset = n_rows and night.allocate_ids(
            feed, n_rows, JOB, night.lake.base(feed).keys()
        )
        return when(is_new, col("serial_no") + id_offset)

    is_admitted = col("admitted")
    was_waitlisted = isnull(PICK_NO)
    now = run_time(night.run_date)
    changes = changes.withColumns(
        {
            "outcome": when(was_waitlisted, "promoted")
            .when(is_admitted, "registered")
            .otherwise("waiting"),
            "participation_id": assign_ids(PARTICIPATION, is_admitted),
            "waitlist_id": coalesce("waitlist_id", assign_ids(WAITLIST, ~is_admitted)),
        }
    )
    entries = changes.where(is_admitted).withColumns(
        {
            "status": lit("registered"),
            "source": when(was_waitlisted, PROMOTION_SOURCE).otherwise(SOURCE),
            "registered_at": now,
            "status_updated_at": now,
        }
    )
    waitlist = changes.where(was_waitlisted | ~is_admitted).withColumns(
        {
            "status": col("outcome"),
            "added_at": when(was_waitlisted, col("added_at")).otherwise(now),
            "promoted_participation_id": col("participation_id"),
            "updated_at": now,
        }
    )
    night.publish(JOB, PARTICIPATION, entries, owner)
    night.publish(JOB, WAITLIST, waitlist, owner)
    return changes


def registration_candidates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Sample distinct active members for every competition, weighted by age and proximity."""
    feeds = (COMPETITIONS, MEMBERS, MEMBERSHIPS, ADDRESSES)
    return sample_entrants(*map(FeedArchive(spark, data_dir).current, feeds), run_date)


def registrations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's promotions, registrations and waitlist additions for open competitions."""
    return register_fields(
        NightlyRun.trial(spark, data_dir, PARTICIPATION, WAITLIST)
    ).select(
        "competition_id",
        "member_id",
        "club_id",
        "outcome",
        "participation_id",
        "waitlist_id",
    )


def _field_size(run_date: date) -> Column:
    target_size = map_with_default(
        col("level"), FIELD_SIZE_BY_LEVEL, min(FIELD_SIZE_BY_LEVEL.values())
    )
    days_to_start = datediff("starts_on", lit(run_date))
    percent_entered = bucketize(
        days_to_start, PERCENT_ENTERED_UNDER_DAYS, EARLIEST_PERCENT_ENTERED
    )
    return floor(target_size * percent_entered / 100)


def _entry_propensity() -> Column:
    """Return a member's propensity to enter a competition, normalized by the maximum weight."""
    age = coalesce(age_on(col("starts_on")), lit(DEFAULT_AGE))
    same_county = col("county_name") == col("venue_county")
    same_municipality = same_county & (
        col("municipality_name") == col("venue_municipality")
    )
    proximity_factor = (
        when(same_municipality, SAME_MUNICIPALITY_FACTOR)
        .when(same_county, SAME_COUNTY_FACTOR)
        .otherwise(1.0)
    )
    max_weight = max(PARTICIPATION_WEIGHT_UNDER_AGE.values()) * SAME_MUNICIPALITY_FACTOR
    return participation_weight(age) * proximity_factor / max_weight
