"""Tests for candidate sampling and registration, using synthetic members and competitions."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.support import collect_sorted_rows, write_archive
from varve.jobs.night import NightlyRun
from varve.jobs.registration import register_fields, registration_candidates
from varve.model.calendar import RUN_DATE
from varve.model.feeds import PARTICIPATION, WAITLIST


def federation(folder, members, competitions, **extra_tables):
    """Write an archive of active members, with competitions starting in three days by default."""
    defaults = {
        "status": "scheduled",
        "start_date": RUN_DATE + timedelta(3),
        "address_id": 0,
    }
    return write_archive(
        folder,
        members=[{"member_id": n, **member} for n, member in enumerate(members)],
        memberships=[
            {"membership_id": n, "member_id": n, "status": "active"}
            for n in range(len(members))
        ],
        competitions=[
            {"competition_id": n, **defaults, **overrides}
            for n, overrides in enumerate(competitions)
        ],
        **extra_tables,
    )


def waiting(waitlist_id, competition_id, member_id, day):
    ids = {
        "waitlist_id": waitlist_id,
        "competition_id": competition_id,
        "member_id": member_id,
    }
    return {**ids, "status": "waiting", "added_at": datetime(2025, 2, day)}


def test_promotes_waitlist_first_and_skips_closed_competitions(spark, tmp_path):
    competitions = [
        {"capacity": 3},
        {"capacity": 4, "registration_deadline": RUN_DATE},
        {"capacity": 9, "registration_deadline": RUN_DATE - timedelta(1)},
        {"capacity": None},
    ]
    waitlist_rows = [
        waiting(1, 0, 1, 9),
        waiting(2, 0, 2, 5),
        waiting(3, 0, 3, 7),
        waiting(4, 1, 1, 1),
    ]
    existing_entry = {
        "participation_id": 70,
        "competition_id": 0,
        "member_id": 0,
        "status": "registered",
    }
    extra_tables = {
        "competition_waitlist": waitlist_rows,
        "participation": [existing_entry],
    }
    data_dir = federation(tmp_path, [{}] * 6, competitions, **extra_tables)
    nightly_run = NightlyRun.trial(spark, data_dir, PARTICIPATION, WAITLIST)

    changes = register_fields(nightly_run)
    assert Counter(collect_sorted_rows(changes, "competition_id", "outcome")) == {
        (0, "promoted"): 2,
        (0, "waiting"): 2,
        (1, "promoted"): 1,
        (1, "registered"): 3,
        (1, "waiting"): 2,
        (3, "registered"): 6,
    }
    entries = nightly_run.current(PARTICIPATION)
    waitlist = nightly_run.current(WAITLIST)
    assert collect_sorted_rows(entries, "participation_id") == [
        (n,) for n in range(70, 83)
    ]
    assert collect_sorted_rows(
        waitlist, "waitlist_id", "status", "promoted_participation_id"
    ) == [
        *[
            (1, "waiting", None),
            (2, "promoted", 71),
            (3, "promoted", 72),
            (4, "promoted", 73),
        ],
        *((n, "waiting", None) for n in range(5, 9)),
    ]
    registered_or_waiting = entries.unionByName(
        waitlist.where("status = 'waiting'"), allowMissingColumns=True
    )
    expected_pairs = [
        (competition_id, member_id)
        for competition_id in (0, 1, 3)
        for member_id in range(6)
    ]
    assert (
        collect_sorted_rows(registered_or_waiting, "competition_id", "member_id")
        == expected_pairs
    )


def test_samples_are_sized_by_level_and_weighted_by_age_and_proximity(spark, tmp_path):
    locations = [("Town", "Near"), ("Village", "Near"), ("Town", "Far")]
    addresses = [
        {"address_id": n, "municipality_name": town, "county_name": county}
        for n, (town, county) in enumerate(locations)
    ]
    # Expected sampling weight for each (address ID, birth year) cohort.
    cohort_weights = {
        (0, 2000): 1.1 * 1.35,
        (1, 2000): 1.1 * 1.12,
        (2, 2000): 1.1,
        (2, 2018): 0.25,
    }
    cohort_weights |= {(2, 2010): 1.25, (2, 1980): 0.9, (2, 1950): 0.65}
    members = [
        {"address_id": n, "birth_date": date(year, 1, 1)} for n, year in cohort_weights
    ] * 1000
    competitions = [
        {"level": level} for level in ("Local", "Regional", "National")
    ] * 400
    data_dir = federation(tmp_path, members, competitions, addresses=addresses)

    candidates = collect_sorted_rows(
        registration_candidates(spark, data_dir), "competition_id", "member_id"
    )
    sizes = Counter(competition_id for competition_id, _ in candidates)
    assert {(competition_id % 3, size) for competition_id, size in sizes.items()} == {
        (0, 38),
        (1, 68),
        (2, 119),
    }
    cohort_counts = Counter(
        member_id % len(cohort_weights) for _, member_id in candidates
    )
    expected_shares = [
        weight / sum(cohort_weights.values()) for weight in cohort_weights.values()
    ]
    assert [
        cohort_counts[n] / len(candidates) for n in range(len(cohort_weights))
    ] == pytest.approx(expected_shares, rel=0.05)
