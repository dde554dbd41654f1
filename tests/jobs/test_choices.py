"""Tests for random sampling jobs: exact results against brute force, others by distribution."""

from collections import Counter

import pytest

from tests.support import read_current_records, collect_sorted_rows
from varve.jobs.registration import registration_candidates
from varve.model.calendar import RUN_DATE
from varve.model.feeds import (
    ADDRESSES,
    AFFILIATIONS,
    CLUBS,
    COMPETITIONS,
    MEMBERS,
    MEMBERSHIPS,
)

CLUB_LOCATION_SCHEMA = "club_id bigint, municipality_name string, county_name string"


def test_samples_active_members_deterministically_for_every_competition(
    spark, unruly_dir, configure
):
    candidates = collect_sorted_rows(registration_candidates(spark, unruly_dir))
    active_ids = {
        m.member_id
        for m in read_current_records(unruly_dir, MEMBERSHIPS)
        if m.status == "active"
    }
    assert {member_id for _, member_id, _ in candidates} <= active_ids
    assert len({row[:2] for row in candidates}) == len(candidates)
    days_until_start = {
        row.competition_id: ((row.start_date or RUN_DATE) - RUN_DATE).days
        for row in read_current_records(unruly_dir, COMPETITIONS)
    }
    expected_sizes = {
        competition_id: 38 if days <= 7 else 24
        for competition_id, days in days_until_start.items()
    }
    assert (
        Counter(competition_id for competition_id, *_ in candidates) == expected_sizes
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(registration_candidates(spark, unruly_dir)) == candidates
