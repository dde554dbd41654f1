"""Validate approximate aggregates against exact results, and models against held-out data."""

import math
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    read_current_records,
    collect_sorted_rows,
    write_archive,
)
from varve.learning.logistic import fit_logistic
from varve.learning.no_show import no_show_examples, no_show_model
from varve.learning.renewal import renewal_model, with_renewals
from varve.learning.temperature import temperature_baseline_fit
from varve.model import feeds
from varve.reports.competitions import (
    approx_distinct_participants,
    approx_finish_time_percentiles,
)
from varve.sources.archive import FeedArchive


@pytest.fixture(params=["large_dir", "unruly_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_participants_are_within_five_percent(spark, data_dir):
    competitions = {
        row.competition_id: row
        for row in read_current_records(data_dir, feeds.COMPETITIONS)
    }
    members = defaultdict(list)
    for entry in read_current_records(data_dir, feeds.PARTICIPATION):
        competition = competitions.get(entry.competition_id)
        if (
            entry.status in (None, "cancelled")
            or not competition
            or not competition.start_date
        ):
            continue
        if competition.sport_type_id is not None:
            for group in product(
                (competition.sport_type_id, None),
                (competition.start_date.replace(day=1), None),
            ):
                members[group].append(entry.member_id)

    estimates = approx_distinct_participants(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates], [(*g, len(ids)) for g, ids in members.items()]
    )
    for sport, month, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(members[sport, month])), rel=0.05, abs=2
        )


def test_finish_time_percentiles_are_within_rank_tolerance(spark, data_dir):
    entries = {
        row.participation_id: row
        for row in read_current_records(data_dir, feeds.PARTICIPATION)
    }
    times = defaultdict(list)
    for result in read_current_records(data_dir, feeds.RESULTS):
        if (result.time_seconds or 0) >= 60 and result.participation_id in entries:
            times[entries[result.participation_id].competition_id].append(
                result.time_seconds
            )

    estimates = approx_finish_time_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in estimates], [(key, len(ts)) for key, ts in times.items()]
    )
    for competition_id, n, *percentiles in estimates:
        ranked = list(enumerate(sorted(times[competition_id]), 1))
        for q, estimate in zip((0.1, 0.5, 0.9), percentiles):
            assert any(
                t == estimate and abs(rank - q * n) <= 0.01 * n + 1
                for rank, t in ranked
            )


@pytest.mark.parametrize(
    ("model", "least_auc"), [(renewal_model, 0.62), (no_show_model, 0.60)]
)
def test_models_meet_holdout_auc_and_are_calibrated(spark, large_dir, model, least_auc):
    _, labels, probabilities = map(np.array, zip(*model(spark, large_dir).collect()))
    negatives = np.sort(probabilities[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negatives, probabilities[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    assert (
        len(probabilities) >= 1000
        and negatives_below.mean() / len(negatives) >= least_auc
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


@pytest.mark.parametrize("model", [renewal_model, no_show_model])
def test_predictions_are_deterministic_on_fuzzed_data(
    spark, unruly_dir, configure, model
):
    predictions = collect_sorted_rows(model(spark, unruly_dir))
    assert predictions and all(0 <= probability <= 1 for *_, probability in predictions)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(model(spark, unruly_dir)) == predictions


def test_empty_or_single_class_training_set_yields_smoothed_rate(spark):
    for n_examples, expected in ((0, 0.5), (8, 0.9)):
        examples = spark.range(n_examples).withColumn("label", lit(True))
        model = fit_logistic(examples, "label", {"odd": col("id") % 2})
        assert spark.range(1).select(model.probability()).first()[0] == pytest.approx(
            expected
        )


def test_renewals_match_brute_force(spark, unruly_dir):
    memberships = FeedArchive(spark, unruly_dir).current(feeds.MEMBERSHIPS)
    memberships = memberships.dropna(subset=["member_id", "start_date", "end_date"])
    periods = memberships.collect()

    def is_renewed(old):
        later = (
            n
            for n in periods
            if n.member_id == old.member_id and n.start_date > old.start_date
        )
        return any(abs((new.start_date - old.end_date).days) <= 30 for new in later)

    expected = [(period.membership_id, is_renewed(period)) for period in periods]
    assert_same_rows(
        collect_sorted_rows(with_renewals(memberships), "membership_id", "renewed"),
        expected,
    )


def test_no_show_features_avoid_target_leakage(spark, tmp_path):
    starts = [date(2024, 1, 1), date(2024, 6, 1), date(2025, 1, 1)]
    folder = write_archive(
        tmp_path,
        competitions=[
            {"competition_id": n, "start_date": day} for n, day in enumerate(starts)
        ],
        participation=[
            {
                "participation_id": n,
                "competition_id": n,
                "member_id": 1,
                "status": status,
            }
            for n, status in enumerate(["dns", "checked_in", "dns"])
        ],
    )
    tables = map(
        FeedArchive(spark, folder).current,
        (feeds.PARTICIPATION, feeds.COMPETITIONS, feeds.MEMBERS),
    )
    examples = no_show_examples(*tables, train_before=starts[-1])
    assert collect_sorted_rows(
        examples, "participation_id", "n_entered", "n_missed"
    ) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 2, 1),
    ]


def assert_least_squares(spark, data_dir):
    address_latitudes = {
        row.address_id: row.latitude
        for row in read_current_records(data_dir, feeds.ADDRESSES)
    }
    club_latitudes = {
        row.club_id: address_latitudes.get(row.address_id)
        for row in read_current_records(data_dir, feeds.CLUBS)
    }
    readings = read_current_records(data_dir, feeds.WEATHER_READINGS)

    def build_features(reading):
        angle = 2 * math.pi * reading.weather_date.timetuple().tm_yday / 365
        latitude = club_latitudes.get(reading.club_id)
        latitude = latitude if latitude is not None and math.isfinite(latitude) else 60
        return [1, math.sin(angle), math.cos(angle), max(latitude - 58, 0)]

    design_matrix = np.array([build_features(reading) for reading in readings])
    measured = np.array([reading.avg_temp_c for reading in readings], dtype=float)
    fit_mask = np.isfinite(measured)
    fitted = (
        design_matrix @ np.linalg.lstsq(design_matrix[fit_mask], measured[fit_mask])[0]
    )
    expected = [
        (
            reading.weather_date,
            reading.club_id,
            is_used,
            value if fit_mask.any() else None,
        )
        for reading, is_used, value in zip(readings, fit_mask.tolist(), fitted.tolist())
    ]
    assert_same_rows(
        collect_sorted_rows(temperature_baseline_fit(spark, data_dir)), expected
    )


def test_temperature_baseline_matches_least_squares_fit(spark, data_dir):
    assert_least_squares(spark, data_dir)


@pytest.mark.parametrize("n_measured", [0, 2, 20])
def test_underdetermined_baseline_uses_minimum_norm_solution(
    spark, tmp_path, n_measured
):
    measured = [
        {
            "weather_date": date(2024, 1 + n // 2, 9),
            "club_id": 1 + n % 2,
            "avg_temp_c": n * 0.7,
        }
        for n in range(n_measured)
    ]
    folder = write_archive(
        tmp_path,
        weather_readings=[
            *measured,
            {"weather_date": date(2024, 12, 31), "club_id": 3},
        ],
        clubs=[{"club_id": n, "address_id": n // 3} for n in (1, 2, 3)],
        addresses=[
            {"address_id": 0, "latitude": 61.1},
            {"address_id": 1, "latitude": 70.0},
        ],
    )
    assert_least_squares(spark, folder)
