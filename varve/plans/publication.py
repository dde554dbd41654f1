"""Publish ranked results incrementally and keep their publication history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.federation import is_official
from varve.jobs.night import NightlyRun
from varve.jobs.results import rank, results_of_starters
from varve.model.calendar import end_of_day
from varve.model.entities import END_AT, RANKED_RESULT, START_AT
from varve.model.feeds import COMPETITIONS, PARTICIPATION, RESULTS, SPORT_TYPES, Feed
from varve.operators.joins import semi_join
from varve.operators.shape import clean_text, union_all
from varve.plans.medallion import Medallion
from varve.session import materialize
from varve.sources.archive import FeedArchive, current_rows
from varve.sources.lakehouse import Lakehouse
from varve.sources.replay import landed_between

JOB = "publication"
RUN_DATES = tuple(date(2025, 3, day) for day in (2, 3, 8, 9))


def compute_standings(
    archive: FeedArchive, run_date: date, since: date | None = None
) -> DataFrame:
    """Return results with `is_official` and, if the competition has ended, `position`.

    If `since` is the date of an earlier run, return only results that may have changed after it.
    """
    if since is None:
        results = archive.current(RESULTS)
        entries = archive.current(PARTICIPATION)
    else:
        results, entries = _find_affected_records(archive, since, run_date)
    results = materialize(results.select(*RESULTS.columns))
    starter_results = results_of_starters(
        results,
        entries,
        archive.current(COMPETITIONS).where(col("end_date") < run_date),
        archive.current(SPORT_TYPES),
    )
    ranked_df = rank(
        starter_results.select(
            RESULTS.id, "competition_id", "finishing_order", "end_date"
        ),
        run_date,
    )
    ranks = ranked_df.select(RESULTS.id, *RESULTS.computed)
    return results.join(ranks, RESULTS.id, "left").fillna(False, ["is_official"])


def publish_results(night: NightlyRun, owner: str | None = None) -> None:
    """Rank the landed results and publish the changes since the last run to `ranked_results`.

    A late-arriving result shifts every position below it. Results also become official based on
    the date alone, so a run may have changes even without new data. Changes are written to the
    results base table too. Runs must execute in date order; the next run completes an interrupted
    one.
    """
    if night.run_date.isoformat() in night.lake.finished(JOB):
        return
    medallion = Medallion(night.lake, RANKED_RESULT)

    def compute_changes() -> DataFrame:
        archive = night.archive.landed_by(night.run_date)
        if not (commits := night.lake.journal(JOB).commits()):
            return compute_standings(archive, night.run_date)
        if (last_run_date := date.fromisoformat(commits[-1].tag)) > night.run_date:
            raise ValueError(f"results have already been published for {last_run_date}")
        if last_run_date.isoformat() not in night.lake.finished(JOB):
            publish_results(replace(night, run_date=last_run_date), owner)
        current_df = materialize(
            compute_standings(archive, night.run_date, last_run_date)
        )
        changed_df = clean_text(current_df).subtract(
            medallion.gold.read().select(current_df.columns)
        )
        return current_df.join(changed_df, RESULTS.id, "left_semi")

    night.publish(JOB, RESULTS, night.decide(JOB, compute_changes), owner)
    medallion.refresh(end_of_day(night.run_date))
    night.lake.mark_finished(JOB, night.run_date.isoformat())


def results_publication(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Return the publication history of each result's score, time, position and official status."""
    archive = FeedArchive(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    for run_date in run_dates:
        publish_results(NightlyRun(lake, archive, run_date))
    output_columns = ("score", "time_seconds", *RESULTS.computed)
    return (
        Medallion(lake, RANKED_RESULT)
        .silver.read()
        .selectExpr(
            f"{RANKED_RESULT.silver_names[RESULTS.id]} AS {RESULTS.id}",
            f"{START_AT} AS valid_from",
            f"{END_AT} AS valid_to",
            *(
                f"{RANKED_RESULT.silver_names[name]} AS {name}"
                for name in output_columns
            ),
        )
    )


def _find_affected_records(
    archive: FeedArchive, since: date, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return new results, plus the current results and entries of possibly changed competitions.

    All versions of a record are checked, because moving it to another competition also affects
    its previous one.
    """

    def get_new_rows(feed: Feed) -> DataFrame:
        return archive.rows(feed).where(landed_between(since + timedelta(1), None))

    def get_versions(feed: Feed, join_key: str, *key_dfs: DataFrame) -> DataFrame:
        return semi_join(
            archive.rows(feed), _materialise_ids(join_key, *key_dfs), join_key
        )

    def get_current_matches(feed: Feed, join_key: str, key_df: DataFrame) -> DataFrame:
        candidate_versions = get_versions(
            feed, feed.id, get_versions(feed, join_key, key_df)
        )
        return semi_join(current_rows(candidate_versions, feed), key_df, join_key)

    result_versions = get_versions(RESULTS, RESULTS.id, get_new_rows(RESULTS))
    is_newly_ended = col("end_date").between(since, run_date - timedelta(1))
    affected_competition_ids = _materialise_ids(
        COMPETITIONS.id,
        get_versions(
            PARTICIPATION,
            PARTICIPATION.id,
            result_versions,
            get_new_rows(PARTICIPATION),
        ),
        get_versions(COMPETITIONS, SPORT_TYPES.id, get_new_rows(SPORT_TYPES)),
        get_new_rows(COMPETITIONS),
        archive.rows(COMPETITIONS).where(
            is_newly_ended | (is_official(run_date) != is_official(since))
        ),
    )
    entries = materialize(
        get_current_matches(PARTICIPATION, COMPETITIONS.id, affected_competition_ids)
    )
    results = get_current_matches(RESULTS, PARTICIPATION.id, entries)
    return current_rows(union_all([results, result_versions]), RESULTS), entries


def _materialise_ids(id_column: str, *dfs: DataFrame) -> DataFrame:
    """Materialize distinct IDs so Spark can detect a small set and avoid shuffling a whole feed."""
    return materialize(union_all(df.select(id_column) for df in dfs).distinct())
