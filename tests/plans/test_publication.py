"""Published positions reflect late-arriving results and the run date. All records are synthetic."""

from datetime import date

import pytest

from tests.support import (
    list_parquet_files,
    collect_sorted_rows,
    stopped_at,
    write_archive,
)
from varve.jobs.night import NightlyRun
from varve.model.entities import RANKED_RESULT
from varve.model.feeds import RESULTS
from varve.plans.publication import publish_results, compute_standings
from varve.sources.archive import FeedArchive
from varve.streaming.gold import GoldTable


def march(day):
    return date(2025, 3, day)


def test_positions_update_for_late_results_and_become_official_after_eight_days(
    spark, lake, tmp_path
):
    entries = [
        {
            "participation_id": n,
            "competition_id": competition_id,
            "status": "registered",
        }
        for n, competition_id in ((1, 1), (2, 1), (3, 2))
    ]
    results = [{"result_id": n, "participation_id": n, "score": n} for n in (1, 2, 3)]
    results[1]["drop_date"] = march(4)
    end_dates = enumerate([march(1), date(2025, 1, 1)], 1)
    competitions = [
        {"competition_id": n, "end_date": end_date} for n, end_date in end_dates
    ]
    data_dir = write_archive(
        tmp_path, competitions=competitions, participation=entries, results=results
    )
    archive = FeedArchive(spark, data_dir)

    def publish_and_collect(day):
        publish_results(NightlyRun(lake, archive, march(day)))
        columns = ("result_id", "position", "is_official")
        rows = collect_sorted_rows(GoldTable(lake, RANKED_RESULT).read(), *columns)
        assert rows == collect_sorted_rows(lake.base(RESULTS).read(), *columns)
        return rows

    assert publish_and_collect(2) == [(1, 1, False), (3, 1, True)]
    with stopped_at(lake.landing, "export"):
        publish_and_collect(4)
    assert publish_and_collect(8) == [(1, 2, False), (2, 1, False), (3, 1, True)]
    assert publish_and_collect(9) == [(1, 2, True), (2, 1, True), (3, 1, True)]
    assert collect_sorted_rows(
        compute_standings(archive, march(9), since=march(8)), "result_id"
    ) == [(1,), (2,)]

    files_before = list_parquet_files(lake.root)
    publish_and_collect(9)
    assert list_parquet_files(lake.root) == files_before
    with pytest.raises(ValueError, match="already been published for 2025-03-09"):
        publish_and_collect(5)
