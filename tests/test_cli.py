"""Tests for the command-line interface."""

import re

import pytest

from tests.support import collect_sorted_rows
from varve.cli import main
from varve.model.feeds import COMPETITIONS, PAYMENTS
from varve.sources.archive import FeedArchive


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "gold_members: The current state of every member.\n" in capsys.readouterr().out
    )


def test_rejects_unknown_query(small_dir):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", small_dir])


def test_query_writes_parquet_output(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "expectation_report",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 17


def test_date_option_overrides_run_date_where_supported(spark, small_dir, capsys):
    main(["query", "club_daily_headcount", "--data", small_dir, "--date", "2019-12-31"])
    assert set(re.findall(r"(\d{4})-\d\d-\d\d", capsys.readouterr().out)) == {"2019"}
    with pytest.raises(SystemExit, match="takes no --date"):
        main(["query", "gold_clubs", "--data", small_dir, "--date", "2019-12-31"])


def test_ad_hoc_jobs_export_to_separate_folders(lake, unruly_dir):
    path_args = ["--data", unruly_dir, "--root", lake.root]
    main(["job", "complete-competitions", "--date", "2025-03-03", *path_args])
    main(
        ["settle-invoices", "--first", "2025-03-03", "--last", "2025-03-03", *path_args]
    )
    for feed, owner, status in (
        (COMPETITIONS, "complete-competitions", "completed"),
        (PAYMENTS, "settlement", "paid"),
    ):
        earlier = (
            FeedArchive(lake.spark, unruly_dir)
            .rows(feed)
            .where("drop_date < '2025-03-03'")
        )
        history = {
            f"{feed.name}/{day}/history"
            for (day,) in collect_sorted_rows(earlier, "drop_date")
        }
        export = f"{feed.name}/2025-03-03/{owner}"
        landed = set(
            collect_sorted_rows(
                lake.landing.read(feed), lake.landing.source_folder(feed), "status"
            )
        )
        assert {folder for folder, _ in landed} == {*history, export}
        assert {row for row in landed if row[0] == export} == {(export, status)}


def test_published_results_and_weather_can_be_queried(spark, lake, small_dir, capsys):
    run_args = ["--data", small_dir, "--root", lake.root, "--date", "2025-03-03"]
    main(["job", "publish-results", *run_args])
    main(["weather", *run_args])
    main(["publish", "--root", lake.root, "--schema", "federation"])
    assert not spark.table("federation.ranked_results").where("is_official").isEmpty()
    main(
        [
            "sql",
            "--root",
            lake.root,
            "SELECT count(*) > 0 FROM bronze_club_weather_daily",
        ]
    )
    assert "true" in capsys.readouterr().out
