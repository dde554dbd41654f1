"""Command-line interface: `python -m varve <command>`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from varve.catalog import discover_queries
from varve.jobs.competitions import complete_competitions
from varve.jobs.intake import load_history
from varve.jobs.members import relocate_members
from varve.jobs.night import NightlyRun
from varve.jobs.registration import register_fields
from varve.jobs.results import adjust_delivered_results
from varve.model.calendar import SEED_DATE
from varve.model.feeds import (
    COMPETITIONS,
    MEMBERS,
    PARTICIPATION,
    PAYMENTS,
    RESULTS,
    WAITLIST,
    WEATHER_EXPORTS,
    Feed,
)
from varve.plans import backfill, medallion
from varve.plans.bootstrap import bootstrap
from varve.plans.catch_up import run_nights
from varve.plans.nightly import run_night
from varve.plans.publication import publish_results
from varve.plans.views import publish_gold, register_views
from varve.plans.weather import land_weather
from varve.session import build_session
from varve.sources.archive import FeedArchive
from varve.sources.lakehouse import Lakehouse

# Jobs outside the nightly run, with the tables that each one modifies.
AD_HOC_JOBS = {
    "complete-competitions": (complete_competitions, [COMPETITIONS]),
    "adjust-results": (adjust_delivered_results, [RESULTS]),
    "publish-results": (publish_results, [RESULTS]),
    "relocate-members": (relocate_members, [MEMBERS]),
    "register-fields": (register_fields, [PARTICIPATION, WAITLIST]),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _bootstrap(options: argparse.Namespace) -> None:
    """Seed the base tables and the landing zone from the initial full load."""
    lake = _build_lakehouse(options)
    bootstrap(lake, FeedArchive(lake.spark, options.data), options.date).show(
        truncate=False
    )


def _night(options: argparse.Namespace) -> None:
    """Run the nightly jobs for one date and refresh all layers, or resume an interrupted run."""
    run_night(_open_nightly_run(options, options.date))


def _nights(options: argparse.Namespace) -> None:
    """Backfill nightly runs for a date range, each using the rows available as of its date."""
    lake = _build_lakehouse(options)
    counts = run_nights(
        lake, FeedArchive(lake.spark, options.data), options.first, options.last
    )
    _write_or_show(counts.orderBy("run_date", "entity"), options)


def _weather(options: argparse.Namespace) -> None:
    """Land all new or changed weather readings, regardless of age, and ingest them into bronze."""
    land_weather(_open_nightly_run(options, options.date))


def _publish(options: argparse.Namespace) -> None:
    """Register the current snapshot of the gold tables in the catalog under a schema."""
    publish_gold(_build_lakehouse(options), options.schema)


def _job(options: argparse.Namespace) -> None:
    """Run an ad hoc job, which exports to its own subfolder."""
    job, feeds = AD_HOC_JOBS[options.name]
    job(_open_nightly_run(options, options.date, *feeds), owner=options.name)


def _refresh(options: argparse.Namespace) -> None:
    """Process newly landed files through the bronze, silver and gold layers."""
    lake = _build_lakehouse(options)
    medallion.refresh(
        lake, datetime.now(), max_bytes_per_batch=options.max_bytes_per_batch
    )
    medallion.ingest(lake, WEATHER_EXPORTS, datetime.now(), options.max_bytes_per_batch)
    if options.counts:
        medallion.layer_counts(lake).show(truncate=False)


def _settle_invoices(options: argparse.Namespace) -> None:
    """Backfill invoice settlement for a date range."""
    run = _open_nightly_run(options, options.first, PAYMENTS)
    backfill.settle_invoices(
        run.lake, options.first, options.last, owner=backfill.SETTLEMENT
    )


def _fill_waitlists(options: argparse.Namespace) -> None:
    """Backfill cancellations and waitlist promotions for a date range."""
    run = _open_nightly_run(options, options.first, PARTICIPATION, WAITLIST)
    backfill.fill_waitlists(run, options.last)


def _query(options: argparse.Namespace) -> None:
    """Run a query on the archive, and show its first rows or write the full result."""
    query = discover_queries()[options.name]
    if options.date:
        if "run_date" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} takes no --date")
        query = partial(query, run_date=options.date)
    _write_or_show(query(build_session(options.master), options.data), options)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on views of the stored tables, such as gold_members. Try SHOW VIEWS."""
    lake = _build_lakehouse(options)
    register_views(lake)
    _write_or_show(lake.spark.sql(options.statement), options)


def _list(options: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(build_session(options.master), options.root, options.landing)


def _open_nightly_run(
    options: argparse.Namespace, run_date: date, *feeds: Feed
) -> NightlyRun:
    """Create a run limited to drops up to `run_date`, and load the base tables for `feeds`."""
    lake = _build_lakehouse(options)
    run = NightlyRun(
        lake, FeedArchive(lake.spark, options.data).until(run_date), run_date
    )
    for feed in feeds:
        load_history(lake, run.archive.until(run_date - timedelta(1)), feed)
    return run


def _build_parser() -> argparse.ArgumentParser:
    data_args, lake_args, date_args, range_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data_args.add_argument(
        "--data", required=True, help="folder with one <feed>.parquet per feed"
    )
    lake_args.add_argument("--root", required=True, help="folder of the lakehouse")
    lake_args.add_argument(
        "--landing", help="folder of the landing zone (default: <root>/landing)"
    )
    date_args.add_argument(
        "--date", required=True, type=date.fromisoformat, help="run date, yyyy-mm-dd"
    )
    range_args.add_argument(
        "--first", required=True, type=date.fromisoformat, help="first run date"
    )
    range_args.add_argument(
        "--last", required=True, type=date.fromisoformat, help="last run date"
    )
    output_args.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to show if there is no --output"
    )

    parser = argparse.ArgumentParser(prog="varve")
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Callable[[argparse.Namespace], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    bootstrap_parser = add_command("bootstrap", _bootstrap, data_args, lake_args)
    bootstrap_parser.add_argument(
        "--date", type=date.fromisoformat, default=SEED_DATE, help="of the drop"
    )
    add_command("night", _night, data_args, lake_args, date_args)
    add_command("nights", _nights, data_args, lake_args, range_args, output_args)
    add_command("weather", _weather, data_args, lake_args, date_args)
    add_command("publish", _publish, lake_args).add_argument(
        "--schema", required=True, help="in the catalog"
    )
    add_command("job", _job, data_args, lake_args, date_args).add_argument(
        "name", choices=AD_HOC_JOBS
    )
    refresh_parser = add_command("refresh", _refresh, lake_args)
    refresh_parser.add_argument(
        "--max-bytes-per-batch", type=int, help="split a large backlog"
    )
    refresh_parser.add_argument(
        "--counts", action="store_true", help="count each layer afterwards"
    )
    add_command("settle-invoices", _settle_invoices, data_args, lake_args, range_args)
    add_command("fill-waitlists", _fill_waitlists, data_args, lake_args, range_args)
    query_parser = add_command("query", _query, data_args, output_args)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `varve list`"
    )
    query_parser.add_argument(
        "--date", type=date.fromisoformat, help="for reports that depend on one"
    )
    add_command("sql", _sql, lake_args, output_args).add_argument("statement")
    add_command("list", _list)
    return parser
