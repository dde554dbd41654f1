"""Replay archived rows into the landing zone in their original arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from varve.functions.dates import timestamp_ntz_literal
from varve.model.feeds import LANDED_AT, Feed
from varve.operators.shape import union_all
from varve.sources.archive import FeedArchive
from varve.sources.landing import LandingZone

DEFAULT_WAVES = 3


def landed_between(start_date: date | None, end_date: date | None) -> Column:
    """Build a filter for rows that landed in [`start_date`, `end_date`). None means unbounded."""
    landed_at = col(LANDED_AT)
    start_filter = (
        landed_at >= timestamp_ntz_literal(start_date) if start_date else lit(True)
    )
    return (
        start_filter & (landed_at < timestamp_ntz_literal(end_date))
        if end_date
        else start_filter
    )


def replay(
    archive: FeedArchive,
    landing: LandingZone,
    feeds: Sequence[Feed],
    waves: int = DEFAULT_WAVES,
) -> Iterator[None]:
    """Replay the feeds in up to `waves` equal arrival date ranges, yielding after each.

    Each range is written to the folder for its start date. Landing column values are preserved.
    """
    arrival_times = union_all(archive.rows(feed).select(LANDED_AT) for feed in feeds)
    min_date, max_date = arrival_times.agg(
        to_date(F.min(LANDED_AT)), to_date(F.max(LANDED_AT))
    ).first()
    min_date, max_date = min_date or date.today(), max_date or date.today()
    n_days = (max_date - min_date).days + 1
    start_dates = sorted(
        {min_date + timedelta(n_days * i // waves) for i in range(waves)}
    )
    for start, end in zip(start_dates, [*start_dates[1:], None]):
        for feed in feeds:
            batch = archive.rows(feed).where(landed_between(start, end))
            landing.export(feed, batch, start, even_if_empty=True)
        yield
