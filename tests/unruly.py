"""Generate a small fuzzed archive with edge cases that the feeds' data contracts allow.

All names, contact details and malformed strings are synthetic. Values are sampled from short
lists, so that ties, duplicate keys and date window boundaries are common.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import write_archive
from varve.model.calendar import RUN_DATE, SEED_DATE
from varve.model.feeds import DELIVERED_FEEDS, Feed

NON_NULL_COLUMNS = {
    "members": {"member_id", "first_name", "last_name", "moved_to_norway"},
    "affiliations": {"affiliation_id", "member_id", "club_id", "start_date"},
    "participation": {"participation_id", "competition_id", "member_id"},
    "competition_waitlist": {"waitlist_id", "competition_id", "member_id"},
    "results": {"result_id", "participation_id"},
    "weather_readings": {"weather_date", "club_id"},
}
N_ROWS = {
    "sport_types": 12,
    "clubs": 50,
    "competitions": 120,
    "addresses": 150,
    "participation": 2500,
}

DAYS = [
    RUN_DATE + timedelta(n)
    for n in (-15, -14, -8, -7, -4, -3, -2, -1, -1, 0, 0, 1, 7, 8, 14, 15)
]
OLD_DAYS = [
    RUN_DATE - timedelta(n) for n in (2400, 1127, 762, 761, 396, 395, 366, 365, 200, 61)
]
DROP_DAYS = [
    *(SEED_DATE + timedelta(n) for n in (-3, 0, 0, 1, 20, 31, 32, 46, 54, 55, 59)),
    *(RUN_DATE + timedelta(n) for n in (-1, 0, 0, 0, 2)),
]
TEXTS = [
    *("", "  ", " Åse ", "åse", "ØRN-Ærlig", "d'Arc\t", "x² 7", "a\N{NO-BREAK SPACE}"),
    *("René", "Rene\N{COMBINING ACUTE ACCENT}"),
]


def _generate_ids(count: int) -> list[int]:
    """Return small IDs, large IDs that make derived IDs overflow, and a repeated hot key."""
    return [*range(-2, count), 2**53 + 1, 2**62, *[1] * (count // 3)]


VALUES = {
    "sport_type_id": _generate_ids(5),
    "address_id": _generate_ids(90),
    "club_id": _generate_ids(30),
    "host_club_id": _generate_ids(30),
    "member_id": _generate_ids(400),
    "affiliation_id": _generate_ids(600),
    "membership_id": [*_generate_ids(500), 120250303],
    "payment_id": _generate_ids(600),
    "competition_id": _generate_ids(60),
    "participation_id": _generate_ids(1500),
    "promoted_participation_id": _generate_ids(1600),
    "waitlist_id": _generate_ids(600),
    "result_id": _generate_ids(600),
    "sport_type_ids": [[], [None], [1], [1, 1, 2], [2, 1], [3, None, 99], [0, 4]],
    "sport_type_name": [" cross-country  SKI ", "relay", "", "ørn's game"],
    "season_peak": ["winter", "summer", "all_year", "WINTER"],
    "municipality_name": ["Nord", "Nord", "Sør", " Nord", "", "unknown"],
    "county_name": ["Vest", "Vest", "Øst", "unknown"],
    "postal_code": ["0010", "9990", "", "Å"],
    "drop_owner": ["members", "members", "clubs", "MEMBERS", "../up"],
    "station_id": ["ST-1", "ST-1 ", "ST-2", "ST-3", ""],
    "latitude": [57.0, 58.0, 60.5, 69.25, math.nan, math.inf],
    "email": [
        " A@example.org ",
        "a@example.org",
        "none@x.INVALID",
        "no-at",
        "b@example.org",
    ],
    "phone": ["0000 00 01", "00000001", "+00 00000002", "123", "٠٠٠٠٠٠٠٠"],
    "birth_date": [
        RUN_DATE - timedelta(round(365.25 * n))
        for n in (-1, 13, 16, 19, 28, 41, 56, 67)
    ],
    "membership_type": ["trial", "youth", "adult", "senior", "family", "Adult"],
    "method": ["invoice", "invoice", "card", "invoice "],
    "source": ["web", "mobile", "unknown", "", "Øre"],
    "attempt": [0, 1, 1, 2, 3],
    "capacity": [-(2**63), -1, 0, 3, 20, 25, 30, 2**63 - 1],
    "score": [-(2**31), -1, 0, 1, 5, 5, 2**31 - 1],
    "time_seconds": [0, 1, 59, 60, 61, 300, 300, 2**31 - 1],
    ("affiliations", "end_date"): [*DAYS, *OLD_DAYS, *[None] * 30],
    ("competitions", "start_date"): DAYS,
    ("competitions", "end_date"): DAYS,
    ("competitions", "status"): [
        "scheduled",
        "scheduled",
        "completed",
        "cancelled",
        "Scheduled",
    ],
    ("memberships", "status"): ["active", "active", "expired", "active "],
    ("membership_payments", "status"): [
        "pending",
        "paid",
        "paid",
        "failed",
        "refunded",
        "PAID",
    ],
    ("participation", "status"): [
        "registered",
        "registered",
        "checked_in",
        "dns",
        "cancelled",
        " ",
    ],
    ("competition_waitlist", "status"): ["waiting", "waiting", "promoted", "waiting\n"],
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "boolean": [True, True, False],
    "int": [-1, 0, 7],
    "bigint": [-50, 0, 550, 550, 1250],
    "double": [0.0, 0.0, -1.5, 0.5, 20.0, 20.5, math.nan, math.inf, -math.inf],
    "date": DAYS + OLD_DAYS,
    "timestamp_ntz": [
        datetime.combine(day, moment)
        for day in DAYS + OLD_DAYS
        for moment in (time.min, time.max)
    ],
}


def write_fuzzed_archive(folder: Path, seed: int, **extra_rows: list[dict]) -> str:
    """Write random rows for every feed, plus any `extra_rows` keyed by feed name."""
    rng = random.Random(seed)
    events = [
        {
            "event_id": rng.randrange(50),
            "ts": rng.choice([None, *VALUES_BY_TYPE["timestamp_ntz"]]),
            "user_id": rng.choice([None, 1, 1, 1, 2, 3, 4]),
            "event_type": rng.choice(
                [None, "", "view", " view", "view", "view", "Åpne"]
            ),
        }
        for _ in range(600)
    ]
    rows = {feed.name: _rows(feed, rng) for feed in DELIVERED_FEEDS}
    write_archive(
        folder, **{name: rows[name] + extra_rows.get(name, []) for name in rows}
    )
    pq.write_table(pa.Table.from_pylist(events), folder / "events.parquet")
    return str(folder)


def _rows(feed: Feed, rng: random.Random) -> list[dict]:
    def sample_value(name: str) -> object:
        if name not in NON_NULL_COLUMNS.get(feed.name, ()) and rng.random() < 0.08:
            return None
        type_defaults = VALUES_BY_TYPE.get(feed.landed_columns[name])
        return rng.choice(
            VALUES.get((feed.name, name)) or VALUES.get(name) or type_defaults
        )

    rows: list[dict] = []
    n_rows = N_ROWS.get(feed.name, 900)
    for position in rng.sample(range(n_rows), n_rows):
        row = {name: sample_value(name) for name in feed.landed_columns}
        if rows and rng.random() < 0.3:
            changed_column = rng.choice(list(feed.landed_columns))
            row = {**rng.choice(rows), changed_column: row[changed_column]}
        drop_date: date = rng.choice(DROP_DAYS)
        delay = timedelta(rng.choice([-9, 0, 0, 0, 0, 1, 7, 8, 30]))
        landed_at = datetime.combine(
            drop_date + delay, rng.choice([time.min, time.max])
        )
        rows.append(
            {
                **row,
                "drop_date": drop_date,
                "drop_row": position,
                "landed_at": landed_at,
            }
        )
    return rows + rng.sample(rows, n_rows // 10)
