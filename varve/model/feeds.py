"""Schemas, keys and data quality rules for the source feeds, which land as files.

Each feed row is one delivered version of a record, so keys are not unique within a feed. Three
ingestion metadata columns order the versions: the file drop date, the row's position in the drop,
and its arrival time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from varve.operators.expectations import Rule, not_null

DROP_DATE = "drop_date"
DROP_ROW = "drop_row"
LANDED_AT = "landed_at"
DROP_OWNER = "drop_owner"
SOURCE_FILE = "_source_file"
FOLDER_DATE = "_folder_date"

DROP_ORDER_COLUMNS = (DROP_DATE, DROP_ROW)
"""Version order. The last row per key is the current one."""

LANDING_ORDER_COLUMNS = (LANDED_AT, DROP_DATE, DROP_ROW)
"""Arrival order. The first row per key is the earliest to have landed."""


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a source table in the landing zone.

    Attributes:
        columns: the source columns and their SQL types.
        versioned: whether bronze ingests each key once per drop rather than only once.
        key_may_be_null: whether null keys are expected and quarantined in silver.
            Otherwise a null key fails the batch.
        owners: the subfolders into which a daily drop may be split.
        required: non-key columns that a delivery must include.
        aliases: maps a column to an alternative name it may be delivered under.
        computed: columns that a daily job adds to the rows it exports.
        may_widen: int columns that may be widened to bigint. Once widened, they stay bigint.
        checks: warning-level rules, in addition to the not-null rules on the key.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    versioned: bool = False
    key_may_be_null: bool = False
    owners: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)
    may_widen: tuple[str, ...] = ()
    checks: tuple[Rule, ...] = ()

    @property
    def id(self) -> str:
        """The key column name. Only valid for feeds with a single-column key."""
        (column,) = self.key
        return column

    @property
    def landed_columns(self) -> dict[str, str]:
        """The source columns, followed by the ingestion metadata columns."""
        owner_col = {DROP_OWNER: "string"} if self.owners else {}
        metadata_cols = {
            DROP_DATE: "date",
            DROP_ROW: "bigint",
            LANDED_AT: "timestamp_ntz",
        }
        return {**self.columns, **owner_col, **metadata_cols}

    def stored_columns(self, df: DataFrame) -> dict[str, str]:
        """Return the storage types of the source and computed columns, widened to match `df`."""
        widened_cols = {
            name: "bigint" for name in self.may_widen if (name, "bigint") in df.dtypes
        }
        return {**self.columns, **self.computed, **widened_cols}

    @property
    def key_rules(self) -> tuple[Rule, ...]:
        return tuple(not_null(column) for column in self.key)

    @property
    def rules(self) -> tuple[Rule, ...]:
        return self.key_rules + self.checks

    @property
    def carrier(self) -> Feed:
        """The source feed whose files contain this feed's rows."""
        return self

    def unpack(self, df: DataFrame) -> DataFrame:
        """Extract this feed's rows from those of its source feed, `carrier`."""
        return df


@dataclass(frozen=True, eq=False, kw_only=True)
class NestedFeed(Feed):
    """A feed derived by exploding an array column of its parent feed."""

    parent: Feed
    list_column: str

    @property
    def carrier(self) -> Feed:
        return self.parent

    def unpack(self, df: DataFrame) -> DataFrame:
        explode_expr = f"explode({self.list_column}) AS {self.key[-1]}"
        metadata_cols = [
            f"`{name}`" for name in df.columns if name not in self.parent.columns
        ]
        return df.selectExpr(*self.parent.key, explode_expr, *metadata_cols)


@dataclass(frozen=True, eq=False, kw_only=True)
class FilteredFeed(Feed):
    """A feed derived by filtering its parent feed on a SQL condition."""

    parent: Feed
    condition: str

    @property
    def carrier(self) -> Feed:
        return self.parent

    def unpack(self, df: DataFrame) -> DataFrame:
        return df.where(self.condition)


DATES_IN_ORDER = Rule("dates in order", "end_date >= start_date")

SPORT_TYPES = Feed(
    name="sport_types",
    key=("sport_type_id",),
    columns={
        "sport_type_id": "bigint",
        "sport_type_name": "string",
        "is_outdoor": "boolean",
        "season_peak": "string",
        "sport_mode": "string",
        "popularity_weight": "double",
        "is_timed": "boolean",
    },
    key_may_be_null=True,
)

ADDRESSES = Feed(
    name="addresses",
    key=("address_id",),
    columns={
        "address_id": "bigint",
        "street_address": "string",
        "postal_code": "string",
        "municipality_name": "string",
        "county_name": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key_may_be_null=True,
    owners=("members", "clubs"),
    required=("street_address", "postal_code", "municipality_name", "county_name"),
    aliases={"street_address": "street"},
)

CLUBS = Feed(
    name="clubs",
    key=("club_id",),
    columns={
        "club_id": "bigint",
        "club_name": "string",
        "address_id": "bigint",
        "club_type": "string",
        "website": "string",
        "created_at": "date",
        "founded_year": "bigint",
        "division": "string",
        "is_active": "boolean",
        "sport_type_ids": "array<bigint>",
        "is_monitored": "boolean",
        "station_id": "string",
        "installed_date": "date",
        "decommissioned_date": "date",
    },
    key_may_be_null=True,
)

CLUB_SPORTS = NestedFeed(
    name="club_sports",
    key=("club_id", "sport_type_id"),
    columns={"club_id": "bigint", "sport_type_id": "bigint"},
    key_may_be_null=True,
    parent=CLUBS,
    list_column="sport_type_ids",
)

MEMBERS = Feed(
    name="members",
    key=("member_id",),
    columns={
        "member_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "nationality": "string",
        "country_of_birth": "string",
        "moved_to_norway": "boolean",
        "moved_to_norway_year": "int",
        "address_id": "bigint",
        "email": "string",
        "birth_date": "date",
        "created_at": "date",
        "phone": "string",
        "marketing_opt_in": "boolean",
    },
    versioned=True,
)

AFFILIATIONS = Feed(
    name="affiliations",
    key=("affiliation_id",),
    columns={
        "affiliation_id": "bigint",
        "member_id": "bigint",
        "club_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "reason": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    versioned=True,
)

MEMBERSHIPS = Feed(
    name="memberships",
    key=("membership_id",),
    columns={
        "membership_id": "bigint",
        "member_id": "bigint",
        "membership_type": "string",
        "status": "string",
        "start_date": "date",
        "end_date": "date",
        "price_nok": "bigint",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    versioned=True,
    key_may_be_null=True,
    checks=(DATES_IN_ORDER,),
)

PAYMENTS = Feed(
    name="membership_payments",
    key=("payment_id",),
    columns={
        "payment_id": "bigint",
        "membership_id": "bigint",
        "member_id": "bigint",
        "amount_nok": "bigint",
        "currency": "string",
        "method": "string",
        "status": "string",
        "attempt": "bigint",
        "created_at": "timestamp_ntz",
        "paid_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    versioned=True,
    key_may_be_null=True,
)

COMPETITIONS = Feed(
    name="competitions",
    key=("competition_id",),
    columns={
        "competition_id": "bigint",
        "name": "string",
        "sport_type_id": "bigint",
        "host_club_id": "bigint",
        "address_id": "bigint",
        "venue": "string",
        "level": "string",
        "start_date": "date",
        "end_date": "date",
        "status": "string",
        "created_at": "timestamp_ntz",
        "registration_deadline": "date",
        "capacity": "bigint",
        "updated_at": "timestamp_ntz",
        "entry_fee_nok": "bigint",
        "prize_pool_nok": "bigint",
        "is_outdoor": "boolean",
    },
    key_may_be_null=True,
    required=("name",),
    aliases={"name": "competition_name"},
    checks=(DATES_IN_ORDER,),
)

PARTICIPATION = Feed(
    name="participation",
    key=("participation_id",),
    columns={
        "participation_id": "bigint",
        "competition_id": "bigint",
        "member_id": "bigint",
        "club_id": "bigint",
        "registered_at": "timestamp_ntz",
        "status": "string",
        "status_updated_at": "timestamp_ntz",
        "source": "string",
        "bib_number": "int",
    },
    versioned=True,
)

WAITLIST = Feed(
    name="competition_waitlist",
    key=("waitlist_id",),
    columns={
        "waitlist_id": "bigint",
        "competition_id": "bigint",
        "member_id": "bigint",
        "club_id": "bigint",
        "added_at": "timestamp_ntz",
        "status": "string",
        "promoted_participation_id": "bigint",
        "updated_at": "timestamp_ntz",
    },
    versioned=True,
)

RESULTS = Feed(
    name="results",
    key=("result_id",),
    columns={
        "result_id": "bigint",
        "participation_id": "bigint",
        "score": "int",
        "time_seconds": "int",
        "notes": "string",
        "recorded_at": "timestamp_ntz",
        "corrected_at": "timestamp_ntz",
    },
    required=("participation_id",),
    computed={"position": "int", "is_official": "boolean"},
    may_widen=("score", "time_seconds"),
)

RANKED_RESULTS = FilteredFeed(
    name="ranked_results",
    key=RESULTS.key,
    columns={**RESULTS.columns, **RESULTS.computed},
    versioned=True,
    parent=RESULTS,
    condition="is_official IS NOT NULL",
)

WEATHER_READINGS = Feed(
    name="weather_readings",
    key=("weather_date", "club_id"),
    columns={
        "weather_date": "date",
        "club_id": "bigint",
        "station_id": "string",
        "avg_temp_c": "double",
        "precip_mm": "double",
        "wind_mps": "double",
        "snow_cm": "double",
        "observed_at": "timestamp_ntz",
    },
)

CLUB_WEATHER = Feed(
    name="club_weather_daily",
    key=WEATHER_READINGS.key,
    columns={
        **WEATHER_READINGS.columns,
        "condition": "string",
        "municipality_name": "string",
        "county_name": "string",
    },
)

MONITORING = Feed(
    name="club_weather_monitoring",
    key=("club_id",),
    columns={
        "club_id": "bigint",
        "is_monitored": "boolean",
        "station_id": "string",
        "installed_date": "date",
        "decommissioned_date": "date",
    },
)

STATIONS = Feed(
    name="weather_stations",
    key=("station_id",),
    columns={
        "station_id": "string",
        "club_id": "bigint",
        "installed_date": "date",
        "decommissioned_date": "date",
        "is_active": "boolean",
        "added_on": "date",
    },
)

DELIVERED_FEEDS = (
    SPORT_TYPES,
    ADDRESSES,
    CLUBS,
    MEMBERS,
    AFFILIATIONS,
    MEMBERSHIPS,
    PAYMENTS,
    COMPETITIONS,
    PARTICIPATION,
    WAITLIST,
    RESULTS,
    WEATHER_READINGS,
)
"""Feeds delivered by the federation's source systems."""

WEATHER_EXPORTS = (CLUB_WEATHER, MONITORING, STATIONS)
"""Feeds written only by the weather jobs. They are not processed beyond bronze."""
