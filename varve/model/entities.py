"""Entity definitions from which the silver and gold tables are derived."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from varve.model import feeds
from varve.model.feeds import Feed

START_AT = "__START_AT"
END_AT = "__END_AT"


@dataclass(frozen=True, eq=False)
class Entity:
    """Mapping from a feed to its silver and gold tables.

    Attributes:
        prefix: the prefix of the entity's hash key column names.
        silver_names: the silver name of each source column, in gold column order.
        parents: the entity referenced by each foreign key column in the source.
        business_names: gold column names that differ from the source names.
        untracked: source columns that are overwritten without creating a version. If any are set,
            only a change in another column creates a version; otherwise every file drop does.
        looked_up: the columns in `parents` that are resolved against the parent's stored history
            when a row arrives. The foreign key is null unless the parent had a version on that day.
    """

    feed: Feed
    prefix: str
    silver_names: Mapping[str, str]
    parents: Mapping[str, Entity] = field(default_factory=dict)
    business_names: Mapping[str, str] = field(default_factory=dict)
    untracked: tuple[str, ...] = ()
    looked_up: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.feed.name

    @property
    def surrogate_key(self) -> str:
        return f"{self.prefix}_Rk"

    @property
    def foreign_keys(self) -> dict[str, str]:
        """The hash key column name for each source column that references a parent."""
        return {
            column: f"{self.prefix}_{parent.surrogate_key}"
            for column, parent in self.parents.items()
        }

    @property
    def depth(self) -> int:
        """The number of levels of lookup dependencies to refresh before this entity."""
        return max(
            (self.parents[column].depth + 1 for column in self.looked_up), default=0
        )

    def parent_since(self, column: str) -> str:
        """Return the silver column name for the referenced parent version's valid-from date."""
        return f"{self.prefix}_{self.parents[column].prefix}_ValidFrom_Dt"

    def gold_name(self, column: str) -> str:
        return self.business_names.get(column, column)


# Published column names. Silver names follow PREFIX_Attribute_Suffix, where the suffix indicates
# the value type: Id, Rk (hash key), Name, Code, Desc, Dt, Ts, Flag, No or Dec.

SPORT_TYPE = Entity(
    feeds.SPORT_TYPES,
    prefix="SPTP",
    silver_names={
        "sport_type_id": "SPTP_SportType_Id",
        "sport_type_name": "SPTP_SportType_Name",
        "sport_mode": "SPTP_SportMode_Code",
        "season_peak": "SPTP_SeasonPeak_Code",
        "is_outdoor": "SPTP_IsOutdoor_Flag",
        "popularity_weight": "SPTP_PopularityWeight_Dec",
    },
)

ADDRESS = Entity(
    feeds.ADDRESSES,
    prefix="ADR",
    silver_names={
        "address_id": "ADR_Address_Id",
        "country": "ADR_Country_Code",
        "county_name": "ADR_County_Name",
        "municipality_name": "ADR_Municipality_Name",
        "postal_code": "ADR_PostalCode_Code",
        "street_address": "ADR_StreetAddress_Desc",
        "latitude": "ADR_Latitude_Dec",
        "longitude": "ADR_Longitude_Dec",
    },
    business_names={"county_name": "county", "municipality_name": "municipality"},
)

CLUB = Entity(
    feeds.CLUBS,
    prefix="CLB",
    silver_names={
        "club_id": "CLB_Club_Id",
        "address_id": "CLB_Address_Id",
        "club_name": "CLB_Club_Name",
        "club_type": "CLB_ClubType_Code",
        "website": "CLB_Website_Desc",
        "founded_year": "CLB_FoundedYear_No",
        "division": "CLB_Division_Code",
        "is_active": "CLB_IsActive_Flag",
        "created_at": "CLB_CreatedAt_Ts",
    },
    parents={"address_id": ADDRESS},
)

CLUB_SPORT = Entity(
    feeds.CLUB_SPORTS,
    prefix="CLSP",
    silver_names={
        "club_id": "CLSP_Club_Id",
        "sport_type_id": "CLSP_SportType_Id",
    },
    parents={"club_id": CLUB, "sport_type_id": SPORT_TYPE},
)

MEMBER = Entity(
    feeds.MEMBERS,
    prefix="MEM",
    silver_names={
        "member_id": "MEM_Member_Id",
        "address_id": "MEM_Address_Id",
        "first_name": "MEM_FirstName_Name",
        "last_name": "MEM_LastName_Name",
        "gender": "MEM_Gender_Code",
        "nationality": "MEM_Nationality_Name",
        "country_of_birth": "MEM_CountryOfBirth_Name",
        "moved_to_norway": "MEM_HasRelocated_Flag",
        "moved_to_norway_year": "MEM_RelocationYear_No",
        "email": "MEM_Email_Desc",
        "phone": "MEM_Phone_Desc",
        "birth_date": "MEM_BirthDate_Dt",
        "marketing_opt_in": "MEM_AcceptsMarketing_Flag",
        "created_at": "MEM_CreatedAt_Ts",
    },
    parents={"address_id": ADDRESS},
    business_names={
        "moved_to_norway": "has_relocated",
        "moved_to_norway_year": "relocation_year",
        "marketing_opt_in": "accepts_marketing",
    },
)

AFFILIATION = Entity(
    feeds.AFFILIATIONS,
    prefix="AFF",
    silver_names={
        "affiliation_id": "AFF_Affiliation_Id",
        "member_id": "AFF_Member_Id",
        "club_id": "AFF_Club_Id",
        "start_date": "AFF_StartDate_Dt",
        "end_date": "AFF_EndDate_Dt",
        "reason": "AFF_Reason_Desc",
        "created_at": "AFF_CreatedAt_Ts",
        "updated_at": "AFF_UpdatedAt_Ts",
    },
    parents={"member_id": MEMBER, "club_id": CLUB},
)

MEMBERSHIP = Entity(
    feeds.MEMBERSHIPS,
    prefix="MEMB",
    silver_names={
        "membership_id": "MEMB_Membership_Id",
        "member_id": "MEMB_Member_Id",
        "membership_type": "MEMB_MembershipType_Code",
        "status": "MEMB_Status_Code",
        "start_date": "MEMB_StartDate_Dt",
        "end_date": "MEMB_EndDate_Dt",
        "price_nok": "MEMB_PriceNok_Dec",
        "created_at": "MEMB_CreatedAt_Ts",
        "updated_at": "MEMB_UpdatedAt_Ts",
    },
    parents={"member_id": MEMBER},
)

PAYMENT = Entity(
    feeds.PAYMENTS,
    prefix="MEPA",
    silver_names={
        "payment_id": "MEPA_Payment_Id",
        "member_id": "MEPA_Member_Id",
        "membership_id": "MEPA_Membership_Id",
        "amount_nok": "MEPA_AmountNok_Dec",
        "currency": "MEPA_Currency_Code",
        "method": "MEPA_Method_Code",
        "status": "MEPA_Status_Code",
        "attempt": "MEPA_Attempt_No",
        "created_at": "MEPA_CreatedAt_Ts",
        "paid_at": "MEPA_PaidAt_Ts",
        "updated_at": "MEPA_UpdatedAt_Ts",
    },
    parents={"member_id": MEMBER, "membership_id": MEMBERSHIP},
)

COMPETITION = Entity(
    feeds.COMPETITIONS,
    prefix="COMP",
    silver_names={
        "competition_id": "COMP_Competition_Id",
        "sport_type_id": "COMP_SportType_Id",
        "host_club_id": "COMP_HostClub_Id",
        "address_id": "COMP_Address_Id",
        "name": "COMP_Competition_Name",
        "venue": "COMP_Venue_Desc",
        "level": "COMP_Level_Code",
        "status": "COMP_Status_Code",
        "capacity": "COMP_Capacity_No",
        "start_date": "COMP_StartDate_Dt",
        "end_date": "COMP_EndDate_Dt",
        "registration_deadline": "COMP_RegistrationDeadline_Dt",
        "entry_fee_nok": "COMP_EntryFeeNok_Dec",
        "prize_pool_nok": "COMP_PrizePoolNok_Dec",
        "is_outdoor": "COMP_IsOutdoor_Flag",
        "created_at": "COMP_CreatedAt_Ts",
        "updated_at": "COMP_UpdatedAt_Ts",
    },
    parents={"address_id": ADDRESS, "host_club_id": CLUB, "sport_type_id": SPORT_TYPE},
    business_names={"name": "competition_name"},
)

ENTRY = Entity(
    feeds.PARTICIPATION,
    prefix="PART",
    silver_names={
        "participation_id": "PART_Participation_Id",
        "competition_id": "PART_Competition_Id",
        "member_id": "PART_Member_Id",
        "club_id": "PART_Club_Id",
        "status": "PART_Status_Code",
        "registered_at": "PART_RegisteredAt_Ts",
        "status_updated_at": "PART_StatusUpdatedAt_Ts",
        "source": "PART_Source_Code",
        "bib_number": "PART_BibNumber_No",
    },
    parents={"competition_id": COMPETITION, "member_id": MEMBER, "club_id": CLUB},
)

WAITLIST_ENTRY = Entity(
    feeds.WAITLIST,
    prefix="COWL",
    silver_names={
        "waitlist_id": "COWL_Waitlist_Id",
        "competition_id": "COWL_Competition_Id",
        "member_id": "COWL_Member_Id",
        "club_id": "COWL_Club_Id",
        "status": "COWL_Status_Code",
        "promoted_participation_id": "COWL_PromotedParticipation_Id",
        "added_at": "COWL_AddedAt_Ts",
        "updated_at": "COWL_UpdatedAt_Ts",
    },
    parents={
        "competition_id": COMPETITION,
        "member_id": MEMBER,
        "club_id": CLUB,
        "promoted_participation_id": ENTRY,
    },
)

RESULT = Entity(
    feeds.RESULTS,
    prefix="RES",
    silver_names={
        "result_id": "RES_Result_Id",
        "participation_id": "RES_Participation_Id",
        "position": "RES_Position_No",
        "score": "RES_Score_No",
        "time_seconds": "RES_TimeSeconds_No",
        "notes": "RES_Notes_Desc",
        "is_official": "RES_IsOfficial_Flag",
        "recorded_at": "RES_RecordedAt_Ts",
        "corrected_at": "RES_CorrectedAt_Ts",
    },
    parents={"participation_id": ENTRY},
)

RANKED_RESULT = replace(
    RESULT,
    feed=feeds.RANKED_RESULTS,
    untracked=("participation_id", "notes", "recorded_at", "corrected_at"),
)
"""Results as they were published, with a version for each change of outcome, rank or standing."""

ENTITIES = (
    SPORT_TYPE,
    ADDRESS,
    CLUB,
    CLUB_SPORT,
    MEMBER,
    AFFILIATION,
    MEMBERSHIP,
    PAYMENT,
    COMPETITION,
    ENTRY,
    WAITLIST_ENTRY,
    RESULT,
)
