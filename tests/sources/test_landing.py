"""Exports overwrite only their own folder, and reads derive the drop date and owner from paths."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.support import collect_sorted_rows, write_archive
from varve.model.feeds import ADDRESSES, COMPETITIONS
from varve.operators.shape import MissingColumnsError
from varve.sources.archive import FeedArchive
from varve.sources.landing import LandingZone

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def landing(spark, tmp_path):
    """Return a landing zone whose root path has a date, a space and a letter needing URL encoding."""
    return LandingZone(spark, str(tmp_path / "1999-01-01" / "lånd ing"))


@pytest.fixture
def ids(spark):
    return lambda *address_ids: spark.createDataFrame(
        [(n,) for n in address_ids], "address_id bigint"
    )


def test_rerun_overwrites_only_matching_date_and_owner(landing, ids):
    landing.export(ADDRESSES, ids(1, 2), MONDAY, "members")
    landing.export(ADDRESSES, ids(3), MONDAY, "clubs")
    landing.export(ADDRESSES, ids(4), TUESDAY)
    landing.export(ADDRESSES, ids(5), MONDAY, "members")
    landing.export(ADDRESSES, ids(), TUESDAY)
    columns = (
        "address_id",
        "drop_date",
        "drop_owner",
        landing.source_folder(ADDRESSES),
    )
    assert collect_sorted_rows(landing.read(ADDRESSES), *columns) == [
        (3, MONDAY, "clubs", "addresses/2025-03-03/clubs"),
        (4, TUESDAY, None, "addresses/2025-03-04"),
        (5, MONDAY, "members", "addresses/2025-03-03/members"),
    ]


def test_export_without_owner_does_not_overwrite_owner_folders(landing, ids):
    landing.export(ADDRESSES, ids(1), MONDAY, "clubs")
    with pytest.raises(FileExistsError, match="clubs"):
        landing.export(ADDRESSES, ids(2), MONDAY)
    assert collect_sorted_rows(landing.read(ADDRESSES), "address_id") == [(1,)]


def test_exports_multiple_drops_in_one_call(landing, ids):
    def make_drops_df(*address_ids):
        return ids(*address_ids).withColumn(
            "drop_date", expr("make_date(2025, 3, address_id % 10)")
        )

    landing.export_drops(ADDRESSES, make_drops_df(1, 2, 12))
    landing.export_drops(ADDRESSES, make_drops_df(22, 23))
    assert collect_sorted_rows(landing.read(ADDRESSES), "address_id") == [
        (1,),
        (22,),
        (23,),
    ]


def test_deliver_appends_and_creates_no_folder_for_unknown_owners(
    spark, landing, tmp_path
):
    rows = [
        {"address_id": 1, "drop_owner": "clubs"},
        {"address_id": 2, "drop_owner": "../up"},
    ]
    delivery_df = FeedArchive(
        spark, write_archive(tmp_path / "data", addresses=rows)
    ).rows(ADDRESSES)
    landing.deliver(ADDRESSES, delivery_df)
    landing.deliver(ADDRESSES, delivery_df)
    assert collect_sorted_rows(
        landing.read(ADDRESSES).groupBy(landing.source_folder(ADDRESSES)).count()
    ) == [
        ("addresses/2024-12-31", 2),
        ("addresses/2024-12-31/clubs", 2),
    ]
    parquet_file = next(Path(landing.root, "addresses").rglob("*.parquet"))
    assert not {"drop_date", "drop_owner"} & set(
        spark.read.parquet(str(parquet_file)).columns
    )


def test_drifted_schemas_are_unioned_by_name(spark, landing):
    old_df = spark.sql(
        "SELECT 1 AS competition_id, 'Old' AS name, DATE '2025-01-02' AS created_at"
    )
    new_df = spark.sql(
        "SELECT 'x' AS note, 9L AS capacity, 'New' AS competition_name, 2L AS competition_id"
    )
    landing.export(COMPETITIONS, old_df, MONDAY)
    landing.export(COMPETITIONS, new_df, TUESDAY)
    unioned_df = landing.read_drifted(COMPETITIONS)
    assert unioned_df.dtypes == list(COMPETITIONS.landed_columns.items())
    assert collect_sorted_rows(
        unioned_df, "competition_id", "name", "created_at", "capacity", "drop_date"
    ) == [
        (1, "Old", datetime(2025, 1, 2), None, MONDAY),
        (2, "New", None, 9, TUESDAY),
    ]


def test_rejects_schema_missing_id_and_name(spark, landing):
    landing.export(COMPETITIONS, spark.sql("SELECT 9L AS capacity"), MONDAY)
    with pytest.raises(
        MissingColumnsError, match="competition_id, name or competition_name"
    ):
        landing.read_drifted(COMPETITIONS)


def test_rerun_retains_replaced_files_and_fails_atomically(spark, landing, ids):
    landing.export(ADDRESSES, ids(1), MONDAY)
    landing.export(ADDRESSES, ids(2), MONDAY)
    with pytest.raises(PySparkException):
        landing.export(
            ADDRESSES, ids(3, 0).where("1 / address_id > 0"), MONDAY, even_if_empty=True
        )
    assert collect_sorted_rows(landing.read(ADDRESSES), "address_id") == [(2,)]
    (replaced_dir,) = Path(
        landing.root, "_replaced", "addresses", "2025-03-03"
    ).iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(replaced_dir))) == [(1,)]
