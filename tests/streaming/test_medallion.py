"""Bronze, silver and gold layers across batches, restarts and invalid rows. All names are synthetic."""

import os
from dataclasses import replace
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    collect_sorted_rows,
    count_scanned_rows,
    create_duckdb_connection,
    stopped_at,
    write_archive,
)
from varve.expected import expand_macros, expected_sql
from varve.model.entities import (
    ADDRESS,
    COMPETITION,
    ENTITIES,
    MEMBER,
    MEMBERSHIP,
    RESULT,
)
from varve.model.feeds import ADDRESSES, COMPETITIONS, MEMBERS, RESULTS
from varve.operators.shape import conform_to_schema
from varve.plans import layers as single
from varve.plans.medallion import (
    DEFAULT_CLOCK,
    ENTITY_FEEDS,
    Medallion,
    bronze_ingest_columns,
    refresh,
)
from varve.plans.views import publish_gold, register_views
from varve.sources.archive import FeedArchive
from varve.sources.buckets import BUCKETS_SETTING
from varve.sources.lakehouse import Lakehouse
from varve.sources.replay import replay
from varve.streaming.gold import GoldTable
from varve.streaming.silver import transform_to_silver

VERSION_COLUMNS = ("MEM_Member_Id", "__START_AT", "__END_AT", "MEM_LastName_Name")


def january(day):
    return date(2025, 1, day)


def make_member_row(member_id, last_name, day, row=1):
    return {
        "member_id": member_id,
        "last_name": last_name,
        "drop_date": january(day),
        "drop_row": row,
    }


@pytest.fixture
def land(spark, lake, tmp_path):
    """Provide a helper that lands rows for an entity, refreshes it and returns its layers."""
    delivery_counter = count()

    def land_and_refresh(entity, *rows):
        archive_dir = write_archive(
            tmp_path / f"delivery{next(delivery_counter)}", **{entity.name: rows}
        )
        lake.landing.deliver(
            entity.feed, FeedArchive(spark, archive_dir).rows(entity.feed)
        )
        refresh(lake, DEFAULT_CLOCK, [entity])
        return Medallion(lake, entity)

    return land_and_refresh


def test_late_drop_splits_scd2_version_and_rewrites_only_affected_key(land):
    land(
        MEMBER,
        make_member_row(1, "A", 1),
        make_member_row(1, " A ", 5),
        make_member_row(2, "", 1),
    )
    layers = land(MEMBER, make_member_row(1, "B", 3))
    assert collect_sorted_rows(layers.silver.read(), *VERSION_COLUMNS) == [
        (1, january(1), january(3), "A"),
        (1, january(3), january(5), "B"),
        (1, january(5), None, "A"),
        (2, january(1), None, None),
    ]
    assert collect_sorted_rows(layers.gold.read(), "member_id", "last_name") == [
        (1, "A"),
        (2, None),
    ]
    assert (
        layers.silver.table.read_commits(layers.silver.table.commits()[-1]).count() == 3
    )


def test_gold_keeps_highest_drop_row_within_same_drop(land):
    land(MEMBER, make_member_row(1, "first", 1, row=5))
    land(MEMBER, make_member_row(1, "last", 1, row=9))
    layers = land(MEMBER, make_member_row(1, "between", 1, row=7))
    assert collect_sorted_rows(layers.bronze.read(), "last_name") == [("first",)]
    assert collect_sorted_rows(layers.gold.read(), "last_name") == [("last",)]
    assert collect_sorted_rows(layers.row_counts()) == [(3, 1, 0, 1, 1)]


def test_unversioned_keys_are_deduplicated_including_nulls(land):
    land(ADDRESS, {"address_id": 1, "country": "first"}, {"address_id": None})
    layers = land(
        ADDRESS, {"address_id": 1, "country": "second", "drop_date": january(9)}, {}
    )
    assert collect_sorted_rows(layers.bronze.read(), "address_id", "_warnings") == [
        (None, "address_id not null"),
        (1, None),
    ]
    assert collect_sorted_rows(layers.gold.read(), "country") == [("first",)]


def test_null_keys_are_quarantined_once_per_drop(land):
    land(MEMBERSHIP, {"membership_id": 1}, {"membership_id": None})
    layers = land(MEMBERSHIP, {"membership_id": None, "drop_row": 99})
    assert collect_sorted_rows(layers.silver.quarantine.read(), "broken_rules") == [
        ("membership_id not null",)
    ]
    assert collect_sorted_rows(layers.row_counts()) == [(3, 2, 1, 1, 1)]


def test_null_key_in_silver_aborts_entire_batch(land):
    layers = land(MEMBER, make_member_row(1, "A", 1))
    with pytest.raises(PySparkException, match="member_id not null"):
        land(MEMBER, make_member_row(2, "B", 2), make_member_row(None, "C", 2))
    assert collect_sorted_rows(layers.silver.read(), "MEM_Member_Id") == [(1,)]


def test_late_file_is_ingested_regardless_of_modification_time(spark, land, lake):
    land(MEMBER, make_member_row(1, "A", 9))
    lake.landing.export(MEMBERS, spark.sql("SELECT 2L AS member_id"), january(1))
    for file in Path(lake.landing.folder(MEMBERS, january(1))).iterdir():
        os.utime(file, (0, datetime(2020, 1, 1).timestamp()))
    assert collect_sorted_rows(land(MEMBER).gold.read(), "member_id") == [(1,), (2,)]


def test_refresh_without_new_files_writes_nothing(land, lake):
    land(MEMBER, make_member_row(1, "A", 1))
    files_before = list_parquet_files(lake.root)
    refresh(Lakehouse(lake.spark, lake.root), DEFAULT_CLOCK, [MEMBER])
    assert list_parquet_files(lake.root) == files_before


def test_refresh_creates_empty_tables_before_data_lands(land, lake):
    refresh(lake, DEFAULT_CLOCK, [MEMBER])
    assert collect_sorted_rows(Medallion(lake, MEMBER).row_counts()) == [
        (0, 0, 0, 0, 0)
    ]
    assert land(MEMBER, make_member_row(1, "A", 1)).gold.read().count() == 1


def test_corrected_export_propagates_to_gold(spark, lake):
    for name in ("typo", "fixed"):
        lake.landing.export(
            MEMBERS,
            spark.sql(f"SELECT 1L AS member_id, '{name}' AS last_name"),
            january(1),
        )
        refresh(lake, DEFAULT_CLOCK, [MEMBER])
    assert collect_sorted_rows(Medallion(lake, MEMBER).gold.read(), "last_name") == [
        ("fixed",)
    ]


def test_export_can_be_overwritten_while_its_batch_is_uncommitted(spark, lake):
    lake.landing.export(MEMBERS, spark.sql("SELECT 1L AS member_id"), january(1))
    with stopped_at(Medallion(lake, MEMBER).bronze.log, "_commit"):
        refresh(lake, DEFAULT_CLOCK, [MEMBER])
    lake.landing.export(MEMBERS, spark.sql("SELECT 2L AS member_id"), january(1))
    refresh(lake, DEFAULT_CLOCK, [MEMBER])
    assert collect_sorted_rows(Medallion(lake, MEMBER).gold.read(), "member_id") == [
        (2,)
    ]


def test_silver_lookup_returns_version_as_of_fact_date(spark, land):
    silver = land(MEMBER, make_member_row(1, "A", 2), make_member_row(1, "B", 4)).silver
    facts_df = spark.createDataFrame(
        [(1, january(n)) for n in (1, 3, 4)], "payer bigint, day date"
    )
    joined_df = silver.look_up(facts_df, "payer", "day", "MEM_LastName_Name")
    assert collect_sorted_rows(joined_df) == [
        (1, january(1), None),
        (1, january(3), "A"),
        (1, january(4), "B"),
    ]


def test_layers_can_be_queried_with_sql(spark, land, lake):
    land(MEMBER, make_member_row(1, "A", 1), make_member_row(1, "B", 2))
    assert register_views(lake) == [
        "bronze_members",
        "gold_members",
        "ledger",
        "silver_members",
    ]
    previous_names_sql = """
        SELECT last_name, MEM_LastName_Name
        FROM gold_members JOIN silver_members USING (MEM_Rk) WHERE __END_AT IS NOT NULL
    """
    assert collect_sorted_rows(spark.sql(previous_names_sql)) == [("B", "A")]


def test_each_layer_recovers_from_interruption_without_loss_or_duplicates(
    spark, lake, unruly_dir
):
    archive = FeedArchive(spark, unruly_dir)
    layers = Medallion(lake, MEMBER)
    tables = [layers.bronze.log, layers.silver.table, layers.gold.table]
    for table, _ in zip(tables, replay(archive, lake.landing, [MEMBERS]), strict=True):
        committed_files = list_parquet_files(layers.bronze.log.folder)
        with stopped_at(table, "_commit"):
            refresh(lake, DEFAULT_CLOCK, [MEMBER])
        refresh(Lakehouse(spark, lake.root), DEFAULT_CLOCK, [MEMBER])
        assert committed_files < list_parquet_files(layers.bronze.log.folder)
    assert_matches_sql(
        layers.silver.read(), expected_sql(single.silver_members), unruly_dir
    )
    assert_matches_sql(
        layers.gold.read(), expected_sql(single.gold_members), unruly_dir
    )
    assert layers.row_counts().first().landed_rows == archive.rows(MEMBERS).count()


def test_bucketing_and_compaction_preserve_rows(spark, lake, unruly_dir, configure):
    configure({BUCKETS_SETTING: "4"})
    layers = Medallion(lake, MEMBER)
    for _ in replay(FeedArchive(spark, unruly_dir), lake.landing, [MEMBERS]):
        layers.silver.table.compact()
        refresh(lake, DEFAULT_CLOCK, [MEMBER])
    assert [commit.n_buckets for commit in layers.gold.table.commits()] == [4, 0, 0]
    assert_matches_sql(
        layers.silver.read(), expected_sql(single.silver_members), unruly_dir
    )
    assert_matches_sql(
        layers.gold.read(), expected_sql(single.gold_members), unruly_dir
    )


def test_backlog_can_be_split_into_micro_batches(spark, lake, unruly_dir):
    list(replay(FeedArchive(spark, unruly_dir), lake.landing, [MEMBERS]))
    refresh(lake, DEFAULT_CLOCK, [MEMBER], max_bytes_per_batch=1)
    layers = Medallion(lake, MEMBER)
    assert len(layers.bronze.log.commits()) == 3
    assert_matches_sql(
        layers.silver.read(), expected_sql(single.silver_members), unruly_dir
    )


def test_deduplication_keeps_first_landed_row_regardless_of_batch_size(
    spark, lake, unruly_dir
):
    lake.landing.deliver(RESULTS, FeedArchive(spark, unruly_dir).rows(RESULTS))
    refresh(lake, DEFAULT_CLOCK, [RESULT], max_bytes_per_batch=10_000)
    layers = Medallion(lake, RESULT)
    assert len(layers.bronze.log.commits()) > 3
    assert layers.row_counts().first().landed_rows == lake.landing.read(RESULTS).count()
    gold_df = layers.gold.read().drop(*RESULTS.computed)
    assert_matches_sql(gold_df, expected_sql(single.gold_results), unruly_dir)


def test_small_merges_avoid_full_scans_and_rewrites_of_silver_and_gold(
    spark, lake, configure
):
    def make_members_df(start_id, end_id, day):
        df = spark.range(start_id, end_id).selectExpr(
            "id AS member_id", f"'{day}' AS last_name"
        )
        return conform_to_schema(
            df.withColumn("drop_date", lit(january(day))), MEMBERS.landed_columns
        )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lake.landing.export(MEMBERS, make_members_df(0, 8000, day=1), january(1))
    layers = Medallion(lake, MEMBER)
    layers.refresh(DEFAULT_CLOCK)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    for day in range(2, 14):
        layers.silver.apply(make_members_df(day, day + 2, day), f"day-{day}")
        layers.follow_bronze()

    for table in (layers.silver.table, layers.gold.table):
        assert table.live_commits()[0].number == 1 and len(table.live_commits()) < 5
        assert table.read_commits(*table.commits()[1:]).count() < 200
    expected = [(n, str(min(n, 13)) if 2 <= n <= 14 else "1") for n in range(8000)]
    assert collect_sorted_rows(layers.gold.read(), "member_id", "last_name") == expected
    small_batch_df = transform_to_silver(make_members_df(5000, 5002, day=14), MEMBER)
    assert count_scanned_rows(layers.silver.table.read_keys_of(small_batch_df)) < 2000

    layers.silver.table.compact()
    rebuilt_gold = GoldTable(Lakehouse(spark, f"{lake.root}/other"), MEMBER)
    rebuilt_gold.follow(layers.silver.table)
    assert len(rebuilt_gold.table.commits()) == 1
    assert (
        collect_sorted_rows(rebuilt_gold.read(), "member_id", "last_name") == expected
    )


def test_schema_drift_is_handled_in_one_refresh_and_reported(spark, lake):
    def export_drop(day, select_exprs, *omitted_columns):
        base_df = conform_to_schema(spark.range(1), COMPETITIONS.columns).drop(
            "competition_id", *omitted_columns
        )
        lake.landing.export(
            COMPETITIONS, base_df.selectExpr("*", *select_exprs), january(day)
        )

    export_drop(1, ["1L AS competition_id", "'A' AS name"], "name")
    refresh(lake, DEFAULT_CLOCK, [COMPETITION])
    export_drop(2, ["2 AS competition_id", "'B' AS Name"], "name", "venue")
    export_drop(
        3, ["3L AS competition_id", "'C' AS competition_name", "7 AS note"], "name"
    )
    refresh(lake, DEFAULT_CLOCK, [COMPETITION])
    export_drop(4, ["4L AS competition_id", "'D' AS name"], "name")
    refresh(lake, DEFAULT_CLOCK, [COMPETITION])

    layers = Medallion(Lakehouse(spark, lake.root), COMPETITION)
    assert collect_sorted_rows(layers.gold.read(), "competition_name") == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]
    assert collect_sorted_rows(
        layers.bronze.read().dropna(subset="note"), "name", "note"
    ) == [("C", "7")]
    assert collect_sorted_rows(
        layers.bronze.drift.read(), "column_name", "change", "found"
    ) == [
        ("competition_id", "retyped", "int"),
        ("name", "renamed", "competition_name"),
        ("note", "new", "int"),
        ("venue", "missing", None),
    ]
    export_drop(5, [], "name")
    with pytest.raises(
        PySparkException, match="competition_id, name or competition_name"
    ):
        refresh(lake, DEFAULT_CLOCK, [COMPETITION])


def test_untracked_column_change_updates_gold_without_new_scd2_version(land):
    entity = replace(MEMBER, untracked=("address_id",))
    land(entity, make_member_row(1, "A", 1) | {"address_id": 10})
    layers = land(entity, make_member_row(1, " A", 5) | {"address_id": 20})
    assert collect_sorted_rows(layers.silver.read(), *VERSION_COLUMNS) == [
        (1, january(1), None, "A")
    ]
    assert collect_sorted_rows(layers.gold.read(), "address_id") == [(20,)]
    assert land(entity, make_member_row(1, "B", 3)).silver.read().count() == 3


def test_other_sessions_read_last_published_gold_by_table_name(spark, land, lake):
    def read_published_names():
        return collect_sorted_rows(
            spark.newSession().table("published.members"), "last_name"
        )

    land(MEMBER, make_member_row(1, "A", 1), make_member_row(2, "B", 1))
    publish_gold(lake, "published")
    land(MEMBER, make_member_row(2, "C", 2), make_member_row(3, "D", 2))
    assert read_published_names() == [("A",), ("B",)]
    publish_gold(lake, "published")
    assert read_published_names() == [("A",), ("C",), ("D",)]


def test_gold_matches_source_values_and_parent_keys_for_all_entities(
    spark, lake, small_dir
):
    list(replay(FeedArchive(spark, small_dir), lake.landing, ENTITY_FEEDS, waves=1))
    refresh(lake, DEFAULT_CLOCK)
    gold_rows = {
        entity: Medallion(lake, entity).gold.read().collect() for entity in ENTITIES
    }

    def trim_to_null(value):
        return value.strip(" ") or None if isinstance(value, str) else value

    for entity, rows in gold_rows.items():
        for column, parent in entity.parents.items():
            parent_keys = {None: None} | {
                row[parent.feed.id]: row[0] for row in gold_rows[parent]
            }
            references = [
                (row[column], row[entity.foreign_keys[column]]) for row in rows
            ]
            assert all(
                parent_keys[parent_id] == key
                for parent_id, key in references
                if parent_id in parent_keys
            )
        if entity.feed in ENTITY_FEEDS:
            columns = [
                name for name in entity.silver_names if name in entity.feed.columns
            ]
            source = f"{'current' if entity.feed.versioned else 'first'}_{entity.name}"
            sql = expand_macros(f"SELECT {', '.join(columns)} FROM {source}")
            assert_same_rows(
                ([row[entity.gold_name(name)] for name in columns] for row in rows),
                (
                    list(map(trim_to_null, row))
                    for row in create_duckdb_connection(small_dir)
                    .execute(sql)
                    .fetchall()
                ),
            )


def test_ingest_metadata_is_derived_from_source_folder(spark, unruly_dir):
    source_rows = FeedArchive(spark, unruly_dir).rows(ADDRESSES).collect()
    source_by_drop_row = {row.drop_row: row for row in source_rows}
    ingested_rows = bronze_ingest_columns(spark, unruly_dir).collect()
    assert sorted(row.drop_row for row in ingested_rows) == sorted(
        row.drop_row for row in source_rows
    )
    for address_id, drop_row, folder, ingest_date, ingest_ts in ingested_rows:
        source = source_by_drop_row[drop_row]
        owner_suffix = (
            f"/{source.drop_owner}" if source.drop_owner in ("members", "clubs") else ""
        )
        assert (address_id, folder) == (
            source.address_id,
            f"addresses/{source.drop_date}{owner_suffix}",
        )
        assert ingest_date == ingest_ts.date()
        if source.drop_date < DEFAULT_CLOCK.date():
            delay = ingest_ts - datetime.fromisoformat(f"{source.drop_date} 10:30")
            assert delay.total_seconds() in range(4020)
        else:
            assert ingest_ts == DEFAULT_CLOCK
