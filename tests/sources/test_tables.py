"""Table commits are atomic and idempotent per tag."""

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    count_shuffled_rows,
)
from varve.sources import tables
from varve.sources.buckets import BUCKETS_SETTING
from varve.sources.tables import ConcurrentWriteError, InvalidKeysError, KeyedTable
from varve.streaming.batches import process_available_batches


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "value string, key int")


@pytest.fixture
def table(lake, pairs):
    keyed_table = lake.table("test", "pairs", ["key"])
    keyed_table.upsert(pairs(("a", 1), ("b", 2)))
    return keyed_table


def test_upsert_replaces_matched_rows_and_inserts_new_rows(spark, table, pairs):
    before_df = table.read()
    table.upsert(pairs((None, 2), ("c", 3)))
    table.upsert(pairs(("d", 3)))
    reopened = KeyedTable(spark, table.folder, ["key"])
    assert collect_sorted_rows(reopened.read()) == [(None, 2), ("a", 1), ("d", 3)]
    assert collect_sorted_rows(before_df) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("key", [5, None])
def test_upsert_rejects_duplicate_and_null_keys(table, pairs, key):
    with pytest.raises(InvalidKeysError):
        table.upsert(pairs(("x", 5), ("y", key)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_failed_write_is_not_committed_and_can_be_retried(table, pairs):
    df = pairs(("x", 1), ("y", 0))
    with pytest.raises(PySparkException):
        table.upsert(df.where("1 / key > 0"), "night")
    assert len(table.commits()) == 1
    table.upsert(df, "night")
    assert collect_sorted_rows(table.read()) == [("b", 2), ("x", 1), ("y", 0)]


def test_conflicting_concurrent_write_is_rejected(spark, table, pairs, monkeypatch):
    concurrent_writer = KeyedTable(spark, table.folder, ["key"])
    monkeypatch.setattr(
        table,
        "_refuse_invalid_keys",
        lambda _: concurrent_writer.upsert(pairs(("won", 1))),
    )
    with pytest.raises(ConcurrentWriteError):
        table.upsert(pairs(("lost", 1)))
    assert collect_sorted_rows(table.read()) == [("b", 2), ("won", 1)]


def test_duplicate_tag_returns_original_write(table, pairs):
    table.upsert(pairs(("first", 1)), "2025-03-03")
    assert collect_sorted_rows(table.upsert(pairs(("second", 1)), "2025-03-03")) == [
        ("first", 1)
    ]
    assert collect_sorted_rows(table.read()) == [("b", 2), ("first", 1)]


def test_replace_groups_overwrites_all_rows_for_key(table, pairs):
    table.replace_groups(pairs(("x", 1), ("y", 1), ("z", 1)))
    table.replace_groups(pairs(("v", 1), ("w", 1)))
    assert collect_sorted_rows(table.read()) == [("b", 2), ("v", 1), ("w", 1)]


def test_upsert_evolves_schema_with_new_column(table, pairs):
    table.upsert(pairs(("c", 3)).selectExpr("*", "true AS extra"))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, None),
        ("b", 2, None),
        ("c", 3, True),
    ]


def test_merging_change_sets_preserves_tags(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 1)
    table.upsert(pairs(("c", 1)), "one")
    table.upsert(pairs(("d", 1)), "two")
    table.upsert(pairs(("c", 1)), "one")
    assert [commit.kind for commit in table.live_commits()] == [
        tables.SNAPSHOT,
        tables.FOLDED,
    ]
    assert collect_sorted_rows(table.read()) == [("b", 2), ("d", 1)]


def test_compaction_runs_only_above_change_ratio_threshold(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "MIN_COMPACTION_BYTES", 0)
    table = lake.table("test", "numbers", ["id"])
    for n_rows, n_live_commits in ((20_000, 1), (10, 2), (10_000, 1)):
        table.upsert(
            spark.range(n_rows, numPartitions=1).selectExpr("id", f"{n_rows} AS value")
        )
        table.compact_if_due()
        assert len(table.live_commits()) == n_live_commits
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (10_000, 10_000),
        (20_000, 10_000),
    ]


def test_sparse_key_lookup_scans_small_fraction_of_table(spark, lake):
    table = lake.table("test", "numbers", ["id"])
    table.overwrite(spark.range(-1_000_000, 1_000_000).repartition(2, "id"))
    keys_df = spark.createDataFrame(
        [(-900_000,), (5,), (None,), (950_000,)], "id bigint"
    )
    matched_df = table.read_keys_of(keys_df)
    assert count_scanned_rows(matched_df) < 200_000
    assert collect_sorted_rows(matched_df) == [(-900_000,), (5,), (950_000,)]


def test_sparse_key_lookup_finds_all_keys_when_range_limit_is_exceeded(spark, lake):
    keys = [
        (sign * (2**power - 1),) for power in range(1, 64) for sign in (-1, 1)
    ] + [(-(2**63),)]
    table = lake.table("test", "numbers", ["id"])
    upserted_df = table.upsert(spark.createDataFrame(keys, "id bigint"))
    assert collect_sorted_rows(table.read_keys_of(upserted_df)) == sorted(keys)


def test_table_can_be_read_with_plain_sql(spark, table, pairs):
    table.upsert(pairs(("c", 2), ("d", 3)).selectExpr("*", "true AS extra"))
    table.upsert(pairs(("e", 3)))
    sql_df = spark.newSession().sql(table.as_sql())
    assert sql_df.dtypes == table.read().dtypes
    assert collect_sorted_rows(sql_df) == [
        ("a", 1, None),
        ("c", 2, True),
        ("e", 3, None),
    ]


def test_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        lake.table("test", "missing", ["key"]).read()


def test_append_only_table_streams_each_write_exactly_once(lake, pairs):
    source = lake.log("test", "source")
    sink = lake.log("test", "copy")
    for row in [("a", 1), ("b", 1)]:
        source.append(pairs(row))
        process_available_batches(
            source.stream(), lake.checkpoint("test", "copy"), sink.append
        )
    assert collect_sorted_rows(sink.read()) == [("a", 1), ("b", 1)]


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_snapshot_is_not_shuffled(spark, lake, pairs, configure):
    configure({BUCKETS_SETTING: "8"})
    table = lake.table("test", "bucketed", ["key"])
    table.upsert(pairs(*((str(n), n) for n in range(50))))
    table.upsert(pairs(("changed", 1), ("new", 50)))
    table.upsert(pairs(("changed", 2)))
    configure({BUCKETS_SETTING: "0"})

    reopened = KeyedTable(spark, table.folder, ["key"])
    subset_df = reopened.read_keys_of(pairs(("", 1), ("", 3)))
    assert collect_sorted_rows(subset_df, "key", "value") == [(1, "changed"), (3, "3")]
    assert len(collect_sorted_rows(reopened.read())) == 51
    assert (
        count_shuffled_rows(subset_df) < 20
        and count_shuffled_rows(reopened.read()) < 20
    )


def test_empty_bucketed_table_preserves_columns(spark, lake, pairs, configure):
    configure({BUCKETS_SETTING: "8"})
    table = lake.table("test", "bucketed", ["key"])
    table.overwrite(pairs())
    assert KeyedTable(spark, table.folder, ["key"]).read().columns == ["value", "key"]


def test_small_table_read_avoids_shuffle_and_per_commit_scans(table, pairs):
    for value in "cdefg":
        table.upsert(pairs((value, 2)))
    counts_df = table.read().groupBy("value").count()
    assert count_shuffled_rows(counts_df) == 0
    assert get_physical_plan(table.read()).count("FileScan") == 3
    assert collect_sorted_rows(counts_df) == [("a", 1), ("g", 1)]


@pytest.mark.usefixtures("as_if_large")
def test_snapshot_is_not_shuffled_when_changes_exceed_broadcast_threshold(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "FEW_CHANGES_BYTES", 0)
    monkeypatch.setattr(tables, "FEW_KEYS", 0)
    table = lake.table("test", "numbers", ["id"])
    table.upsert(spark.range(20_000).selectExpr("id", "'old' AS value"))
    table.upsert(
        spark.range(0, 30_000, 100).selectExpr("int(id) AS id", "'new' AS value")
    )
    full_df = table.read()
    subset_df = table.read_keys_of(spark.range(0, 20_000, 50))
    assert count_shuffled_rows(full_df) < 2000 and count_shuffled_rows(subset_df) < 4000
    assert collect_sorted_rows(full_df.groupBy("value").count()) == [
        ("new", 300),
        ("old", 19_800),
    ]
    assert collect_sorted_rows(subset_df.groupBy("value").count()) == [
        ("new", 200),
        ("old", 200),
    ]
