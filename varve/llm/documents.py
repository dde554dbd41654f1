"""Shared helpers for operators that process document tables.

A document table has an integer `doc_id` and a `text` column. Operators select these into a
separate DataFrame to avoid name collisions with other input columns. Decisions are joined back on
the id and a hash of the text, so different texts with a null or shared id each get their own
decision, while duplicate rows get the same one.

Every operator processes texts without truncation and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from varve.llm.bloom import bloom_might_contain
from varve.llm.sharing import store
from varve.operators.joins import lookup_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text_hash`, a non-null `text` and any named `extra_columns`."""
    return docs.select(
        col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        sanitise_text("text").alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def sanitise_text(column_name: str) -> Column:
    """Cast a column to string, converting null to an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def text_hash() -> Column:
    return xxhash64(col("text").cast("string"))


def in_fold(folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the id string modulo `folds` equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each document, packed into the struct column `row`, to its decision.

    `decisions` must have at most one row per `doc_id` and `text_hash`.
    """
    keyed_decisions = decisions.withColumn("key", _key(col("text_hash"))).drop(
        "doc_id", "text_hash"
    )
    return lookup_join(_pack_rows(docs), keyed_decisions, "key").drop("key")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose (`doc_id`, `text_hash`) is not in `rejected`."""
    rejected_keys = store(rejected.select(_key(col("text_hash"))).distinct())
    return bloom_anti_join(_pack_rows(docs), rejected_keys, "key").select("row.*")


def bloom_anti_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Anti-join with materialised `keys`, using a Bloom filter to shuffle only possible matches."""
    might_match = bloom_might_contain(keys, on)
    false_positives = lookup_join(df.where(might_match), keys, on, how="left_anti")
    return df.where(~might_match).unionByName(false_positives)


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), _key(text_hash()))


def _key(hash_column: Column) -> Column:
    """Build a null-safe join key: structs match in a join even when their fields are null."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), hash_column.alias("hash")
    ).alias("key")
