"""Read and write bucketed Parquet folders, which Spark can join on their key without a shuffle.

Spark supports bucketing only through its catalog, so each folder is registered as a uniquely named
external table just long enough to write it or plan a read. Dropping an external table does not
delete its files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from varve.files import COMPRESSION

BUCKETS_SETTING = "spark.varve.snapshotBuckets"


def configured_buckets(spark: SparkSession) -> int:
    """Return the configured bucket count for table snapshots, or 0 if bucketing is disabled."""
    return int(spark.conf.get(BUCKETS_SETTING, "0"))


def write_bucketed(
    df: DataFrame, folder: str, key: Sequence[str], n_buckets: int
) -> None:
    """Write one sorted file per bucket into an empty folder."""
    writer = (
        df.repartition(n_buckets, *key).write.bucketBy(n_buckets, *key).sortBy(*key)
    )
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=folder, compression=COMPRESSION)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({', '.join(key)}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"varve_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
