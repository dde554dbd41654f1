"""Helpers for building small feeds and for comparing rows."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from varve.expected import expand_macros
from varve.model.calendar import SEED_DATE
from varve.model.feeds import DELIVERED_FEEDS, Feed

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def build_feed_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    """Build a feed's Arrow table. Rows default to the seed drop, in input order and on time."""
    records = []
    for position, row in enumerate(rows, 1):
        assert set(row) <= set(feed.landed_columns)
        drop_date: date = row.get("drop_date", SEED_DATE)
        landed_at = datetime.combine(drop_date, time(23))
        records.append(
            {
                "drop_date": drop_date,
                "drop_row": position,
                "landed_at": landed_at,
                **row,
            }
        )
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in feed.landed_columns.items()
    )
    return pa.Table.from_pylist(records, schema)


def write_archive(folder: Path, **rows: Sequence[dict]) -> str:
    """Write an archive from rows keyed by feed name. Omitted feeds are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(rows) <= {feed.name for feed in DELIVERED_FEEDS}
    for feed in DELIVERED_FEEDS:
        pq.write_table(
            build_feed_table(feed, rows.get(feed.name, ())),
            folder / f"{feed.name}.parquet",
        )
    return str(folder)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn


def read_current_records(data_dir: str, feed: Feed) -> list[SimpleNamespace]:
    """Read a feed's current records with DuckDB, for brute-force reference implementations."""
    cursor = create_duckdb_connection(data_dir).execute(
        expand_macros(f"SELECT * FROM current_{feed.name}")
    )
    names = [name for name, *_ in cursor.description]
    return [SimpleNamespace(**dict(zip(names, row))) for row in cursor.fetchall()]


def md5_uniform(*parts: object) -> float:
    """Compute the deterministic uniform value in [0, 1) for a seed and key, without Spark."""
    return (
        int(hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()[:8], 16) / 2**32
    )


def collect_sorted_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with nulls first."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB query's column names, column order, types and rows."""
    conn = create_duckdb_connection(data_dir)
    sql_schema = conn.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(map(tuple, df.collect()), conn.execute(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once `df` has been collected, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows read from Parquet files."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's shuffle write bytes."""
    context = spark.sparkContext._jsc.sc()
    job_group = uuid4().hex
    stage_bytes = []

    def run_marker_stage() -> int:
        spark.sparkContext.setJobGroup(job_group, "")
        spark.range(1).collect()
        context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
        )

    first_stage_id = run_marker_stage()
    yield stage_bytes
    for stage_id in range(first_stage_id, run_marker_stage()):
        if context.statusTracker().getStageInfo(stage_id).isDefined():
            stage_bytes.append(
                context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )


def _sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        children = (node.children().apply(n) for n in range(node.children().size()))
        return value + sum(map(sum_subtree, children))

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def list_parquet_files(folder: str) -> set[Path]:
    """List non-hidden Parquet files, to detect whether any were written or replaced."""
    files = (path.relative_to(folder) for path in Path(folder).rglob("*.parquet"))
    return {
        path for path in files if not any(part.startswith("_") for part in path.parts)
    }


@contextmanager
def stopped_at(owner: object, method: str) -> Iterator[None]:
    """Simulate a crash by patching `method` on `owner` to raise, and expect the block to fail."""
    with patch.object(owner, method, side_effect=RuntimeError("stopped by the test")):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, value)
        if isinstance(value, list):
            return (1, [sort_key(element) for element in value])
        return (0,) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
