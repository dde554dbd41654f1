"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from varve.files import HadoopFileSystem

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12
SINGLE_PARTITION_MAX_BYTES = 1 << 20

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

PLANNING_SETTINGS = {
    # Keep plan descriptions short, since Spark regenerates them after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Listing a few months of date folders is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

SETTINGS = {
    **PLANNING_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join to sort-merge join when AQE finds every partition small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share compiled code across the hundreds of plans and many streams in a nightly run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("varve").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def light_planning(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `PLANNING_SETTINGS` that are not already set on the session."""
    with ExitStack() as stack:
        for name, value in PLANNING_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield


def coalesce_if_small(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Coalesce `rows` to one partition if the source file size, `n_bytes`, is small enough.

    Aggregations, windows and joins then need no shuffle, and therefore no extra job. Has no
    effect if the session disables adaptive partition coalescing.
    """
    if n_bytes > SINGLE_PARTITION_MAX_BYTES:
        return rows
    enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
        == "true"
    )
    return rows.coalesce(1) if enabled else rows


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder shared by all executors, deleted no later than application exit."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return HadoopFileSystem(spark, shared_dir).temporary_folder(
        shared_dir, _scratch_scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the block."""
    with ExitStack() as stack:
        stack.callback(_scratch_scope.reset, _scratch_scope.set(stack))
        yield


def materialize(rows: DataFrame, gather: bool = False) -> DataFrame:
    """Compute `rows` once by writing them to shared scratch storage and reading them back.

    The result survives executor loss and has a truncated lineage. It also gives the planner
    accurate size statistics, so a small result is broadcast and a large one is not. If `gather`
    is true, `coalesce_if_small` is applied to the result.
    """
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(folder)
    materialized = spark.read.schema(rows.schema).parquet(folder)
    return (
        coalesce_if_small(materialized, HadoopFileSystem(spark, folder).size(folder))
        if gather
        else materialized
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Apply `func` to independent items concurrently, raising the first failure in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
