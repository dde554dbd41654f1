"""Utilities for materializing intermediate DataFrames and broadcasting fitted models."""

from __future__ import annotations

import pickle
from contextlib import ExitStack

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from varve.session import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 1 << 22


def store(rows: DataFrame, small_batches: bool = True) -> DataFrame:
    """Materialize a DataFrame and immediately clean up its upstream shuffle files.

    `small_batches` limits the size of the Arrow batches sent to Python workers, since several
    copies of each batch are held off-heap.
    """
    conf = rows.sparkSession.conf
    overrides = {SHUFFLE_CLEANUP_SETTING: "true"}
    if small_batches:
        overrides[BATCH_SIZE_SETTING] = str(SMALL_BATCH_BYTES)
    with ExitStack() as stack:
        for key, value in overrides.items():
            if (previous := conf.get(key)) != value:
                conf.set(key, value)
                stack.callback(conf.set, key, previous)
        return materialize(rows)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
