"""Tests for scratch storage and concurrent jobs."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from varve.files import HadoopFileSystem
from varve.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    create_scratch_folder,
    scratch_scope,
)


def test_materialized_rows_are_stable_and_stored_in_checkpoint_dir(spark):
    df = materialize(spark.range(20).select(expr("uuid()").alias("token")))
    assert sorted(df.collect()) == sorted(df.repartition(3).collect())
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = materialize(outer_df).inputFiles()[0]
        assert HadoopFileSystem(spark, file).exists(file)
    assert not HadoopFileSystem(spark, file).exists(file)
    assert materialize(outer_df).count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
