"""Tests that Python workers receive small Arrow batches and release memory when finished."""

from unittest.mock import patch

import pyarrow as pa

from varve.llm.sharing import BATCH_SIZE_SETTING, store
from varve.llm.text import split_batches


def test_store_limits_arrow_batch_size(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n_rows": [batch.num_rows], "n_bytes": [batch.nbytes]}
            )

    original_batch_size = spark.conf.get(BATCH_SIZE_SETTING)
    texts = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    batch_stats = store(
        texts.mapInArrow(measure_batches, "n_rows bigint, n_bytes bigint")
    ).collect()
    assert sum(stats.n_rows for stats in batch_stats) == 2000
    assert max(stats.n_bytes for stats in batch_stats) < 5 << 20
    assert spark.conf.get(BATCH_SIZE_SETTING) == original_batch_size


def test_releases_memory_once_after_last_chunk():
    with patch("varve.llm.text.release_memory") as mock_release:
        chunks = split_batches(
            [pa.record_batch({"text": ["one", "two", "three"]})], size=1
        )
        assert [mock_release.call_count for _ in chunks] == [0, 0, 0]
    assert mock_release.call_count == 1
