"""Process a stream's available data in tagged micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame

from varve.operators.shape import conform_to_schema
from varve.session import scratch_scope

BatchHandler = Callable[[DataFrame, str], object]


def process_available_batches(
    stream: DataFrame, checkpoint: str, handler: BatchHandler
) -> None:
    """Call `handler(batch, tag)` for each micro-batch available since the checkpoint, then stop.

    An interrupted batch is replayed with the same rows and tag, so a handler that tags its writes
    applies each batch exactly once. The tag includes the checkpoint's query ID, so batches from a
    new checkpoint are not mistaken for ones already committed.
    Any data the handler materializes is cleaned up when it returns.
    """
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, f"batch-{batch_id}-{query_id.result()}")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, for creating tables before data arrives."""
    return conform_to_schema(stream.sparkSession.range(0), dict(stream.dtypes))
