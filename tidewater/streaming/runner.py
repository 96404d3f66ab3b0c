"""Running a Structured Streaming query to completion and writing micro-batches
so that a replayed batch replaces its own output instead of adding to it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, however long that takes.

    With ``timeout_s`` a query that is not done by then is stopped and a
    ``TimeoutError`` raised, so a partial result never passes for a whole one.
    Raises the query's own error if it failed."""
    try:
        drained = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    finally:
        if query.isActive:
            query.stop()
    err = query.exception()
    if err is not None:
        raise err
    if not drained:
        raise TimeoutError(f"the stream did not drain its input within {timeout_s} seconds")


def run_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Write a stream to a file sink.  The sink's commit log makes each
    micro-batch appear exactly once to readers of ``path``, across restarts."""
    writer = stream.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    query = writer.start(path)
    if available_now:
        finish(query, timeout_s)
    return query


def write_batch(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet", extra_partitions: list[str] | None = None, **options) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing what an earlier
    attempt of the same batch wrote, so a replay after a failure adds nothing."""
    parts = (extra_partitions or []) + ["batch_id"]
    writer = (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .format(fmt)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` for every micro-batch, with progress checkpointed."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "3 seconds")
    query = writer.start()
    if available_now:
        finish(query, timeout_s)
    return query
