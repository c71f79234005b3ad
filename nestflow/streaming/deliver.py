"""Micro-batch delivery: run batch writers on every micro-batch of a stream.

Progress is checkpointed, so a restarted query resumes after the last committed batch;
a batch that was running when the query stopped is delivered again with the same batch
id. Writers that append are therefore at-least-once; writers keyed on the batch id (see
:mod:`nestflow.sinks.upserts`) make a redelivery replace, not repeat, its rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]

#: Process everything available now, in as many micro-batches as the source limits allow, then stop.
AVAILABLE_NOW = {"availableNow": True}


def every(interval: str) -> dict:
    """A processing-time trigger: start a micro-batch every ``interval`` (e.g. '2 seconds')."""
    return {"processingTime": interval}


def _batch_handler(writers: Sequence[BatchWriter], skip_empty: bool) -> BatchWriter:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        if len(writers) == 1:
            writers[0](batch, batch_id)
            return
        # several writers read the same batch: compute it once
        batch.persist()
        try:
            for write in writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()

    return handle


def deliver(
    sdf: DataFrame,
    writers: BatchWriter | Sequence[BatchWriter],
    checkpoint: str,
    trigger: dict | None = None,
    skip_empty: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``writers`` in order.

    ``skip_empty`` leaves the sinks untouched for batches without rows. ``trigger`` is a
    keyword dict for ``DataStreamWriter.trigger`` (Spark's default starts each batch as soon
    as the previous one ends). Returns the running query.
    """
    writers = [writers] if callable(writers) else list(writers)
    writer = sdf.writeStream.foreachBatch(_batch_handler(writers, skip_empty)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_console(sdf: DataFrame, checkpoint: str, trigger: dict | None = None, num_rows: int = 20,
                  truncate: bool = False) -> StreamingQuery:
    """Print each micro-batch to the console in append mode (the first ``num_rows`` rows)."""
    writer = (
        sdf.writeStream.format("console").outputMode("append").option("checkpointLocation", checkpoint)
        .option("numRows", num_rows).option("truncate", truncate)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def await_completion(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish; re-raise its error."""
    finished = query.awaitTermination(timeout) if timeout else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Process everything currently available, then stop the query (for processing-time triggers)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def stop_after_batches(query: StreamingQuery, batches: int, timeout: float = 300.0, poll: float = 0.2) -> int:
    """Stop a running query once it has completed at least ``batches`` micro-batches.

    Returns the number of batches it reported complete. A batch in flight at the stop is
    redelivered when the query restarts from its checkpoint.
    """
    deadline = time.monotonic() + timeout
    done, seen = 0, set()
    while time.monotonic() < deadline:
        progress = query.recentProgress  # the last updates only, so batches are remembered here
        seen |= {p["batchId"] for p in progress if p.get("numInputRows", 0) > 0}
        done = len(seen)
        # an empty trigger after data means the source has nothing more to give
        exhausted = done > 0 and progress[-1].get("numInputRows", 0) == 0
        if done >= batches or exhausted or not query.isActive:
            break
        time.sleep(poll)
    query.stop()
    return done
