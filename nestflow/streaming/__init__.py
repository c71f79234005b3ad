"""Structured Streaming delivery and the stream jobs built on it."""

from nestflow.streaming.deliver import (
    AVAILABLE_NOW,
    await_completion,
    deliver,
    drain,
    every,
    start_console,
    stop_after_batches,
)
from nestflow.sinks.upserts import batch_writer, compact, read_resolved, write_batch

__all__ = [
    "AVAILABLE_NOW",
    "await_completion",
    "batch_writer",
    "compact",
    "deliver",
    "drain",
    "every",
    "read_resolved",
    "start_console",
    "stop_after_batches",
    "write_batch",
]
