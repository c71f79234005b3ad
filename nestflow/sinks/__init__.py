"""Sinks: Parquet folders, database tables, wide-column stores and the console."""

from nestflow.sinks.upserts import batch_writer, compact, read_resolved, write_batch
from nestflow.sinks.writers import (
    CASSANDRA_FORMAT,
    append_table,
    show_batch,
    write_cassandra,
    write_jdbc,
    write_parquet,
)

__all__ = [
    "CASSANDRA_FORMAT",
    "append_table",
    "batch_writer",
    "compact",
    "read_resolved",
    "show_batch",
    "write_batch",
    "write_cassandra",
    "write_jdbc",
    "write_parquet",
]
