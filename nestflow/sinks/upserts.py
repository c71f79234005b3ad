"""Idempotent keyed upserts (merges) of batches or micro-batches into a Parquet table.

Parquet files cannot be updated in place, and rewriting a whole table on every
micro-batch costs time proportional to the table. Instead every batch writes its rows,
already reduced to one per key, into its own ``batch_id=N`` partition with a dynamic
partition overwrite: a batch redelivered after a restart replaces exactly its own
partition, so no row is doubled. Reading the table resolves each key to its winning row
(an aggregate that Spark reduces on the map side). :func:`compact` rewrites the resolved
table into a new folder when the batch partitions pile up.
"""

from __future__ import annotations

import secrets
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.latest import latest_per_key

BATCH = "batch_id"
#: The batch that holds compacted rows. Streams count from 0, so none can replace it.
COMPACTED = -1


def new_batch_id() -> int:
    """An id for a batch run outside a stream: milliseconds since the epoch, so later runs
    sort after earlier ones, and 20 random bits, so runs in the same millisecond differ."""
    return time.time_ns() // 1_000_000 << 20 | secrets.randbits(20)


def write_batch(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str] | None = None,
                order_by: Sequence[Column | str] = ()) -> None:
    """Write one micro-batch into its own partition of the upsert table at ``path``.

    With ``keys`` the batch is first reduced to its winning row per key under ``order_by``,
    so each batch stores at most one row per key.
    """
    rows = batch
    if keys:
        rows = latest_per_key(batch, keys, order_by)
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def batch_writer(path: str, keys: Sequence[str] | None = None, order_by: Sequence[Column | str] = ()):
    """A ``foreachBatch`` writer that upserts into the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path, keys, order_by)

    return write


def read_resolved(spark: SparkSession, path: str, keys: Sequence[str], order_by: Sequence[Column | str] = ()) -> DataFrame:
    """The upsert table with one row per key: greatest ``order_by``, then the latest batch."""
    return resolve(spark.read.parquet(path), keys, order_by)


def resolve(stored: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()) -> DataFrame:
    """One row per key of stored batches: greatest ``order_by``, then the latest batch."""
    return latest_per_key(stored, keys, [*order_by, F.col(BATCH)]).drop(BATCH)


def compact(spark: SparkSession, path: str, target: str, keys: Sequence[str], order_by: Sequence[Column | str] = ()) -> None:
    """Write the resolved table to ``target`` as one batch, for faster reads."""
    resolved = read_resolved(spark, path, keys, order_by)
    resolved.withColumn(BATCH, F.lit(COMPACTED).cast("long")).write.mode("errorifexists").partitionBy(BATCH).parquet(target)
