"""Lookup joins with a measured broadcast decision, and matched/unmatched splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions._cols import quoted

#: Largest lookup side that is copied to every executor. Spark's own automatic limit is
#: 10 MB; a lookup of a few tens of MB is still far cheaper to copy than to shuffle a
#: log of terabytes against.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
}


@dataclass(frozen=True)
class BroadcastCheck:
    """Outcome of measuring a lookup side: whether it fits, and what was counted."""

    broadcast: bool
    rows: int
    bytes: int


def _value_bytes(field: T.StructField) -> Column:
    col = F.col(quoted(field.name))
    dtype = field.dataType
    for kind, width in _FIXED_WIDTH.items():
        if isinstance(dtype, kind):
            return F.lit(width)
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(8)
    # nested and other values: measure their JSON text, a safe over-estimate
    return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0)) + F.lit(8)


def measure_for_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                          max_bytes: int = DEFAULT_BROADCAST_BYTES) -> BroadcastCheck:
    """Count rows and value bytes of ``df`` in one pass.

    Each task sends on one row with its sums. The side is broadcastable only if both its
    rows and bytes fit.
    """
    if df.isStreaming:
        raise ValueError("a streaming side cannot be broadcast")
    size = F.lit(0)
    for field in df.schema.fields:
        size = size + _value_bytes(field)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(size.cast("long")).alias("bytes")).first()
    rows = int(row["rows"] or 0)
    nbytes = int(row["bytes"] or 0)
    return BroadcastCheck(rows <= max_rows and nbytes <= max_bytes, rows, nbytes)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` with a broadcast hint when its measured size fits, else unchanged.

    Without the hint Spark plans a shuffle join; with adaptive execution on, it can still
    switch to a broadcast at run time, and it splits skewed partitions of the large side.
    """
    return F.broadcast(df) if measure_for_broadcast(df, max_rows, max_bytes).broadcast else df


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    broadcast: bool | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_key_rows: int | None = None,
    hot_key_buckets: int = 64,
) -> DataFrame:
    """Join ``left`` to a lookup table on one case-sensitive string equality.

    Both key columns stay in the output, left columns first. NULL keys never match and
    duplicate lookup keys multiply rows. ``broadcast=None`` measures the lookup side and
    broadcasts it only when it fits; ``True`` or ``False`` force the choice.

    When the join shuffles, adaptive execution splits partitions it measures as skewed.
    ``hot_key_rows`` splits hot keys explicitly as well: left keys with at least that many
    rows are spread over ``hot_key_buckets`` buckets and their lookup rows are copied to
    every bucket, so no key's rows meet in a single task whatever their byte size. The set
    of hot keys is stored in the session's checkpoint folder (``spark.checkpoint.dir``).
    """
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"rename lookup columns that collide with the left side: {sorted(overlap)}")
    if broadcast is None:
        broadcast = measure_for_broadcast(right, max_rows, max_bytes).broadcast
    if broadcast:
        side = F.broadcast(right)
        return left.join(side, left[quoted(left_key)] == side[quoted(right_key)], how)
    if hot_key_rows is not None and how in ("left", "left_outer", "inner"):
        return _split_hot_keys_join(left, right, left_key, right_key, how, hot_key_rows, hot_key_buckets)
    # NULL keys match nothing, so their rows may go anywhere: buckets keep them out of one task
    spread = left.withColumn("__bucket", _null_key_bucket(left, left_key, hot_key_buckets))
    lookup = right.withColumn("__lookup_bucket", F.lit(0).cast("long"))
    condition = (spread[quoted(left_key)] == lookup[quoted(right_key)]) & (spread["__bucket"] == lookup["__lookup_bucket"])
    return spread.join(lookup, condition, how).drop("__bucket", "__lookup_bucket")


def _null_key_bucket(left: DataFrame, key: str, buckets: int) -> Column:
    """A bucket from the row's content where the key is NULL, else 0."""
    row_hash = F.xxhash64(*[F.col(quoted(c)) for c in left.columns])
    return F.when(F.col(quoted(key)).isNull(), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("long")


def _split_hot_keys_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str,
                         hot_key_rows: int, buckets: int) -> DataFrame:
    # Keys with at least hot_key_rows rows: there are at most (left rows / hot_key_rows) of
    # them, and the count combines on the map side, reading only the key column.
    hot = (
        left.groupBy(F.col(quoted(left_key)).alias("__hot_key"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .where((F.col("__n") >= hot_key_rows) & F.col("__hot_key").isNotNull())
        .select("__hot_key", F.lit(True).alias("__hot"))
    )
    # computed once into the shared checkpoint folder, then measured and broadcast from there
    hot = broadcast_if_small(hot.checkpoint(eager=True))
    # a hot row's bucket comes from a hash of the whole row, so a retried task picks the same one
    row_hash = F.xxhash64(*[F.col(quoted(c)) for c in left.columns])
    salted_left = (
        left.join(hot, F.col(quoted(left_key)) == F.col("__hot_key"), "left")
        .withColumn("__bucket", F.when(F.col("__hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(_null_key_bucket(left, left_key, buckets)))
        .drop("__hot_key", "__hot")
    )
    copies = F.when(F.col("__hot"), F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    salted_right = (
        right.join(hot, F.col(quoted(right_key)) == F.col("__hot_key"), "left")
        .withColumn("__lookup_bucket", F.explode(copies))
        .drop("__hot_key", "__hot")
    )
    condition = (salted_left[quoted(left_key)] == salted_right[quoted(right_key)]) & (
        salted_left["__bucket"] == salted_right["__lookup_bucket"]
    )
    return salted_left.join(salted_right, condition, how).drop("__bucket", "__lookup_bucket")


def split_by_match(df: DataFrame, indicator: str) -> tuple[DataFrame, DataFrame]:
    """Divide a left join's result by the nullness of a lookup column.

    Returns ``(matched, unmatched)``: rows where ``indicator`` is not NULL, and rows where
    it is NULL. Unlike a semi/anti join, both keep the lookup columns and any fan-out.
    """
    col = F.col(quoted(indicator))
    return df.where(col.isNotNull()), df.where(col.isNull())


def match_label(indicator: str, matched: str = "matched", unmatched: str = "unmatched") -> Column:
    """A label column that names the side of :func:`split_by_match` each row falls on.

    Writing one labelled, partitioned output runs the join once instead of once per side.
    """
    return F.when(F.col(quoted(indicator)).isNotNull(), F.lit(matched)).otherwise(F.lit(unmatched))
