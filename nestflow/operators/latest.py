"""Latest-row selection and order-independent merges (upserts) of keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions._cols import as_column, quoted


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row whose ``order_by`` values are greatest, compared in order.

    The choice is an aggregate, so Spark reduces each key on the map side before the
    shuffle; a key holding a large share of all rows still sends one row per map task.
    Rows with NULL in every key column form one group. Columns keep their order.
    """
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[as_column(o).alias(f"_o{i}") for i, o in enumerate(order_by)])
    payload = F.struct(*[F.col(quoted(c)).alias(c) for c in rest]) if rest else F.lit(None)
    best = df.groupBy(*[quoted(k) for k in keys]).agg(F.max_by(payload, order).alias("__best"))
    flat = best.select(*[quoted(k) for k in keys], *[F.col("__best").getField(c).alias(c) for c in rest])
    return flat.select(*[quoted(c) for c in df.columns])


def merge_latest(current: DataFrame | None, updates: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Merge ``updates`` into ``current``: insert new keys, replace a key's row when a newer
    row arrives, keep it otherwise.

    Because the result is the greatest row per key under a total order, merging batches in
    any order or grouping gives the same table.
    """
    combined = updates if current is None else current.unionByName(updates)
    return latest_per_key(combined, keys, order_by)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, NULL equal to NULL; values unchanged."""
    return df.distinct()


def dedupe_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows with equal keys are exact copies (replays)."""
    return df.dropDuplicates(list(keys))
