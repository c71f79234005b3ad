"""Looking back (or ahead) within groups in order, and joins to what was valid at a moment.

A window over a whole group puts the group into one task. Here, groups are ordered one
bucket at a time, such as a day, and one row for each bucket carries the last value over to
the next. So a group that holds a large share of all rows is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.functions._cols import as_column, quoted
from nestflow.operators.enrich import measure_for_broadcast


def day_of(time: Column | str) -> Column:
    """Number of the day (UTC) that a timestamp lies in, the usual bucket."""
    return F.floor(F.unix_seconds(as_column(time)) / 86400)


def with_last_before(rows: DataFrame, keys: Sequence[str], order_by: Column | str, value: Column | str, name: str,
                     bucket: Column, ahead: bool = False) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among earlier rows with equal keys.

    ``order_by`` must not be null and should tell rows with equal keys apart. ``bucket``
    must grow with it. With ``ahead`` the first value among later rows is added. A null
    key equals no other. ``rows`` is read twice.
    """
    way = (lambda column: F.col(column).desc()) if ahead else F.col
    rows = rows.withColumns({"__bucket": bucket, "__order": as_column(order_by), "__value": as_column(value)})
    group = [quoted(key) for key in keys]

    def last(over) -> Column:
        return F.last("__value", ignorenulls=True).over(over.rowsBetween(Window.unboundedPreceding, -1))

    near = rows.withColumn("__near", last(Window.partitionBy(*group, "__bucket").orderBy(way("__order"))))
    final = (F.min_by if ahead else F.max_by)("__value", F.when(F.col("__value").isNotNull(), F.col("__order")))
    edges = rows.groupBy(*group, "__bucket").agg(final.alias("__value"))
    edges = edges.select(*[F.col(key).alias(f"__key{i}") for i, key in enumerate(group)], F.col("__bucket").alias("__edge"),
                         last(Window.partitionBy(*group).orderBy(way("__bucket"))).alias("__far"))
    same = [F.col(key) == F.col(f"__key{i}") for i, key in enumerate(group)]
    joined = near.join(edges, reduce(Column.__and__, same, F.col("__bucket") == F.col("__edge")), "left")
    known = reduce(Column.__and__, [F.col(key).isNotNull() for key in group])
    found = F.when(known, F.coalesce("__near", "__far")).alias(name)
    return joined.select(*[quoted(column) for column in near.columns if not column.startswith("__") and column != name], found)


def as_of_join(left: DataFrame, right: DataFrame, key: str, at: Column | str, since: str, broadcast: bool | None = None) -> DataFrame:
    """Each ``left`` row with the ``right`` row that was valid at its time, or nulls if none was.

    Valid is the last row with the same ``key`` whose time ``since`` is not later than
    ``at``; a key must not have two rows of one time. The result has the columns of both
    and as many rows as ``left``. Null keys and times match nothing.

    A ``right`` side that fits is copied to every executor, each row with the time at which
    the next one follows it. Otherwise both sides are put in order together, and every
    ``left`` row takes the last ``right`` row before it. No row meets all rows of its key.
    Rows before the first one of their key match nothing and are left out of this, if the
    times of these first rows fit.
    """
    others = [column for column in right.columns if column != key]
    if overlap := set(left.columns) & set(others):
        raise ValueError(f"rename columns that both sides have: {sorted(overlap)}")
    right = right.where(F.col(quoted(key)).isNotNull() & F.col(quoted(since)).isNotNull())
    at = as_column(at)
    if measure_for_broadcast(right).broadcast if broadcast is None else broadcast:
        spans = with_last_before(right, [key], since, since, "__until", day_of(quoted(since)), ahead=True).withColumnRenamed(key, "__key")
        rows, spans = left.withColumn("__at", at), F.broadcast(spans)
        valid = (F.col("__at") >= F.col(quoted(since))) & (F.col("__until").isNull() | (F.col("__at") < F.col("__until")))
        return rows.join(spans, (F.col(quoted(key)) == F.col("__key")) & valid, "left").drop("__at", "__key", "__until")

    row, version = (F.struct(*map(quoted, columns)) for columns in (left.columns, others))
    nothing = F.lit(None).cast(right.select(version.alias("v")).schema["v"].dataType)
    known = F.col(quoted(key)).isNotNull() & at.isNotNull()
    firsts = right.groupBy(F.col(quoted(key)).alias("__key")).agg(F.min(quoted(since)).alias("__first"))
    firsts = firsts.withColumn("__zero", F.lit(0)).checkpoint(eager=True)
    if measure_for_broadcast(firsts).broadcast:
        # the second equality keeps this a hash join where all keys are one constant
        left = left.join(F.broadcast(firsts), (F.col(quoted(key)) == F.col("__key")) & (F.pmod(F.hash(at), F.lit(1)) == F.col("__zero")), "left")
        known = F.coalesce(at >= F.col("__first"), F.lit(False))
    lines = left.select(F.col(quoted(key)).alias("key"), F.struct(at.alias("time"), F.lit(1).alias("line")).alias("moment"), row.alias("row"), nothing.alias("version"), known.alias("known"))
    versions = right.select(F.col(quoted(key)), F.struct(F.col(quoted(since)), F.lit(0)),
                            F.lit(None).cast(lines.schema["row"].dataType), version, F.lit(True))
    found = with_last_before(lines.where("known").union(versions), ["key"], "moment", "version", "found", day_of("moment.time")).where("moment.line = 1")
    found = found.select("row", "found").union(lines.where("NOT known").select("row", "version"))
    return found.select("row.*", *[F.col("found").getField(column).alias(column) for column in others])
