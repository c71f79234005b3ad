"""Ranking within groups, top-k selection and row previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.functions._cols import as_column, quoted
from nestflow.functions.text import truncate_cell


def with_dense_rank(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], name: str = "ranked") -> DataFrame:
    """Append the gapless rank of each row within its partition.

    Ascending order with NULLs first unless the order columns say otherwise; ties share a
    rank and ranks start at 1.
    """
    window = Window.partitionBy(*[quoted(p) for p in partition_by]).orderBy(*[as_column(o) for o in order_by])
    return df.withColumn(name, F.dense_rank().over(window))


def top_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int = 1,
                  name: str = "ranked") -> DataFrame:
    """Keep each group's rows in its ``k`` best dense ranks, all ties included.

    The rank is compared with a literal, so Spark limits each group on the map side before
    the shuffle and only the surviving rows cross the network.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = with_dense_rank(df, partition_by, order_by, name)
    return ranked.where(F.col(quoted(name)) <= F.lit(k))


def dense_rank_by_values(df: DataFrame, partition_by: Sequence[str], order_value: Column, name: str = "ranked",
                         k: int | None = None) -> DataFrame:
    """Dense rank (ascending, NULL first) of ``order_value`` within each partition group,
    computed from the group's set of distinct order values instead of a window.

    A window sends every row of a group to one task, so one group holding a large share of
    all rows would pin that share to a single task. Here each group is first reduced to its
    sorted distinct order values (an aggregate that combines on the map side, so a hot group
    costs one small set per map task), and every row then looks up its rank in its group's
    set through a join that adaptive execution can split for hot groups. Meant for order
    columns with few distinct values per group, such as priorities; with ``k`` only rows in
    the ``k`` best ranks are kept.
    """
    keys = [quoted(p) for p in partition_by]
    keyed = df.withColumn("__value", order_value)
    sets = keyed.groupBy(*keys).agg(
        F.array_sort(F.collect_set("__value")).alias("__values"),
        F.max(F.col("__value").isNull()).alias("__has_null"),
    )
    # NULL is a group like any other, so keys are compared null-safely
    sets = sets.select(*[F.col(key).alias(f"__key{i}") for i, key in enumerate(keys)], "__values", "__has_null")
    same = [F.col(key).eqNullSafe(F.col(f"__key{i}")) for i, key in enumerate(keys)]
    joined = keyed.join(sets, same, "inner")
    shift = F.when(F.col("__has_null"), F.lit(1)).otherwise(F.lit(0))
    rank = F.when(F.col("__value").isNull(), F.lit(1)).otherwise(
        (F.array_position(F.col("__values"), F.col("__value")) + shift).cast("int")
    )
    ranked = joined.withColumn(name, rank.cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(quoted(name)) <= F.lit(k))
    return ranked.select(*[quoted(c) for c in df.columns], quoted(name))


def preview(df: DataFrame, n: int = 20, truncate: bool | int = True) -> DataFrame:
    """The first ``n`` rows as a table, cells cut as a console preview would cut them.

    ``truncate=True`` cuts values longer than 20 characters to 17 plus ``...``; an integer
    sets the width; ``False`` keeps values whole. Which rows come first is up to Spark.
    """
    rows = df.limit(n)
    if truncate is False:
        return rows
    width = 20 if truncate is True else int(truncate)
    out = []
    for field in rows.schema.fields:
        col = F.col(quoted(field.name))
        if field.dataType.typeName() == "string":
            col = truncate_cell(col, width)
        out.append(col.alias(field.name))
    return rows.select(*out)
