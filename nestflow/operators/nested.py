"""Flattening nested documents: explodes, leaf projection and struct expansion."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions._cols import as_column, quoted


def field_path(*names: str) -> Column:
    """A nested field reached by exact names; blanks and dots inside a name are literal."""
    col = F.col(quoted(names[0]))
    for name in names[1:]:
        col = col.getField(name)
    return col


def select_leaves(df: DataFrame, leaves: Mapping[str, Column | str] | Sequence[tuple[str, Column | str]]) -> DataFrame:
    """Project nested leaves to flat, named columns, in the given order.

    ``leaves`` maps an output name to a column (or a dotted path string). A NULL parent
    gives a NULL leaf. Duplicate output names are rejected, since a flat table whose
    columns collide cannot be written to Parquet.
    """
    items = list(leaves.items()) if isinstance(leaves, Mapping) else list(leaves)
    names = [name for name, _ in items]
    duplicates = sorted({n for n in names if names.count(n) > 1})
    if duplicates:
        raise ValueError(f"duplicate output columns: {duplicates}")
    return df.select(*[as_column(col).alias(name) for name, col in items])


def expand_struct(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote a struct's fields to columns, one level, in schema order, after ``keep``."""
    return df.select(*[quoted(k) for k in keep], f"{quoted(struct_col)}.*")


def explode_records(df: DataFrame, array_col: Column | str, alias: str) -> DataFrame:
    """One row per element of an array, repeating the other columns.

    A NULL or empty array drops the row; a NULL element still gives a row.
    """
    return df.withColumn(alias, F.explode(as_column(array_col)))


def explode_elements(array_col: Column | str, alias: str) -> list[Column]:
    """Columns for a ``select`` that yields one row per element of an array, inner-style.

    Use with :func:`keep_elements`. It is an outer explode whose placeholder rows (for a
    NULL or empty array) are dropped afterwards by their NULL position; a NULL element still
    gives a row. Unlike ``explode``, this gives the optimizer no size filter to push below
    the array's producer, so an array taken from a freshly parsed document is not parsed a
    second time just to test whether it is empty.
    """
    return [F.posexplode_outer(as_column(array_col)).alias(f"__{alias}_pos", alias)]


def keep_elements(df: DataFrame, alias: str) -> DataFrame:
    """Drop the placeholder rows of :func:`explode_elements` and its position column."""
    pos = f"__{alias}_pos"
    return df.where(F.col(pos).isNotNull()).drop(pos)


def explode_nested_arrays(df: DataFrame, array_col: Column | str, alias: str) -> DataFrame:
    """One row per innermost element of an array of arrays.

    Inner arrays that are NULL or empty give nothing; NULL elements still give rows. Two
    explode steps are used rather than ``flatten``, which turns the whole array NULL when
    one inner array is NULL.
    """
    outer = f"__{alias}_outer"
    return df.withColumn(outer, F.explode(as_column(array_col))).withColumn(alias, F.explode(F.col(outer))).drop(outer)


def split_tokens(col: Column | str, delimiter: str = ",") -> Column:
    """Split text on every occurrence of a literal delimiter, keeping blanks and empty tokens.

    A non-NULL text gives one more token than it has delimiters; NULL gives NULL.
    """
    return F.split(as_column(col), re.escape(delimiter), -1)


def explode_delimited(df: DataFrame, col: str, delimiter: str = ",", alias: str | None = None) -> DataFrame:
    """One row per token of a delimited text cell; a NULL cell gives no rows."""
    return df.withColumn(alias or col, F.explode(split_tokens(col, delimiter)))


def count_innermost(array_col: Column | str) -> Column:
    """Number of innermost elements of an array of arrays, skipping NULL inner arrays.

    NULL elements inside an inner array count. A NULL outer array counts as zero.
    """
    return F.coalesce(
        F.aggregate(
            as_column(array_col),
            F.lit(0).cast("long"),
            lambda acc, inner: acc + F.when(inner.isNull(), F.lit(0)).otherwise(F.size(inner)).cast("long"),
        ),
        F.lit(0).cast("long"),
    )


def repeat_rows(df: DataFrame, copies: str, rows_per_chunk: int = 50_000, partitions: int | None = None) -> DataFrame:
    """Each row repeated as many times as its ``copies`` column says (0 or NULL: dropped).

    Rows are first cut into chunks of at most ``rows_per_chunk`` copies, the chunks are
    spread over ``partitions`` tasks (default: the session's shuffle partitions), and each
    chunk generates its copies where it lands, so a row repeated a huge number of times
    fans out over many tasks. The ``copies`` column is dropped.
    """
    rest = [quoted(c) for c in df.columns if c != copies]
    chunk = F.lit(rows_per_chunk).cast("long")
    count = F.col(quoted(copies)).cast("long")
    starts = F.when(count > 0, F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / chunk).cast("long")))
    chunks = df.select(*rest, count.alias("__copies"), F.explode(starts).alias("__chunk")).select(
        *rest, F.least(chunk, F.col("__copies") - F.col("__chunk") * chunk).alias("__rows")
    )
    spread = chunks.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select(*rest, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__rows"))).alias("__n")).drop("__n")
