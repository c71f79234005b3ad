"""Default values for missing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions._cols import quoted

#: Text written in place of a missing string value.
NOT_AVAILABLE = "NOT AVAILABLE"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _default_for(dtype: T.DataType, number, text):
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, _NUMERIC):
        return number
    return None


def fill_defaults(df: DataFrame, number=0, text: str = NOT_AVAILABLE) -> DataFrame:
    """Replace NULL in every top-level numeric column with ``number`` and in every string
    column with ``text``; NaN in floating columns becomes ``number`` too.

    Empty strings, booleans, dates and nested fields are left alone. Filled columns become
    non-nullable. Filling twice changes nothing.
    """
    return fill_nulls_where(df, None, number=number, text=text)


def fill_nulls_where(df: DataFrame, condition: Column | None, number=0, text: str = NOT_AVAILABLE) -> DataFrame:
    """Like :func:`fill_defaults`, but only on rows where ``condition`` holds.

    One projection fills a subset of rows, so a job that fills only some outcome can keep
    every outcome in a single pass over its input.
    """
    out = []
    for field in df.schema.fields:
        col = F.col(quoted(field.name))
        value = _default_for(field.dataType, number, text)
        if value is None:
            out.append(col)
            continue
        default = F.lit(value).cast(field.dataType)
        present = F.nanvl(col, default) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else col
        filled = F.coalesce(present, default)
        if condition is not None:
            filled = F.when(condition, filled).otherwise(col)
        out.append(filled.alias(field.name))
    return df.select(*out)
