"""Run-date and processing-time stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_date(as_of: dt.date | str | None = None) -> Column:
    """The run date as a DATE literal.

    With ``as_of`` the date is fixed by the caller. Without it the session's current date
    is used; Spark folds it to one constant per query, so every output written by one
    query carries the same date.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def stamp_date(df: DataFrame, as_of: dt.date | str | None = None, name: str = "current_date") -> DataFrame:
    """Append the run date as column ``name``."""
    return df.withColumn(name, run_date(as_of))


def stamp_time(df: DataFrame, name: str = "time") -> DataFrame:
    """Append processing time as column ``name``.

    On a stream, stamp before delivery: each micro-batch gets one value, and it stays the
    same for every action run on that batch.
    """
    return df.withColumn(name, F.current_timestamp())
