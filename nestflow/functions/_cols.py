from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Back-quote a column name so blanks and dots are never read as paths."""
    return "`" + name.replace("`", "``") + "`"
