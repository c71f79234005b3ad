"""Text expressions: key normalisation, payload decoding and display truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestflow.functions._cols import as_column

#: Every ASCII digit; directory usernames are matched with these removed.
DIGITS_PATTERN = "[0-9]"


def strip_digits(col: Column | str) -> Column:
    """Delete every ASCII digit 0-9 from a string; NULL stays NULL, a name may become empty."""
    return F.regexp_replace(as_column(col), DIGITS_PATTERN, "")


def utf8_text(col: Column | str) -> Column:
    """Read bytes as UTF-8 text, replacing each invalid sequence with U+FFFD.

    A plain cast keeps invalid bytes inside the string, so they would be written to
    Parquet as-is; ``make_valid_utf8`` repairs them on the executors. NULL stays NULL and
    empty bytes give an empty string.
    """
    return F.make_valid_utf8(as_column(col).cast("string"))


def truncate_cell(col: Column | str, width: int = 20) -> Column:
    """Cut a value longer than ``width`` characters to ``width - 3`` characters plus ``...``.

    This is how a console preview shortens cells. Shorter values and NULL pass unchanged.
    Non-string columns are shown as their text.
    """
    text = as_column(col).cast("string")
    keep = width - 3 if width >= 4 else width
    suffix = "..." if width >= 4 else ""
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, keep), F.lit(suffix))).otherwise(text)
