"""JSON parsing against declared schemas, and validity checks that stay in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions._cols import as_column


def parse_json(col: Column | str, schema: T.StructType, options: dict[str, str] | None = None) -> Column:
    """Parse JSON text against a declared schema, permissively.

    Keys match case-sensitively and undeclared keys are ignored. A JSON number read into
    a string field gives its text. Malformed text and NULL give NULL, so downstream
    ``explode`` calls drop such rows silently. Text with anything after the value is
    malformed too: the parser would stop there, so the text is parsed as a field of an
    object whose last field must be reached. ``options`` pass through to Spark's JSON reader (``columnNameOfCorruptRecord`` and
    friends).
    """
    framed = F.from_json(_framed(col), T.StructType().add("doc", schema).add("end", T.IntegerType()), options or {})
    return F.when(framed["end"] == 1, framed["doc"])


def _framed(col: Column | str) -> Column:
    """The text as the first of two fields of a JSON object."""
    return F.concat(F.lit('{"doc":'), as_column(col), F.lit(',"end":1}'))


def json_object_keys_or_null(col: Column | str) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not a well-formed JSON object.

    The check streams through the whole text with the same parser ``parse_json`` uses, so
    a body cut off mid-text is NULL here, and so is one with text after the object.
    """
    return F.when(F.size(F.json_object_keys(_framed(col))) == 2, F.json_object_keys(as_column(col)))


def valid_json_object(col: Column | str) -> Column:
    """True when the text is a well-formed JSON object, else False (never NULL)."""
    return F.coalesce(json_object_keys_or_null(col).isNotNull(), F.lit(False))
