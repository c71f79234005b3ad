"""Profile the JSON paths and value types a column of documents carries.

Schema inference merges types silently (a ``zip`` that is sometimes text becomes text
everywhere). This profile counts, per path, how many values of each JSON type occur, so
drift shows up before any schema is fixed. Walking documents of arbitrary depth needs a
recursive walk, which Spark's built-in expressions cannot state; each task walks its own
documents with the standard ``json`` module and reduces them to per-path counts before
anything is shuffled, so the shuffle carries only (group, path, type, count) rows whose
number is bounded by the variety of the schema, not by the data.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.functions._cols import quoted

# The per-partition functions below run in executor Python workers; ship them with the
# job by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Object(list):
    """A JSON object kept as its (key, value) pairs, duplicates included."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _loads(text: str):
    return json.loads(text, object_pairs_hook=_Object, parse_constant=_reject_constant)


def json_type(value) -> str:
    """The JSON type name of a parsed value."""
    if isinstance(value, _Object):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def walk_paths(document) -> Iterator[tuple[str, str]]:
    """Yield ``(path, type)`` for every value below the root of a parsed document.

    An object's field ``f`` under path ``p`` has path ``p.f`` (``f`` at the root); the
    elements of an array under ``p`` have path ``p[]``. The root itself is not yielded.
    """
    stack = [("", document)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, _Object):
            for key, child in node:
                child_path = f"{path}.{key}" if path else key
                yield child_path, json_type(child)
                if isinstance(child, list):
                    stack.append((child_path, child))
        elif isinstance(node, list):
            child_path = f"{path}[]"
            for child in node:
                yield child_path, json_type(child)
                if isinstance(child, list):
                    stack.append((child_path, child))


def _root_text(document, field: str):
    if not isinstance(document, _Object):
        return None
    value = None
    for key, child in document:
        if key == field:
            value = child
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def json_path_counts(df: DataFrame, text_col: str, group_field: str | None = None) -> DataFrame:
    """Count values per JSON path and type over every valid JSON document in ``text_col``.

    Invalid or NULL text is skipped. With ``group_field``, counts are kept apart by the
    document's top-level value of that field (as text; NULL when absent). Output columns:
    ``[group_field,] path, json_type, values``.
    """
    group_name = group_field

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text is None:
                    continue
                try:
                    document = _loads(text)
                except (ValueError, RecursionError):
                    continue
                group = _root_text(document, group_field) if group_field else None
                for path, kind in walk_paths(document):
                    counts[(group, path, kind)] += 1
        rows = [(g, p, k, n) for (g, p, k), n in counts.items()]
        yield pd.DataFrame(rows, columns=["grp", "path", "json_type", "values"])

    schema = "grp string, path string, json_type string, values long"
    partial = df.select(F.col(quoted(text_col)).alias("text")).mapInPandas(per_partition, schema)
    totals = partial.groupBy("grp", "path", "json_type").agg(F.sum("values").alias("values"))
    if group_name:
        return totals.select(F.col("grp").alias(group_name), "path", "json_type", "values")
    return totals.select("path", "json_type", "values")
