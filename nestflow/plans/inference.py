"""Schemas inferred from collections of JSON bodies, to see what a declared schema must cover."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nestflow.functions.json import valid_json_object
from nestflow.session import read_table
from nestflow.sources.files import infer_json


def schema_paths(kind: T.DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and type of every field below a type: ``a.b`` for fields, ``a[]`` for elements."""
    if isinstance(kind, T.StructType):
        below = [(f"{path}.{field.name}" if path else field.name, field.dataType) for field in kind]
    else:
        below = [(f"{path}[]", kind.elementType)] if isinstance(kind, T.ArrayType) else []
    for name, child in below:
        nested = isinstance(child, (T.StructType, T.ArrayType))
        yield name, child.typeName() if nested else child.simpleString()
        yield from schema_paths(child, name)


def inferred_schemas(spark: SparkSession, collections: dict[str, DataFrame]) -> DataFrame:
    """``source, path, type`` of every field inferred for each collection (rows with a ``body``).

    Bodies that are not exactly one JSON object are left out. Only the schemas pass through the driver.
    """
    rows = [(source, *field) for source, bodies in collections.items()
            for field in schema_paths(infer_json(spark, bodies.where(valid_json_object("body"))).schema)]
    return spark.createDataFrame(rows, "source string, path string, type string")


def run_infer_json_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types inferred for the API responses and the catalog documents."""
    return inferred_schemas(spark, {name: read_table(spark, tables_dir, name) for name in ("profile_responses", "catalog_views")})
