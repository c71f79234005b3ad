"""File sources: Avro with its embedded schema, delimited text with a header, JSON bodies."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions._cols import quoted
from nestflow.session import workspace

#: Spark ships the Avro reader inside its SQL module, but the short name ``avro`` is only
#: registered when the separate package is deployed. The class name always resolves.
AVRO_FORMAT_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str, options: dict[str, str] | None = None,
              fmt: str = AVRO_FORMAT_CLASS) -> DataFrame:
    """Read Avro files using the schema embedded in them; values are not cast or trimmed.

    Pass ``fmt="avro"`` where the external Avro package is deployed under its short name.
    """
    return spark.read.format(fmt).options(**(options or {})).load(path)


def read_delimited(spark: SparkSession, path: str, sep: str = "~", header: bool = True,
                   schema: T.StructType | str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Read delimited text with a header line; every column is text and empty fields are NULL.

    No type inference runs (it would cost a second pass and strip leading zeros), and
    leading or trailing blanks inside a field are kept.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**(options or {}))
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType | None = None,
                        multi_line: bool = True) -> DataFrame:
    """Read JSON files, one document per file (``multi_line``) or per line.

    An object gives one row and a top-level array one row per element. Pass ``schema`` to
    skip inference; without it Spark reads the files once more to infer one.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_or_empty(spark: SparkSession, path: str, like: DataFrame | T.StructType) -> DataFrame:
    """Read a Parquet folder with the schema of ``like``; a folder that nothing was written to yet is an empty table."""
    schema = like if isinstance(like, T.StructType) else like.schema
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def infer_json(spark: SparkSession, bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Turn a column of JSON text into a nested table, inferring the schema.

    An object gives one row and a top-level array one row per element. The bodies are first
    written to the shared checkpoint folder, one a line: JSON allows line ends only between
    values, where a blank does as well. Inference reads them all once before the real
    read, so prefer a declared schema with :func:`nestflow.functions.parse_json` for
    recurring jobs.
    """
    path = workspace(spark, "json-bodies")
    bodies.select(F.translate(F.col(quoted(body_col)), "\r\n", "  ").alias("value")).write.text(path)
    return spark.read.json(path)
