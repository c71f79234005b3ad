"""Topic streams: live subscriptions and archived records replayed as a stream.

Both give the record shape of Spark's Kafka source (``key, value, topic, partition,
offset, timestamp, timestampType``), so every stream job runs unchanged on either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.text import utf8_text
from nestflow.schemas import TOPIC_RECORD


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] | str,
    group_id: str | None = None,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
    fmt: str = "kafka",
) -> DataFrame:
    """Subscribe to one or more topics as a stream of binary records.

    Without ``starting_offsets`` a new query starts at the latest offsets, as a consumer
    with no committed position does; a restarted query resumes from its checkpoint.
    ``group_id`` names the consumer group the brokers see. ``max_offsets_per_trigger``
    bounds each micro-batch, so a backlog is worked off in batches of known size.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream.format(fmt).option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", names)
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.options(**(options or {})).load()


def read_topic_archive(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay archived topic records (Parquet files in ``folder``) as a stream.

    New files dropped into the folder are picked up as new micro-batches; a restarted query
    skips files its checkpoint has already committed. ``file_glob`` selects file names.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def of_topics(records: DataFrame, topics: Sequence[str] | str) -> DataFrame:
    """Keep the records of the given topics (the subscription filter of an archive)."""
    names = [topics] if isinstance(topics, str) else list(topics)
    return records.where(F.col("topic").isin(names))


def text_records(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as UTF-8 text: ``topic, partition, offset, key, value``."""
    return records.select("topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def payload_text(records: DataFrame, name: str = "value") -> DataFrame:
    """Reduce each record to its value as UTF-8 text, dropping keys and metadata."""
    return records.select(utf8_text("value").alias(name))


def key_text(col: Column | str = "key") -> Column:
    """A record key as UTF-8 text."""
    return utf8_text(col)
