"""Streaming jobs over topic records.

Each job is a stateless transform of the record stream plus a delivery. The transforms
are the batch functions of :mod:`nestflow.plans.messages`, so a backfill over archived
records and the live stream give the same rows. The ``run_*`` functions replay the
archived ``topic_records`` table of a folder as a stream, run it until everything is
delivered and return what the sink holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions.stamps import stamp_time
from nestflow.functions.text import utf8_text
from nestflow.plans.messages import (
    MESSAGE_COLUMNS,
    NAME_TOPIC,
    PROFILE_TOPIC,
    enrich_names,
    flatten_profile_messages,
    name_lookup,
    name_payloads,
)
from nestflow.plans.profiles import flatten_profiles
from nestflow.session import read_table, table_path, workspace
from nestflow.sinks.upserts import BATCH, batch_writer, resolve, write_batch
from nestflow.sinks.writers import append_table, show_batch, write_cassandra, write_jdbc, write_parquet
from nestflow.sources.files import read_or_empty
from nestflow.sources.topics import of_topics, payload_text, read_topic_archive, text_records
from nestflow.streaming.deliver import AVAILABLE_NOW, await_completion, deliver, drain, every

# Transforms (batch or stream) ---------------------------------------------------------


def profiles_stream(records: DataFrame) -> DataFrame:
    """Flattened profile messages: 25 text columns, digit-free usernames."""
    return flatten_profile_messages(of_topics(records, PROFILE_TOPIC))


def keyed_profiles_stream(records: DataFrame, strip: bool = True) -> DataFrame:
    """Flattened profile messages keyed by source position (topic, partition, offset, position)."""
    return flatten_profile_messages(of_topics(records, PROFILE_TOPIC), strip=strip,
                                    keep=("topic", "partition", "offset", "timestamp"), with_position=True)


def stamped_names(records: DataFrame, topics: Sequence[str], keep_source: bool = False) -> DataFrame:
    """Name records as ``name`` text with the batch's processing time as ``time``."""
    chosen = of_topics(records, topics)
    if keep_source:
        rows = chosen.select("topic", "partition", "offset", utf8_text("value").alias("name"))
    else:
        rows = name_payloads(chosen)
    return stamp_time(rows, "time")


# Writers --------------------------------------------------------------------------------


def parquet_appender(path: str):
    """Append each batch to a Parquet folder. A batch replayed after a failure is appended
    again (at-least-once); prefer :func:`parquet_batches` where duplicates matter."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, path, mode="append")

    return write


def parquet_batches(path: str):
    """Keep every batch in its own ``batch_id`` partition of a Parquet folder; a replayed
    batch replaces its partition, so each record is stored exactly once."""
    return batch_writer(path)


def parquet_replacer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, path, mode="overwrite")

    return write


def previewer(n: int = 20):
    def write(batch: DataFrame, batch_id: int) -> None:
        show_batch(batch, n, truncate=False)

    return write


def table_appender(table: str, path: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_table(batch, table, path)

    return write


def jdbc_appender(url: str, table: str, user: str | None = None, password: str | None = None,
                  driver: str | None = None, options: dict[str, str] | None = None):
    """Append each batch to a database table over JDBC (created on the first write)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, user=user, password=password, driver=driver, mode="append", options=options)

    return write


def wide_column_replacer(keyspace: str, table: str, host: str | None = None, port: int | None = None,
                         fmt: str | None = None, options: dict[str, str] | None = None):
    """Replace a wide-column table's contents with each batch (only the last batch survives)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        kwargs = {"fmt": fmt} if fmt else {}
        write_cassandra(batch, keyspace, table, mode="overwrite", host=host, port=port, options=options, **kwargs)

    return write


# The same results in SQL, for tests (DuckDB; tables registered as views by name) ----

#: The raw records of the profile topic.
PROFILE_TOPIC_RECORDS_SQL = "SELECT * FROM topic_records WHERE topic = 'profile-events'"


# Runs over an archive folder -----------------------------------------------------------


def archive_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``topic_records`` table of ``tables_dir`` replayed as a stream, be it one file or a folder of part files.

    A table that doesn't exist raises an error at once; a stream would wait for it in silence.
    """
    read_table(spark, tables_dir, "topic_records")
    # a stream reads folders or patterns; the pattern matches the table's own name, file or folder
    return read_topic_archive(spark, table_path(tables_dir, "topic_records")[:-1] + "[t]", max_files_per_trigger=max_files_per_trigger)


def deliver_all(spark: SparkSession, sdf: DataFrame, purpose: str, mode: str = "append") -> DataFrame:
    """Run a stream until all that is there is delivered to a new table; return that table."""
    base = workspace(spark, purpose)
    out = f"{base}/table"
    if mode == "append":
        await_completion(deliver(sdf, parquet_batches(out), f"{base}/checkpoint", AVAILABLE_NOW))
        return read_batches(spark, out, sdf)
    await_completion(deliver(sdf, parquet_replacer(out), f"{base}/checkpoint", AVAILABLE_NOW))
    return read_or_empty(spark, out, sdf)


def read_batches(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Every row kept by :func:`parquet_batches` at ``path``, without the batch column."""
    schema = T.StructType([*like.schema.fields, T.StructField(BATCH, T.LongType(), True)])
    return read_or_empty(spark, path, schema).drop(BATCH)


def run_stream_profiles_load(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """Deliver every micro-batch of flattened profile messages to a table.

    ``mode="append"`` keeps every batch; ``"overwrite"`` replaces the table with each batch,
    so only the last batch remains.
    """
    return deliver_all(spark, profiles_stream(archive_stream(spark, tables_dir)), "stream-profiles", mode)


def run_read_topic_binary(spark: SparkSession, tables_dir: str, topic: str = PROFILE_TOPIC) -> DataFrame:
    """Subscribe to one topic from the earliest record; deliver the raw records."""
    return deliver_all(spark, of_topics(archive_stream(spark, tables_dir), topic), "read-topic-binary")


def run_read_topic_text(spark: SparkSession, tables_dir: str,
                        topics: Sequence[str] = (NAME_TOPIC, PROFILE_TOPIC)) -> DataFrame:
    """Subscribe to a list of topics; deliver keys and values as text."""
    return deliver_all(spark, text_records(of_topics(archive_stream(spark, tables_dir), list(topics))), "read-topic-text")


def run_stream_enrich_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the name stream with the flattened profiles.

    The lookup is flattened once and stored before the stream starts; every micro-batch
    then reads five stored columns instead of parsing every response body again.
    """
    base = workspace(spark, "stream-enrich-names")
    lookup = name_lookup(flatten_profiles(read_table(spark, tables_dir, "profile_responses")))
    write_parquet(lookup, f"{base}/lookup", mode="overwrite")
    names = of_topics(archive_stream(spark, tables_dir), NAME_TOPIC)
    return deliver_all(spark, enrich_names(names, spark.read.parquet(f"{base}/lookup")), "stream-enrich-names")


def run_stream_tail_payloads(spark: SparkSession, tables_dir: str, topic: str = NAME_TOPIC) -> DataFrame:
    """Print every micro-batch of one topic's payloads and keep them in a table."""
    base = workspace(spark, "stream-tail")
    sdf = payload_text(of_topics(archive_stream(spark, tables_dir), topic))
    out = f"{base}/table"
    await_completion(deliver(sdf, [previewer(20), parquet_batches(out)], f"{base}/checkpoint", AVAILABLE_NOW))
    return read_batches(spark, out, sdf)


def run_console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each micro-batch of the decoded records to the console; return per-batch row counts."""
    base = workspace(spark, "console")
    sdf = text_records(archive_stream(spark, tables_dir))
    out = f"{base}/counts"

    def count_rows(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).alias("rows")), batch_id, out)

    await_completion(deliver(sdf, [previewer(20), count_rows], f"{base}/checkpoint", AVAILABLE_NOW))
    return read_or_empty(spark, out, T.StructType().add("rows", "long").add(BATCH, "long")).select(BATCH, "rows")


def run_stream_names_to_database(spark: SparkSession, tables_dir: str, topics: Sequence[str] = (NAME_TOPIC,),
                                 table: str | None = None, jdbc: dict | None = None) -> DataFrame:
    """Every two seconds stamp new name records, preview each batch and append it to a table.

    With ``jdbc`` (keyword arguments of :func:`jdbc_appender`: url, table, user, password,
    driver) the batches go to that database table and are read back from it; otherwise
    to an external table of the session catalog.
    """
    base = workspace(spark, "names-to-table")
    sdf = stamped_names(archive_stream(spark, tables_dir), list(topics))
    if jdbc:
        sink = jdbc_appender(**jdbc)
    else:
        table = table or "names_" + base.rsplit("-", 1)[-1]
        sink = table_appender(table, f"{base}/table")
    drain(deliver(sdf, [previewer(20), sink], f"{base}/checkpoint", every("2 seconds"), skip_empty=True))
    if jdbc:
        reader = spark.read.format("jdbc").option("url", jdbc["url"]).option("dbtable", jdbc["table"])
        for key in ("user", "password", "driver"):
            if jdbc.get(key) is not None:
                reader = reader.option(key, jdbc[key])
        return reader.load()
    return read_or_empty(spark, f"{base}/table", sdf)


def run_stream_upsert_profile_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one row per username (digits kept) from the profile stream, newest message winning."""
    base = workspace(spark, "profile-dimension")
    keyed = keyed_profiles_stream(archive_stream(spark, tables_dir), strip=False).where(F.col("username").isNotNull())
    order = [F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("position")]
    rows = keyed.select("username", *[c for c in MESSAGE_COLUMNS if c != "username"],
                        "timestamp", "partition", "offset", "position")
    await_completion(deliver(rows, batch_writer(f"{base}/table", ["username"], order), f"{base}/checkpoint", AVAILABLE_NOW))
    stored = read_or_empty(spark, f"{base}/table", T.StructType([*rows.schema.fields, T.StructField(BATCH, T.LongType())]))
    resolved = resolve(stored, ["username"], order)
    return resolved.select("username", *[c for c in MESSAGE_COLUMNS if c != "username"],
                           F.col("timestamp").alias("event_time"))


def run_overwrite_wide_column_table(spark: SparkSession, tables_dir: str, keyspace: str = "profiles",
                                    table: str = "flat_profiles", host: str | None = None, port: int | None = None,
                                    fmt: str = "parquet") -> DataFrame:
    """Replace a wide-column table with each micro-batch of flattened profiles.

    With ``fmt=CASSANDRA_FORMAT`` and a host this writes to the store; by default the same
    writer targets a Parquet folder, where, as in the store, the last batch remains.
    """
    base = workspace(spark, "wide-column")
    sdf = profiles_stream(archive_stream(spark, tables_dir))
    options = {"path": f"{base}/table"} if fmt == "parquet" else None
    writer = wide_column_replacer(keyspace, table, host=host, port=port, fmt=fmt, options=options)
    await_completion(deliver(sdf, writer, f"{base}/checkpoint", AVAILABLE_NOW))
    if fmt != "parquet":
        return spark.read.format(fmt).option("keyspace", keyspace).option("table", table).load()
    return read_or_empty(spark, f"{base}/table", sdf)


def run_backfill_profile_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the flattened profile table from archived records in one batch, replacing it."""
    base = workspace(spark, "profile-backfill")
    records = read_table(spark, tables_dir, "topic_records")
    flat = profiles_stream(records)
    write_parquet(flat, f"{base}/table", mode="overwrite")
    return spark.read.parquet(f"{base}/table")
