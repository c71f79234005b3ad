"""Topic messages: decode, parse and flatten profile messages; tidy and enrich name records.

Every transform here is stateless per record, so the same function runs on a batch table
of archived records and on a live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.json import json_object_keys_or_null, parse_json
from nestflow.functions.text import strip_digits, utf8_text
from nestflow.operators.enrich import lookup_join
from nestflow.operators.json_profile import json_path_counts
from nestflow.operators.latest import dedupe_on
from nestflow.schemas import PROFILE_MESSAGE
from nestflow.session import read_table, workspace
from nestflow.sinks.writers import write_parquet
from nestflow.sources.topics import of_topics

PROFILE_TOPIC = "profile-events"
NAME_TOPIC = "name-events"

#: The 25 text columns of a flattened profile message, in output order.
MESSAGE_COLUMNS = [
    "nationality", "seed", "version", "username", "cell", "dob", "email", "gender", "city", "state",
    "street", "zip", "md5", "first", "last", "title", "password", "phone", "large", "medium",
    "thumbnail", "registered", "salt", "sha1", "sha256",
]

def message_leaves(element) -> list:
    """The 25 text columns of one ``results`` element; the envelope's ``nationality``,
    ``seed`` and ``version`` are expected as columns of those names."""
    user = element.getField("user")
    location = user.getField("location")
    name = user.getField("name")
    picture = user.getField("picture")
    values = {
        "nationality": F.col("nationality"),
        "seed": F.col("seed"),
        "version": F.col("version"),
        "username": user.getField("username"),
        "cell": user.getField("cell"),
        "dob": user.getField("dob"),
        "email": user.getField("email"),
        "gender": user.getField("gender"),
        "city": location.getField("city"),
        "state": location.getField("state"),
        "street": location.getField("street"),
        "zip": location.getField("zip"),
        "md5": user.getField("md5"),
        "first": name.getField("first"),
        "last": name.getField("last"),
        "title": name.getField("title"),
        "password": user.getField("password"),
        "phone": user.getField("phone"),
        "large": picture.getField("large"),
        "medium": picture.getField("medium"),
        "thumbnail": picture.getField("thumbnail"),
        "registered": user.getField("registered"),
        "salt": user.getField("salt"),
        "sha1": user.getField("sha1"),
        "sha256": user.getField("sha256"),
    }
    return [values[c].alias(c) for c in MESSAGE_COLUMNS]


def flatten_profile_messages(records: DataFrame, strip: bool = True, keep: tuple[str, ...] = (),
                             with_position: bool = False) -> DataFrame:
    """One row per element of ``results`` of every profile message, as 25 text columns.

    Values are decoded as UTF-8 (invalid bytes become U+FFFD) and parsed against the
    declared message schema: numbers become their text, keys match case-sensitively.
    NULL, malformed, results-less and empty-array messages give no rows; a NULL element
    gives a row of NULL user columns. With ``strip`` the username loses its ASCII digits.
    ``keep`` carries record columns in front; ``with_position`` adds the element's 1-based
    ``position`` after them.
    """
    doc = parse_json(utf8_text("value"), PROFILE_MESSAGE)
    parsed = records.select(*keep, doc.alias("doc")).select(
        *keep, "doc.nationality", "doc.seed", "doc.version", F.col("doc").getField("results").alias("results")
    )
    exploded = parsed.select(*keep, "nationality", "seed", "version", F.posexplode_outer("results").alias("pos", "element"))
    # the outer explode yields a placeholder row (NULL position) for a missing or empty array
    exploded = exploded.where(F.col("pos").isNotNull())
    leaves = message_leaves(F.col("element"))
    if strip:
        leaves = [strip_digits(c).alias("username") if name == "username" else c for name, c in zip(MESSAGE_COLUMNS, leaves)]
    front = [*keep, (F.col("pos") + 1).alias("position")] if with_position else list(keep)
    return exploded.select(*front, *leaves)


def judge_messages(records: DataFrame) -> DataFrame:
    """Each profile record with the ``reason`` it yields no rows ('null', 'malformed',
    'no_results'), or NULL when it yields at least one row, and with its value as ``text``
    where there is a reason."""
    text = utf8_text("value")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.coalesce(F.size(parse_json(text, PROFILE_MESSAGE).getField("results")), F.lit(0)) > 0, F.lit(None).cast("string"))
        .when(json_object_keys_or_null(text).isNull(), F.lit("malformed"))
        .otherwise(F.lit("no_results"))
    )
    return records.withColumn("reason", reason).withColumn("text", F.when(F.col("reason").isNotNull(), text))


def quarantine_messages(records: DataFrame, judged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split profile records into ``(quarantined, passed)``.

    ``quarantined`` has ``topic, partition, offset, value`` (text; NULL for 'null') and
    ``reason``; ``passed`` holds every other record unchanged, for the normal flow. Pass
    the stored result of :func:`judge_messages` to parse messages only once for both.
    """
    judged = judge_messages(records) if judged is None else judged
    quarantined = judged.where("reason IS NOT NULL").select("topic", "partition", "offset", F.col("text").alias("value"), "reason")
    return quarantined, judged.where("reason IS NULL").select(*records.columns)


def message_schema_drift(records: DataFrame) -> DataFrame:
    """Every JSON path and value type the profile messages carry, with counts."""
    return json_path_counts(records.select(utf8_text("value").alias("text")), "text")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replays are exact copies and collapse."""
    return dedupe_on(records, ["topic", "partition", "offset"])


def replay_report(records: DataFrame) -> DataFrame:
    """Per topic and partition: ``records`` delivered, distinct ``offsets`` and ``replays``
    (deliveries beyond the first of an offset), to watch producer retries.

    Counting per offset first combines on the map side, so a hot partition costs one row
    per offset and map task.
    """
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").cast("long").alias("records"),
        F.count(F.lit(1)).alias("offsets"),
        F.sum(F.col("copies") - 1).cast("long").alias("replays"),
    )


def name_payloads(records: DataFrame, name: str = "name") -> DataFrame:
    """Each record's value as UTF-8 text in one column; keys and metadata dropped."""
    return records.select(utf8_text("value").alias(name))


def name_lookup(profiles: DataFrame) -> DataFrame:
    """The profile columns the name enrichment needs, keyed by stripped username."""
    return profiles.where(F.col("username").isNotNull()).select(
        F.col("username").alias("profile_username"), "nationality", "first", "last", "email"
    )


def enrich_names(name_records: DataFrame, lookup: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Join name records (batch or stream) to a :func:`name_lookup` table by key = stripped username.

    One row per (record, matching profile); a record with no match or a NULL key gives one
    row of NULL profile columns. The lookup side is static and measured for broadcast.
    On a stream the lookup is evaluated again for every micro-batch, so pass a stored
    table rather than one derived from raw responses.
    """
    records = name_records.select(
        "partition", "offset", utf8_text("value").alias("name"), utf8_text("key").alias("key_text")
    )
    joined = lookup_join(records, lookup, "key_text", "profile_username", how="left", broadcast=broadcast)
    return joined.select("partition", "offset", "name", "key_text", "nationality", "first", "last", "email")


# The same results in SQL, for tests (DuckDB; tables registered as views by name) ----

#: Deliveries, distinct offsets and replays per topic and partition.
TOPIC_REPLAY_REPORT_SQL = """
SELECT topic, partition, sum(copies) AS records, count(*) AS offsets, sum(copies - 1) AS replays
FROM (SELECT topic, partition, "offset", count(*) AS copies FROM topic_records GROUP BY ALL)
GROUP BY topic, partition
"""

#: One row per (topic, partition, offset) of the topic records.
DEDUPE_TOPIC_RECORDS_SQL = "SELECT DISTINCT * FROM topic_records"


# Jobs over a folder of Parquet tables -------------------------------------------------


def records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def run_topic_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: records delivered, distinct offsets and replays."""
    return replay_report(records_table(spark, tables_dir))


def run_dedupe_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset) of the topic records."""
    return dedupe_records(records_table(spark, tables_dir))


def run_quarantine_bad_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined profile messages and the others to ``out_dir``, replacing it, and
    return the quarantined ones.

    One pass parses every message and writes it to the folder of its outcome.
    """
    records = of_topics(records_table(spark, tables_dir), PROFILE_TOPIC)
    judged = judge_messages(records).withColumn("outcome", F.when(F.col("reason").isNull(), "passed").otherwise("quarantined"))
    out_dir = out_dir or workspace(spark, "judged-messages") + "/table"
    write_parquet(judged, out_dir, mode="overwrite", partition_by=("outcome",))
    return quarantine_messages(records, spark.read.schema(judged.schema).parquet(out_dir))[0]


def run_profile_message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON path and value type the profile messages carry."""
    return message_schema_drift(of_topics(records_table(spark, tables_dir), PROFILE_TOPIC))

