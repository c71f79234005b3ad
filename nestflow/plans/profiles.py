"""People-directory profiles: parse API responses, flatten them, keep a current dimension.

A response body is ``{"results": [{"user": {...}}, ...], "nationality", "seed", "version"}``.
Bodies are parsed against a declared schema in one pass (no inference scan); error
objects and bodies cut off mid-text give no profiles and raise nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.json import json_object_keys_or_null, parse_json
from nestflow.functions.text import strip_digits
from nestflow.operators.json_profile import json_path_counts
from nestflow.operators.latest import merge_latest
from nestflow.schemas import PROFILE_RESPONSE
from nestflow.session import read_table, workspace
from nestflow.sinks.upserts import new_batch_id, read_resolved, write_batch
from nestflow.sinks.writers import write_parquet

#: The 25 flat profile columns, in output order.
PROFILE_COLUMNS = [
    "nationality", "cell", "dob", "email", "gender", "city", "state", "street", "zip", "md5",
    "first", "last", "title", "password", "phone", "large", "medium", "thumbnail", "registered",
    "salt", "sha1", "sha256", "username", "seed", "version",
]


def profile_leaves(element: Column) -> list[Column]:
    """The 25 profile columns of one ``results`` element, in output order; the envelope's
    ``nationality``, ``seed`` and ``version`` are expected as columns of those names."""
    user = element.getField("user")
    location = user.getField("location")
    name = user.getField("name")
    picture = user.getField("picture")
    return [
        F.col("nationality"),
        user.getField("cell").alias("cell"),
        user.getField("dob").alias("dob"),
        user.getField("email").alias("email"),
        user.getField("gender").alias("gender"),
        location.getField("city").alias("city"),
        location.getField("state").alias("state"),
        location.getField("street").alias("street"),
        location.getField("zip").alias("zip"),
        user.getField("md5").alias("md5"),
        name.getField("first").alias("first"),
        name.getField("last").alias("last"),
        name.getField("title").alias("title"),
        user.getField("password").alias("password"),
        user.getField("phone").alias("phone"),
        picture.getField("large").alias("large"),
        picture.getField("medium").alias("medium"),
        picture.getField("thumbnail").alias("thumbnail"),
        user.getField("registered").alias("registered"),
        user.getField("salt").alias("salt"),
        user.getField("sha1").alias("sha1"),
        user.getField("sha256").alias("sha256"),
        user.getField("username").alias("username"),
        F.col("seed"),
        F.col("version"),
    ]


def profile_entries(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``results`` in every response body, repeated requests included.

    Columns: ``keep`` (response columns), ``position`` (1-based index in ``results``), then
    the 25 profile columns with the username as given. The envelope fields are taken out
    of the parsed body before the explode, so each element row carries three short values
    rather than the whole document.
    """
    doc = parse_json("body", PROFILE_RESPONSE)
    parsed = responses.select(*keep, doc.alias("doc")).select(
        *keep, "doc.nationality", "doc.seed", "doc.version", F.col("doc").getField("results").alias("results")
    )
    exploded = parsed.select(
        *keep, "nationality", "seed", "version", F.posexplode_outer("results").alias("pos", "element")
    )
    # the outer explode yields a placeholder row (NULL position) for a missing or empty array
    exploded = exploded.where(F.col("pos").isNotNull())
    return exploded.select(*keep, (F.col("pos") + 1).alias("position"), *profile_leaves(F.col("element")))


def flatten_profiles(responses: DataFrame) -> DataFrame:
    """The 25 profile columns of every profile, usernames without ASCII digits. Nothing is filled."""
    entries = profile_entries(responses)
    return entries.select(*[strip_digits("username").alias(c) if c == "username" else F.col(c) for c in PROFILE_COLUMNS])


#: Which profile of a username is newest: latest request, then larger response id, then
#: later position in ``results``.
DIMENSION_ORDER = ["requested_at", "response_id", "position"]


def profile_versions(responses: DataFrame) -> DataFrame:
    """Every profile with a non-NULL username, with what decides which one is current:
    the 25 profile columns (username as given), ``response_id``, ``requested_at`` and
    ``position``."""
    entries = profile_entries(responses, keep=("response_id", "requested_at")).where(F.col("username").isNotNull())
    return entries.select(*PROFILE_COLUMNS, "response_id", "requested_at", "position")


def current_profiles(responses: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-NULL username (digits kept): the newest profile.

    ``current`` is an existing dimension to merge into; the result does not depend on how
    responses are split into batches. Columns: the 25 profile columns, ``response_id`` and
    ``requested_at``. :func:`merge_into_dimension` keeps the same table on storage.
    """
    return newest_versions(profile_versions(responses), current)


def newest_versions(versions: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The newest of :func:`profile_versions` per username, merged into ``current``."""
    if current is not None and "position" not in current.columns:
        current = current.withColumn("position", F.lit(None).cast("int"))
    merged = merge_latest(current, versions, ["username"], [F.col(c) for c in DIMENSION_ORDER])
    return merged.select(*PROFILE_COLUMNS, "response_id", "requested_at")


def merge_into_dimension(responses: DataFrame, table_path: str, batch_id: int | None = None) -> None:
    """Merge responses into the profile dimension table at ``table_path``: new usernames
    are inserted and a username's row is replaced when a newer profile arrives.

    The batch is reduced to one row per username and stored as its own batch; rerunning
    the same batch id replaces it, so a retried merge never doubles rows.
    """
    write_batch(profile_versions(responses), new_batch_id() if batch_id is None else batch_id, table_path,
                ["username"], [F.col(c) for c in DIMENSION_ORDER])


def read_dimension(spark: SparkSession, table_path: str) -> DataFrame:
    """The profile dimension: one current row per username."""
    resolved = read_resolved(spark, table_path, ["username"], [F.col(c) for c in DIMENSION_ORDER])
    return resolved.select(*PROFILE_COLUMNS, "response_id", "requested_at")


def username_collisions(responses: DataFrame) -> DataFrame:
    """Stripped usernames shared by two or more distinct raw usernames.

    ``raw_usernames`` counts distinct raw names, ``entries`` all profile entries (repeats
    included). NULL usernames are ignored.
    """
    raw = profile_entries(responses).select("username").where(F.col("username").isNotNull())
    per_raw = raw.groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_raw.groupBy(strip_digits("username").alias("stripped")).agg(
        F.count(F.lit(1)).alias("raw_usernames"), F.sum("n").alias("entries")
    )
    return grouped.where(F.col("raw_usernames") >= 2)


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Per response: ``response_id, http_status, profiles`` (elements of ``results``) and
    ``reason`` why it yields none: 'status' (not 200), 'malformed' (not a JSON object),
    'no_results' (no usable ``results`` array), or NULL when it yields profiles."""
    doc = parse_json("body", PROFILE_RESPONSE)
    keys = json_object_keys_or_null("body")
    profiles = F.coalesce(F.size(doc.getField("results")), F.lit(0))
    with_counts = responses.select("response_id", "http_status", keys.alias("keys"), F.greatest(profiles, F.lit(0)).alias("profiles"))
    reason = (
        F.when(F.col("profiles") > 0, F.lit(None).cast("string"))
        .when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("status"))
        .when(F.col("keys").isNull(), F.lit("malformed"))
        .otherwise(F.lit("no_results"))
    )
    return with_counts.select("response_id", "http_status", "profiles", reason.alias("reason"))


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Responses that yield no profile, with the reason: ``response_id, http_status, reason``."""
    return response_outcomes(responses).where(F.col("reason").isNotNull()).select("response_id", "http_status", "reason")


def profile_schema_drift(responses: DataFrame) -> DataFrame:
    """Per API version: every JSON path and value type the bodies carry, with counts."""
    return json_path_counts(responses, "body", group_field="version")


# The same results in SQL, for tests (DuckDB; tables registered as views by name) ----

#: Common table expressions: ``entries`` holds one row per results element of every
#: response body that is a JSON object, with its 1-based position and raw username.
PROFILE_ENTRIES_CTE = """
WITH docs AS (
  SELECT response_id, requested_at, body::JSON AS j FROM profile_responses
  WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
), elements AS (
  SELECT response_id, requested_at, j->>'nationality' AS nationality, j->>'seed' AS seed, j->>'version' AS version,
         unnest(arr) AS e, unnest(range(1, len(arr) + 1)) AS position
  FROM (SELECT *, CASE WHEN json_type(j->'results') = 'ARRAY' THEN CAST(j->'results' AS JSON[]) END AS arr FROM docs)
), entries AS (
  SELECT response_id, requested_at, position, nationality,
         e->>'$.user.cell' AS cell, TRY_CAST(e->>'$.user.dob' AS BIGINT) AS dob, e->>'$.user.email' AS email,
         e->>'$.user.gender' AS gender, e->>'$.user.location.city' AS city, e->>'$.user.location.state' AS state,
         e->>'$.user.location.street' AS street, e->>'$.user.location.zip' AS zip, e->>'$.user.md5' AS md5,
         e->>'$.user.name.first' AS first, e->>'$.user.name.last' AS last, e->>'$.user.name.title' AS title,
         e->>'$.user.password' AS password, e->>'$.user.phone' AS phone, e->>'$.user.picture.large' AS large,
         e->>'$.user.picture.medium' AS medium, e->>'$.user.picture.thumbnail' AS thumbnail,
         TRY_CAST(e->>'$.user.registered' AS BIGINT) AS registered, e->>'$.user.salt' AS salt, e->>'$.user.sha1' AS sha1,
         e->>'$.user.sha256' AS sha256, e->>'$.user.username' AS username,
         seed, version
  FROM elements
), flat AS (
  SELECT nationality, cell, dob, email, gender, city, state, street, zip, md5, first, last, title, password, phone,
         large, medium, thumbnail, registered, salt, sha1, sha256, regexp_replace(username, '[0-9]', '', 'g') AS username,
         seed, version
  FROM entries
), dim AS (
  SELECT * FROM entries WHERE username IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY requested_at DESC, response_id DESC, position DESC) = 1
)
"""

#: Every profile flattened to 25 columns with digit-free usernames.
FLATTEN_PROFILES_SQL = PROFILE_ENTRIES_CTE + "SELECT * FROM flat"

#: The newest profile per raw username.
UPSERT_PROFILE_DIMENSION_SQL = PROFILE_ENTRIES_CTE + """
SELECT nationality, cell, dob, email, gender, city, state, street, zip, md5, first, last, title, password, phone,
       large, medium, thumbnail, registered, salt, sha1, sha256, username, seed, version, response_id, requested_at
FROM dim
"""

#: Stripped usernames shared by several raw usernames.
USERNAME_COLLISIONS_SQL = PROFILE_ENTRIES_CTE + """
SELECT regexp_replace(username, '[0-9]', '', 'g') AS stripped, count(DISTINCT username) AS raw_usernames,
       count(*) AS entries
FROM entries WHERE username IS NOT NULL GROUP BY 1 HAVING count(DISTINCT username) >= 2
"""

#: Responses that yield no profile, with the reason.
QUARANTINE_BAD_RESPONSES_SQL = PROFILE_ENTRIES_CTE + """
SELECT response_id, http_status,
       CASE WHEN http_status <> 200 THEN 'status'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
            ELSE 'no_results' END AS reason
FROM profile_responses WHERE response_id NOT IN (SELECT response_id FROM entries)
"""


# Jobs over a folder of Parquet tables -------------------------------------------------


def responses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_responses")


def run_flatten_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile of every response, flattened to 25 columns with digit-free usernames."""
    return flatten_profiles(responses_table(spark, tables_dir))


def run_upsert_profile_dimension(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every response into the dimension table (a new one unless given) and read it."""
    table_path = table_path or workspace(spark, "profile-dimension") + "/table"
    merge_into_dimension(responses_table(spark, tables_dir), table_path)
    return read_dimension(spark, table_path)


def run_username_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit-free usernames shared by several distinct raw usernames."""
    return username_collisions(responses_table(spark, tables_dir))


def run_quarantine_bad_responses(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the quarantined responses to their own table (replacing it) and read it back."""
    table_path = table_path or workspace(spark, "quarantined-responses") + "/table"
    write_parquet(quarantine_bad_responses(responses_table(spark, tables_dir)), table_path, mode="overwrite")
    return spark.read.parquet(table_path)


def run_profile_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per API version, every JSON path and value type the response bodies carry."""
    return profile_schema_drift(responses_table(spark, tables_dir))
