"""Access-log enrichment: join each logged request to directory profiles by username.

Profiles are matched by their username with every ASCII digit removed; the log's own
username is used as logged (case and blanks count, NULL never matches). A log row that
joins several profiles appears once per profile; one that joins none appears once with
NULL profile columns. Rows are then labelled by outcome: 'matched' when the joined
profile has a nationality, else 'unmatched'. Only unmatched rows are filled with
defaults (0 for numbers, 'NOT AVAILABLE' for text), log columns included.

Plan shape: the profile side is measured and broadcast when it fits, so the log is
scanned once with no shuffle; otherwise both sides shuffle on the username, usernames
with very many log rows are spread over several buckets (their profiles copied to each),
and adaptive execution splits any other partition it finds skewed. Both outcomes come from one join and are written
by one job into one folder per outcome (a partitioned write), so the log is never read
or joined twice, and both outputs carry the same run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions._cols import as_column
from nestflow.functions.fill import fill_defaults, fill_nulls_where
from nestflow.functions.stamps import run_date
from nestflow.functions.text import strip_digits
from nestflow.operators.enrich import lookup_join, match_label, measure_for_broadcast
from nestflow.operators.ranking import preview
from nestflow.plans.profiles import PROFILE_COLUMNS, PROFILE_ENTRIES_CTE, flatten_profiles, newest_versions, profile_versions
from nestflow.schemas import ACCESS_LOG_COLUMNS
from nestflow.session import read_table, workspace
from nestflow.sinks.writers import write_parquet

#: Log rows of one username above which the username is spread over several join tasks
#: when the profile side is too large to broadcast.
HOT_USERNAME_ROWS = 1_000_000

#: English month abbreviations as they appear in log times (dd/Mon/yyyy:HH:MM:SS).
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def lookup_side(profiles: DataFrame) -> DataFrame:
    """Flattened profiles with their (digit-free) username renamed ``profile_username``."""
    return profiles.select(*[F.col(c).alias("profile_username") if c == "username" else F.col(c) for c in PROFILE_COLUMNS])


def lookup_join_profiles(log: DataFrame, profiles: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Left join of every log row to the profiles whose stripped username equals its username.

    Columns: the 15 log columns, then the 25 profile columns with ``profile_username``.
    """
    return lookup_join(log.select(*ACCESS_LOG_COLUMNS), lookup_side(profiles), "username", "profile_username",
                       how="left", broadcast=broadcast, hot_key_rows=HOT_USERNAME_ROWS)


def enrich(log: DataFrame, profiles: DataFrame, as_of: dt.date | str | None = None,
           broadcast: bool | None = None) -> DataFrame:
    """The labelled enrichment: 41 columns plus ``output`` ('matched' or 'unmatched').

    Unmatched rows are filled; matched rows keep their NULLs. ``current_date`` is the run
    date (``as_of``, default today), one value for every row.
    """
    joined = lookup_join_profiles(log, profiles, broadcast).withColumn("output", match_label("nationality"))
    filled = fill_nulls_where(joined, F.col("output") == F.lit("unmatched"))
    return filled.select(*[c for c in filled.columns if c != "output"], run_date(as_of).alias("current_date"), "output")


def write_enrichment(enriched: DataFrame, out_dir: str, extra_partitions: tuple[str, ...] = (),
                     replace_only_written_partitions: bool = False) -> dict[str, str]:
    """Write matched and unmatched rows, each to its own Parquet folder under ``out_dir``,
    replacing it; returns the folder of each outcome. Each folder holds the 41 columns."""
    write_parquet(enriched, out_dir, mode="overwrite", partition_by=("output", *extra_partitions),
                  replace_only_written_partitions=replace_only_written_partitions)
    return {label: f"{out_dir}/output={label}" for label in ("matched", "unmatched")}


def write_outcomes(enriched: DataFrame, matched_path: str, unmatched_path: str) -> None:
    """Write matched and unmatched rows to two caller-chosen Parquet folders, replacing them.

    The enrichment is computed once and kept (memory, then disk) for both writes, so the log
    is still joined only once. Give :func:`enrich` a fixed ``as_of`` when using this: should
    kept blocks be lost with an executor, they are recomputed, and a fixed date keeps both
    outputs on the same day. :func:`write_enrichment` needs no cache and writes one folder.
    """
    stored = enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for label, path in (("matched", matched_path), ("unmatched", unmatched_path)):
            write_parquet(stored.where(F.col("output") == F.lit(label)).drop("output"), path, mode="overwrite")
    finally:
        stored.unpersist()


def log_day_prefix(day: dt.date | str) -> str:
    """The ``dd/Mon/yyyy`` prefix that log times of ``day`` start with."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return f"{day.day:02d}/{MONTHS[day.month - 1]}/{day.year:04d}"


def enrich_day(log: DataFrame, profiles: DataFrame, day: dt.date | str, as_of: dt.date | str | None = None,
               broadcast: bool | None = None) -> DataFrame:
    """Enrichment of the log rows of one day (by their own ``createdt``), with ``log_date``.

    Rows with a NULL or differently shaped ``createdt`` belong to no day. The day filter is
    a prefix match, which Parquet scans can push down.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    of_day = log.where(F.col("createdt").startswith(log_day_prefix(day)))
    return enrich(of_day, profiles, as_of, broadcast).withColumn("log_date", F.lit(day))


def _per_username_fits(profiles: DataFrame) -> bool:
    """Whether a table of one row per profile username with two counts fits a broadcast.

    Measured on the profiles themselves (one row per profile, never fewer than per
    username: a narrow scan with no shuffle) rather than on the aggregate, which would have
    to be computed in full once to be measured and once more to be joined.
    """
    bound = profiles.select("username", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return measure_for_broadcast(bound).broadcast


def match_summary(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count join outcomes: 'matched', 'joined_no_nationality' and 'no_profile'.

    ``rows`` counts joined rows, ``log_rows`` log rows (replays counted) with at least one
    row of that outcome. All log rows sharing a username share their outcomes, so both
    sides are first reduced to one row per username; the join and the final sums then run
    over usernames, not over log rows, and a hot username costs no more than any other.
    """
    per_user = log.groupBy("username").agg(F.count(F.lit(1)).alias("log_rows"))
    per_profile = profiles.where(F.col("username").isNotNull()).groupBy(F.col("username").alias("profile_username")).agg(
        F.count(F.when(F.col("nationality").isNotNull(), 1)).alias("with_nat"),
        F.count(F.when(F.col("nationality").isNull(), 1)).alias("without_nat"),
    )
    joined = lookup_join(per_user, per_profile, "username", "profile_username", how="left",
                         broadcast=_per_username_fits(profiles))
    with_nat = F.coalesce(F.col("with_nat"), F.lit(0))
    without_nat = F.coalesce(F.col("without_nat"), F.lit(0))
    no_profile = F.col("profile_username").isNull()
    outcomes = joined.select(
        F.explode(
            F.array(
                F.struct(F.lit("matched").alias("outcome"), (F.col("log_rows") * with_nat).alias("rows"),
                         F.when(with_nat > 0, F.col("log_rows")).otherwise(0).alias("log_rows")),
                F.struct(F.lit("joined_no_nationality").alias("outcome"), (F.col("log_rows") * without_nat).alias("rows"),
                         F.when(without_nat > 0, F.col("log_rows")).otherwise(0).alias("log_rows")),
                F.struct(F.lit("no_profile").alias("outcome"), F.when(no_profile, F.col("log_rows")).otherwise(0).alias("rows"),
                         F.when(no_profile, F.col("log_rows")).otherwise(0).alias("log_rows")),
            )
        ).alias("o")
    ).select("o.*")
    totals = outcomes.groupBy("outcome").agg(F.sum("rows").cast("long").alias("rows"), F.sum("log_rows").cast("long").alias("log_rows"))
    return totals.where(F.col("rows") > 0)


def daily_match_rate(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per log day (from ``createdt``; NULL when it has no day): enrichment rows, matched
    and unmatched rows, and the matched share, to watch the directory's coverage.

    Like :func:`match_summary`, both sides are reduced per username first (the log per
    day and username), so the join and the sums run over usernames and days, not log rows.
    """
    per_day_user = log.groupBy(F.expr("try_to_date(substring(createdt, 1, 11), 'dd/MMM/yyyy')").alias("log_date"),
                               "username").agg(F.count(F.lit(1)).alias("log_rows"))
    per_profile = profiles.where(F.col("username").isNotNull()).groupBy(F.col("username").alias("profile_username")).agg(
        F.count(F.when(F.col("nationality").isNotNull(), 1)).alias("with_nat"),
        F.count(F.lit(1)).alias("profiles"),
    )
    joined = lookup_join(per_day_user, per_profile, "username", "profile_username", how="left",
                         broadcast=_per_username_fits(profiles))
    matched = F.col("log_rows") * F.coalesce(F.col("with_nat"), F.lit(0))
    rows = F.col("log_rows") * F.greatest(F.coalesce(F.col("profiles"), F.lit(0)), F.lit(1))
    totals = joined.groupBy("log_date").agg(F.sum(rows).cast("long").alias("rows"), F.sum(matched).cast("long").alias("matched"))
    return totals.select(
        "log_date", "rows", "matched", (F.col("rows") - F.col("matched")).alias("unmatched"),
        (F.col("matched") / F.col("rows")).alias("matched_share"),
    )


def unmatched_log_usernames(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Log usernames (NULL as one value) that join no profile, with their log row counts."""
    per_user = log.groupBy("username").agg(F.count(F.lit(1)).alias("log_rows"))
    names = profiles.select(F.col("username").alias("profile_username")).where(F.col("profile_username").isNotNull()).distinct()
    return lookup_join(per_user, names, "username", "profile_username", how="left_anti",
                       broadcast=_per_username_fits(profiles))


#: Log time format (``dd/Mon/yyyy:HH:MM:SS``, English month abbreviations).
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def request_time(createdt: Column | str = "createdt") -> Column:
    """A log line's time as a timestamp, taken as UTC; NULL if it is missing or no such time."""
    return F.try_to_timestamp(F.concat(as_column(createdt), F.lit(" +0000")), F.lit(LOG_TIME_FORMAT + " Z"))


#: Width, in ids, of the id ranges that late-line detection orders within.
ID_RANGE = 100_000


def _with_latest_before(rows: DataFrame, id_range: int, largest: int = 2**63 - 1) -> DataFrame:
    """Add ``before``: the greatest ``line`` among the rows with a smaller ``n``.

    Rows are ordered within ranges of ``id_range`` numbers. What earlier ranges hold comes
    from a table of one row per range, which is treated in the same way until a single
    range holds all of its rows, so no task ever orders more than one range.
    """
    rows = rows.withColumn("range", F.expr(f"n div {id_range}"))
    in_range = Window.partitionBy("range").orderBy("n", "line").rowsBetween(Window.unboundedPreceding, -1)
    ordered = rows.withColumn("before", F.max("line").over(in_range))
    if largest < id_range:
        return ordered.drop("range")
    ranges = rows.groupBy(F.col("range").alias("n")).agg(F.max("line").alias("line"))
    ranges = _with_latest_before(ranges, ID_RANGE, largest // id_range).select(F.col("n").alias("range"), F.col("before").alias("earlier"))
    return ordered.join(ranges, "range").select("n", "line", F.greatest("before", "earlier").alias("before"))


def late_lines(log: DataFrame, id_range: int = ID_RANGE) -> DataFrame:
    """Log lines with an earlier time than some line before them in id order, to size the
    late-data window a daily run must wait for.

    Replays (copies of one id) count once; ids must be decimal digits and times parse as
    ``dd/Mon/yyyy:HH:MM:SS``, other lines are left out. Output: ``id``, ``createdt``, the
    ``latest_id`` and ``latest_createdt`` of the line with the latest time so far, and
    ``seconds_late``, the time between the two. Of several such lines the last one counts.
    """
    lines = log.select(
        F.expr("try_cast(id AS BIGINT)").alias("n"), "id", "createdt",
        F.expr(f"try_to_timestamp(createdt, '{LOG_TIME_FORMAT}')").alias("ts"),
    ).where(F.col("n").isNotNull() & F.col("ts").isNotNull() & F.col("id").rlike("^[0-9]+$"))
    # replays are exact copies, so one row per id remains
    lines = lines.distinct().select("n", F.struct("ts", "n", "id", "createdt").alias("line"))
    late = _with_latest_before(lines, id_range).where("line.ts < before.ts")
    return late.select(
        "line.id", "line.createdt", F.col("before.id").alias("latest_id"), F.col("before.createdt").alias("latest_createdt"),
        (F.col("before.ts").cast("long") - F.col("line.ts").cast("long")).alias("seconds_late"),
    )


def fill_log_defaults(log: DataFrame) -> DataFrame:
    """Every NULL of the 15 log columns becomes 'NOT AVAILABLE'; other values stay."""
    return fill_defaults(log.select(*ACCESS_LOG_COLUMNS))


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per distinct log row (replays are exact copies), values unchanged."""
    return log.select(*ACCESS_LOG_COLUMNS).distinct()


# The same results in SQL, for tests (DuckDB; tables registered as views by name) ----

#: The left join of every log row to the flattened profiles (a profile table named ``flat``).
LOOKUP_JOIN_SELECT = """
SELECT l.id, l.username, l.amount, l.ip, l.createdt, l.value, l.score, l.regioncode, l.status, l.method, l.key, l.count, l.type, l.site, l.statuscode,
       p.nationality, p.cell, p.dob, p.email, p.gender, p.city, p.state, p.street, p.zip, p.md5, p.first, p.last, p.title, p.password, p.phone, p.large, p.medium, p.thumbnail, p.registered, p.salt, p.sha1, p.sha256, p.username AS profile_username, p.seed, p.version
FROM access_log l LEFT JOIN flat p ON l.username = p.username
"""

#: Labelled, filled enrichment over ``joined`` (the lookup join), dated with today.
ENRICH_SELECT = """
SELECT CASE WHEN nationality IS NULL THEN coalesce(id, 'NOT AVAILABLE') ELSE id END AS id,
       CASE WHEN nationality IS NULL THEN coalesce(username, 'NOT AVAILABLE') ELSE username END AS username,
       CASE WHEN nationality IS NULL THEN coalesce(amount, 'NOT AVAILABLE') ELSE amount END AS amount,
       CASE WHEN nationality IS NULL THEN coalesce(ip, 'NOT AVAILABLE') ELSE ip END AS ip,
       CASE WHEN nationality IS NULL THEN coalesce(createdt, 'NOT AVAILABLE') ELSE createdt END AS createdt,
       CASE WHEN nationality IS NULL THEN coalesce(value, 'NOT AVAILABLE') ELSE value END AS value,
       CASE WHEN nationality IS NULL THEN coalesce(score, 'NOT AVAILABLE') ELSE score END AS score,
       CASE WHEN nationality IS NULL THEN coalesce(regioncode, 'NOT AVAILABLE') ELSE regioncode END AS regioncode,
       CASE WHEN nationality IS NULL THEN coalesce(status, 'NOT AVAILABLE') ELSE status END AS status,
       CASE WHEN nationality IS NULL THEN coalesce(method, 'NOT AVAILABLE') ELSE method END AS method,
       CASE WHEN nationality IS NULL THEN coalesce(key, 'NOT AVAILABLE') ELSE key END AS key,
       CASE WHEN nationality IS NULL THEN coalesce(count, 'NOT AVAILABLE') ELSE count END AS count,
       CASE WHEN nationality IS NULL THEN coalesce(type, 'NOT AVAILABLE') ELSE type END AS type,
       CASE WHEN nationality IS NULL THEN coalesce(site, 'NOT AVAILABLE') ELSE site END AS site,
       CASE WHEN nationality IS NULL THEN coalesce(statuscode, 'NOT AVAILABLE') ELSE statuscode END AS statuscode,
       coalesce(nationality, 'NOT AVAILABLE') AS nationality,
       CASE WHEN nationality IS NULL THEN coalesce(cell, 'NOT AVAILABLE') ELSE cell END AS cell,
       CASE WHEN nationality IS NULL THEN coalesce(dob, 0) ELSE dob END AS dob,
       CASE WHEN nationality IS NULL THEN coalesce(email, 'NOT AVAILABLE') ELSE email END AS email,
       CASE WHEN nationality IS NULL THEN coalesce(gender, 'NOT AVAILABLE') ELSE gender END AS gender,
       CASE WHEN nationality IS NULL THEN coalesce(city, 'NOT AVAILABLE') ELSE city END AS city,
       CASE WHEN nationality IS NULL THEN coalesce(state, 'NOT AVAILABLE') ELSE state END AS state,
       CASE WHEN nationality IS NULL THEN coalesce(street, 'NOT AVAILABLE') ELSE street END AS street,
       CASE WHEN nationality IS NULL THEN coalesce(zip, 'NOT AVAILABLE') ELSE zip END AS zip,
       CASE WHEN nationality IS NULL THEN coalesce(md5, 'NOT AVAILABLE') ELSE md5 END AS md5,
       CASE WHEN nationality IS NULL THEN coalesce(first, 'NOT AVAILABLE') ELSE first END AS first,
       CASE WHEN nationality IS NULL THEN coalesce(last, 'NOT AVAILABLE') ELSE last END AS last,
       CASE WHEN nationality IS NULL THEN coalesce(title, 'NOT AVAILABLE') ELSE title END AS title,
       CASE WHEN nationality IS NULL THEN coalesce(password, 'NOT AVAILABLE') ELSE password END AS password,
       CASE WHEN nationality IS NULL THEN coalesce(phone, 'NOT AVAILABLE') ELSE phone END AS phone,
       CASE WHEN nationality IS NULL THEN coalesce(large, 'NOT AVAILABLE') ELSE large END AS large,
       CASE WHEN nationality IS NULL THEN coalesce(medium, 'NOT AVAILABLE') ELSE medium END AS medium,
       CASE WHEN nationality IS NULL THEN coalesce(thumbnail, 'NOT AVAILABLE') ELSE thumbnail END AS thumbnail,
       CASE WHEN nationality IS NULL THEN coalesce(registered, 0) ELSE registered END AS registered,
       CASE WHEN nationality IS NULL THEN coalesce(salt, 'NOT AVAILABLE') ELSE salt END AS salt,
       CASE WHEN nationality IS NULL THEN coalesce(sha1, 'NOT AVAILABLE') ELSE sha1 END AS sha1,
       CASE WHEN nationality IS NULL THEN coalesce(sha256, 'NOT AVAILABLE') ELSE sha256 END AS sha256,
       CASE WHEN nationality IS NULL THEN coalesce(profile_username, 'NOT AVAILABLE') ELSE profile_username END AS profile_username,
       CASE WHEN nationality IS NULL THEN coalesce(seed, 'NOT AVAILABLE') ELSE seed END AS seed,
       CASE WHEN nationality IS NULL THEN coalesce(version, 'NOT AVAILABLE') ELSE version END AS version,
       today() AS "current_date",
       CASE WHEN nationality IS NULL THEN 'unmatched' ELSE 'matched' END AS output
FROM joined
"""



#: The access log with every NULL replaced by 'NOT AVAILABLE'.
FILL_ACCESS_LOG_DEFAULTS_SQL = """
SELECT coalesce(id, 'NOT AVAILABLE') AS id,
       coalesce(username, 'NOT AVAILABLE') AS username,
       coalesce(amount, 'NOT AVAILABLE') AS amount,
       coalesce(ip, 'NOT AVAILABLE') AS ip,
       coalesce(createdt, 'NOT AVAILABLE') AS createdt,
       coalesce(value, 'NOT AVAILABLE') AS value,
       coalesce(score, 'NOT AVAILABLE') AS score,
       coalesce(regioncode, 'NOT AVAILABLE') AS regioncode,
       coalesce(status, 'NOT AVAILABLE') AS status,
       coalesce(method, 'NOT AVAILABLE') AS method,
       coalesce(key, 'NOT AVAILABLE') AS key,
       coalesce(count, 'NOT AVAILABLE') AS count,
       coalesce(type, 'NOT AVAILABLE') AS type,
       coalesce(site, 'NOT AVAILABLE') AS site,
       coalesce(statuscode, 'NOT AVAILABLE') AS statuscode
FROM access_log
"""

#: One row per distinct access-log row.
DEDUPE_ACCESS_LOG_SQL = "SELECT DISTINCT * FROM access_log"


#: Every log row left-joined to the flattened profiles.
LOOKUP_JOIN_PROFILES_SQL = PROFILE_ENTRIES_CTE + LOOKUP_JOIN_SELECT

#: The enrichment: both outcomes, labelled.
ENRICH_ACCESS_LOG_SQL = PROFILE_ENTRIES_CTE + ", joined AS (" + LOOKUP_JOIN_SELECT + ")" + ENRICH_SELECT

#: The enrichment against the newest profile per raw username.
ENRICH_CURRENT_PROFILES_SQL = (
    PROFILE_ENTRIES_CTE
    + ", flat2 AS (SELECT * REPLACE (regexp_replace(username, '[0-9]', '', 'g') AS username) FROM dim)"
    + ", joined AS (" + LOOKUP_JOIN_SELECT.replace("LEFT JOIN flat p", "LEFT JOIN flat2 p") + ")" + ENRICH_SELECT
)

#: The enrichment of the log rows of 15 Nov 2025.
ENRICH_DAILY_SQL = (
    PROFILE_ENTRIES_CTE + ", joined AS (" + LOOKUP_JOIN_SELECT + " WHERE l.createdt LIKE '15/Nov/2025%')"
    + "SELECT *, DATE '2025-11-15' AS log_date FROM (" + ENRICH_SELECT + ")"
)

#: Counts of join outcomes over log rows (numbered, since replays are equal rows).
ENRICH_MATCH_SUMMARY_SQL = PROFILE_ENTRIES_CTE + """
, log AS (SELECT *, row_number() OVER () AS lid FROM access_log)
SELECT outcome, count(*) AS rows, count(DISTINCT lid) AS log_rows FROM (
  SELECT l.lid, CASE WHEN p.username IS NULL THEN 'no_profile'
                     WHEN p.nationality IS NULL THEN 'joined_no_nationality' ELSE 'matched' END AS outcome
  FROM log l LEFT JOIN flat p ON l.username = p.username
) GROUP BY outcome
"""

#: Enrichment rows, matched and unmatched rows and matched share per log day.
ENRICH_DAILY_MATCH_RATE_SQL = PROFILE_ENTRIES_CTE + """
, j AS (
  SELECT try_strptime(substr(l.createdt, 1, 11), '%d/%b/%Y')::DATE AS log_date, p.nationality
  FROM access_log l LEFT JOIN flat p ON l.username = p.username
)
SELECT log_date, count(*) AS rows, count(nationality) AS matched, count(*) - count(nationality) AS unmatched,
       count(nationality) / count(*) AS matched_share
FROM j GROUP BY log_date
"""

#: Lines with an earlier time than some line before them in id order.
ACCESS_LOG_LATE_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS n, id, createdt, try_strptime(createdt, '%d/%b/%Y:%H:%M:%S') AS ts FROM access_log
  WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
    AND try_strptime(createdt, '%d/%b/%Y:%H:%M:%S') IS NOT NULL
), o AS (
  SELECT id, createdt, ts, max({'ts': ts, 'n': n, 'id': id, 'createdt': createdt}) OVER (
    ORDER BY n, ts, id, createdt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM l
)
SELECT id, createdt, latest.id AS latest_id, latest.createdt AS latest_createdt,
       CAST(epoch(latest.ts) - epoch(ts) AS BIGINT) AS seconds_late
FROM o WHERE ts < latest.ts
"""

#: Log usernames that join no profile.
UNMATCHED_LOG_USERNAMES_SQL = PROFILE_ENTRIES_CTE + """
SELECT username, count(*) AS log_rows FROM access_log l
WHERE NOT EXISTS (SELECT 1 FROM flat p WHERE p.username = l.username)
GROUP BY username
"""


# Jobs over a folder of Parquet tables -------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The log, and the flattened profiles stored once in the shared checkpoint folder.

    Parsing response bodies is the costly step of the profile side; storing its result
    lets the broadcast measurement and the join both read parsed rows instead of parsing
    every body twice.
    """
    log = read_table(spark, tables_dir, "access_log")
    profiles = flatten_profiles(read_table(spark, tables_dir, "profile_responses")).checkpoint(eager=True)
    return log, profiles


def _read_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.option("basePath", out_dir).parquet(out_dir)


def run_enrich_access_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Enrich the log, write both outcomes (replacing them) and return what was written, labelled."""
    out_dir = out_dir or workspace(spark, "enrich-access-log")
    write_enrichment(enrich(*_inputs(spark, tables_dir), as_of=as_of), out_dir)
    return _read_outputs(spark, out_dir)


def run_enrich_access_log_current_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                           as_of: dt.date | str | None = None) -> DataFrame:
    """As :func:`run_enrich_access_log`, with one current profile per raw username."""
    log = read_table(spark, tables_dir, "access_log")
    # parse the bodies once; the current profiles are a subset of all versions, so the
    # versions bound the lookup side and are measured instead of the per-username choice
    versions = profile_versions(read_table(spark, tables_dir, "profile_responses")).checkpoint(eager=True)
    stripped = [strip_digits("username").alias(c) if c == "username" else F.col(c) for c in PROFILE_COLUMNS]
    fits = measure_for_broadcast(lookup_side(versions.select(*stripped))).broadcast
    profiles = newest_versions(versions).select(*stripped)
    out_dir = out_dir or workspace(spark, "enrich-access-log-current")
    write_enrichment(enrich(log, profiles, as_of=as_of, broadcast=fits), out_dir)
    return _read_outputs(spark, out_dir)


def run_enrich_access_log_daily(spark: SparkSession, tables_dir: str, day: dt.date | str = "2025-11-15",
                                out_dir: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Enrich one log day and replace only that day's partitions; return that day's outputs."""
    out_dir = out_dir or workspace(spark, "enrich-access-log-daily")
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    enriched = enrich_day(*_inputs(spark, tables_dir), day=day, as_of=as_of).drop("log_date")
    # the day's whole folder is replaced, so an outcome that a rerun no longer has goes too
    folder = f"{out_dir.rstrip('/')}/log_date={day.isoformat()}"
    write_enrichment(enriched, folder)
    return spark.read.schema(enriched.schema).parquet(folder).select(*enriched.columns, F.lit(day).alias("log_date"))


def run_lookup_join_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row left-joined to the profiles by digit-free username."""
    return lookup_join_profiles(*_inputs(spark, tables_dir))


def run_enrich_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of enrichment outcomes: matched, joined without nationality, no profile."""
    return match_summary(*_inputs(spark, tables_dir))


def run_enrich_daily_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day, enrichment rows, matched and unmatched rows and the matched share."""
    return daily_match_rate(*_inputs(spark, tables_dir))


def run_unmatched_log_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log usernames that join no profile, with their log row counts."""
    return unmatched_log_usernames(*_inputs(spark, tables_dir))


def run_access_log_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines with an earlier time than some line before them in id order."""
    return late_lines(read_table(spark, tables_dir, "access_log"))


def run_fill_access_log_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with every NULL replaced by 'NOT AVAILABLE'."""
    return fill_log_defaults(read_table(spark, tables_dir, "access_log"))


def run_dedupe_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without replayed lines."""
    return dedupe_log(read_table(spark, tables_dir, "access_log"))


def run_preview_rows(spark: SparkSession, tables_dir: str, truncate: bool = True) -> DataFrame:
    """The first 20 log rows with long cells cut short (unless ``truncate=False``)."""
    return preview(read_table(spark, tables_dir, "access_log").select(*ACCESS_LOG_COLUMNS), 20, truncate)
