"""Profiles over time: every version of a profile, and the one valid when a request was logged.

The history is kept as a table of states, one for each username and moment at which the
profile topic told its profile. Versions follow from the states in time order, so records
may arrive late, again or in any batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.ordered import as_of_join, day_of, with_last_before
from nestflow.plans.access_log import request_time
from nestflow.plans.messages import MESSAGE_COLUMNS, PROFILE_TOPIC, flatten_profile_messages, records_table
from nestflow.schemas import ACCESS_LOG_COLUMNS
from nestflow.session import read_table, workspace
from nestflow.sinks.upserts import new_batch_id, read_resolved, write_batch
from nestflow.sources.topics import of_topics

#: What describes a profile. A message's seed and version don't.
PROFILE_FIELDS = [name for name in MESSAGE_COLUMNS if name not in ("username", "seed", "version")]

#: A state is told by one username and time; of several, the last record and position counts.
STATE_KEY, STATE_ORDER = ["username", "timestamp"], ["partition", "offset", "position"]


def merge_into_history(records: DataFrame, table_path: str, batch_id: int | None = None) -> None:
    """Add the states that profile messages tell to the table at ``table_path``.

    Only the new records are read. A batch that is repeated under its id replaces itself.
    Profiles without a username are left out.
    """
    states = flatten_profile_messages(of_topics(records, PROFILE_TOPIC), keep=("partition", "offset", "timestamp"), with_position=True)
    states = states.where("username IS NOT NULL").select(*STATE_KEY, *STATE_ORDER, *PROFILE_FIELDS)
    write_batch(states, new_batch_id() if batch_id is None else batch_id, table_path, STATE_KEY, STATE_ORDER)


def profile_versions(states: DataFrame) -> DataFrame:
    """Runs of equal states: ``username``, the profile, ``valid_from`` and ``valid_to`` (NULL for the latest).

    A profile that returns to earlier values starts a new version. A username with very
    many states is put in order day by day.
    """
    profile = F.struct(*PROFILE_FIELDS)
    told = with_last_before(states.select(*STATE_KEY, *PROFILE_FIELDS), ["username"], "timestamp", profile, "before", day_of("timestamp"))
    starts = told.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(profile)).drop("before").checkpoint(eager=True)
    ended = with_last_before(starts, ["username"], "timestamp", "timestamp", "valid_to", day_of("timestamp"), ahead=True)
    return ended.select("username", *PROFILE_FIELDS, F.col("timestamp").alias("valid_from"), "valid_to")


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """All versions that follow from the states at ``table_path``."""
    return profile_versions(read_resolved(spark, table_path, STATE_KEY, STATE_ORDER).checkpoint(eager=True))


def enrich_at_time(log: DataFrame, history: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Every log row with the profile that its username had when the request was made.

    ``profile_since`` is the start of that version. Rows without one have NULL profiles;
    the number of rows stays the same, and nothing is filled.
    """
    versions = history.select("username", *PROFILE_FIELDS, F.col("valid_from").alias("profile_since"))
    return as_of_join(log.select(*ACCESS_LOG_COLUMNS), versions, "username", request_time(), "profile_since", broadcast)


# Jobs over a folder of Parquet tables -------------------------------------------------


def run_profile_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge all profile messages into the history table (a new one unless given) and read its versions."""
    table_path = table_path or workspace(spark, "profile-history") + "/table"
    merge_into_history(records_table(spark, tables_dir), table_path)
    return read_history(spark, table_path)


def run_enrich_access_log_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with the profile valid at its time, from the history of the profile topic."""
    return enrich_at_time(read_table(spark, tables_dir, "access_log"), run_profile_history(spark, tables_dir).checkpoint(eager=True))
