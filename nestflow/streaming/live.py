"""Live reports and links that remember records for a bounded time.

Each function takes streams and gives a stream for append mode: a row comes once, when no
record that is still due can change it. ``late`` says how far behind the latest record
others may arrive. What only older records would need is forgotten, so the state stays
bounded; records that come later still are left out. Replayed copies count once.

Time passes only as records arrive. A quiet topic or an archive's end is completed by
heartbeats: records with a later timestamp and a topic, or for log lines a user, of NULL.
They move the time on and never appear in results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.functions.text import utf8_text
from nestflow.plans.access_log import request_time
from nestflow.plans.messages import NAME_TOPIC, PROFILE_TOPIC, flatten_profile_messages
from nestflow.plans.traffic import SESSION_GAP_MINUTES

#: Default of how late records may arrive.
LATE = "3 days"


def once(records: DataFrame, late: str = LATE) -> DataFrame:
    """Topic records without replays, which are equal in topic, partition, offset and timestamp."""
    return records.withWatermark("timestamp", late).dropDuplicates(["topic", "partition", "offset", "timestamp"])


def hourly_volume(records: DataFrame, late: str = LATE) -> DataFrame:
    """Per topic and hour: ``records``, ``tombstones`` (NULL values), different ``keys`` and ``bytes`` of the values.

    Records are first summed for each key, so that keys are counted without keeping lists of them.
    """
    per_key = once(records, late).groupBy(F.window("timestamp", "1 hour").alias("hour"), "topic", "key").agg(
        F.count("*").alias("records"), F.count_if(F.col("value").isNull()).alias("tombstones"), F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"))
    hours = per_key.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour"), "topic").agg(
        F.sum("records").alias("records"), F.sum("tombstones").alias("tombstones"), F.count("key").alias("keys"), F.sum("bytes").alias("bytes"))
    return hours.select("topic", F.col("hour.start").alias("hour"), "records", "tombstones", "keys", "bytes")


def link_names_to_profiles(records: DataFrame, profile_records: DataFrame, within: str = "7 days", late: str = LATE) -> DataFrame:
    """Each name record with the profile messages about its key sent at most ``within`` before or after it.

    Both arguments are the topic records, read as two streams. A name without any such
    profile comes once with NULL profile columns, when none can follow any more.
    """
    names = once(records.where(F.col("topic").isNull() | (F.col("topic") == NAME_TOPIC)), late).select(
        "partition", "offset", F.col("timestamp").alias("name_time"), utf8_text("value").alias("name"), utf8_text("key").alias("username"))
    profiles = once(profile_records.where(F.col("topic").isNull() | (F.col("topic") == PROFILE_TOPIC)), late)
    profiles = flatten_profile_messages(profiles, keep=("timestamp",)).select(
        F.col("timestamp").alias("profile_time"), F.col("username").alias("profile_username"), "nationality", "first", "last", "email")
    near = F.expr(f"profile_time BETWEEN name_time - INTERVAL {within} AND name_time + INTERVAL {within}")
    joined = names.join(profiles, (F.col("username") == F.col("profile_username")) & near, "left")
    return joined.drop("username", "profile_username")


def abandoned_carts(log: DataFrame, cart: str = "/cart", checkout: str = "/checkout", gap_minutes: int = SESSION_GAP_MINUTES, late: str = LATE) -> DataFrame:
    """Visits in which a user opened the ``cart`` page but no ``checkout`` page after it.

    Visits are those of the batch report, :func:`nestflow.plans.traffic.log_sessions`: a new one starts after more than ``gap_minutes``
    without a request, and lines of one time are in the order of their ids. A visit is
    reported when no due line can prolong it. ``cart_time`` is the first time on the cart page.
    """
    lines = log.select("id", "username", F.substring_index("key", "?", 1).alias("page"), request_time().alias("time")).where("time IS NOT NULL AND (username IS NOT NULL OR id IS NULL)")
    lines = lines.withWatermark("time", late).dropDuplicates(["id", "username", "time"])
    # times are whole seconds, so half a second more lets exactly gap_minutes go on
    visit = F.session_window("time", f"{60 * gap_minutes} seconds 500 milliseconds")
    line = F.struct("time", "id")
    visits = lines.groupBy(visit.alias("visit"), "username").agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.count("*").alias("requests"),
        F.min(F.when(F.col("page") == cart, line)).alias("cart"), F.max(F.when(F.col("page") == checkout, line)).alias("checkout"))
    left = visits.where(F.col("cart").isNotNull() & (F.col("checkout").isNull() | (F.col("checkout") < F.col("cart"))))
    return left.select("username", "session_start", "session_end", F.col("cart.time").alias("cart_time"), "requests")
