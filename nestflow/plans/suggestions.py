"""Suggestions for log usernames that no directory profile has, such as misspelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.fuzzy import near_pairs
from nestflow.plans.access_log import unmatched_log_usernames
from nestflow.plans.profiles import flatten_profiles
from nestflow.session import read_table


def suggest_usernames(log: DataFrame, profiles: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each unmatched log username the nearest profile username, at most ``most_edits`` away.

    Of several at the same distance the first as text is suggested, and ``candidates`` tells
    how many there are. Names without any near one have NULL and 0. ``log_rows`` are the
    name's rows in the log.
    """
    unmatched = unmatched_log_usernames(log, profiles).where("username IS NOT NULL").checkpoint(eager=True)
    known = profiles.select(F.col("username").alias("near")).where("near IS NOT NULL").distinct()
    pairs = near_pairs(unmatched.select(F.col("username").alias("name")), known, most_edits)
    at = pairs.groupBy("name", "distance").agg(F.min("near").alias("suggestion"), F.count("*").alias("candidates"))
    best = at.groupBy("name").agg(F.min(F.struct("distance", "suggestion", "candidates")).alias("best"))
    return unmatched.join(best, F.col("username") == F.col("name"), "left").select(
        "username", "log_rows", "best.suggestion", "best.distance", F.coalesce("best.candidates", F.lit(0)).alias("candidates"))


def run_suggest_username_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest directory username for each log username that matches none."""
    profiles = flatten_profiles(read_table(spark, tables_dir, "profile_responses")).select("username")
    return suggest_usernames(read_table(spark, tables_dir, "access_log"), profiles.checkpoint(eager=True))
