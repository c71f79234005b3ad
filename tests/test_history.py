"""Profile versions and enrichment as of a moment, against plain loops over the same records."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from helpers import bag
from pyspark.sql import functions as F

from nestflow.plans import access_log, history, messages
from nestflow.session import read_table


def plain_history(spark, tables_dir):
    flat = messages.flatten_profile_messages(read_table(spark, tables_dir, "topic_records").where("topic = 'profile-events'"),
                                             keep=("partition", "offset", "timestamp"), with_position=True).where("username IS NOT NULL")
    states = defaultdict(dict)
    for r in sorted(flat.collect(), key=lambda r: (r.partition, r.offset, r.position)):
        states[r.username][r.timestamp] = tuple(r[name] for name in history.PROFILE_FIELDS)
    versions = []
    for username, told in states.items():
        runs = []
        for time, profile in sorted(told.items()):
            if not runs or runs[-1][1] != profile:
                runs.append((time, profile))
        versions += [(username, *profile, time, after[0]) for (time, profile), after in zip(runs, [*runs[1:], (None,)])]
    return versions


def test_history_equals_a_plain_walk_in_time_order(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        assert bag(history.run_profile_history(spark, folder).collect()) == bag(plain_history(spark, folder))


def test_history_does_not_depend_on_batches(spark, tables_dir, tmp_path):
    records = read_table(spark, tables_dir, "topic_records")
    for batch, part in [(2, 1), (1, 0), (2, 1), (3, 2)]:  # out of order, and one batch twice
        history.merge_into_history(records.where(F.pmod("offset", F.lit(3)) == part), f"{tmp_path}/history", batch)
    assert bag(history.read_history(spark, f"{tmp_path}/history").collect()) == bag(plain_history(spark, tables_dir))


def test_a_profile_that_returns_starts_a_new_version(spark):
    # made-up messages: the mail address changes, changes back and is told twice
    mails = ["a@example.org", "b@example.org", "b@example.org", "a@example.org", None]
    rows = [("profile-events", 0, i, dt.datetime(2025, 10, 1 + i), json.dumps({"results": [{"user": {"username": "ann1", "email": mail}}]}).encode()) for i, mail in enumerate(mails)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    states = messages.flatten_profile_messages(records, keep=("timestamp",))
    found = history.profile_versions(states).orderBy("valid_from").collect()
    assert [(r.username, r.email, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        ("ann", "a@example.org", 1, 2), ("ann", "b@example.org", 2, 4), ("ann", "a@example.org", 4, 5), ("ann", None, 5, None)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_log_rows_get_the_profile_of_their_time(spark, tables_dir, broadcast):
    versions = defaultdict(list)
    for username, *profile, since, _ in plain_history(spark, tables_dir):
        versions[username].append((since, profile))
    log = read_table(spark, tables_dir, "access_log").select(*access_log.ACCESS_LOG_COLUMNS)
    want = []
    for row in log.collect():
        try:
            time = dt.datetime.strptime(row.createdt or "", "%d/%b/%Y:%H:%M:%S")
        except ValueError:
            time = None
        valid = [(since, profile) for since, profile in versions.get(row.username, []) if time and since <= time]
        since, profile = max(valid) if valid else (None, [None] * len(history.PROFILE_FIELDS))
        want.append((*row, *profile, since))
    past = history.run_profile_history(spark, tables_dir).checkpoint()
    assert bag(history.enrich_at_time(log, past, broadcast).collect()) == bag(want) and any(row[-1] for row in want)
