"""Live reports over records that arrive in several batches, against plain loops over all records.

The heartbeats that end the streams are made up.
"""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from helpers import bag
from pyspark.sql import functions as F

from nestflow.plans import messages
from nestflow.schemas import ACCESS_LOG, TOPIC_RECORD
from nestflow.session import read_table
from nestflow.streaming import live
from nestflow.streaming.jobs import deliver_all


def replayed(spark, table, schema, folder, batches=3, **beat):
    """The table as a stream of several batches, the last one a heartbeat."""
    for i in range(batches):
        part = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(batches)) == i)
        part.coalesce(1).write.mode("append").parquet(folder)
    last = [F.lit(beat.get(field.name)).cast(field.dataType).alias(field.name) for field in schema]
    spark.range(1).select(*last).write.mode("append").parquet(folder)
    return lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture(scope="module")
def records(spark, tables_dir, tmp_path_factory):
    table = read_table(spark, tables_dir, "topic_records")
    return table, replayed(spark, table, TOPIC_RECORD, f"{tmp_path_factory.mktemp('live')}/records", timestamp="2100-01-01 00:00:00")


def test_hours_are_counted_once(spark, records):
    table, stream = records
    seen, hours = set(), defaultdict(lambda: [0, 0, set(), 0])
    for r in table.collect():
        if (place := (r.topic, r.partition, r.offset)) not in seen:
            seen.add(place)
            hour = hours[r.topic, r.timestamp.replace(minute=0, second=0, microsecond=0)]
            hour[0] += 1
            hour[1] += r.value is None
            hour[2] |= {bytes(r.key)} if r.key is not None else set()
            hour[3] += len(r.value or b"")
    found = deliver_all(spark, live.hourly_volume(stream(), "100 days"), "hours").collect()
    assert bag(found) == bag((*key, n, nulls, len(keys), size) for key, (n, nulls, keys, size) in hours.items())


def test_names_are_linked_to_profiles_around_them(spark, records):
    table, stream = records
    once = table.dropDuplicates(["topic", "partition", "offset"])
    profiles = defaultdict(list)
    for r in messages.flatten_profile_messages(once.where("topic = 'profile-events'"), keep=("timestamp",)).collect():
        profiles[r.username].append((r.timestamp, r.nationality, r.first, r.last, r.email))
    want = []
    for r in once.where("topic = 'name-events'").collect():
        key = bytes(r.key).decode() if r.key is not None else None
        near = [p for p in profiles.get(key, []) if key is not None and abs(p[0] - r.timestamp) <= dt.timedelta(days=7)]
        want += [(r.partition, r.offset, r.timestamp, *p) for p in near or [(None,) * 5]]
    found = deliver_all(spark, live.link_names_to_profiles(stream(), stream(), late="100 days"), "links").drop("name").collect()
    assert bag(found) == bag(want)


def test_carts_are_reported_if_no_checkout_follows(spark, tables_dir, tmp_path):
    # made-up visits in addition to the given ones, which may hold no abandoned cart
    pages = {"a": "/cart /pay", "b": "/cart /checkout", "c": "/checkout /cart?x=1 /", "d": "/ /checkout"}
    rows = [(f"{user}{i}", user, f"01/Nov/2025:10:{i * 30 % 60:02d}:00", page) for user, visit in pages.items() for i, page in enumerate(visit.split()[:2])]
    made_up = spark.createDataFrame(rows, "id string, username string, createdt string, key string")
    log = read_table(spark, tables_dir, "access_log").select(*ACCESS_LOG.names).unionByName(made_up, allowMissingColumns=True)
    users = defaultdict(set)
    for r in log.collect():
        try:
            time = dt.datetime.strptime(r.createdt or "", "%d/%b/%Y:%H:%M:%S")
        except ValueError:
            continue
        if r.username is not None:
            users[r.username].add((time, r.id, (r.key or "").split("?")[0]))
    want = Counter()
    for user, lines in users.items():
        visits = []
        for line in sorted(lines):
            if not visits or line[0] - visits[-1][-1][0] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(line)
        for visit in visits:
            pages = [page for _, _, page in visit]
            if "/cart" in pages and "/checkout" not in pages[pages.index("/cart"):]:
                want[user, visit[0][0], visit[-1][0], visit[pages.index("/cart")][0], len(visit)] += 1
    stream = replayed(spark, log, ACCESS_LOG, f"{tmp_path}/log", createdt="01/Jan/2100:00:00:00")
    assert bag(deliver_all(spark, live.abandoned_carts(stream(), late="100 days"), "carts").collect()) == want
    assert {user for user, *_ in want} >= {"a", "c"} and not {"b", "d"} & {user for user, *_ in want}
