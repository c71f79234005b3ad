from __future__ import annotations

import datetime as dt

import pytest
from helpers import bag
from pyspark.sql import functions as F

from nestflow.plans import messages
from nestflow.sources.topics import read_topic_archive
from nestflow.streaming import AVAILABLE_NOW, await_completion, batch_writer, deliver, read_resolved, stop_after_batches
from nestflow.streaming import jobs


@pytest.fixture(scope="module")
def archive(spark, tables_dir, tmp_path_factory):
    """The topic records split over several files, one micro-batch per file."""
    folder = str(tmp_path_factory.mktemp("archive") / "records")
    messages.records_table(spark, tables_dir).repartition(5, "partition").write.parquet(folder)
    return folder


def _stream(spark, folder):
    return read_topic_archive(spark, folder, max_files_per_trigger=1)


def test_stream_equals_batch_for_any_split(spark, tables_dir, archive, tmp_path):
    out = str(tmp_path / "out")
    query = deliver(jobs.profiles_stream(_stream(spark, archive)), jobs.parquet_appender(out), str(tmp_path / "ck"),
                    AVAILABLE_NOW)
    await_completion(query)
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) > 1
    batch = jobs.profiles_stream(messages.records_table(spark, tables_dir))
    assert bag(spark.read.parquet(out).collect()) == bag(batch.collect())


def test_restart_reads_only_new_files(spark, tables_dir, tmp_path):
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    records = messages.records_table(spark, tables_dir)
    records.where("partition < 3").write.parquet(folder)
    await_completion(deliver(messages.name_payloads(_stream(spark, folder)), jobs.parquet_appender(out), ck, AVAILABLE_NOW))
    first = spark.read.parquet(out).count()
    records.where("partition >= 3").write.mode("append").parquet(folder)
    await_completion(deliver(messages.name_payloads(_stream(spark, folder)), jobs.parquet_appender(out), ck, AVAILABLE_NOW))
    assert spark.read.parquet(out).count() == records.count()
    assert 0 < first < records.count()


def test_empty_batches_write_nothing(spark, tables_dir, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    messages.records_table(spark, tables_dir).where("topic = 'no-such-topic'").write.parquet(folder)
    query = deliver(messages.name_payloads(_stream(spark, folder)), jobs.parquet_appender(out), str(tmp_path / "ck"),
                    AVAILABLE_NOW, skip_empty=True)
    await_completion(query)
    import os

    assert not os.path.exists(out)


def test_stamped_time_is_one_value_per_batch_and_not_before_start(spark, archive, tmp_path):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    out = str(tmp_path / "out")
    seen = []

    def remember(batch, batch_id):
        seen.append(batch.select(F.countDistinct("time")).first()[0])
        batch.write.mode("append").parquet(out)

    sdf = jobs.stamped_names(_stream(spark, archive), [messages.NAME_TOPIC])
    await_completion(deliver(sdf, remember, str(tmp_path / "ck"), AVAILABLE_NOW, skip_empty=True))
    stored = spark.read.parquet(out)
    assert set(seen) == {1}
    assert stored.agg(F.min("time")).first()[0] >= start


def test_upserts_survive_a_restart_without_doubling(spark, tables_dir, archive, tmp_path):
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    key = ["topic", "partition", "offset", "position"]

    def rows():
        return jobs.keyed_profiles_stream(_stream(spark, archive)).drop("timestamp")

    stop_after_batches(deliver(rows(), batch_writer(table), ck, {"processingTime": "0 seconds"}), 1)
    await_completion(deliver(rows(), batch_writer(table), ck, AVAILABLE_NOW))
    resolved = read_resolved(spark, table, key)
    keys = [tuple(r[k] for k in key) for r in resolved.collect()]
    assert len(keys) == len(set(keys))
    expected = jobs.keyed_profiles_stream(messages.records_table(spark, tables_dir)).drop("timestamp").dropDuplicates(key)
    assert bag(resolved.collect()) == bag(expected.collect())


def test_dimension_does_not_depend_on_batching(spark, tables_dir, archive):
    streamed = jobs.run_stream_upsert_profile_dimension(spark, tables_dir)
    split = _dimension_from(spark, archive)
    assert bag(streamed.collect()) == bag(split.collect())
    names = [r.username for r in streamed.collect()]
    assert len(names) == len(set(names))


def _dimension_from(spark, folder):
    from nestflow.session import workspace

    base = workspace(spark, "dimension-test")
    keyed = jobs.keyed_profiles_stream(_stream(spark, folder), strip=False).where(F.col("username").isNotNull())
    order = [F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("position")]
    others = [c for c in messages.MESSAGE_COLUMNS if c != "username"]
    rows = keyed.select("username", *others, "timestamp", "partition", "offset", "position")
    await_completion(deliver(rows, batch_writer(f"{base}/t", ["username"], order), f"{base}/ck", AVAILABLE_NOW))
    resolved = read_resolved(spark, f"{base}/t", ["username"], order)
    return resolved.select("username", *others, F.col("timestamp").alias("event_time"))


def test_enrich_names_stream_matches_batch(spark, tables_dir):
    from nestflow.plans.profiles import flatten_profiles

    streamed = jobs.run_stream_enrich_names(spark, tables_dir)
    profiles = flatten_profiles(spark.read.parquet(f"{tables_dir}/profile_responses.parquet"))
    names = messages.of_topics(messages.records_table(spark, tables_dir), messages.NAME_TOPIC)
    batch = messages.enrich_names(names, messages.name_lookup(profiles))
    assert bag(streamed.collect()) == bag(batch.collect())


def test_topic_reads_keep_every_record(spark, tables_dir):
    binary = jobs.run_read_topic_binary(spark, tables_dir)
    text = jobs.run_read_topic_text(spark, tables_dir)
    records = messages.records_table(spark, tables_dir)
    assert bag(binary.collect()) == bag(records.where("topic = 'profile-events'").collect())
    assert text.count() == records.count()


def test_overwrite_delivery_keeps_only_the_last_batch(spark, archive, tmp_path):
    out = str(tmp_path / "out")
    seen = []

    def count_then_replace(batch, batch_id):
        seen.append(batch.count())
        jobs.parquet_replacer(out)(batch, batch_id)

    query = deliver(jobs.profiles_stream(_stream(spark, archive)), count_then_replace, str(tmp_path / "ck"), AVAILABLE_NOW)
    await_completion(query)
    assert len(seen) > 1
    assert spark.read.parquet(out).count() == seen[-1]


def test_replayed_batch_is_stored_once(spark, tables_dir, tmp_path):
    path = str(tmp_path / "batches")
    rows = messages.name_payloads(messages.records_table(spark, tables_dir))
    write = jobs.parquet_batches(path)
    write(rows, 0)
    write(rows.limit(5), 1)
    write(rows.limit(5), 1)  # the same batch delivered again after a restart
    assert jobs.read_batches(spark, path, rows).count() == rows.count() + 5


def test_stream_dimension_matches_a_row_by_row_pick(spark, tables_dir):
    import json

    streamed = jobs.run_stream_upsert_profile_dimension(spark, tables_dir)
    records = messages.of_topics(messages.records_table(spark, tables_dir), messages.PROFILE_TOPIC)
    best = {}
    for r in records.collect():
        if r.value is None:
            continue
        try:
            doc = json.loads(bytes(r.value).decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for position, element in enumerate(doc["results"], start=1):
            user = element.get("user") if isinstance(element, dict) else None
            name = user.get("username") if isinstance(user, dict) else None
            if name is None:
                continue
            name = name if isinstance(name, str) else json.dumps(name)
            order = (r.timestamp, r.partition, r.offset, position)
            if name not in best or order > best[name][0]:
                best[name] = (order, r.timestamp)
    got = {r.username: r.event_time for r in streamed.collect()}
    assert got == {name: ts for name, (_, ts) in best.items()}


def test_name_enrichment_matches_a_row_by_row_join(spark, tables_dir):
    from collections import Counter

    from nestflow.plans.profiles import flatten_profiles

    streamed = jobs.run_stream_enrich_names(spark, tables_dir)
    profiles = {}
    for p in flatten_profiles(spark.read.parquet(f"{tables_dir}/profile_responses.parquet")).collect():
        if p.username is not None:
            profiles.setdefault(p.username, []).append((p.nationality, p.first, p.last, p.email))
    expected = Counter()
    names = messages.of_topics(messages.records_table(spark, tables_dir), messages.NAME_TOPIC)
    for r in names.collect():
        name = None if r.value is None else bytes(r.value).decode("utf-8", errors="replace")
        key = None if r.key is None else bytes(r.key).decode("utf-8", errors="replace")
        for match in profiles.get(key, [(None, None, None, None)]):
            expected[(r.partition, r.offset, name, key, *match)] += 1
    assert Counter(tuple(r) for r in streamed.collect()) == expected
