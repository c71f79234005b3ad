from __future__ import annotations

import json
from collections import Counter

import pytest
from helpers import assert_same_rows, bag

from nestflow.operators.json_profile import json_path_counts, walk_paths, _loads
from nestflow.plans import messages
from nestflow.schemas import TOPIC_RECORD

# made-up message payloads for the test, including deliberately broken JSON and invalid UTF-8
PAYLOADS = [
    b'{"results":[{"user":{"username":"a1","dob":5}},{"user":{"username":"22"}}]}',
    b'{"results":[null]}',
    b'{"results":[]}',
    b'{"Results":[{"user":{}}]}',
    b"{broken",
    None,
    b'{"results":"text"}',
    b'{"results":[{"user":{"username":"z\xff9"}}]}',
]


@pytest.fixture
def records(spark):
    rows = [(None, value, "profile-events", 0, i, None, 0) for i, value in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_profile_message_rows(records):
    rows = messages.flatten_profile_messages(records).collect()
    assert [(r.username, r.dob) for r in rows] == [("a", "5"), ("", None), (None, None), ("z�", None)]
    assert len(rows[0]) == 25


def test_quarantine_reasons_and_pass_through(records):
    quarantined, passed = messages.quarantine_messages(records)
    got = {r.offset: r.reason for r in quarantined.collect()}
    assert got == {2: "no_results", 3: "no_results", 4: "malformed", 5: "null", 6: "no_results"}
    assert sorted(r.offset for r in passed.collect()) == [0, 1, 7]
    assert {r.offset: r.value for r in quarantined.collect()}[5] is None


def test_dedupe_keeps_one_row_per_position(spark, tables_dir):
    deduped = messages.run_dedupe_topic_records(spark, tables_dir)
    keys = [(r.topic, r.partition, r.offset) for r in deduped.collect()]
    assert len(keys) == len(set(keys))
    assert_same_rows(deduped, tables_dir, messages.DEDUPE_TOPIC_RECORDS_SQL)


def test_schema_drift_counts_match_a_direct_walk(spark, tables_dir):
    records = messages.of_topics(messages.records_table(spark, tables_dir), messages.PROFILE_TOPIC)
    expected = Counter()
    for row in records.select("value").collect():
        if row.value is None:
            continue
        try:
            document = _loads(bytes(row.value).decode("utf-8", errors="replace"))
        except ValueError:
            continue
        expected.update(walk_paths(document))
    got = {(r.path, r.json_type): r["values"] for r in messages.message_schema_drift(records).collect()}
    assert got == dict(expected)


def test_path_walk_names_and_types(spark):
    text = json.dumps({"a": {"b": [1, "x", None, {"c": True}]}, "d": []})
    got = Counter(walk_paths(_loads(text)))
    assert got == Counter({("a", "object"): 1, ("a.b", "array"): 1, ("a.b[]", "number"): 1, ("a.b[]", "string"): 1,
                           ("a.b[]", "null"): 1, ("a.b[]", "object"): 1, ("a.b[].c", "boolean"): 1, ("d", "array"): 1})
    df = spark.createDataFrame([(text,), ("{bad",), (None,), (json.dumps({"version": "1", "x": 2}),)], "t string")
    grouped = {(r.version, r.path, r.json_type): r["values"] for r in json_path_counts(df, "t", "version").collect()}
    assert grouped[("1", "x", "number")] == 1 and grouped[(None, "a.b[]", "object")] == 1


def test_backfill_equals_profile_rows(spark, tables_dir):
    from nestflow.streaming import jobs

    batch = jobs.run_backfill_profile_messages(spark, tables_dir)
    direct = messages.flatten_profile_messages(messages.of_topics(messages.records_table(spark, tables_dir), messages.PROFILE_TOPIC))
    assert bag(batch.collect()) == bag(direct.collect())
    assert batch.columns == messages.MESSAGE_COLUMNS


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_replay_report_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(messages.run_topic_replay_report(spark, folder), folder, messages.TOPIC_REPLAY_REPORT_SQL)


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def _brute_force_profiles(records):
    """Flattened profile rows computed row by row in Python, as a cross-check."""
    fields = [("gender",), ("name", "title"), ("name", "first"), ("name", "last"), ("location", "street"),
              ("location", "city"), ("location", "state"), ("location", "zip"), ("email",), ("username",),
              ("password",), ("salt",), ("md5",), ("sha1",), ("sha256",), ("registered",), ("dob",), ("phone",),
              ("cell",), ("picture", "large"), ("picture", "medium"), ("picture", "thumbnail")]
    rows = []
    for value in records:
        if value is None:
            continue
        try:
            doc = json.loads(bytes(value).decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for element in doc["results"]:
            user = element.get("user") if isinstance(element, dict) else None
            leaf = {}
            for path in fields:
                node = user
                for key in path:
                    node = node.get(key) if isinstance(node, dict) else None
                leaf[path[-1]] = _text(node)
            if leaf["username"] is not None:
                leaf["username"] = "".join(c for c in leaf["username"] if c not in "0123456789")
            leaf.update(nationality=_text(doc.get("nationality")), seed=_text(doc.get("seed")), version=_text(doc.get("version")))
            rows.append(tuple(leaf[c] for c in messages.MESSAGE_COLUMNS))
    return Counter(rows)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_profile_messages_match_a_row_by_row_flatten(spark, request, which):
    folder = request.getfixturevalue(which)
    records = messages.of_topics(messages.records_table(spark, folder), messages.PROFILE_TOPIC)
    expected = _brute_force_profiles(r.value for r in records.select("value").collect())
    got = Counter(tuple(r) for r in messages.flatten_profile_messages(records).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_quarantine_matches_a_row_by_row_check(spark, request, which):
    folder = request.getfixturevalue(which)
    records = messages.of_topics(messages.records_table(spark, folder), messages.PROFILE_TOPIC)
    expected = Counter()
    for r in records.select("topic", "partition", "offset", "value").collect():
        if r.value is None:
            expected[(r.topic, r.partition, r.offset, None, "null")] += 1
            continue
        text = bytes(r.value).decode("utf-8", errors="replace")
        try:
            doc = json.loads(text)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            expected[(r.topic, r.partition, r.offset, text, "malformed")] += 1
        elif not (isinstance(doc.get("results"), list) and doc["results"]):
            expected[(r.topic, r.partition, r.offset, text, "no_results")] += 1
    quarantined, _ = messages.quarantine_messages(records)
    assert Counter(tuple(r) for r in quarantined.collect()) == expected
