"""Looking back within groups, and as-of joins, against plain loops. All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from helpers import bag, plan_text
from pyspark.sql import functions as F

from nestflow.operators import ordered as operators_ordered
from nestflow.operators.ordered import as_of_join, with_last_before

START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("ahead", [False, True])
def test_last_value_before_a_row_is_found_across_buckets(spark, ahead):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), n, rng.choice([None, None, n * 10])) for n in range(200)]
    df = spark.createDataFrame(rows, "k string, n int, v int")
    found = with_last_before(df, ["k"], "n", "v", "last", F.floor(F.col("n") / 7), ahead).collect()
    for k, n, v, last in found:
        others = [w for j, m, w in rows if j == k and k is not None and w is not None and (m > n if ahead else m < n)]
        assert last == (others[0 if ahead else -1] if others else None)
    assert bag(r[:3] for r in found) == bag(rows)


@pytest.mark.parametrize("broadcast", [True, False])
def test_every_row_gets_what_was_valid_at_its_time(spark, broadcast):
    rng = random.Random(2)
    moment = lambda: START + dt.timedelta(hours=rng.randrange(240))
    versions = sorted({(rng.choice("abc"), moment()) for _ in range(60)}) + [(None, START)]
    lines = [(i % 50, rng.choice(["a", "b", "c", "d", None]), rng.choice([None, moment(), moment()])) for i in range(300)]
    left = spark.createDataFrame(lines, "id int, name string, at timestamp")
    right = spark.createDataFrame([(k, t, None if i % 9 == 0 else i) for i, (k, t) in enumerate(versions)], "name string, since timestamp, n int")
    want = []
    for i, name, at in lines:
        valid = [(t, None if n % 9 == 0 else n) for n, (k, t) in enumerate(versions) if k == name and name and at and t <= at]
        want.append((i, name, at, *(max(valid, key=lambda v: v[0]) if valid else (None, None))))
    assert bag(as_of_join(left, right, "name", "at", "since", broadcast).collect()) == bag(want)


def test_large_histories_are_not_joined_pair_by_pair(spark):
    left = spark.range(10).selectExpr("id", "'a' AS name", "timestamp_seconds(id) AS at")
    right = spark.range(10).selectExpr("'a' AS name", "timestamp_seconds(id) AS since")
    plan = plan_text(as_of_join(left, right, "name", "at", "since", broadcast=False))
    assert "Window" in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan


def test_rows_that_match_nothing_are_not_put_in_order(spark, monkeypatch):
    ordered, plain = [], operators_ordered.with_last_before

    def recorded(rows, *rest, **options):
        ordered.extend((r.key, r.row.id) for r in rows.where("moment.line = 1").collect())
        return plain(rows, *rest, **options)

    monkeypatch.setattr(operators_ordered, "with_last_before", recorded)
    left = spark.createDataFrame([(1, "a", 5), (2, "a", 3), (3, "b", 5), (4, None, 5), (5, "a", None), (6, "a", 4)], "id int, name string, at long")
    left = left.withColumn("at", F.timestamp_seconds("at"))
    right = spark.sql("SELECT 'a' AS name, timestamp_seconds(4) AS since, 7 AS n")
    found = as_of_join(left, right, "name", "at", "since", broadcast=False)
    assert {r.id: r.n for r in found.collect()} == {1: 7, 2: None, 3: None, 4: None, 5: None, 6: 7}
    assert sorted(ordered) == [("a", 1), ("a", 6)]
