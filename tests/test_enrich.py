from __future__ import annotations

import datetime as dt
import json

import pytest
from helpers import assert_same_rows, bag, plan_text

from nestflow.plans import access_log, profiles
from nestflow.schemas import ACCESS_LOG_COLUMNS

LOG_SCHEMA = ", ".join(f"{c} string" for c in ACCESS_LOG_COLUMNS)


def _log_row(id_, username):
    values = {c: None for c in ACCESS_LOG_COLUMNS}
    values.update(id=id_, username=username, method="GET")
    return tuple(values[c] for c in ACCESS_LOG_COLUMNS)


def _body(users, nationality="XX"):
    envelope = {"results": [{"user": u} for u in users], "seed": "s", "version": "0.8"}
    if nationality is not None:
        envelope["nationality"] = nationality
    return json.dumps(envelope)


@pytest.fixture
def small(spark):
    # made-up log lines and directory responses for the test
    log = spark.createDataFrame(
        [_log_row("1", "fox"), _log_row("2", "owl"), _log_row("3", "elk7"), _log_row("4", None), _log_row("5", "bat")],
        LOG_SCHEMA,
    )
    bodies = [
        (1, dt.datetime(2025, 10, 1), "u1", 200, _body([{"username": "fox1", "dob": 100}, {"username": "f2ox", "dob": 200},
                                                       {"username": "elk7", "dob": 300}])),
        (2, dt.datetime(2025, 10, 2), "u2", 200, _body([{"username": "bat9", "dob": 400}], nationality=None)),
        (3, dt.datetime(2025, 10, 3), "u3", 503, '{"error": "unavailable"}'),
        (4, dt.datetime(2025, 10, 4), "u4", 200, '{"results": [{"user": {"username": "cut'),
        (5, dt.datetime(2025, 10, 5), "u5", 200, '{"results": []}'),
    ]
    responses = spark.createDataFrame(bodies, "response_id long, requested_at timestamp, url string, http_status int, body string")
    return log, responses


def test_enrichment_splits_fills_and_multiplies(small):
    log, responses = small
    rows = access_log.enrich(log, profiles.flatten_profiles(responses), as_of="2025-01-02").collect()
    got = sorted((r.output, r.id, r.username, r.nationality, r.dob) for r in rows)
    assert got == sorted([
        ("matched", "1", "fox", "XX", 100),
        ("matched", "1", "fox", "XX", 200),
        ("unmatched", "2", "owl", "NOT AVAILABLE", 0),
        ("unmatched", "3", "elk7", "NOT AVAILABLE", 0),
        ("unmatched", "4", "NOT AVAILABLE", "NOT AVAILABLE", 0),
        ("unmatched", "5", "bat", "NOT AVAILABLE", 400),
    ])
    assert {r.current_date for r in rows} == {dt.date(2025, 1, 2)}
    matched = [r for r in rows if r.output == "matched"]
    assert all(r.site is None for r in matched)
    assert all(r.site == "NOT AVAILABLE" for r in rows if r.output == "unmatched")


def test_written_outputs_have_41_columns_and_one_date(spark, small, tmp_path):
    log, responses = small
    paths = access_log.write_enrichment(access_log.enrich(log, profiles.flatten_profiles(responses)), str(tmp_path / "out"))
    matched = spark.read.parquet(paths["matched"])
    unmatched = spark.read.parquet(paths["unmatched"])
    assert len(matched.columns) == 41 and matched.columns == unmatched.columns
    assert "profile_username" in matched.columns and "output" not in matched.columns
    dates = {r[0] for r in matched.select("current_date").union(unmatched.select("current_date")).distinct().collect()}
    assert len(dates) == 1
    assert matched.count() + unmatched.count() == 6


def test_outcomes_go_to_caller_chosen_folders(spark, small, tmp_path):
    log, responses = small
    enriched = access_log.enrich(log, profiles.flatten_profiles(responses), as_of="2025-03-04")
    matched, unmatched = str(tmp_path / "m"), str(tmp_path / "u")
    access_log.write_outcomes(enriched, matched, unmatched)
    assert spark.read.parquet(matched).count() == 2 and spark.read.parquet(unmatched).count() == 4
    assert len(spark.read.parquet(matched).columns) == 41


def test_quarantine_reasons(small):
    _, responses = small
    got = {r.response_id: r.reason for r in profiles.quarantine_bad_responses(responses).collect()}
    assert got == {3: "status", 4: "malformed", 5: "no_results"}


def test_match_summary_law(small):
    log, responses = small
    flat = profiles.flatten_profiles(responses)
    got = {r.outcome: (r.rows, r.log_rows) for r in access_log.match_summary(log, flat).collect()}
    assert got == {"matched": (2, 1), "joined_no_nationality": (1, 1), "no_profile": (3, 3)}


def test_unmatched_usernames_include_null(small):
    log, responses = small
    got = {r.username: r.log_rows for r in access_log.unmatched_log_usernames(log, profiles.flatten_profiles(responses)).collect()}
    assert got == {"owl": 1, "elk7": 1, None: 1}


def test_current_profiles_merge_is_order_independent(spark, small):
    _, responses = small
    later = spark.createDataFrame(
        [(9, dt.datetime(2025, 9, 1), "u9", 200, _body([{"username": "fox1", "dob": 999}]))],
        responses.schema,
    )
    all_at_once = profiles.current_profiles(responses.unionByName(later))
    step = profiles.current_profiles(later, current=profiles.current_profiles(responses))
    reverse = profiles.current_profiles(responses, current=profiles.current_profiles(later))
    assert bag(all_at_once.collect()) == bag(step.collect()) == bag(reverse.collect())
    assert {r.username: r.dob for r in all_at_once.collect()}["fox1"] == 100


def test_fill_is_idempotent_and_complete(spark, tables_dir):
    once = access_log.run_fill_access_log_defaults(spark, tables_dir)
    twice = access_log.fill_log_defaults(once)
    assert bag(once.collect()) == bag(twice.collect())
    assert all(v is not None for row in once.collect() for v in row)


def test_preview_cuts_long_cells(spark, tables_dir):
    rows = access_log.run_preview_rows(spark, tables_dir).collect()
    assert len(rows) == 20
    for row in rows:
        for value in row:
            assert value is None or len(value) <= 20
    whole = access_log.run_preview_rows(spark, tables_dir, truncate=False).collect()
    assert len(whole) == 20


@pytest.mark.parametrize(
    "fn, sql",
    [
        (profiles.run_flatten_profiles, profiles.FLATTEN_PROFILES_SQL),
        (profiles.run_upsert_profile_dimension, profiles.UPSERT_PROFILE_DIMENSION_SQL),
        (profiles.run_username_collisions, profiles.USERNAME_COLLISIONS_SQL),
        (profiles.run_quarantine_bad_responses, profiles.QUARANTINE_BAD_RESPONSES_SQL),
        (access_log.run_lookup_join_profiles, access_log.LOOKUP_JOIN_PROFILES_SQL),
        (access_log.run_enrich_match_summary, access_log.ENRICH_MATCH_SUMMARY_SQL),
        (access_log.run_unmatched_log_usernames, access_log.UNMATCHED_LOG_USERNAMES_SQL),
        (access_log.run_dedupe_access_log, access_log.DEDUPE_ACCESS_LOG_SQL),
        (access_log.run_fill_access_log_defaults, access_log.FILL_ACCESS_LOG_DEFAULTS_SQL),
        (access_log.run_enrich_daily_match_rate, access_log.ENRICH_DAILY_MATCH_RATE_SQL),
        (access_log.run_access_log_late_lines, access_log.ACCESS_LOG_LATE_LINES_SQL),
    ],
)
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "fn, sql",
    [
        (access_log.run_enrich_access_log, access_log.ENRICH_ACCESS_LOG_SQL),
        (access_log.run_enrich_access_log_current_profiles, access_log.ENRICH_CURRENT_PROFILES_SQL),
        (access_log.run_enrich_access_log_daily, access_log.ENRICH_DAILY_SQL),
    ],
)
def test_enrichment_jobs_match_sql(spark, odd_dir, tmp_path, fn, sql):
    assert_same_rows(fn(spark, odd_dir, out_dir=str(tmp_path / "out")), odd_dir, sql)


def test_daily_rerun_replaces_only_its_day(spark, tables_dir, tmp_path):
    out = str(tmp_path / "daily")
    access_log.run_enrich_access_log_daily(spark, tables_dir, day="2025-11-15", out_dir=out)
    access_log.run_enrich_access_log_daily(spark, tables_dir, day="2025-11-16", out_dir=out)
    first = access_log.run_enrich_access_log_daily(spark, tables_dir, day="2025-11-15", out_dir=out)
    days = {r.log_date for r in spark.read.parquet(out).select("log_date").distinct().collect()}
    assert days == {dt.date(2025, 11, 15), dt.date(2025, 11, 16)}
    assert all(r.createdt.startswith("15/Nov/2025") for r in first.collect())


def test_join_row_count_law(spark, tables_dir):
    joined = access_log.run_lookup_join_profiles(spark, tables_dir)
    enriched = access_log.enrich(*access_log._inputs(spark, tables_dir))
    counts = {r.output: r["count"] for r in enriched.groupBy("output").count().collect()}
    assert sum(counts.values()) == joined.count()


def test_lookup_side_is_broadcast_when_small(spark, tables_dir):
    plan = plan_text(access_log.run_lookup_join_profiles(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_lookup_side_shuffles_when_over_the_bound(spark, tables_dir):
    log, flat = access_log._inputs(spark, tables_dir)
    from nestflow.operators.enrich import lookup_join

    joined = lookup_join(log.select(*ACCESS_LOG_COLUMNS), access_log.lookup_side(flat), "username", "profile_username",
                         max_rows=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(joined)
        assert joined.count() == access_log.run_lookup_join_profiles(spark, tables_dir).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_username_is_split_when_the_join_shuffles(spark):
    from pyspark.sql import functions as F

    from nestflow.operators.enrich import lookup_join

    # a third of all log rows share one username
    log = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 20_000).cast("string")))
        .alias("username"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    profiles = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("profile_username"),
                                          F.lit("XX").alias("nationality"))
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = lookup_join(log, profiles, "username", "profile_username", max_rows=10).select("username", "payload", "nationality")
        rows = joined.collect()
        plan = plan_text(joined)
    finally:
        for key in settings:
            spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(rows) == 600_000
    assert sum(1 for r in rows if r.username == "hot" and r.nationality is None) == 200_000
    assert "SortMergeJoin(skew=true)" in plan


def test_dimension_table_merges_batches_in_any_order(spark, tables_dir, tmp_path):
    responses = profiles.responses_table(spark, tables_dir)
    first, second = responses.where("response_id % 2 = 0"), responses.where("response_id % 2 = 1")
    forward, backward, whole = (str(tmp_path / name) for name in ("forward", "backward", "whole"))
    profiles.merge_into_dimension(first, forward, batch_id=1)
    profiles.merge_into_dimension(second, forward, batch_id=2)
    profiles.merge_into_dimension(second, backward, batch_id=1)
    profiles.merge_into_dimension(first, backward, batch_id=2)
    # writing a batch id again replaces that batch's rows, as a retried merge does
    profiles.merge_into_dimension(second, backward, batch_id=2)
    profiles.merge_into_dimension(first, backward, batch_id=2)
    profiles.merge_into_dimension(responses, whole)
    expected = bag(profiles.current_profiles(responses).collect())
    for path in (forward, backward, whole):
        assert bag(profiles.read_dimension(spark, path).collect()) == expected


def test_explicit_hot_key_split_gives_the_plain_join(spark):
    from pyspark.sql import functions as F

    from nestflow.operators.enrich import lookup_join

    # made-up rows: a third of them share one key, plus NULL keys and keys without a match
    log = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("username"),
        F.col("id"),
    )
    lookup = spark.createDataFrame(
        [("hot", "a"), ("hot", "b")] + [(f"k{i}", "x") for i in range(0, 400)], "profile_username string, tag string"
    )
    plain = lookup_join(log, lookup, "username", "profile_username", broadcast=False)
    split = lookup_join(log, lookup, "username", "profile_username", broadcast=False, hot_key_rows=1000, hot_key_buckets=8)
    assert bag(split.collect()) == bag(plain.collect())
    assert split.columns == plain.columns
    inner = lookup_join(log, lookup, "username", "profile_username", how="inner", broadcast=False, hot_key_rows=1000)
    assert inner.count() == plain.where("profile_username IS NOT NULL").count()


def test_shuffled_enrichment_with_hot_usernames_equals_broadcast(spark, odd_dir):
    from nestflow.operators.enrich import lookup_join

    log, flat = access_log._inputs(spark, odd_dir)
    left, right = log.select(*ACCESS_LOG_COLUMNS), access_log.lookup_side(flat)
    split = lookup_join(left, right, "username", "profile_username", broadcast=False, hot_key_rows=50, hot_key_buckets=4)
    assert bag(split.collect()) == bag(access_log.run_lookup_join_profiles(spark, odd_dir).collect())


@pytest.mark.parametrize("id_range", [7, 1000])
def test_late_lines_do_not_depend_on_the_id_ranges(spark, tables_dir, id_range):
    log = spark.read.parquet(f"{tables_dir}/access_log.parquet")
    assert bag(access_log.late_lines(log, id_range=id_range).collect()) == bag(access_log.late_lines(log).collect())


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_deduplicated_log_has_one_row_per_id(spark, request, which):
    folder = request.getfixturevalue(which)
    deduped = access_log.run_dedupe_access_log(spark, folder).collect()
    ids = [r.id for r in deduped]
    assert len(ids) == len(set(ids))
    assert set(map(tuple, deduped)) == set(map(tuple, spark.read.parquet(f"{folder}/access_log.parquet").collect()))
