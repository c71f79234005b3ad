from __future__ import annotations

import pytest
from helpers import plan_text
from hypothesis import given, settings
from hypothesis import strategies as st

from nestflow.functions import strip_digits
from nestflow.plans import access_log, messages, orders, profiles


@pytest.mark.parametrize(
    "fn",
    [
        profiles.run_flatten_profiles,
        profiles.run_upsert_profile_dimension,
        access_log.run_lookup_join_profiles,
        access_log.run_enrich_match_summary,
        messages.run_quarantine_bad_messages,
        orders.run_order_theme,
    ],
)
def test_transforms_stay_in_the_jvm(spark, tables_dir, fn):
    plan = plan_text(fn(spark, tables_dir))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_profile_scan_reads_only_the_body(spark, tables_dir):
    plan = plan_text(profiles.run_flatten_profiles(spark, tables_dir))
    assert "ReadSchema: struct<body:string>" in plan


def test_day_filter_reaches_the_scan(spark, tables_dir):
    plan = plan_text(access_log.enrich_day(*access_log._inputs(spark, tables_dir), day="2025-11-15"))
    assert "StringStartsWith(createdt,15/Nov/2025)" in plan


def test_summary_reduces_both_sides_before_joining(spark, tables_dir):
    plan = plan_text(access_log.run_enrich_match_summary(spark, tables_dir))
    assert plan.count("partial_count") >= 2
    assert "BroadcastHashJoin" in plan


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab09 Z7", max_size=10)), min_size=1, max_size=6))
def test_digit_stripping_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    once = df.select(strip_digits("s").alias("s"))
    twice = once.select(strip_digits("s").alias("s"))
    got = [r.s for r in once.collect()]
    assert got == [r.s for r in twice.collect()]
    assert got == [None if n is None else "".join(c for c in n if c not in "0123456789") for n in names]


def test_window_top_k_limits_each_group_before_the_shuffle(spark, tables_dir):
    from pyspark.sql import functions as F

    from nestflow.operators import top_per_group

    pairs = orders.matched_attributes(*orders._tables(spark, tables_dir))
    plan = plan_text(top_per_group(pairs, ["order_no"], [F.col("priority").asc_nulls_first()], k=2))
    assert "WindowGroupLimit" in plan and "Partial" in plan
