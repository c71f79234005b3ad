"""Tables stored as folders of part files, reruns, and values that need care at scale."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions.json import parse_json, valid_json_object
from nestflow.operators.enrich import lookup_join, measure_for_broadcast
from nestflow.operators.ranking import dense_rank_by_values
from nestflow.plans import access_log, messages
from nestflow.sinks.upserts import compact, read_resolved, write_batch
from nestflow.streaming import jobs

from helpers import bag, plan_text


@pytest.fixture(scope="module")
def folder_tables(spark, tables_dir, tmp_path_factory):
    """The same tables with the topic records as a folder of part files."""
    folder = tmp_path_factory.mktemp("tables")
    spark.read.parquet(f"{tables_dir}/topic_records.parquet").repartition(3).write.parquet(f"{folder}/topic_records.parquet")
    shutil.copy(f"{tables_dir}/profile_responses.parquet", folder)
    return str(folder)


@pytest.mark.parametrize("job", [
    jobs.run_stream_profiles_load, jobs.run_stream_upsert_profile_dimension, jobs.run_stream_enrich_names, jobs.run_stream_tail_payloads,
    jobs.run_read_topic_binary, jobs.run_read_topic_text, jobs.run_overwrite_wide_column_table])
def test_streams_read_folder_tables_whole(spark, tables_dir, folder_tables, job):
    want = bag(job(spark, tables_dir).collect())
    assert want and bag(job(spark, folder_tables).collect()) == want


def test_names_and_counts_from_folder_tables(spark, folder_tables):
    records = spark.read.parquet(f"{folder_tables}/topic_records.parquet")
    assert jobs.run_stream_names_to_database(spark, folder_tables).count() == records.where("topic = 'name-events'").count()
    assert jobs.run_console_sink(spark, folder_tables).agg(F.sum("rows")).first()[0] == records.count()


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.archive_stream(spark, str(tmp_path))


def test_a_stream_does_not_replace_compacted_rows(spark, tmp_path):
    rows = lambda *keys: spark.createDataFrame([(key, "x") for key in keys], "key string, value string")
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    write_batch(rows("a", "b"), 0, old, ["key"], ["value"])
    compact(spark, old, new, ["key"], ["value"])
    write_batch(rows("c"), 0, new, ["key"], ["value"])  # the first batch of a stream with a new checkpoint
    assert {r.key for r in read_resolved(spark, new, ["key"], ["value"]).collect()} == {"a", "b", "c"}


def test_a_daily_rerun_replaces_the_whole_day(spark, tables_dir, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    shutil.copy(f"{tables_dir}/profile_responses.parquet", tables)
    log = spark.read.parquet(f"{tables_dir}/access_log.parquet").where("createdt IS NOT NULL").limit(20)
    log = log.withColumn("createdt", F.lit("15/Nov/2025:10:00:00"))
    log.withColumn("username", F.lit("nobody")).write.parquet(f"{tables}/access_log.parquet")
    run = lambda day: access_log.run_enrich_access_log_daily(spark, str(tables), day, out)
    assert run("2025-11-15").where("output = 'unmatched'").count() == 20
    assert run("2025-11-16").count() == 0
    log.limit(0).write.mode("overwrite").parquet(f"{tables}/access_log.parquet")
    assert run("2025-11-15").count() == 0


def test_text_after_a_json_object_is_malformed(spark):
    # made-up bodies, most of them corrupted on purpose
    bodies = ['{"a": 1}', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}}', '{"a": 1', "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        parse_json("body", T.StructType().add("a", T.IntegerType()))["a"].alias("a"), valid_json_object("body").alias("valid"))
    assert [tuple(r) for r in rows.collect()] == [(1, True)] + [(None, False)] * 6


def test_quarantine_keeps_every_record(spark, tables_dir, tmp_path):
    bad = messages.run_quarantine_bad_messages(spark, tables_dir, str(tmp_path / "judged"))
    good = spark.read.parquet(str(tmp_path / "judged/outcome=passed"))
    assert bad.count() + good.count() == spark.read.parquet(f"{tables_dir}/topic_records.parquet").where("topic = 'profile-events'").count()


def test_null_groups_are_ranked(spark):
    rows = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, v int")
    assert bag(dense_rank_by_values(rows, ["g"], F.col("v")).collect()) == bag([(None, 2, 2), (None, 1, 1), ("a", 5, 1)])


def test_null_keys_are_spread_and_kept(spark):
    left = spark.range(1000).select(F.when(F.col("id") % 2 == 0, "k").alias("key"), "id")
    right = spark.createDataFrame([("k", 1)], "name string, n int")
    joined = lookup_join(left, right, "key", "name", broadcast=False)
    assert joined.columns == ["key", "id", "name", "n"] and joined.count() == 1000 and joined.where("n = 1").count() == 500
    assert "__bucket" in plan_text(joined)


def test_measuring_moves_sums_only(spark):
    assert measure_for_broadcast(spark.range(10), max_rows=10).broadcast
    assert not measure_for_broadcast(spark.range(11), max_rows=10).broadcast
