from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestflow.functions import fill_defaults, strip_digits, truncate_cell, utf8_text
from nestflow.functions.stamps import run_date
from nestflow.operators import explode_nested_arrays, latest_per_key, select_leaves, split_tokens
from nestflow.sources.files import AVRO_FORMAT_CLASS, read_avro


def test_strip_digits_removes_only_ascii_digits(spark):
    df = spark.createDataFrame([("ab12c3",), ("١٢x",), ("007",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_digits("s")).collect()] == ["abc", "١٢x", "", None]


def test_utf8_text_replaces_invalid_bytes_like_python(spark):
    # made-up byte strings for the test, some deliberately invalid UTF-8
    samples = [b"plain", b"\xff\xfe", b"ok\xe2\x82", b"", None, "naïve".encode()]
    df = spark.createDataFrame([(bytearray(s) if s is not None else None,) for s in samples], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == [None if s is None else s.decode("utf-8", errors="replace") for s in samples]


def test_truncate_cell(spark):
    df = spark.createDataFrame([("x" * 20,), ("y" * 21,), (None,)], "s string")
    assert [r[0] for r in df.select(truncate_cell("s")).collect()] == ["x" * 20, "y" * 17 + "...", None]


def test_fill_defaults_by_type_and_idempotent(spark):
    df = spark.createDataFrame([(None, None, None, float("nan"), None)], "a string, b long, c boolean, d double, e date")
    once = fill_defaults(df)
    assert tuple(once.first()) == ("NOT AVAILABLE", 0, None, 0.0, None)
    assert tuple(fill_defaults(once).first()) == tuple(once.first())
    assert not once.schema["a"].nullable and not once.schema["b"].nullable


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab ,", max_size=12), min_size=1, max_size=5))
def test_split_gives_one_more_token_than_commas(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", split_tokens("s", ",").alias("t")).collect()
    for row in rows:
        assert row.t == row.s.split(",")


def test_nested_explode_skips_null_rows_but_keeps_null_cells(spark):
    df = spark.createDataFrame([([["a", None], [], None, ["b"]],)], "d array<array<string>>")
    assert [r.cell for r in explode_nested_arrays(df, "d", "cell").collect()] == ["a", None, "b"]


def test_select_leaves_rejects_duplicates(spark):
    df = spark.createDataFrame([((1, 2),)], "s struct<a: int, b: int>")
    assert tuple(select_leaves(df, {"x": "s.a", "y": F.col("s").getField("b")}).first()) == (1, 2)
    try:
        select_leaves(df, [("x", "s.a"), ("x", "s.b")])
    except ValueError:
        pass
    else:
        raise AssertionError("duplicate names must be rejected")


def test_latest_per_key_breaks_ties_in_order(spark):
    df = spark.createDataFrame([("k", 1, 1, "old"), ("k", 2, 1, "mid"), ("k", 2, 5, "new"), ("j", None, 0, "only")],
                               "key string, a int, b int, v string")
    got = {r.key: r.v for r in latest_per_key(df, ["key"], [F.col("a"), F.col("b")]).collect()}
    assert got == {"k": "new", "j": "only"}


def test_run_date_is_fixed_or_today(spark):
    assert spark.range(1).select(run_date("2024-02-29")).first()[0] == dt.date(2024, 2, 29)
    assert spark.range(1).select(run_date()).first()[0] is not None


def test_avro_round_trip_keeps_values(spark, tmp_path):
    df = spark.createDataFrame([("007", None), (" x ", "")], "a string, b string")
    path = str(tmp_path / "avro")
    df.write.format(AVRO_FORMAT_CLASS).save(path)
    assert sorted(map(tuple, read_avro(spark, path).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_fetch_urls_reads_files_once_and_fails_on_missing(spark, tmp_path):
    from nestflow.sources.urls import fetch_urls

    (tmp_path / "a.json").write_text('{"a": "ü"}', encoding="utf-8")
    url = (tmp_path / "a.json").as_uri()
    urls = spark.createDataFrame([(url,), (url,)], "url string")
    got = fetch_urls(spark, urls, str(tmp_path / "store")).collect()
    assert [(r.url, r.body) for r in got] == [(url, '{"a": "ü"}')] * 2
    missing = spark.createDataFrame([((tmp_path / "missing.json").as_uri(),)], "url string")
    try:
        fetch_urls(spark, missing, str(tmp_path / "store2"))
    except Exception:
        pass
    else:
        raise AssertionError("a failed fetch must fail the job")


def test_inferred_json_gives_one_row_per_object(spark, tmp_path):
    from nestflow.sources.files import infer_json, read_json_documents

    bodies = spark.createDataFrame([('{"a": 1, "b": {"c": "x"}}',), ('[{"a": "7", "d": [1, 2]}, {"a": "8"}]',)], "body string")
    inferred = infer_json(spark, bodies)
    assert sorted(inferred.columns) == ["a", "b", "d"]
    assert sorted(r.a for r in inferred.collect()) == ["1", "7", "8"]  # a number and a text widen to text
    path = tmp_path / "doc.json"
    path.write_text('{\n  "results": [{"x": 1}, {"x": 2}]\n}\n', encoding="utf-8")
    doc = read_json_documents(spark, str(path))
    assert doc.count() == 1 and len(doc.first().results) == 2


def test_struct_expansion_and_record_explode(spark):
    from nestflow.operators import expand_struct, explode_delimited, explode_records

    df = spark.createDataFrame([(1, (2, "x"), [(3,), None], "a,,b")], "k int, s struct<p: int, q: string>, r array<struct<v: int>>, t string")
    assert expand_struct(df, "s", keep=["k"]).columns == ["k", "p", "q"]
    assert [r.r for r in explode_records(df, "r", "r").collect()] == [(3,), None]
    assert [r.t for r in explode_delimited(df, "t").collect()] == ["a", "", "b"]
    empty = spark.createDataFrame([(1, [])], "k int, r array<int>")
    assert explode_records(empty, "r", "r").count() == 0


def test_window_top_per_group_keeps_ties(spark):
    from nestflow.operators import top_per_group

    df = spark.createDataFrame([("o", "1", "a"), ("o", "1", "b"), ("o", "2", "c"), ("o", None, "d"), ("p", "5", "e")],
                               "g string, pr string, v string")
    got = sorted((r.g, r.v, r.ranked) for r in top_per_group(df, ["g"], [F.col("pr").asc_nulls_first()], k=2).collect())
    assert got == [("o", "a", 2), ("o", "b", 2), ("o", "d", 1), ("p", "e", 1)]


def test_broadcast_measure_counts_rows_and_bytes(spark):
    from nestflow.operators import measure_for_broadcast

    df = spark.createDataFrame([("abc", 1), ("de", 2)], "s string, n long")
    check = measure_for_broadcast(df, max_rows=5, max_bytes=1000)
    assert check.broadcast and check.rows == 2 and check.bytes == (3 + 8 + 8) + (2 + 8 + 8)
    assert not measure_for_broadcast(df, max_rows=1).broadcast
    assert not measure_for_broadcast(df, max_rows=5, max_bytes=10).broadcast


def test_wide_column_writer_replaces_contents(spark, tmp_path):
    from nestflow.sinks import write_cassandra

    path = str(tmp_path / "table")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    second = spark.createDataFrame([("c", 3)], "k string, v int")
    write_cassandra(first, "ks", "t", mode="overwrite", options={"path": path}, fmt="parquet")
    write_cassandra(second, "ks", "t", mode="overwrite", options={"path": path}, fmt="parquet")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("c", 3)]
    write_cassandra(first, "ks", "t", mode="append", options={"path": path}, fmt="parquet")
    assert spark.read.parquet(path).count() == 3


def test_table_append_creates_then_appends(spark, tmp_path):
    from nestflow.sinks import append_table

    rows = spark.createDataFrame([("x",), (None,)], "name string")
    path = str(tmp_path / "names")
    append_table(rows, "names_append_check", path)
    append_table(rows, "names_append_check", path)
    assert sorted(spark.read.parquet(path).collect(), key=str) == sorted(rows.collect() * 2, key=str)
    assert spark.table("names_append_check").count() == 4
