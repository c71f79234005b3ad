"""Visits, daily traffic, suggested themes and inferred schemas."""

import pytest
from helpers import assert_same_rows

from nestflow.plans import inference, orders


@pytest.mark.parametrize(
    "job, sql",
    [
        (orders.run_suggest_attribute_themes, orders.SUGGEST_ATTRIBUTE_THEMES_SQL),
    ],
)
def test_job_equals_sql(spark, tables_dir, odd_dir, job, sql):
    for folder in (tables_dir, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_inferred_types_cover_all_bodies(spark):
    bodies = ['{"a":1,\r\n"b":\n[],"c":{"d":null}}', '{"a":1.5,"c":{"d":null}}', '{"e":[{"f":true}]}', '{"a":"x"} y', "[1]", None]
    rows = spark.createDataFrame([(body,) for body in bodies], "body string")
    found = {(r.path, r.type) for r in inference.inferred_schemas(spark, {"made_up": rows}).collect()}
    assert found == {("a", "double"), ("b", "array"), ("b[]", "string"), ("c", "struct"), ("c.d", "string"),
                     ("e", "array"), ("e[]", "struct"), ("e[].f", "boolean")}
