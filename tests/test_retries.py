"""Retrying unmatched log rows: rows move once, whatever is repeated. All rows are made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from nestflow.plans.access_log import enrich, write_enrichment
from nestflow.plans.profiles import PROFILE_COLUMNS
from nestflow.plans.retries import retry_unmatched
from nestflow.schemas import ACCESS_LOG
from nestflow.sinks.upserts import BATCH


def test_rows_move_to_the_matched_output_once(spark, tmp_path):
    names = ["ann", "ann", "bob", "cy", None, "NOT AVAILABLE", "dee", "dee"]
    log = spark.createDataFrame([(str(min(i, 6)), name, *[None] * 13) for i, name in enumerate(names)], ACCESS_LOG)  # the last line is a replay

    def profiles(*rows):
        df = spark.createDataFrame(rows, "username string, nationality string, seed string")
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("long" if c in ("dob", "registered") else "string").alias(c) for c in PROFILE_COLUMNS])

    first = profiles(("ann", "DE", "1"), ("cy", None, "1"), ("dee", None, "1"))
    paths = write_enrichment(enrich(log, first).withColumn(BATCH, F.lit(0)), f"{tmp_path}/out", extra_partitions=(BATCH,))
    new = profiles(("ann", "FR", "2"), ("dee", "GB", "2"), ("dee", "US", "2"), ("NOT AVAILABLE", "US", "2"), ("cy", None, "2"), (None, "US", "2"))

    def retry():
        return retry_unmatched(log, new, paths["matched"], paths["unmatched"], f"{tmp_path}/rest-1", 1)

    for _ in range(2):  # the second try replaces the first
        assert Counter((r.id, r.username, r.nationality, r.ip) for r in retry().collect()) == {
            ("6", "dee", "GB", None): 2, ("6", "dee", "US", None): 2, ("5", "NOT AVAILABLE", "US", None): 1}
    rest = spark.read.parquet(f"{tmp_path}/rest-1")
    assert Counter((r.id, r.username) for r in rest.collect()) == {("2", "bob"): 1, ("3", "cy"): 1, ("4", "NOT AVAILABLE"): 1}
    assert spark.read.parquet(paths["matched"]).count() == 2 + 5

    # the next retry starts from what is left
    last = retry_unmatched(log, profiles(("bob", "NL", "3"), ("dee", "NL", "3")), paths["matched"], f"{tmp_path}/rest-1", f"{tmp_path}/rest-2", 2)
    assert [(r.id, r.nationality) for r in last.collect()] == [("2", "NL")]
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/rest-2").collect()) == ["3", "4"]
