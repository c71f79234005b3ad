"""Second tries for log rows that found no profile, when new API responses arrive.

The enrichment leaves two outputs, matched and unmatched rows. A retry adds the rows that
match now to the matched output and takes their log rows out of the unmatched one, without
enriching the whole log again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.functions.stamps import run_date
from nestflow.operators.enrich import lookup_join
from nestflow.plans.access_log import HOT_USERNAME_ROWS, lookup_side
from nestflow.schemas import ACCESS_LOG_COLUMNS
from nestflow.sinks.upserts import BATCH, write_batch
from nestflow.sinks.writers import write_parquet
from nestflow.sources.files import read_or_empty


def newly_matched(log: DataFrame, matched: DataFrame, profiles: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Log rows without a row in ``matched``, joined to the new ``profiles`` with a nationality.

    All log rows of a username match the same profiles. So it is enough to leave out the
    usernames that ``matched`` has, and the log is read once and joined to what is left.
    Values are those of the log, nothing is filled, and repeated profiles each give a row.
    """
    known = matched.select(F.col("username").alias("known")).where("known IS NOT NULL").distinct()
    new = lookup_side(profiles.where("nationality IS NOT NULL AND username IS NOT NULL"))
    new = lookup_join(new, known, "profile_username", "known", how="left_anti").checkpoint(eager=True)
    joined = lookup_join(log.select(*ACCESS_LOG_COLUMNS), new, "username", "profile_username", how="inner", hot_key_rows=HOT_USERNAME_ROWS)
    return joined.withColumn("current_date", run_date(as_of))


def retry_unmatched(log: DataFrame, profiles: DataFrame, matched_path: str, unmatched_path: str, rest_path: str, batch_id: int,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Move log rows that match new ``profiles`` from the unmatched to the matched output; return the moved rows.

    Moved rows become the partition ``batch_id`` of ``matched_path``, whose earlier
    partitions have smaller numbers. What stays unmatched is written to ``rest_path``, the
    input of the next retry; ``unmatched_path`` isn't changed. A retry that failed or ran
    before can thus be repeated with the same arguments: it replaces what it wrote and
    moves nothing twice.
    """
    spark = log.sparkSession
    unmatched = spark.read.parquet(unmatched_path)
    columns = unmatched.drop(BATCH).withColumn(BATCH, F.lit(0).cast("long"))
    earlier = read_or_empty(spark, matched_path, columns).where(F.col(BATCH) < batch_id)
    write_batch(newly_matched(log, earlier, profiles, as_of), batch_id, matched_path)
    moved = read_or_empty(spark, matched_path, columns).where(F.col(BATCH) == batch_id).drop(BATCH)
    # replayed lines share their id, and move together
    ids = moved.select(F.col("id").alias("moved_id")).distinct()
    write_parquet(lookup_join(unmatched, ids, "id", "moved_id", how="left_anti"), rest_path)
    return moved
