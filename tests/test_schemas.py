from __future__ import annotations

import pytest

from nestflow.plans import access_log, messages, orders, profiles
from nestflow.streaming import jobs

LOG = [(c, "string") for c in ["id", "username", "amount", "ip", "createdt", "value", "score", "regioncode", "status",
                                "method", "key", "count", "type", "site", "statuscode"]]
PROFILE = [("nationality", "string"), ("cell", "string"), ("dob", "bigint"), ("email", "string"), ("gender", "string"),
           ("city", "string"), ("state", "string"), ("street", "string"), ("zip", "string"), ("md5", "string"),
           ("first", "string"), ("last", "string"), ("title", "string"), ("password", "string"), ("phone", "string"),
           ("large", "string"), ("medium", "string"), ("thumbnail", "string"), ("registered", "bigint"),
           ("salt", "string"), ("sha1", "string"), ("sha256", "string"), ("username", "string"), ("seed", "string"),
           ("version", "string")]
JOINED = LOG + [("profile_username" if name == "username" else name, kind) for name, kind in PROFILE]
MESSAGE = [(c, "string") for c in messages.MESSAGE_COLUMNS]


def _schema(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


@pytest.mark.parametrize(
    "fn, expected",
    [
        (orders.run_order_theme, [("order_no", "string"), ("theme", "string")]),
        (orders.run_rank_order_attributes, [("order_no", "string"), ("Attribute_name", "string"), ("priority", "string"),
                                            ("theme", "string"), ("ranked", "int")]),
        (profiles.run_flatten_profiles, PROFILE),
        (access_log.run_lookup_join_profiles, JOINED),
        (access_log.run_enrich_access_log, JOINED + [("current_date", "date"), ("output", "string")]),
        (access_log.run_enrich_access_log_daily, JOINED + [("current_date", "date"), ("output", "string"),
                                                           ("log_date", "date")]),
        (jobs.run_backfill_profile_messages, MESSAGE),
        (jobs.run_stream_profiles_load, MESSAGE),
    ],
)
def test_output_columns_and_types(spark, tables_dir, fn, expected):
    assert _schema(fn(spark, tables_dir)) == expected
