"""The enriched log without personal data: names and addresses become tokens that only a secret can link to them."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions._cols import as_column
from nestflow.plans.access_log import lookup_join_profiles
from nestflow.plans.profiles import flatten_profiles
from nestflow.session import read_table


def keyed_token(col: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 of a text under a secret, as 64 hex digits; NULL stays NULL.

    Equal texts have equal tokens. Without the secret, a token can't be found by trying
    likely texts, as it could with a plain hash. Query plans hold keys made from the secret,
    so event logs and plans must be as private as the secret itself.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, as_column(col).cast("binary")), 256))), 256)


def without_personal_data(joined: DataFrame, secret: bytes) -> DataFrame:
    """What may be published of log rows joined to profiles, one row for each.

    ``user_token`` and ``ip_token`` keep one person's requests linkable. ``page`` has no
    query string. Of the profile, only nationality, gender and state remain.
    """
    return joined.select("id", keyed_token("username", secret).alias("user_token"), keyed_token("ip", secret).alias("ip_token"), "createdt", "method",
                         F.substring_index("key", "?", 1).alias("page"), "count", "statuscode", "nationality", "gender", "state")


def run_publish_log(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """The enriched log without personal data.

    Pass the same ``secret`` to link the tokens of several runs. Without one, a new secret
    is made and forgotten, so tokens can be linked within this run only.
    """
    profiles = flatten_profiles(read_table(spark, tables_dir, "profile_responses")).checkpoint(eager=True)
    return without_personal_data(lookup_join_profiles(read_table(spark, tables_dir, "access_log"), profiles), secret or secrets.token_bytes(32))
