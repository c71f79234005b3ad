"""Declared schemas for the documents and messages the jobs parse.

Declaring the schema (instead of inferring it) makes parsing a single pass, keeps column
types stable when a field's JSON type drifts, and lets Spark prune unused fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def profile_user(leaf_numbers: bool) -> T.StructType:
    """The ``user`` object of a people-directory profile.

    With ``leaf_numbers`` the epoch fields ``dob`` and ``registered`` are longs, as in API
    responses; without it every leaf is text, as in the profile topic. ``zip`` is always
    text: a JSON number gives its digits.
    """
    number = L if leaf_numbers else S
    return _struct(
        ("gender", S),
        ("name", _struct(("title", S), ("first", S), ("last", S))),
        ("location", _struct(("street", S), ("city", S), ("state", S), ("zip", S))),
        ("email", S),
        ("username", S),
        ("password", S),
        ("salt", S),
        ("md5", S),
        ("sha1", S),
        ("sha256", S),
        ("registered", number),
        ("dob", number),
        ("phone", S),
        ("cell", S),
        ("NINO", S),
        ("picture", _struct(("large", S), ("medium", S), ("thumbnail", S))),
    )


def profile_envelope(leaf_numbers: bool = True) -> T.StructType:
    """A profile response or message: ``{"results": [{"user": {...}}], nationality, seed, version}``."""
    return _struct(
        ("nationality", S),
        ("seed", S),
        ("version", S),
        ("results", T.ArrayType(_struct(("user", profile_user(leaf_numbers))), True)),
    )


#: Envelope of a people-directory API response (epoch fields are numbers).
PROFILE_RESPONSE = profile_envelope(leaf_numbers=True)

#: Envelope of a profile topic message (every leaf is text).
PROFILE_MESSAGE = profile_envelope(leaf_numbers=False)

#: The fields of a catalog view document that the catalog jobs read. Names with blanks and
#: dots are plain field names, never paths.
CATALOG_DOCUMENT = _struct(
    ("data", T.ArrayType(T.ArrayType(S, True), True)),
    (
        "meta",
        _struct(
            (
                "view",
                _struct(
                    ("id", S),
                    ("name", S),
                    ("oid", L),
                    ("owner", _struct(("id", S), ("displayName", S), ("screenName", S))),
                    (
                        "approvals",
                        T.ArrayType(
                            _struct(
                                ("reviewedAt", L),
                                ("reviewedAutomatically", T.BooleanType()),
                                ("state", S),
                                ("submitter", _struct(("id", S), ("displayName", S))),
                            ),
                            True,
                        ),
                    ),
                    (
                        "columns",
                        T.ArrayType(
                            _struct(
                                ("id", L),
                                ("name", S),
                                ("dataTypeName", S),
                                ("fieldName", S),
                                ("position", L),
                                ("description", S),
                                ("flags", T.ArrayType(S, True)),
                            ),
                            True,
                        ),
                    ),
                    ("tags", T.ArrayType(S, True)),
                    (
                        "metadata",
                        _struct(
                            (
                                "custom_fields",
                                _struct(
                                    ("Identification", _struct(("Metadata Language", S))),
                                    ("Notes", _struct(("1. ", S), ("2.Source ", S))),
                                ),
                            ),
                        ),
                    ),
                ),
            ),
        ),
    ),
)

#: The fifteen text columns of the web access log, in file order.
ACCESS_LOG_COLUMNS = [
    "id", "username", "amount", "ip", "createdt", "value", "score", "regioncode",
    "status", "method", "key", "count", "type", "site", "statuscode",
]

ACCESS_LOG = _struct(*[(name, S) for name in ACCESS_LOG_COLUMNS])

#: The record shape of a topic stream (Spark's Kafka source).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", S, True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", L, True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
