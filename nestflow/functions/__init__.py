"""Column-level helpers built only from Spark's built-in expressions."""

from nestflow.functions.fill import fill_defaults, fill_nulls_where
from nestflow.functions.json import json_object_keys_or_null, parse_json, valid_json_object
from nestflow.functions.stamps import run_date, stamp_date, stamp_time
from nestflow.functions.text import strip_digits, truncate_cell, utf8_text

__all__ = [
    "fill_defaults",
    "fill_nulls_where",
    "json_object_keys_or_null",
    "parse_json",
    "run_date",
    "stamp_date",
    "stamp_time",
    "strip_digits",
    "truncate_cell",
    "utf8_text",
    "valid_json_object",
]
