"""Table operators: flattening, lookup joins, ranking, latest-row selection, JSON profiling."""

from nestflow.operators.enrich import broadcast_if_small, lookup_join, match_label, measure_for_broadcast, split_by_match
from nestflow.operators.json_profile import json_path_counts
from nestflow.operators.latest import dedupe_on, distinct_rows, latest_per_key, merge_latest
from nestflow.operators.nested import (
    count_innermost,
    expand_struct,
    explode_delimited,
    explode_elements,
    explode_nested_arrays,
    explode_records,
    field_path,
    keep_elements,
    repeat_rows,
    select_leaves,
    split_tokens,
)
from nestflow.operators.ordered import as_of_join, with_last_before
from nestflow.operators.ranking import dense_rank_by_values, preview, top_per_group, with_dense_rank

__all__ = [
    "as_of_join",
    "broadcast_if_small",
    "count_innermost",
    "dedupe_on",
    "dense_rank_by_values",
    "distinct_rows",
    "expand_struct",
    "explode_delimited",
    "explode_elements",
    "explode_nested_arrays",
    "explode_records",
    "field_path",
    "json_path_counts",
    "keep_elements",
    "latest_per_key",
    "lookup_join",
    "match_label",
    "measure_for_broadcast",
    "merge_latest",
    "preview",
    "repeat_rows",
    "select_leaves",
    "split_by_match",
    "split_tokens",
    "top_per_group",
    "with_dense_rank",
    "with_last_before",
]
