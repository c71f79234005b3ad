"""nestflow: turn semi-structured tables and streams into clean, flat data on Spark.

The library is a set of plain functions over ``DataFrame`` and ``Column``:

* ``nestflow.sources``   read JSON bodies, Avro, delimited text, URLs and topic streams
* ``nestflow.functions`` column-level helpers (digit stripping, UTF-8 text, filling, stamps)
* ``nestflow.operators`` flattening, lookup joins, ranking, latest-row selection, JSON profiling
* ``nestflow.sinks``     Parquet, JDBC, catalog tables, wide-column stores and the console
* ``nestflow.streaming`` micro-batch delivery with checkpoints and idempotent upserts
* ``nestflow.plans``     the end-to-end jobs built from the pieces above

Every transform is lazy and stays inside Spark's optimizer; Python runs only where a
job needs per-document logic that built-in expressions cannot state.
"""

__version__ = "0.1.0"
