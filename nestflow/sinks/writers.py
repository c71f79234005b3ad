"""Batch writers. Each takes a DataFrame and a target chosen by the caller.

Credentials, hosts and locations are always arguments; nothing is built in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Data source name of the Cassandra connector (its jar must be on the classpath).
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                  replace_only_written_partitions: bool = False) -> None:
    """Write ``df`` as Parquet to ``path``.

    ``mode="overwrite"`` replaces the whole folder. With ``partition_by`` and
    ``replace_only_written_partitions`` an overwrite replaces only the partitions this
    write produces and leaves the others as they were (dynamic partition overwrite), so a
    daily job can rerun one day safely.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_only_written_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if not partition_by:
        writer.parquet(path)
        return
    # a file per partition value stays open, which saves sorting all rows by those values first
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, "32")
    try:
        writer.parquet(path)
    finally:
        conf.set(setting, before)


def write_jdbc(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
               driver: str | None = None, mode: str = "append", options: dict[str, str] | None = None) -> None:
    """Write ``df`` to a database table over JDBC; ``append`` creates the table if missing.

    The login is passed as ``user``, the option name Spark's JDBC writer reads. Appends are
    not idempotent: a replayed stream batch is appended again (at-least-once).
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if driver is not None:
        writer = writer.option("driver", driver)
    writer.options(**(options or {})).save()


def append_table(df: DataFrame, table: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Append ``df`` to a table of the session catalog, creating it on the first write.

    With ``path`` the table's files live at that location (an external table).
    """
    writer = df.write.mode("append").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_cassandra(df: DataFrame, keyspace: str, table: str, mode: str, host: str | None = None,
                    port: int | str | None = None, options: dict[str, str] | None = None,
                    fmt: str = CASSANDRA_FORMAT) -> None:
    """Write ``df`` to a wide-column store table; ``mode`` is required.

    An overwrite replaces the table's contents, so the connector is told to truncate
    (``confirm.truncate``) only when overwrite is chosen. ``fmt`` lets the same code write
    to another data source.
    """
    writer = df.write.format(fmt).mode(mode).option("keyspace", keyspace).option("table", table)
    if host is not None:
        writer = writer.option("spark.cassandra.connection.host", host)
    if port is not None:
        writer = writer.option("spark.cassandra.connection.port", str(port))
    if mode == "overwrite" and fmt == CASSANDRA_FORMAT:
        writer = writer.option("confirm.truncate", "true")
    writer.options(**(options or {})).save()


def show_batch(df: DataFrame, n: int = 20, truncate: bool = False) -> None:
    """Print the first ``n`` rows of a batch to the console (the driver's standard output)."""
    df.show(n, truncate=truncate)
