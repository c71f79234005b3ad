"""Session settings and shared scratch space.

Jobs that must store intermediate results (fetched bodies, stream checkpoints, merged
tables) write them under the cluster's shared checkpoint folder, named by the session
setting ``spark.checkpoint.dir``; a machine-local temporary folder would vanish with its
executor. Each call takes a new, uniquely named subfolder, so no run overwrites another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings a job on this library expects: adaptive execution re-plans joins from measured
#: sizes and splits skewed partitions, and UTC keeps stamps comparable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "nestflow", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**RECOMMENDED_CONF, **quiet, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fail if the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            context = spark.sparkContext
        except Exception:  # a remote session exposes only its runtime settings
            context = None
        if context is not None:
            root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach "
            "(for example an object-store or HDFS path) before running stateful jobs"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/nestflow/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
