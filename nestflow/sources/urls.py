"""Fetch URL bodies on the executors and store them before anything parses them.

A lazy fetch would run again for schema inference and for every action, and a live API
can answer differently each time. Each distinct URL is therefore fetched once per run,
on the executors (never the driver), and the bodies are written to storage; every later
use reads the stored copy. A URL that cannot be fetched fails its task, and after Spark's
task retries the job, rather than yielding a NULL or partial body.
"""

from __future__ import annotations

import sys
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions._cols import quoted
from nestflow.operators.nested import repeat_rows

# The per-partition functions below run in executor Python workers; ship them with the
# job by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fetch_one(url: str, timeout: float) -> str:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        status = getattr(response, "status", None)
        if status is not None and status >= 400:
            raise OSError(f"HTTP {status} for {url}")
        return response.read().decode("utf-8")


def _fetcher(timeout: float, concurrency: int):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                urls = list(batch["url"])
                if any(u is None for u in urls):
                    raise ValueError("cannot fetch a NULL url")
                # a few bodies at a time, so that a task never holds those of a whole batch
                for at in range(0, len(urls), 4 * concurrency):
                    few = urls[at : at + 4 * concurrency]
                    bodies = list(pool.map(lambda u: _fetch_one(u, timeout), few))
                    yield pd.DataFrame({"url": few, "copies": batch["copies"].iloc[at : at + len(few)].array, "body": bodies})

    return fetch


def fetch_urls(
    spark: SparkSession,
    urls: DataFrame,
    store_path: str,
    url_col: str = "url",
    timeout: float = 60.0,
    concurrency: int = 8,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every URL of ``urls`` and return ``(url, body)``, one row per input row.

    Repeated URLs are fetched once and their body repeated. The fetched bodies are written
    as Parquet to ``store_path`` (a new folder) before this returns, so the returned frame
    reads stored bodies and never fetches again. ``concurrency`` bounds the requests in
    flight per task; the distinct URLs are spread over ``partitions`` tasks, by
    default as many as the session shuffles into. A body that is not UTF-8 fails the job.
    """
    distinct = urls.groupBy(F.col(quoted(url_col)).alias("url")).agg(F.count(F.lit(1)).alias("copies"))
    spread = distinct.repartition(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    fetched = spread.mapInPandas(_fetcher(timeout, concurrency), "url string, copies long, body string")
    fetched.write.mode("errorifexists").parquet(store_path)
    return repeat_rows(spark.read.parquet(store_path), "copies")
