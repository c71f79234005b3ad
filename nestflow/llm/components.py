"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest of them: the larger ones (large) or the smaller ones."""
    flipped = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if large:
        near = near.union(flipped)
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if large:
        return moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    own = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return moved.where("other > least").select(F.col("other").alias("high"), F.col("least").alias("low")).union(own)


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node) for every linked node.

    Alternates two contractions until each component is a star around its smallest node,
    which takes about as many rounds as the logarithm of the longest chain. Every round
    is a few joins and map-side combined aggregates, stored in the shared folder, so no
    component is ever gathered in one task. Links to itself and rows with a null end are
    ignored; nodes without a link do not appear.
    """
    links = links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    links = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    links = stored(links.where("high > low").distinct(), "links")
    state = None
    while True:
        rows = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == tuple(rows):
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        state = tuple(rows)
        links = stored(_star(_star(links, large=True).distinct(), large=False).distinct(), "links")
