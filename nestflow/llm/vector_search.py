"""Exact top-k search among vectors by inner product.

Vectors are cut into segments, and only each segment's mean and deviation are looked at
first. Two vectors are at least as far apart as their segments' means and deviations are,

    distance² >= sum over segments of length * ((mean - mean')² + (deviation - deviation')²),

which, the norms being known, bounds the inner product from above. The bound is computed
for the whole vector as one segment, then for more and shorter segments, each time only
for the candidates that can still be among the best. What is left is computed exactly.

Before any of this, the same statistics keep most vectors and queries apart: vectors are
sorted into cells around a sample of them, and a query only meets the cells that can hold
one of its best matches.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.storage import stored
from nestflow.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Numbers of segments, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Usual sizes of the blocks of queries and of candidates that one task compares.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
#: Vectors for each cell, and the most cells there are; in larger tables, cells hold more vectors.
CELL_VECTORS = 4096
MAX_CELLS = 1024


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, times the root of the segment's length.

    The product of two rows is then the largest inner product that vectors with these
    statistics can have.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scaled = [(x.mean(axis=1) * math.sqrt(x.shape[1]), x.std(axis=1) * math.sqrt(x.shape[1])) for x in parts]
    return np.column_stack([column for pair in scaled for column in pair])


def products(rows: np.ndarray, places: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Inner products of the rows at ``places`` with a vector. Where most rows are wanted, picking them out first costs more than it saves."""
    return rows[places] @ vector if 2 * len(places) < len(rows) else (rows @ vector)[places]


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, least_scores: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query its best ``k`` candidates of the block: query ids, candidate ids and scores.

    Both sides are whole numbers as doubles. Candidates with the query's own id are left out,
    equal scores go to the smaller id. ``least_scores`` are scores that ``k`` candidates,
    here or elsewhere, are known to reach; what can't reach them may be left out.
    """
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in RESOLUTIONS]
    found = []
    for at, query in enumerate(queries):
        left, least = np.flatnonzero(ids != query_ids[at]), least_scores[at]
        for mine, theirs in levels:
            bound = products(theirs, left, mine[at])
            if len(left) > k:
                likely = left[np.argpartition(bound, -k)[-k:]]
                least = max(least, (vectors[likely] @ query).min())
            left = left[bound >= least - 1e-9 * (1 + abs(least))]  # leaves room for rounding
        scores = products(vectors, left, query)
        best = np.lexsort((ids[left], -scores))[:k]
        found.append((np.full(len(best), query_ids[at]), ids[left[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def of_equal_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and values of a column's vectors, for each length that occurs."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield places, values[starts[places][:, None] + np.arange(length)]


class Cells:
    """Vectors sorted by the nearest of some sampled ones, as seen by the finest statistics."""

    def __init__(self, sample: list[tuple[int, list[float]]]) -> None:
        self.ids = np.array([id for id, _ in sample], np.int64)
        self.vectors = [np.array(vector, float) for _, vector in sample]
        self.lengths = np.array([len(vector) for vector in self.vectors])
        self.middles = np.vstack([self.statistics(vector[None]) for vector in self.vectors])
        self.reach = np.zeros(len(sample))  # largest distance from the middle within each cell; below zero if it is empty

    @staticmethod
    def statistics(vectors: np.ndarray) -> np.ndarray:
        """Statistics of the finest resolution, with zeros up to one width for vectors of every length."""
        found = segment_statistics(vectors, RESOLUTIONS[-1])
        return np.pad(found, ((0, 0), (0, 2 * RESOLUTIONS[-1] - found.shape[1])))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell and its distance from the cell's middle."""
        own = self.statistics(vectors)
        cells = ((self.middles**2).sum(1) - 2 * own @ self.middles.T).argmin(1)
        return cells, np.linalg.norm(own - self.middles[cells], axis=1)

    def least_scores(self, queries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
        """A score for each query that at least ``k`` of the sampled vectors reach."""
        like = np.flatnonzero(self.lengths == queries.shape[1])
        if len(like) < k:
            return np.full(len(queries), -np.inf)
        scores = queries @ np.stack([self.vectors[i] for i in like]).T
        return np.partition(np.where(self.ids[like] == ids[:, None], -np.inf, scores), -k, axis=1)[:, -k]

    def worth_visiting(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each query, whether a cell can hold a vector that reaches the query's least score."""
        own = self.statistics(queries)
        norms = np.linalg.norm(own, axis=1)[:, None]
        room = 1e-9 * (1 + norms * (np.linalg.norm(self.middles, axis=1) + np.abs(self.reach)))
        return (own @ self.middles.T + norms * self.reach + room >= least[:, None]) & (self.reach >= 0)


def with_cells(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Add ``cell`` and ``distance`` from its middle to rows of ``id`` and ``vector``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, distance = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for places, values in of_equal_length(batch["vector"]):
                cell[places], distance[places] = cells.nearest(values)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(cell), pa.array(distance)], ["id", "vector", "cell", "distance"])

    return vectors.select("id", "vector").mapInArrow(place, "id long, vector array<double>, cell int, distance double")


def with_visits(queries: DataFrame, cells: Cells, k: int) -> DataFrame:
    """Add ``least``, a score that the query's best ``k`` reach, and the ``cells`` that can hold them."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, least, visits = batch["id"].to_numpy(), np.zeros(len(batch)), np.zeros((len(batch), len(cells.ids)), bool)
            for places, values in of_equal_length(batch["vector"]):
                least[places] = cells.least_scores(values, ids[places], k)
                visits[places] = cells.worth_visiting(values, least[places])
            chosen = pa.array([np.flatnonzero(row).astype(np.int32) for row in visits], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(least), chosen], ["id", "vector", "least", "cells"])

    return queries.select("id", "vector").mapInArrow(choose, "id long, vector array<double>, least double, cells array<int>")


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, exactly.

    Both tables have ``id`` (long) and ``vector`` (an array of whole numbers of at most 20
    bits, as doubles). A query is not compared with rows of its own id, nor with vectors of
    another length. Rows without an id, and null or empty vectors, take no part; of several
    queries with one id the smallest vector counts. Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; equal scores rank by id, and a query with fewer candidates has
    fewer rows. Empty tables give no rows.

    A vector goes to the queries of its cell once for each block of them, and each pair of
    blocks is one task's work, whose result is at most ``k`` rows a query.
    """
    spark, usable = vectors.sparkSession, "id IS NOT NULL AND size(vector) > 0"
    number = min(MAX_CELLS, math.ceil(vectors.where(usable).count() / CELL_VECTORS))
    sample = vectors.where(usable).select("id", "vector").orderBy(F.rand(0)).limit(max(1, number)).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    cells = Cells([(row["id"], row["vector"]) for row in sample])
    vectors = stored(with_cells(vectors.where(usable), cells), "search-vectors")
    sizes = vectors.groupBy("cell").agg(F.max("distance").alias("reach"), F.count("*").alias("vectors"))
    cells.reach[:] = -1
    sizes = stored(sizes, "search-cells")
    for row in sizes.collect():  # one row for each cell
        cells.reach[row["cell"]] = row["reach"]
    queries = queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
    queries = stored(with_visits(queries, cells, k), "search-queries")
    visits = queries.select("id", "vector", "least", F.explode("cells").alias("cell"))
    blocks = visits.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("query_blocks")).join(sizes, "cell")
    blocks = F.broadcast(stored(blocks.select("cell", "query_blocks", F.ceil(F.col("vectors") / CANDIDATE_BLOCK).alias("blocks")), "search-blocks"))

    def dealt(rows: DataFrame, own: str, other: str, least: Column) -> DataFrame:
        """Each row in one of its cell's own blocks, once for every block of the other side."""
        mine = F.pmod("place", own).alias(own)
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        rows = rows.withColumn("place", F.monotonically_increasing_id()).join(blocks, "cell")
        return rows.select(F.size("vector").alias("length"), "cell", mine, others, least.alias("least"), "id", "vector")

    def compare(block: pa.Table) -> pa.Table:
        is_query = block["least"].is_valid().to_numpy()
        ids, least = block["id"].to_numpy(), block["least"].to_numpy()
        values = block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        if is_query.any() and not is_query.all():
            found = best_of_block(values[is_query], ids[is_query], least[is_query], values[~is_query], ids[~is_query], k)
        return pa.table({"query_id": found[0], "id": found[1], "score": found[2].astype(np.int64)})

    rows = dealt(visits, "query_blocks", "blocks", F.col("least")).unionByName(dealt(vectors, "blocks", "query_blocks", F.lit(None).cast("double")))
    best = rows.groupBy("length", "cell", "query_blocks", "blocks").applyInArrow(compare, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def finite(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & sound, F.lit(False))


def run_top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, each component
    taken as a whole number of 256ths."""
    rows = read_table(spark, tables_dir, "embeddings").where(finite("embedding") & (F.size("embedding") > 0))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = rows.select(F.col("vec_id").alias("id"), parts.alias("vector"))
    return top_matches(vectors.where("id % 50 = 0"), vectors).withColumnRenamed("id", "vec_id")
