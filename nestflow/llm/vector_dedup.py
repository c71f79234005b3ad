"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of entries form a grid
that has far more cells than either codebook has entries. A vector lies in the cell of
its two nearest entries. To find its near duplicates, the nearest cells are visited, and
the vectors there are verified by their cosine.

A near duplicate lies in another cell only if it is beyond the boundary between the two,
so cells are visited in the order of their boundaries' distances. How far to go is
measured: a few hundred vectors are compared with all others, and the visits end where
the wanted share of their near duplicates has been met. A share of 1 visits every cell
that can hold one, which misses none.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.components import connected_components
from nestflow.llm.storage import stored
from nestflow.llm.vector_search import finite
from nestflow.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors the codebooks are fitted on.
SAMPLE_VECTORS = 10_000
#: The codebooks grow with the table, so that a cell of the grid has about so many vectors, up to
#: the largest codebook.
VECTORS_PER_CELL = 1000
MOST_ENTRIES = 256
#: Vectors of one cell that are compared in one task; fuller cells are split.
TILE = 4096
#: Vectors compared with all others to measure how far visits must go.
MEASURED_VECTORS = 2048
#: How many of these must have near duplicates; with fewer, every cell that can hold one is visited.
LEAST_LINKED = 50
#: Share of the near duplicates that visits should meet.
RECALL = 0.99
#: Steps in which distances are measured.
STEPS = 1000


@dataclass(frozen=True)
class MultiIndex:
    """One codebook for each half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def beyond(self, halves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, and the squared distance to the boundary with every other."""
        distance = (halves**2).sum(1)[:, None] - 2 * halves @ entries.T + (entries**2).sum(1)
        nearest = distance.argmin(1)
        apart = np.sqrt(((entries[nearest][:, None] - entries) ** 2).sum(2))
        gap = (distance - distance.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)
        return nearest, gap**2

    def boundaries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Own cell of each vector, and the squared distances to the boundaries in either half."""
        half = vectors.shape[1] // 2
        (near_first, gap_first), (near_second, gap_second) = self.beyond(vectors[:, :half], self.first), self.beyond(vectors[:, half:], self.second)
        return near_first * len(self.second) + near_second, gap_first, gap_second

    def visit(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Own cell of each vector; then row numbers and cells of all visits, nearest cells first.

        Either half gives a sequence of entries within reach, and only their pairs are looked at.
        """
        own, *gaps = self.boundaries(vectors)
        (row, first), (other_row, second) = (np.nonzero(gap <= reach**2) for gap in gaps)
        starts = np.searchsorted(other_row, np.arange(len(vectors) + 1))
        partners = np.diff(starts)[row]
        pair = np.repeat(np.arange(len(row)), partners)
        at = starts[row[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(partners) - partners, partners)
        rows, first, second = row[pair], first[pair], second[at]
        beyond = gaps[0][rows, first] + gaps[1][rows, second]
        near = np.flatnonzero(beyond <= reach**2)
        order = near[np.lexsort((beyond[near], rows[near]))]
        return own, rows[order], first[order] * len(self.second) + second[order]


def fit_codebook(points: np.ndarray, entries: int, rounds: int = 12) -> np.ndarray:
    """Cluster centres by k-means, from a fixed start. Points without components have one centre."""
    if not points.shape[1]:
        return points[:1]
    points = np.unique(points, axis=0)
    chosen = points[np.random.default_rng(0).permutation(len(points))[:entries]]
    for _ in range(rounds):
        nearest = ((chosen**2).sum(1) - 2 * points @ chosen.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(chosen))
        sums = np.zeros_like(chosen)
        np.add.at(sums, nearest, points)
        chosen = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], chosen)
    return chosen


def reach_for(min_cosine: float) -> float:
    """How far apart two unit vectors with the least cosine are; a little more, for rounding."""
    return max(0.0, 2 - 2 * min_cosine) ** 0.5 + 1e-6


def unit_vectors(column: pa.Array, rows: int) -> np.ndarray:
    """The vectors of an Arrow list column, in double precision and with length 1."""
    vectors = column.flatten().to_numpy().reshape(rows, -1).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def fit_index(vectors: DataFrame, sample: int = SAMPLE_VECTORS) -> MultiIndex:
    """Fit both codebooks on the ``sample`` vectors whose hashes are smallest; every vector is indexed later."""
    entries = min(MOST_ENTRIES, max(2, round((vectors.count() / VECTORS_PER_CELL) ** 0.5)))
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(sample).toArrow()
    points = unit_vectors(rows["embedding"].combine_chunks(), len(rows))
    half = points.shape[1] // 2
    return MultiIndex(fit_codebook(points[:, :half], entries), fit_codebook(points[:, half:], entries))


def measured_reach(vectors: DataFrame, index: MultiIndex, min_cosine: float, recall: float) -> tuple[float, float]:
    """How far visits must go to meet the share ``recall`` of near duplicates, and the share met in the sample.

    :data:`MEASURED_VECTORS` vectors are compared with all others of their label. Tasks
    return how many of each one's links end at each of :data:`STEPS` distances. The share
    is the mean of the vectors' own shares, so that a large group counts no more than a pair.
    """
    most = reach_for(min_cosine)
    if recall >= 1:
        return most, 1.0
    sample = vectors.select("label", "id", "embedding").orderBy(F.xxhash64("id", F.lit(1)), "id").limit(MEASURED_VECTORS).toArrow()
    units, labels, ids = unit_vectors(sample["embedding"].combine_chunks(), len(sample)), sample["label"].to_numpy(), sample["id"].to_numpy()
    _, gap_first, gap_second = index.boundaries(units)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(units) * (STEPS + 1), np.int64)
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, len(whole), 1024)):
            others = unit_vectors(batch["embedding"], len(batch))
            near = (units @ others.T >= min_cosine) & (labels[:, None] == batch["label"].to_numpy()) & (ids[:, None] != batch["id"].to_numpy())
            row, column = np.nonzero(near)
            first, second = np.divmod(index.boundaries(others)[0][column], len(index.second))
            distance = np.sqrt(gap_first[row, first] + gap_second[row, second])
            step = np.minimum(np.ceil(distance / most * STEPS), STEPS).astype(np.int64)
            counts += np.bincount(row * (STEPS + 1) + step, minlength=len(counts))
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts[place])], ["place", "links"])

    found = vectors.select("label", "id", "embedding").mapInArrow(ends, "place long, links long").groupBy("place").agg(F.sum("links").alias("links")).toArrow()
    links = np.zeros((len(units), STEPS + 1))
    links.ravel()[found["place"].to_numpy()] = found["links"].to_numpy()
    links = links[links.sum(axis=1) > 0]
    if len(links) < LEAST_LINKED:
        return most, 1.0
    share = (np.cumsum(links, axis=1) / links.sum(axis=1)[:, None]).mean(axis=0)
    step = int(np.argmax(share >= recall - 1e-9))
    return most * step / STEPS + 1e-6, float(share[step])


def _visits(index: MultiIndex, reach: float):
    """Deal each vector to its own cell as a member and to every cell it visits as a probe."""

    together = max(1, 2_000_000 // (len(index.first) * len(index.second)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), together):
                batch = whole.slice(at, together)
                own, rows, cells = index.visit(unit_vectors(batch["embedding"], len(batch)), reach)
                taken = batch.take(pa.array(np.r_[np.arange(len(batch)), rows]))
                is_probe = np.arange(len(taken)) >= len(batch)
                yield pa.RecordBatch.from_arrays([pa.array(np.r_[own, cells].astype(np.int32)), pa.array(is_probe), *taken.columns],
                                                 ["cell", "is_probe", *taken.schema.names])

    return run


def _compare_tile(min_cosine: float):
    def run(tile: pa.Table) -> pa.Table:
        """For each vector of the tile the number of vectors it found (as a probe), and one
        link to the smallest id that it is connected with here."""
        probe, ids, copies = (tile[x].to_numpy() for x in ("is_probe", "id", "copies"))
        units = unit_vectors(tile["embedding"].combine_chunks(), len(ids))
        probes, members = ids[probe], ids[~probe]
        near = np.empty((len(probes), len(members)), bool)
        for at in range(0, len(probes), 256):
            near[at : at + 256] = units[probe][at : at + 256] @ units[~probe].T >= min_cosine
        near &= probes[:, None] != members
        found = near @ copies[~probe].astype(float)
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        near, least_row, least_column = near[np.ix_(rows, columns)], probes[rows], members[columns]
        none = np.iinfo(np.int64).max
        while len(rows):
            new_row = np.minimum(least_row, np.where(near, least_column, none).min(1))
            new_column = np.minimum(least_column, np.where(near, new_row[:, None], none).min(0))
            settled = (new_row == least_row).all() and (new_column == least_column).all()
            least_row, least_column = new_row, new_column
            if settled:
                break
        return pa.table({"id": np.r_[probes[rows], members[columns]], "other": np.r_[least_row, least_column],
                         "found": np.r_[found[rows], np.zeros(len(columns))].astype(np.int64)})

    return run


def vector_links(vectors: DataFrame, index: MultiIndex, min_cosine: float, reach: float) -> DataFrame:
    """Compare distinct vectors (``label``, ``id``, ``copies``, ``embedding``) of equal labels.

    Returns rows of ``id``, ``other`` (connected with it) and ``found`` (vectors linked to it,
    copies counted; to be summed by ``id``). Pairs are never listed: a task returns at most
    one row for each vector it was given. Cells with more than :data:`TILE` members or
    probes are split, and each pair of parts is a task of its own.
    """
    dealt = vectors.select("label", "id", "copies", "embedding").mapInArrow(
        _visits(index, reach), "cell int, is_probe boolean, label int, id long, copies long, embedding array<float>")
    dealt = stored(dealt, "vector-visits")
    parts = lambda probes: F.greatest(F.lit(1), F.ceil(F.count_if(F.col("is_probe") == probes) / TILE)).cast("int")
    full = dealt.groupBy("label", "cell").agg(parts(False).alias("member_parts"), parts(True).alias("probe_parts"))
    full = full.where("member_parts > 1 OR probe_parts > 1")
    dealt = dealt.join(full, ["label", "cell"], "left").na.fill(1, ["member_parts", "probe_parts"])
    own = F.pmod(F.xxhash64("id"), F.when(F.col("is_probe"), F.col("probe_parts")).otherwise(F.col("member_parts")))
    others = F.sequence(F.lit(0), F.when(F.col("is_probe"), F.col("member_parts")).otherwise(F.col("probe_parts")) - 1)
    tiles = dealt.withColumn("own", own).withColumn("other", F.explode(others))
    tiles = tiles.withColumn("member_part", F.when(F.col("is_probe"), F.col("other")).otherwise(F.col("own")))
    tiles = tiles.withColumn("probe_part", F.when(F.col("is_probe"), F.col("own")).otherwise(F.col("other")))
    tiles = tiles.select("label", "cell", "member_part", "probe_part", "is_probe", "id", "copies", "embedding")
    return tiles.groupBy("label", "cell", "member_part", "probe_part").applyInArrow(
        _compare_tile(min_cosine), "id long, other long, found long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, recall: float = RECALL) -> DataFrame:
    """Near duplicates among vectors with ``vec_id``, ``label`` and ``embedding``, within equal labels.

    Returns every row's ``vec_id`` with ``n_links`` (other vectors with a cosine of at least
    ``min_cosine``), ``component_id`` (the smallest id reachable by links) and ``kept``
    (whether that is its own). About the share ``recall`` of all links is found, and all of
    them with 1; no pair below ``min_cosine`` is ever linked. Rows without an id or label,
    and vectors that are null, zero or not finite, link with nothing. Vectors link with
    those of their own length, and each length has an index of its own. Equal vectors are
    compared once, however many there are. No rows give none.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    sound = finite("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding")
    classes = rows.where(sound & nonzero).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes, "vector-classes")
    if classes.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = classes.where("false").select("id", F.col("id").alias("other"), F.col("copies").alias("found"))
    for row in classes.groupBy(F.size("embedding").alias("size")).count().where("count > 1").orderBy("size").collect():
        alike = classes.where(F.size("embedding") == row["size"])
        index = fit_index(alike)
        links = links.union(vector_links(alike, index, min_cosine, measured_reach(alike, index, min_cosine, recall)[0]))
    links = stored(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("found").alias("found"))
    components = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    known = classes.join(counts, "id", "left").join(components, "id", "left").select(
        "label", "embedding", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and survivor of every embedding among those of its label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
