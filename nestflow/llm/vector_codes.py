"""Product quantisation of vectors: each vector becomes a short code, compared exactly.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in that part's codebook. All of it is done in whole numbers. To find the nearest
entry, parts and entries are filled up with zeros to a power of two and turned by the
Walsh-Hadamard transform, which multiplies every squared distance by that power. The
squared differences are then added up in sequency order, slow changes first, since these
tell entries apart soonest. An entry whose sum already exceeds the distance of another one
can't be the nearest and is dropped before its other differences are computed.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.storage import stored
from nestflow.llm.vector_search import finite
from nestflow.operators.enrich import lookup_join
from nestflow.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Whole numbers that stand for one: components are rounded down to 256ths.
SCALE = 256
#: Largest size of a component. Sums of squares then stay within 64 bits for parts of up to 1,000 components.
LARGEST = 2.0**15
#: Rows of a label from which the label is spread over several tasks, should its join shuffle.
HOT_LABEL_ROWS = 1_000_000


def sequency_transform(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, its rows ordered by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each part; ties go to the lower number.

    Both are tables of whole numbers with a row for each part or entry.
    """
    width = parts.shape[1]
    turn = sequency_transform(1 << max(width - 1, 0).bit_length())
    size = len(turn)
    mine, theirs = parts @ turn[:, :width].T, entries @ turn[:, :width].T
    sums = (mine[:, :1] - theirs[:, 0]) ** 2
    likely = sums.argmin(axis=1)
    limit = ((mine - theirs[likely]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    left, at = sums[row, entry], 1
    while at < size:  # each step looks at as many further differences as all steps before
        left = left + ((mine[row, at : 2 * at] - theirs[entry, at : 2 * at]) ** 2).sum(axis=1)
        near = left <= limit[row]
        row, entry, left, at = row[near], entry[near], left[near], 2 * at
    order = np.lexsort((entry, left, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return entry[first], left[first] // size


def whole_parts(vectors: pa.Array, length: int, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, cut into parts. The last parts are filled up with zeros."""
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int64).reshape(len(vectors), length)
    return np.pad(values, ((0, 0), (0, -length % parts))).reshape(len(vectors), parts, -1)


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch, those with vectors of one length together."""
    lengths = pc.list_value_length(batch["vector"])
    for length in pc.unique(lengths).to_pylist():
        yield length, batch.filter(pc.equal(lengths, length))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> dict[int, np.ndarray]:
    """Codebooks for vectors of each length: arrays of (part, entry, position) in whole numbers.

    They start as the parts of the vectors with the smallest ids. Each round assigns all
    parts to their nearest entries and moves every entry to the mean of its parts, rounded
    down; entries without parts stay. ``vectors`` has ``id`` and ``vector`` with finite
    components. A round reads all of it and sends the driver only sums for each entry.
    """
    length = F.size("vector")
    lengths = [row[0] for row in vectors.select(length).distinct().collect()]
    books = {}
    for n in lengths:
        first = vectors.where(length == n).orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()
        books[n] = whole_parts(first["vector"].combine_chunks(), n, parts).transpose(1, 0, 2).copy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {n: np.zeros((*book.shape[:2], book.shape[2] + 1), np.int64) for n, book in books.items()}
        for batch in batches:
            for n, rows in by_length(batch):
                cut = whole_parts(rows["vector"], n, parts)
                for part in range(parts):
                    chosen = nearest_entries(cut[:, part], books[n][part])[0]
                    order = np.argsort(chosen, kind="stable")
                    found, starts = np.unique(chosen[order], return_index=True)
                    counted = np.column_stack([cut[order, part], np.ones(len(order), np.int64)])
                    totals[n][part, found] += np.add.reduceat(counted, starts, axis=0)
        for n, total in totals.items():
            place = np.flatnonzero(total[..., -1].repeat(total.shape[2]))  # only entries that have parts
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), n, np.int32)), pa.array(place), pa.array(total.ravel()[place])],
                                             ["length", "place", "total"])

    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(sums, "length int, place long, total long")
        found = found.groupBy("length", "place").agg(F.sum("total").alias("total")).toArrow()
        moved = {}
        for n, book in books.items():
            total = np.zeros((*book.shape[:2], book.shape[2] + 1), np.int64)
            rows = found.filter(pc.equal(found["length"], n))
            total.ravel()[rows["place"].to_numpy()] = rows["total"].to_numpy()
            count = total[..., -1:]
            moved[n] = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), book)
        books.update(moved)
    return books


def encode_vectors(vectors: DataFrame, books: dict[int, np.ndarray]) -> DataFrame:
    """Add ``code`` and ``error`` to vectors, in place of ``vector``; other columns are kept.

    ``code`` holds two hex digits for each part, the number of its nearest entry, and
    ``error`` the squared distances summed over the parts.
    """
    others = [name for name in vectors.columns if name != "vector"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, rows in by_length(batch):
                cut = whole_parts(rows["vector"], n, len(books[n]))
                found = [nearest_entries(cut[:, part], book) for part, book in enumerate(books[n])]
                codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([rows["row"], pa.array([code.tobytes().hex() for code in codes]), pa.array(sum(error for _, error in found))],
                                                 ["row", "code", "error"])

    row = F.struct(*others).alias("row")
    kinds = vectors.select(row).schema["row"].dataType.simpleString()
    coded = vectors.select(row, "vector").mapInArrow(encode, f"row {kinds}, code string, error long")
    return coded.select("row.*", "code", "error")


def books_digest(books: dict[int, np.ndarray]) -> str:
    """SHA-256 of all entries' components, joined by commas: by length, part, entry and position."""
    return hashlib.sha256(",".join(str(x) for n in sorted(books) for x in books[n].ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors: the id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``label_error`` is the error of all vectors with the same label; null is a label too.
    Vectors that are null or hold null, NaN or infinite components are left out. Vectors of
    each length have codebooks of their own; if a length doesn't divide by ``parts``, zeros
    are added. Rows with equal ids are coded one by one. Components of 32,768 or more raise
    an error, as their distances could exceed 64 bits. No vectors give no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits number up to 256 entries")
    kept = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), F.col(label).cast("string").alias("label")).where(finite("vector"))
    small = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    kept = kept.withColumn("vector", F.when(small, F.col("vector")).otherwise(F.raise_error(F.lit("a component is too large to be coded exactly"))))
    books = fit_codebooks(kept.select("id", "vector"), parts, entries, rounds)
    # a first character keeps the null label apart from all others, so that it can be joined
    named = F.coalesce(F.concat(F.lit("="), "label"), F.lit("-"))
    coded = stored(encode_vectors(kept.select("id", named.alias("label"), "vector"), books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("total_label")).agg(F.sum("error").alias("label_error"))
    joined = lookup_join(coded, totals, "label", "total_label", how="inner", hot_key_rows=HOT_LABEL_ROWS)
    return joined.select(F.col("id").alias(id), "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))


def run_compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-part codes of every embedding."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
