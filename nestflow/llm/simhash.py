"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set if more than half of the
document's word shingles hash to a value with that bit set. Documents whose fingerprints
differ in a few bits are near duplicates.

Two fingerprints that differ in at most ``k`` bits agree in at least ``8 - k`` of their
eight bytes. The search is an inverted index on bytes at their positions: a pair is
looked at only where it shares a posting, its shared positional bytes are tallied, and
pairs that reach the guaranteed minimum are verified bit by bit. A posting joins several
positional bytes, chosen so that every pair with enough shared bytes meets in one, which
keeps postings short as the corpus grows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.components import connected_components
from nestflow.llm.storage import stored
from nestflow.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES = 8
#: Fingerprints of one posting that are compared in one task; longer postings are split.
TILE = 4096
#: Groups up to this size are compared all at once, larger ones one by one.
SMALL_GROUP = 12


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The SimHash of a UTF-8 text as an unsigned number; 0 if it has no words.

    A-Z count as a-z, words end at ASCII white space, and a text with fewer words than a
    shingle has one shingle, the whole sequence. Repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), 65536):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans[at : at + 65536]], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column | str, shingle_words: int = 4) -> Column:
    """:func:`fingerprint` of a text column as a signed 64-bit column; null text gives 0."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = [fingerprint(x or b"", shingle_words) for x in texts]
            yield pd.Series(np.array(values, np.uint64).view(np.int64))

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def posting_positions(shared: int, width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions such that any ``shared`` positions contain one of them."""
    missing = [set(x) for x in combinations(range(BYTES), shared)]
    chosen = []
    while missing:
        best = max(combinations(range(BYTES), width), key=lambda c: sum(x.issuperset(c) for x in missing))
        chosen.append(best)
        missing = [x for x in missing if not x.issuperset(best)]
    return chosen


def _linked(one: np.ndarray, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which fingerprints link: enough shared positional bytes, then few enough different bits."""
    differ = np.bitwise_xor(one, others)
    shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    found = np.flatnonzero(shared >= BYTES - max_distance)
    return found[np.bitwise_count(differ[found]) <= max_distance]


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected in one group, fewer than the group has members.

    A fingerprint that has been reached needs no second link, so a dense group costs little
    more than one pass, and its pairs are never listed.
    """
    links, rest = [], values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _linked(one, rest, max_distance)
            if len(near):
                links.append((np.full(len(near), one), rest[near]))
                reached.extend(rest[near])
                rest = np.delete(rest, near)
    return links


def _group_links(groups: np.ndarray, values: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal ``groups``."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    links = []
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        links += spanning_links(values[start : start + size], max_distance)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    groups, values = groups[small], values[small]
    for step in range(1, SMALL_GROUP):
        same = np.flatnonzero(groups[step:] == groups[:-step])
        if not len(same):
            break
        near = same[_linked(values[same], values[same + step], max_distance)]
        links.append((values[near], values[near + step]))
    return links


def _links_of_postings(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def out(links):
            a, b = (np.concatenate([x[i] for x in links] or [np.empty(0, np.uint64)]).view(np.int64) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            groups = np.r_[groups, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            if len(groups):  # the last group may go on in the next batch
                cut = int(np.searchsorted(groups, groups[-1]))
                yield out(_group_links(groups[:cut], values[:cut], max_distance) if cut else [])
                groups, values = groups[cut:], values[cut:]
        yield out(_group_links(groups, values, max_distance) if len(groups) else [])

    return run


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``fingerprint`` within ``max_distance`` bits.

    Postings of more than :data:`TILE` fingerprints are split into parts, and each pair of
    parts is compared in a task of its own.
    """
    if not 0 <= max_distance < BYTES - 1:
        raise ValueError(f"max_distance must be from 0 to {BYTES - 2}")
    shared, count = BYTES - max_distance, fingerprints.count()
    # about eight fingerprints a posting at most, by chance
    width = next((w for w in range(min(2, shared), shared) if count <= 8 * 256**w), min(shared, 7))
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))
    keys = [F.xxhash64(F.lit(i), *map(byte, c)) for i, c in enumerate(posting_positions(shared, width))]
    postings = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("posting"))
    long = postings.groupBy("posting").count().where(F.col("count") > TILE)
    long = long.select("posting", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.xxhash64("posting", F.least(part, other), F.greatest(part, other)))
    postings = postings.join(long, "posting", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("posting")).otherwise(tiles)).alias("posting"), "fingerprint")
    return (postings.repartition("posting").sortWithinPartitions("posting")
            .mapInArrow(_links_of_postings(max_distance), "a long, b long"))


def near_duplicate_groups(fingerprinted: DataFrame, id_column: str = "doc_id", max_distance: int = 4) -> DataFrame:
    """Map every ``fingerprint`` to its group: ``root`` (its smallest fingerprint) and
    ``component_id`` (the smallest id in the group, null if no row of the group has one)."""
    distinct = stored(fingerprinted.groupBy("fingerprint").agg(F.min(id_column).alias("least_id")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    rooted = rooted.select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.select("fingerprint", "root").join(least, "root")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates, with its columns unchanged.

    The one with the smallest ``doc_id`` stays; ids that are null come last. Documents
    without words form one group. Texts are read twice and shuffled once.
    """
    text_hash = F.xxhash64("text")
    narrow = documents.select("doc_id", text_hash.alias("_text"), fingerprint_column("text", shingle_words).alias("fingerprint"))
    narrow = stored(narrow, "document-fingerprints")
    groups = near_duplicate_groups(narrow, "doc_id", max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_text"))
    best = narrow.groupBy("fingerprint").agg(first.alias("one"))
    best = best.join(groups, "fingerprint").groupBy("root").agg(F.min("one").alias("one"))
    chosen = best.select(F.xxhash64("one.doc_id", "one._text").alias("key"))
    marked = documents.select(F.xxhash64("doc_id", text_hash).alias("key"), F.struct("*").alias("row"))
    return marked.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id``, ``fingerprint``
    as 16 hex digits and ``component_id``, the smallest id in the group."""
    documents = read_table(spark, tables_dir, "documents")
    prints = stored(documents.select("doc_id", fingerprint_column("text").alias("fingerprint")), "document-fingerprints")
    groups = near_duplicate_groups(prints)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
