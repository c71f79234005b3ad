"""Joining texts that differ in a few characters, without comparing every pair.

Two texts at most k edits apart become equal when at most k characters are taken out of
each. So texts are joined on what is left of them, and only those pairs are compared. For
long texts there are too many ways to take characters out. They are cut into k + 1 pieces
instead, of which k edits leave one as it was, moved by k places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length from which texts are cut into pieces.
LONG = 32


def shortened(text: Column, k: int) -> Column:
    """All texts left after up to ``k`` characters are taken out."""
    found = F.array(text)
    for _ in range(k):
        places = lambda s: F.when(F.char_length(s) > 0, F.sequence(F.lit(1), F.char_length(s))).otherwise(F.array().cast("array<int>"))
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, lambda s: F.transform(places(s), lambda i: F.overlay(s, F.lit(""), i, F.lit(1)))))))
    return found


def _pieces(text: Column, length: Column, k: int, shifts: int) -> Column:
    """The ``k + 1`` pieces that a text of ``length`` has, taken from up to ``shifts`` places before or after their own."""
    found, start = [], F.lit(1)
    for i in range(k + 1):
        size = F.floor((length + i) / (k + 1)).cast("int")
        for shift in range(-shifts, shifts + 1):
            inside = (start + shift >= 1) & (start + shift + size - 1 <= F.char_length(text))
            found.append(F.when(inside, F.xxhash64(length, F.lit(i), F.substring(text, start + shift, size))))
        start = start + size
    return F.filter(F.array(*found), lambda key: key.isNotNull())


def near_pairs(left: DataFrame, right: DataFrame, k: int = 2) -> DataFrame:
    """Pairs of the texts ``name`` and ``near`` that at most ``k`` edits turn into each other, with their ``distance``.

    Both tables have one column of different, non-null texts, ``name`` and ``near``. An
    edit inserts, deletes or replaces one character; all characters count.

    Every text has about a hundred keys, which Spark's estimate of table sizes leaves out.
    So the join is told to shuffle both sides instead of copying one to every executor.
    """
    hashes = lambda text: F.transform(shortened(text, k), lambda rest: F.xxhash64(F.lit("rest"), rest))
    length = F.char_length("near")
    keys = F.when(length < LONG, hashes(F.col("near"))).otherwise(_pieces(F.col("near"), length, k, 0))
    index = right.select("near", F.explode(keys).alias("key"))

    none = F.array().cast("array<bigint>")
    own = F.char_length("name")
    short = F.when(own < LONG + k, hashes(F.col("name"))).otherwise(none)
    long = [F.when(own + more >= LONG, _pieces(F.col("name"), own + more, k, k)).otherwise(none) for more in range(-k, k + 1)]
    probes = left.select("name", F.explode(F.array_distinct(F.concat(short, *long))).alias("key"))
    pairs = probes.join(index.hint("merge"), "key").select("name", "near", F.levenshtein("name", "near", k).alias("distance"))
    return pairs.where("distance >= 0").distinct()
