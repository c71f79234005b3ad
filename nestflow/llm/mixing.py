"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source's documents are first taken whole
as many times as the target allows; the rest of the target is filled by a sample. Short
documents are more likely to be in it than long ones, so that it holds more different
documents. Each draws a random number whose odds are divided by the odds of its
inclusion; documents enter in the order of that quotient until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.storage import stored
from nestflow.operators.enrich import broadcast_if_small
from nestflow.session import read_table

#: Words are runs of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Words from which on a document counts as rather long than short.
LONG = 500
#: Ranks are summed in so many ranges per source; only the range that holds the cut is sorted.
RANGES = 4096


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words of each source, given one row (``source``, ``source_size``) per source.

    The targets share the sum of all sizes in proportion to the weights. A target stops at
    ``max_copies`` times its source's size, and what it leaves is shared among the others
    in the same way. With the sources in the order in which they stop, the common level
    (words per weight) is that of the first source that doesn't. Only one row per source
    is sorted here.
    """
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.select("*", weight.alias("weight"), (F.col("source_size") * max_copies).cast("double").alias("most"))
    everyone = Window.partitionBy(F.lit(0))
    stop = everyone.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(stop), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(stop), F.lit(0.0)))
    rows = rows.withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everyone)
    return rows.select(*sizes.columns, F.least("most", F.col("weight") * F.coalesce(first["level"], F.lit(0.0))).alias("target"))


def shortness(size: Column) -> Column:
    """From 1 for the shortest documents towards 0 for the longest."""
    return LONG / (LONG + size)


def inclusion(more: Column, size: Column, mean: Column) -> Column:
    """Probability that a document is in the sample that fills the share ``more`` of its source's words.

    ``mean`` is the source's mean :func:`shortness`, each document weighing as many as it
    has words. The expected words of the sample are then ``more`` times the source's.
    """
    return more + 0.9 * F.least(more, 1 - more) * (shortness(size) - mean)


def sampling_rank(key: Column, chance: Column, seed: int = 0) -> Column:
    """Odds of a random number drawn from ``key`` over the odds of the ``chance`` of inclusion, as a value from 0 to 1."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") + 0.5) / 2.0**53
    quotient = drawn / (1 - drawn) * (1 - chance) / chance
    return quotient / (1 + quotient)


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``whole`` (copies that all documents get) and
    ``cut`` (the rank up to which a document gets one more; null for none).

    ``documents`` has ``source``, ``key`` (what the random numbers are drawn from) and ``size``.
    """
    mean = F.try_divide(F.sum(F.col("size") * shortness(F.col("size"))), F.sum("size"))
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"), mean.alias("mean"))
    targets = stored(source_targets(sizes, weights, max_copies), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(rate)).withColumn("more", rate - F.col("whole"))
    plan = plan.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    open_sources = broadcast_if_small(plan.where("more > 0").select(F.col("source").alias("_source"), "more", "mean", "missing"))
    ranked = documents.where("size > 0").join(open_sources, F.col("source").eqNullSafe(F.col("_source")))
    ranked = ranked.select("source", "missing", "size", sampling_rank(F.col("key"), inclusion(F.col("more"), F.col("size"), F.col("mean")), seed).alias("rank"))
    in_range = F.floor(F.col("rank") * RANGES).alias("range")
    ranges = ranked.groupBy("source", in_range).agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ranges = ranges.withColumn("before", before)
    cut_range = ranges.where("before < missing AND before + words >= missing").select(
        F.col("source").alias("_source"), F.col("range").alias("_range"), "before")
    close = ranked.join(broadcast_if_small(cut_range), F.col("source").eqNullSafe(F.col("_source")) & (in_range == F.col("_range")))
    close = close.groupBy("source", "rank").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"), F.first("before").alias("before"))
    reached = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
    miss = F.abs(reached - F.col("missing"))
    # the document that crosses the target counts if that comes nearer to it than leaving it out
    cuts = close.select("source", "rank", miss.alias("miss"), F.abs(reached - F.col("words") - F.col("missing")).alias("without"))
    cuts = cuts.groupBy("source").agg(F.min(F.struct("miss", "rank")).alias("best"), F.min_by("without", "rank").alias("none"),
                                      F.min("rank").alias("least"))
    cut = F.when(F.col("none") < F.col("best.miss"), F.col("least") - 2.0**-53).otherwise(F.col("best.rank"))
    cuts = cuts.select(F.col("source").alias("_source"), cut.alias("cut"))
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "missing")


def mix_copies(documents: DataFrame, key: Column, size: Column, **options) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents with a ``source``.

    ``copies`` is how often the mix takes the document: the whole copies of its source,
    and one more for the sampled ones. The same key always draws the same number, so
    reruns agree, and rows equal in key are taken alike. Documents without words get 0.
    """
    narrow = stored(documents.select("source", key.alias("key"), size.alias("size")), "document-sizes")
    plan = stored(plan_mix(narrow, **options), "mix-plan").withColumnRenamed("source", "_source")
    chance = inclusion(F.col("more"), F.col("size"), F.col("mean"))
    sampled = (F.col("more") > 0) & (sampling_rank(key, chance, options.get("seed", 0)) <= F.col("cut"))
    joined = documents.withColumn("size", size).join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")), "left")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(sampled, F.lit(False)).cast("long")).otherwise(0)
    return joined.withColumn("copies", copies).drop("_source", "mean", "whole", "more", "cut")


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged.

    Random numbers are drawn from id and text, so that documents without an id differ.
    """
    key = F.xxhash64("doc_id", "text")
    copies = mix_copies(documents.select(F.struct("*").alias("row"), "source", "doc_id", "text"), key, word_count("text"), **options)
    return copies.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document (``taken``), beside its source's size and target."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    mixed = mix_copies(documents, F.col("doc_id"), F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
