"""Language identification by compression.

A text compresses best with a dictionary of its own language. The model is a slice of
sample text per language, used as a raw-content Zstandard dictionary; a text is encoded
with each of them and gets the language of the smallest result. A text whose two best
sizes are nearly equal is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
#: Documents sampled per language. Their whole texts make its dictionary.
SAMPLE_DOCUMENTS = 128
#: Least share of the labelled documents that a language must have. It bounds the number of languages.
LEAST_SHARE = 0.001
#: A text is compressed in pieces of so many characters, so that the dictionary counts throughout.
PIECE = 8000
#: Zero bytes after each piece. The encoder stores a short text as it is if compressing
#: gains nothing; the padding makes it compress always, so short texts differ in size too.
PADDING = bytes(64)
#: Least share by which the best size must be below the second best.
MIN_MARGIN = 0.001


def as_word_stream(text: str) -> str:
    """Lower-case text with a blank on either side, so that the first and last words match too."""
    return f" {text.lower()} "


@dataclass(frozen=True)
class LanguageModel:
    """Sample text of each language, in order of how many documents have the language."""

    samples: dict[str, bytes]

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        """An encoder per language. Short matches and small tables suit short texts, and nothing
        but the compressed text is written."""
        bare = zstandard.ZstdCompressionParameters.from_level(
            5, min_match=3, window_log=18, hash_log=16, chain_log=16,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
        made = {}
        for language, sample in self.samples.items():
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=bare)
            made[language] = zstandard.ZstdCompressor(dict_data=content, compression_params=bare)
        return made


def judge(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """Best language and the share by which its size is below the second best.

    Text that is null or has no letter, and any text when no language is known, gives
    ``und`` and 0; with a single language the share is 1. Equal sizes give the language
    that more documents have, and 0.
    """
    if not compressors or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    words = as_word_stream(text)
    pieces = [words[at : at + PIECE].encode("utf-8", "replace") + PADDING for at in range(0, len(words), PIECE)]
    sizes = {language: sum(len(c.compress(x)) for x in pieces) for language, c in compressors.items()}
    best = min(sizes, key=sizes.get)
    second = min((size for language, size in sizes.items() if language != best), default=None)
    return best, 1.0 if second is None else 1 - sizes[best] / second


def fit_languages(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                  sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Sample each language's texts: ``sample_documents`` documents chosen by the hash of their key.

    The choice reads only keys and languages; then the few chosen texts are fetched. Rows
    without a language or text are left out, and so are languages with less than
    :data:`LEAST_SHARE` of the others, which are mostly wrong labels.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
    rows = rows.where("language IS NOT NULL AND text IS NOT NULL AND key IS NOT NULL")
    counts = rows.groupBy("language").count()
    common = counts.where(F.col("count") >= LEAST_SHARE * (counts.agg(F.sum("count")).first()[0] or 0)).orderBy(F.desc("count"), "language")
    samples = {row["language"]: [] for row in common.collect()}
    order = Window.partitionBy("language").orderBy("rank", "key")
    chosen = (rows.where(F.col("language").isin(list(samples))).select("key", "language", F.xxhash64("key").alias("rank"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_documents).select("key", "language").distinct())
    texts = rows.join(F.broadcast(chosen), ["key", "language"], "left_semi")
    for row in texts.orderBy("language", F.xxhash64("key"), "text").collect():
        samples[row["language"]].append(as_word_stream(row["text"]))
    return LanguageModel({name: "".join(sample).encode() for name, sample in samples.items()})


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``margin`` (0 to 1), as :func:`judge` gives them for whole texts."""

    @F.pandas_udf("language string, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = model.compressors()
        for texts in batches:
            yield pd.DataFrame([judge(x, compressors) for x in texts], columns=["language", "margin"])

    return predict(F.col(text) if isinstance(text, str) else text)


def keep_identified(documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN) -> DataFrame:
    """Drop the documents that have no language or too narrow a margin; columns stay as they are."""
    judged = documents.select(F.struct("*").alias("row"), predict_language("text", model).alias("judged"))
    return judged.where((F.col("judged.language") != UNDETERMINED) & (F.col("judged.margin") >= min_margin)).select("row.*")


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the documents held out of the model.

    A document is held out if the CRC-32 of its id leaves 2 when divided by 4. ``score``
    is the margin over the second-best language; ``accepted`` tells whether it is wide enough.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), predict_language("text", model).alias("judged"))
    return judged.select("doc_id", "held_out", F.col("judged.language").alias("lang_pred"), F.col("judged.margin").alias("score"),
                         ((F.col("judged.language") != UNDETERMINED) & (F.col("judged.margin") >= MIN_MARGIN)).alias("accepted"))
