"""Corpus pipeline: from raw documents to the token ids a model trains on.

Documents pass four stages. Each stage's result is written as Parquet and read again as
the next one's input, so a stage that fails can be repeated on its own:

1. language ID drops documents without a clear language,
2. SimHash near-dedup keeps one document of each group of near duplicates,
3. mixing repeats or leaves out documents so that each source reaches its target weight,
4. SentencePiece encoding turns the mixed documents into piece ids.

All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestflow.llm.language import fit_languages, keep_identified
from nestflow.llm.mixing import take_mix
from nestflow.llm.pieces import encode_documents
from nestflow.llm.simhash import drop_near_duplicates
from nestflow.llm.storage import stored
from nestflow.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn the languages from the labelled documents and drop those that match none clearly."""
    return keep_identified(docs, fit_languages(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source's words reach its target."""
    return take_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document's whole text."""
    return encode_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", remove_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.lower().replace(" ", "-"))
    return docs
