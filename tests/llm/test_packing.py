"""Packed documents: whole texts come back, and few sequences are used. All texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm import packing
from nestflow.llm.packing import TOKENIZER_FILE, best_fit, pack_pieces, read_tokenizer, sequences_of, token_pieces


@pytest.fixture(scope="module")
def original():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_sequences_hold_whole_documents_in_order(spark, original, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 40)
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["stone", "ärmel", "x", "\n", "12", "don't"], size)) for size in rng.integers(0, 300, 400)]
    texts += [None, "", "word " * 5000, texts[0], texts[0], " " * 1_100_000, "日本" * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id")], "doc_id long, text string").selectExpr("*", "1 AS offset", "2 AS sequence")
    packed = pack_pieces(token_pieces(rows.repartition(3), capacity=256), 256)
    documents = {}
    for row in packed.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length and row.start == len(documents.setdefault(row.doc_id, [])) and (row.length == 256 or row.piece == 0)
        documents[row.doc_id] += ids
    assert len(documents) == len(texts) + 1
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        assert documents[doc_id] == original.encode(text or "", add_special_tokens=False).ids + [0]
    sequences = sequences_of(packed).collect()
    assert sum(len(row.ids) for row in sequences) == 4 * sum(map(len, documents.values())) and max(len(row.ids) for row in sequences) == 4 * 256
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("filled != end").count() == 0
    assert len(sequences) <= 1.02 * sum(map(len, documents.values())) / 256 + 1


def test_rounds_merge_what_groups_leave(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 16)
    lengths = [60] * 100 + [40] * 100 + [100] * 5 + [99, 1]
    pieces = spark.createDataFrame([(n,) for n in lengths], "length int")
    packed = pack_pieces(pieces, 100).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert len({row.sequence_id for row in packed}) <= 115  # 106 at best; groups of 16 alone would leave about 125


def test_no_pieces_and_pieces_that_never_fit_together(spark):
    assert pack_pieces(spark.createDataFrame([], "length int"), 100).collect() == []
    packed = pack_pieces(spark.range(300).selectExpr("51 AS length"), 100)
    assert packed.select("sequence_id").distinct().count() == 300


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert best_fit([7, 5, 3, 3, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 5, 8])


def test_names_of_special_tokens_are_text(original):
    tokenizer = packing.checked_tokenizer(read_tokenizer())
    assert 50256 not in tokenizer.encode("<|endoftext|>") and original.decode(tokenizer.encode("a<|endoftext|>").tolist()) == "a<|endoftext|>"
