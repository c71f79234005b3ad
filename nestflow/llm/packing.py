"""Packing documents into training sequences of a fixed number of tokens.

Documents are turned into token ids, and only those longer than a sequence are cut. The
pieces are then packed so that few sequences are needed: they are dealt out to groups, and
each group is packed on its own, longest piece first, each into the fullest sequence with
room for it. Nearly full sequences are finished. The others go on as single items to a next
round with fewer groups, where they are packed into each other, until one group is left or
a round hardly saves any sequences.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm.storage import stored
from nestflow.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens in a sequence.
CAPACITY = 2048
#: The id that ends every document.
END = 0
#: Sequences with less room than this share of their capacity are finished.
NEARLY_FULL = 1 / 64
#: Pieces that are packed together.
GROUP = 8192
#: A further round must save at least this share of the sequences it is given.
WORTHWHILE = 0.001
#: Tokens that leave a task together.
TOKENS_TOGETHER = 1_000_000
#: How a byte-level tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up texts on which both tokenizers must agree.
PROBES = ("", "Hello  world's\n\n end ", "Été ﬁ Ⅷ 日本語 \U0001f600\x00\x7f\xad", "<|endoftext|> 3.14 -- __x__\t\r\n" + "ab" * 300)


class ByteTokenizer:
    """Encodes texts with a byte-level tokenizer, given the content of its JSON file.

    A second, faster library does the work with the same vocabulary. The few texts that it
    can't split, such as those with a million blanks in a row, go to the original. Names of
    special tokens inside texts are ordinary text.
    """

    def __init__(self, content: str) -> None:
        self._original = Tokenizer.from_str(content)
        self._original.encode_special_tokens = True
        # the vocabulary writes each byte as one character: printable ones as they are, the others from U+0100 on
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = dict(zip(map(chr, [*shown, *range(0x100, 0x200)]), [*shown, *sorted(set(range(256)) - set(shown))]))
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in self._original.get_vocab(with_added_tokens=False).items() if set(token) <= byte.keys()}
        special = {token.content for token in self._original.get_added_tokens_decoder().values()}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={k: i for k, i in ranks.items() if k.decode("utf-8", "replace") not in special}, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return self.encode_slowly(text)

    def encode_slowly(self, text: str) -> np.ndarray:
        return np.array(self._original.encode(text, add_special_tokens=False).ids, np.uint32)


def checked_tokenizer(content: str) -> ByteTokenizer:
    """Build the tokenizer; raise an error if its two libraries disagree."""
    tokenizer = ByteTokenizer(content)
    for text in PROBES:
        if tokenizer.encode(text).tolist() != tokenizer.encode_slowly(text).tolist():
            raise ValueError(f"the tokenizer is no byte-level one of the usual kind; {text!r} is encoded differently")
    return tokenizer


def read_tokenizer(file: str | None = None) -> str:
    """Content of a tokenizer's JSON file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as opened:
        return opened.read()


def token_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Token ids of all documents, cut to fit a sequence: ``doc_id, piece, start, length, ids``.

    Every document ends with the id ``end``; null text counts as empty. Only documents of
    more than ``capacity`` ids are cut, into a first piece with what is left over and full
    ones. ``start`` counts the document's ids before the piece. ``ids`` holds the bytes of
    unsigned little-endian 32-bit numbers. ``tokenizer`` is the content of a JSON file.
    """
    content = tokenizer or read_tokenizer()
    checked_tokenizer(content)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteTokenizer(content)
        for batch in batches:
            found, tokens = [], 0
            for row, text in enumerate(batch["text"]):
                ids = np.append(encoder.encode(text.as_py() or ""), end).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    found.append((row, piece, start, stop - start, ids[start:stop].tobytes()))
                tokens += len(ids)
                if tokens >= TOKENS_TOGETHER or row == len(batch) - 1:
                    rows, *columns = zip(*found)
                    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), *map(pa.array, columns, kinds)],
                                                     ["doc_id", "piece", "start", "length", "ids"])
                    found, tokens = [], 0

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each item, in the order given; an item goes where the least room is left."""
    sequences, offsets, count = [], [], 0
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit n tells whether a sequence has room for n tokens
    for length in lengths:
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, count = capacity, count, count + 1
        sequences.append(sequence)
        offsets.append(capacity - room)
        if left := room - length:
            with_room[left].append(sequence)
            rooms |= 1 << left
    return sequences, offsets


def pack_group(rows: pa.Table, capacity: int) -> pa.Table:
    """Pack the sequences of a group into each other, fullest first; equal ones in the order of their numbers."""
    numbers, item = np.unique(rows["sequence"].to_numpy(), return_inverse=True)
    filled = np.bincount(item, rows["length"].to_numpy()).astype(np.int64)
    order = np.lexsort((numbers, -filled))
    target, offset = map(np.array, best_fit(filled[order].tolist(), capacity))
    leader = numbers[order][np.unique(target, return_index=True)[1]]  # a sequence keeps the number of its first item
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    place = place[item]
    total = np.bincount(target, filled[order]).astype(np.int64)
    new = {"sequence": leader[target[place]], "place": rows["place"].to_numpy() + offset[place], "filled": total[target[place]]}
    return pa.table({name: pa.array(new[name]) if name in new else rows[name] for name in ("row", "length", "sequence", "place", "filled")})


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place in the sequence, to pieces with a ``length``.

    Lengths are from 1 to ``capacity``. Pieces of a sequence follow each other without gaps.
    Other columns are kept, but for earlier ones of the two names. Equal rows are packed one
    by one, and no rows give none.
    """
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"), F.monotonically_increasing_id().alias("sequence"),
                         F.lit(0).cast("long").alias("place"), F.col("length").cast("long").alias("filled"))
    rows = stored(rows, "pieces")  # from here on, the numbers are fixed
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    full = F.col("filled") > capacity * (1 - NEARLY_FULL)
    finished, unfinished = [rows.where(full)], rows.where(~full)
    sequences = count = unfinished.count()
    round = 0
    while count:
        groups, round = -(-count // GROUP), round + 1
        group = F.pmod(F.xxhash64("sequence", F.lit(round)), F.lit(groups))
        packed = stored(unfinished.groupBy(group).applyInArrow(lambda table: pack_group(table, capacity), kinds), "packed")
        of_first = F.col("place") == 0
        made, left, count = packed.agg(F.count_if(of_first), F.count_if(of_first & ~full), F.count_if(~full)).first()
        if groups == 1 or sequences - made < WORTHWHILE * sequences:
            finished.append(packed)
            break
        finished.append(packed.where(full))
        unfinished, sequences = packed.where(~full), left
    others = [F.col("row").getField(name).alias(name) for name in pieces.columns if name not in ("sequence_id", "offset")]
    return reduce(DataFrame.union, finished).select(*others, F.col("sequence").alias("sequence_id"), F.col("place").alias("offset"))


def sequences_of(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, all its ``ids`` as bytes, ``doc_ids`` and ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part["ids"]))
    return parts.select("sequence_id", ids.alias("ids"), F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets"))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2,048 tokens, and a checksum of their ids."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
