"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed and its parts rebuilt: the normaliser, the marker that stands for
blanks, the scores of the pieces (or the merges that follow from them) and the byte
fallback. Texts are taken apart at blanks, which no piece crosses, and each batch's new
words are encoded together by several threads. The result is compared with the original
library on probe texts before it is used.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import AddedToken, Tokenizer, models, normalizers

from nestflow.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_FILE = "piece_bpe_32k.model"
#: The character that stands for a blank.
MARKER = "▁"
#: Name of a piece that stands for a byte.
BYTE_NAME = re.compile("<0x[0-9A-F]{2}>")
#: Words whose pieces a task remembers before it starts afresh, which bounds its memory.
REMEMBERED_WORDS = 100_000
#: Texts are taken apart together up to so many characters.
CHARS_TOGETHER = 1_000_000
#: Threads that encode in one task. The library keeps memory for each, so a task doesn't start one for
#: every core of its machine.
THREADS = 2
#: Words that one thread encodes at a time.
WORDS_TOGETHER = 200
#: Made-up texts on which both libraries must agree: blanks, line ends, accents, characters
#: outside the vocabulary, marks that combine, and the names of control pieces.
PROBES = ("", " ", "Hello world.", "  two  blanks ", "a\nb\tc\r\n", "Été naïve ß ñ", "日本語 \U0001f600\U0001f3fd",
          "é ﬁ Ⅷ  x　y", "<s> </s> <unk> <0x41>", "x" * 50, "3.14159 % & {}[]", f"{MARKER}a {MARKER}{MARKER}")


def merges_by_score(scores: dict[str, float]) -> list[tuple[str, str]]:
    """The merges of a byte-pair model: every way to make a piece of two others, best score first."""
    ranks = {piece: rank for rank, piece in enumerate(scores)}
    found = [(-scores[piece], ranks[piece[:i]], ranks[piece[i:]], piece[:i], piece[i:])
             for piece in scores for i in range(1, len(piece)) if piece[:i] in scores and piece[i:] in scores]
    return [(left, right) for *_, left, right in sorted(found)]


class PieceTokenizer:
    """Encodes and decodes like the SentencePiece model whose file content it is given."""

    def __init__(self, serialized_model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        trainer, self._spec, self._original = proto.trainer_spec, proto.normalizer_spec, None
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        usable = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        if trainer.model_type == trainer.UNIGRAM:
            # a blank, which no normalised text has, keeps the names of control pieces from matching texts
            hidden = (kinds.CONTROL, kinds.UNKNOWN)
            model = models.Unigram([(" " * (p.type in hidden) + p.piece, p.score) for p in proto.pieces], trainer.unk_id, trainer.byte_fallback)
            # names of byte pieces are needed as they are, so the few texts that hold one go to the original library
            self._original = sentencepiece.SentencePieceProcessor(model_proto=serialized_model) if trainer.byte_fallback else None
        elif trainer.model_type == trainer.BPE:
            model = models.BPE({p.piece: i for i, p in enumerate(proto.pieces)}, merges_by_score(usable),
                               unk_token=proto.pieces[trainer.unk_id].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
        else:
            raise ValueError("only unigram and byte-pair models can be rebuilt")
        self._backend = Tokenizer(model)
        self._backend.add_tokens([AddedToken(p.piece, normalized=False) for p in proto.pieces if p.type == kinds.USER_DEFINED])
        self._charsmap = normalizers.Precompiled(self._spec.precompiled_charsmap) if self._spec.precompiled_charsmap else None
        crossing = any(MARKER in piece.lstrip(MARKER) for piece in usable)
        self._words = re.compile("(?s).+" if crossing else f"{MARKER}*[^{MARKER}]+|{MARKER}+")
        self._known: dict[str, bytes] = {}
        self._bytes = []
        self._verbatim = {i for i, piece in enumerate(proto.pieces) if piece.type in (kinds.BYTE, kinds.UNKNOWN)}
        for piece in proto.pieces:
            if piece.type == kinds.BYTE:
                self._bytes.append(bytes([int(piece.piece[3:-1], 16)]))
            elif piece.type == kinds.CONTROL:
                self._bytes.append(b"")
            else:
                text = trainer.unk_surface if piece.type == kinds.UNKNOWN else piece.piece.replace(MARKER, " ")
                self._bytes.append(text.encode())

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with the marker in place of blanks."""
        if self._charsmap:
            text = self._charsmap.normalize_str(text)
        if self._spec.remove_extra_whitespaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        if text and self._spec.add_dummy_prefix:
            text = " " + text
        text = text.replace(" ", MARKER)
        return text.rstrip(MARKER) if self._spec.remove_extra_whitespaces else text

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text. The texts are taken apart in slices, which bounds memory."""
        slices = np.cumsum([len(text) for text in texts]) // CHARS_TOGETHER
        starts = np.flatnonzero(np.diff(slices, prepend=-1)).tolist()
        found = [ids for start, end in zip(starts, [*starts[1:], len(texts)]) for ids in self._encode(texts[start:end])]
        if self._original:
            found = [np.array(self._original.encode(text), np.int32) if BYTE_NAME.search(text) else ids for text, ids in zip(texts, found)]
        return found

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of a few texts. Words not met before are encoded in one batch."""
        taken_apart = [self._words.findall(self.normalise(text)) for text in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        new = list({word for words in taken_apart for word in words if word not in self._known})
        groups = [new[at : at + WORDS_TOGETHER] for at in range(0, len(new), WORDS_TOGETHER)]
        for words, encoded in zip(groups, self._backend.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
            ids = np.array(encoded.ids, np.int32).tobytes()
            ends = (4 * np.cumsum(np.bincount(encoded.word_ids, minlength=len(words)))).tolist()
            self._known.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.int32) for words in taken_apart]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        parts = list(map(self._bytes.__getitem__, ids.tolist()))
        if self._spec.add_dummy_prefix or self._spec.remove_extra_whitespaces:
            for i, piece in enumerate(ids.tolist()):  # blanks before the first text go, only one if others may stay
                if piece in self._verbatim:
                    break
                before, parts[i] = parts[i], parts[i].removeprefix(b" ")
                if parts[i] or before and not self._spec.remove_extra_whitespaces:
                    break
        return b"".join(parts).decode("utf-8", "replace")


def checked_tokenizer(serialized_model: bytes, texts: tuple[str, ...] = PROBES) -> PieceTokenizer:
    """Build the tokenizer; raise an error if it treats any of the texts unlike the original library."""
    tokenizer, original = PieceTokenizer(serialized_model), sentencepiece.SentencePieceProcessor(model_proto=serialized_model)
    for text, ids in zip(texts, tokenizer.encode(list(texts))):
        if ids.tolist() != original.encode(text) or tokenizer.decode(ids) != original.decode(ids.tolist()):
            raise ValueError(f"the rebuilt tokenizer treats {text!r} differently")
    return tokenizer


def read_model(model_file: str | None = None) -> bytes:
    """Content of the model file, by default the one in the folder that TOKENIZER_DIR names.

    It is read once, where the job is started; executors get the content with the job.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def decode_ids(ids: Column | str, serialized_model: bytes) -> Column:
    """The texts of a column of piece ids; null ids give null."""
    checked_tokenizer(serialized_model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = PieceTokenizer(serialized_model)
        for rows in batches:
            yield pa.array([None if row is None else tokenizer.decode(np.array(row, np.int32)) for row in rows.to_pylist()], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def encode_documents(documents: DataFrame, serialized_model: bytes | None = None) -> DataFrame:
    """``doc_id``, ``input_ids``, their number ``n_pieces``, and ``round_trip``, of every document.

    Whole texts are encoded. ``round_trip`` tells whether decoding gives the normalised text.
    Null text gives nulls, empty text no ids. Results leave a task in slices of about
    :data:`CHARS_TOGETHER` characters of text, so that it never holds those of a whole batch.
    """
    model = serialized_model or read_model()
    checked_tokenizer(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        tokenizer = PieceTokenizer(model)
        for batch in batches:
            slices = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy()) // CHARS_TOGETHER
            starts = np.flatnonzero(np.diff(slices, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                rows = batch.slice(start, end - start)
                missing = rows["text"].is_null()
                texts = [text or "" for text in rows["text"].to_pylist()]
                ids = tokenizer.encode(texts)
                same = [tokenizer.normalise(tokenizer.decode(i)) == tokenizer.normalise(text) for i, text in zip(ids, texts)]
                counts = np.array([len(i) for i in ids], np.int32)
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), np.concatenate(ids), mask=missing)
                hidden = missing.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists, pa.array(counts, mask=hidden), pa.array(same, mask=hidden)],
                                                 ["doc_id", "input_ids", "n_pieces", "round_trip"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, input_ids array<int>, n_pieces int, round_trip boolean")


def run_encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document's whole text, their number, and whether they decode to the text."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
