"""Main text of web pages, by a recurrent labeller of text blocks.

A page is taken apart into blocks of text, each with the path of elements it stands in.
A bidirectional LSTM reads the page's blocks in order, forwards and backwards, and labels
each as main text or not. So a block is judged by its path, by its words and by
everything around it. The network is small, written in numpy and trained on made-up page
layouts, for which the labels are known.
"""

from __future__ import annotations

import html
import re
import sys
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.page_layouts import training_page
from nestflow.session import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 256, 64, 16
#: Pages are labelled together up to so many characters, which bounds a task's memory.
CHARS_TOGETHER = 6_000_000

#: Elements that are part of the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the same group begins beside them.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z) | <svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^'">])*+(?<=/)>
                      | <(script|style|title|template|noscript|svg|iframe|object)(?![^\s/>]).*?(?:</\1\s*>|\Z)
                      | <[!?][^>]*> | <(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Blocks of a page in order: the path of elements, the text, and the share of it in links.

    Character references are decoded, white space becomes single blanks, and empty blocks,
    comments, scripts, styles and other content that is not shown are left out. Elements
    that are never closed end with their parent or with the next of their kind.
    """
    blocks, stack, parts = [], [], []
    link_chars, in_link = 0, False

    def close_block() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(name for _, names in stack for name in names), text, min(1.0, link_chars / len(text))))
        parts.clear()
        link_chars = 0

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            link_chars += (tag.start() - at) * in_link
        at = tag.end()
        if tag[3] is None:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not closing
            continue
        close_block()
        in_link = False
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if stack and stack[-1][0] in SIBLINGS.get(name, ()):
                stack.pop()
            named = " ".join(filter(None, (x for found in _NAMES.findall(tag[4]) for x in found))) if tag[4] else ""
            stack.append((name, (f"<{name}>", *_WORD.findall(named.lower()))))
    parts.append(page[at:])
    close_block()
    return blocks


#: A random number for each hashed pair of neighbouring bytes; a word's hash is the sum of its pairs'.
_PAIRS = np.random.default_rng(0).integers(0, 2**32, 4096, np.uint32)


def word_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and how many of them fall in each bucket. Single blanks separate words, and no text is empty."""
    counts = np.array([text.count(" ") + 1 for text in texts])
    letters = np.frombuffer(f" {' '.join(texts).lower()} ".encode("utf-8", "replace"), np.uint8)
    sums = _PAIRS[(letters[:-1].astype(np.uint16) * 31 + letters[1:]) % 4096]
    starts = np.flatnonzero(letters[:-1] == 32)
    buckets = ((np.add.reduceat(sums, starts, dtype=np.uint32) >> 16) % WORD_BUCKETS).astype(np.int64)
    places = np.repeat(np.arange(len(texts)), counts) * WORD_BUCKETS + buckets
    return counts, np.bincount(places, minlength=len(texts) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)


@lru_cache(maxsize=100_000)
def _name_bucket(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % PATH_BUCKETS


def block_vectors(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row per block: hashed path (the innermost two elements once more), hashed words, length and share of links."""
    paths = {path: i for i, path in enumerate(dict.fromkeys(path for path, _, _ in blocks))}
    of_paths = np.zeros((len(paths), PATH_BUCKETS), np.float32)
    for path, i in paths.items():
        for name in path:
            of_paths[i, _name_bucket(name)] = 1
        for name in path[-2:]:
            of_paths[i, _name_bucket("inner " + name)] = 1
    counts, of_words = word_counts([text for _, text, _ in blocks])
    rest = np.column_stack([np.log1p(counts) / 4, [links for _, _, links in blocks]])
    return np.hstack([of_paths[[paths[path] for path, _, _ in blocks]], of_words / counts[:, None], rest]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block: the log odds that it is main text."""

    def __init__(self, seed: int = 0) -> None:
        rng, inputs = np.random.default_rng(seed), PATH_BUCKETS + WORD_BUCKETS + 2
        self.weights = {}
        for way in ("forward", "backward"):
            self.weights[way + " input"] = rng.normal(0, 0.1, (inputs, 4 * HIDDEN)).astype(np.float32)
            self.weights[way + " state"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.weights[way + " bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)
        self.weights["output"] = rng.normal(0, 0.2, 2 * HIDDEN).astype(np.float32)
        self.weights["output bias"] = np.zeros(1, np.float32)

    def _read(self, way: str, inputs: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """States after each step (steps, pages, hidden) and what training needs of each step."""
        given = inputs @ self.weights[way + " input"] + self.weights[way + " bias"]
        state = cell = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, steps = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
        for t in range(len(inputs)):
            gates = given[t] + state @ self.weights[way + " state"]
            taken, kept, shown = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            new, before, last = np.tanh(gates[:, 3 * HIDDEN :]), state, cell
            cell = kept * last + taken * new
            state = states[t] = shown * np.tanh(cell)
            if learning:
                steps.append((taken, kept, shown, new, before, last, cell))
        return states, steps

    def _both(self, inputs: np.ndarray, lengths: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Log odds (steps, pages). Pages are read backwards from their own last block."""
        turn = lengths - 1 - np.arange(len(inputs))[:, None]
        turn, pages = np.where(turn < 0, np.arange(len(inputs))[:, None], turn), np.arange(inputs.shape[1])
        forward, steps_f = self._read("forward", inputs, learning)
        backward, steps_b = self._read("backward", inputs[turn, pages], learning)
        states = np.concatenate([forward, backward[turn, pages]], axis=2)
        return states @ self.weights["output"] + self.weights["output bias"], states, (steps_f, steps_b, turn, pages)

    def _learn(self, way: str, inputs: np.ndarray, steps: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction, back through time."""
        of_gates = np.empty((*inputs.shape[:2], 4 * HIDDEN), np.float32)
        by_state = np.zeros_like(self.weights[way + " state"])
        of_state = of_cell = np.zeros_like(slopes[0])
        for t in range(len(inputs) - 1, -1, -1):
            taken, kept, shown, new, before, last, cell = steps[t]
            of_state, squashed = of_state + slopes[t], np.tanh(cell)
            of_cell = of_cell + of_state * shown * (1 - squashed**2)
            of_gates[t] = np.hstack([of_cell * new * taken * (1 - taken), of_cell * last * kept * (1 - kept),
                                     of_state * squashed * shown * (1 - shown), of_cell * taken * (1 - new**2)])
            by_state += before.T @ of_gates[t]
            of_state, of_cell = of_gates[t] @ self.weights[way + " state"].T, of_cell * kept
        flat = of_gates.reshape(-1, 4 * HIDDEN)
        return {way + " input": inputs.reshape(-1, inputs.shape[2]).T @ flat, way + " state": by_state, way + " bias": flat.sum(0)}

    def gradients(self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over all blocks."""
        odds, states, (steps_f, steps_b, turn, pages) = self._both(inputs, lengths, learning=True)
        real = np.arange(len(inputs))[:, None] < lengths
        slope = ((_sigmoid(odds) - labels) * real / real.sum()).astype(np.float32)
        of_states = slope[:, :, None] * self.weights["output"]
        found = {"output": np.tensordot(slope, states, 2), "output bias": slope.sum(keepdims=True).reshape(1)}
        found |= self._learn("forward", inputs, steps_f, of_states[:, :, :HIDDEN])
        return found | self._learn("backward", inputs[turn, pages], steps_b, of_states[:, :, HIDDEN:][turn, pages])

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text. Pages of like length are read together."""
        found: list[np.ndarray] = [np.empty(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # padding stays small, and so does what one round holds
            together = [i for i in order[:256] if len(pages[i]) <= 1.2 * len(pages[order[0]]) + 4]
            inputs, lengths = padded([pages[i] for i in together])
            odds = self._both(inputs, lengths)[0]
            for column, i in enumerate(together):
                found[i] = odds[: len(pages[i]), column] > 0
            order = order[len(together) :]
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (steps, pages, inputs) and their lengths."""
    lengths = np.array([len(page) for page in pages])
    inputs = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        inputs[: len(page), i] = page
    return inputs, lengths


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 1500, rounds: int = 5, seed: int = 0) -> BlockLabeller:
    """Train a labeller on made-up pages by the Adam method. The same arguments give the same one."""
    rng = np.random.default_rng(seed)
    made = []
    for page, labels in (training_page(rng) for _ in range(pages)):
        blocks = text_blocks(page)
        made.append((block_vectors(blocks), np.array(labels, np.float32)))
    made.sort(key=lambda page: len(page[1]))
    batches = [made[at : at + 25] for at in range(0, pages, 25)]
    labeller, step = BlockLabeller(seed), 0
    mean, square = ({k: np.zeros_like(v) for k, v in labeller.weights.items()} for _ in range(2))
    for _ in range(rounds):
        for i in rng.permutation(len(batches)):
            inputs, lengths = padded([vectors for vectors, _ in batches[i]])
            labels = padded([labels[:, None] for _, labels in batches[i]])[0][:, :, 0]
            step += 1
            for k, slope in labeller.gradients(inputs, lengths, labels).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                labeller.weights[k] = labeller.weights[k] - 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """The main text of each page: its blocks with an empty line between them."""
    blocks = [text_blocks(page) for page in pages]
    every = [block for page in blocks for block in page]
    if not every:
        return [""] * len(pages)
    ends = np.cumsum([len(page) for page in blocks])
    labels = labeller.label(np.split(block_vectors(every), ends[:-1]))
    return ["\n\n".join(text for (_, text, _), main in zip(page, chosen) if main) for page, chosen in zip(blocks, labels)]


def extract_main_text(page: Column | str, labeller: BlockLabeller | None = None) -> Column:
    """Main text of a column of whole HTML pages; empty for null, for empty pages and where there is none."""
    labeller = labeller or trained_labeller()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = [page or "" for page in batch]
            slices = np.cumsum([len(page) for page in pages]) // CHARS_TOGETHER
            starts = np.flatnonzero(np.diff(slices, prepend=-1)).tolist()
            yield pd.Series([text for start, end in zip(starts, [*starts[1:], len(pages)])
                             for text in main_texts(pages[start:end], labeller)], dtype=object)

    return extract(F.col(page) if isinstance(page, str) else page)


def run_extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
