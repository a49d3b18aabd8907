"""Byte-pair encoding with a given vocabulary, and decoding.

A word's symbols form a doubly linked list.  A priority queue holds the
possible merges of neighbours by rank; the best is applied, its neighbours'
new pairs are queued, and entries whose symbols have changed since are
skipped.  Encoded words are remembered in every Python worker up to a bounded
number, and forgotten with the vocabulary soon after its last use.  Reads the vocabulary files of the ``tokenizers`` library for models
that lower-case words and mark their ends.
"""

from __future__ import annotations

import gc
import json
import threading
import unicodedata
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tablewise.llm.batches import with_batch_columns

#: Words, and as many stretches of text, whose ids a Python worker remembers.
REMEMBERED = 300_000
#: Longer ones are encoded anew each time.
REMEMBERED_LENGTH = 64
#: Seconds without use after which a Python worker forgets a vocabulary, as its next tasks may do other work.
KEPT_FOR = 10.0
#: Bits that hold any id.
ID_BITS = 24


class _Remembered(dict):
    """Results of a function of a string, up to a bounded number.  When full,
    it starts anew but takes back what is asked for again."""

    def __init__(self, function):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabularies:
    printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """The merges, ids and text rules of one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        rules = [s["type"] for s in spec["normalizer"]["normalizers"]]
        cut, to_bytes = spec["pre_tokenizer"]["pretokenizers"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if (rules != ["NFC", "Replace", "Lowercase"] or model["type"] != "BPE" or spec["decoder"]
                or (cut["type"], to_bytes["type"]) != ("Split", "ByteLevel") or any(" " in s for s in special)):
            raise ValueError("this vocabulary needs text rules that are not supported")
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        characters = _byte_characters()
        self.inner = [ids[c] for c in characters]
        self.last = [ids[c + end] for c in characters]
        #: Two ids in one number: the pair's rank and the merged id, likewise.
        self.merges = {ids[a] << ID_BITS | ids[b]: rank << ID_BITS | ids[a + b]
                       for rank, (a, b) in enumerate(model["merges"])}
        self.pieces = regex.compile(cut["pattern"]["Regex"])
        self.special = special
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.strings = [""] * (max([*ids.values(), *special.values()]) + 1)
        for string, i in (ids | special).items():
            self.strings[i] = string
        self.stretches = _Remembered(self._stretch)
        self.words = _Remembered(self._word)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers.

        No rule joins characters across a space or a line's end, so the
        stretches between them are encoded one by one.
        """
        return b"".join(map(self.stretches.__getitem__, text.replace("\n", " ").split(" ")))

    def _stretch(self, text: str) -> bytes:
        out = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
            elif part:
                # Each letter is lower-cased for itself: no final sigma.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.words.__getitem__, self.pieces.findall(plain))
        return b"".join(out)

    def _word(self, word: str) -> bytes:
        return array("i", self.merge(word.encode())).tobytes()

    def merge(self, word: bytes) -> list[int]:
        """The ids of the symbols that are left of ``word`` when no merge applies."""
        n, merge_of = len(word), self.merges.get
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is rank * n + position of the left symbol: best rank first, then leftmost.
        found = [merge_of(a << ID_BITS | b) for a, b in zip(symbols, symbols[1:])]
        queue = [(m >> ID_BITS) * n + i for i, m in enumerate(found) if m is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry % n
            j = after[i]
            if j >= n or symbols[i] < 0:
                continue
            m = merge_of(symbols[i] << ID_BITS | symbols[j])
            if m is None or m >> ID_BITS != entry // n:
                continue  # one of the two has been merged since
            new = symbols[i] = m & ((1 << ID_BITS) - 1)
            symbols[j] = -1
            j = after[i] = after[j]
            if j < n:
                before[j] = i
                m = merge_of(new << ID_BITS | symbols[j])
                if m is not None:
                    heappush(queue, (m >> ID_BITS) * n + i)
            h = before[i]
            if h >= 0:
                m = merge_of(symbols[h] << ID_BITS | new)
                if m is not None:
                    heappush(queue, (m >> ID_BITS) * n + h)
        return [s for s in symbols if s >= 0]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings, with a space between tokens."""
        return " ".join(map(self.strings.__getitem__, ids))


_loaded: dict[int, Vocabulary] = {}
_end_of_use = threading.Timer(0, lambda: None)


def _forget() -> None:
    _loaded.clear()
    gc.collect()  # a vocabulary and what it remembers refer to each other


def _vocabulary(shared) -> Vocabulary:
    """Parsed once in every Python worker, as long as it is asked for again."""
    global _end_of_use
    _end_of_use.cancel()
    content = shared.value
    key = hash(content)
    model = _loaded.get(key)
    if model is None:
        _loaded.clear()
        model = _loaded[key] = Vocabulary(content)
    _end_of_use = threading.Timer(KEPT_FOR, _forget)
    _end_of_use.daemon = True
    _end_of_use.start()
    return model


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids array<int>``, the tokens of the whole text.

    ``vocabulary`` is the content of a vocabulary file.  A null or empty text,
    or one of white space alone, has no tokens.  Strings of special tokens in
    a text become these tokens; none is added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        def run(batch: pa.RecordBatch):
            model = _vocabulary(shared)
            coded = [model.encode(x.as_py() or "") for x in batch.column(text)]
            ends = np.cumsum([0, *(len(x) // 4 for x in coded)], dtype=np.int32)
            return (pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), np.int32))),)

        return run

    return with_batch_columns(docs, "ids array<int>", start)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded string``, the text that the ids stand for as
    the vocabulary writes it.  Null or no ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        def run(batch: pa.RecordBatch):
            model = _vocabulary(shared)
            lists = batch.column(ids)
            ends = np.cumsum([0, *(n or 0 for n in pc.list_value_length(lists).to_pylist())])
            flat = lists.flatten().to_numpy()
            return ([model.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])],)

        return run

    return with_batch_columns(tokens, "decoded string", start)
