"""Find passages of benchmark items in documents.

An item is cut into windows of consecutive words.  A document contains a
window only if it contains the window's rarest word, so that word alone is
looked up: it is the prefix that the filter needs when every word must match.
Rarity is counted over all documents.  Where the rare word stands, the match
is widened word by word, which verifies whole windows exactly and at once for
all windows that share the word.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.storage import stored
from tablewise.llm.batches import letter_words, small_batches, texts, with_batch_columns

#: Bytes of item text that are looked up in one pass over the documents.
BLOCK_BYTES = 16_000_000

FOUND = "n_words bigint, hits array<struct<start:bigint,end:bigint>>, items array<string>"


def mark_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (merged ranges of word positions
    inside any occurrence of a window) and ``items`` (ids of the items found,
    as sorted strings).

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but not none, is one window.  Words are runs of letters, digits and
    non-ASCII characters with A-Z lower-cased.  A null or empty text has no
    words; an item without words matches nothing; items with equal ids count
    once, and items without an id mark words but are not listed.  Items beyond
    ``block_bytes`` take further passes over the documents.
    """
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for i in range(blocks):
        part = [(r.item, letter_words(r.text.encode()))
                for r in items.where((block == i) & F.col("text").isNotNull()).toLocalIterator()]
        docs = _mark_block(docs, [x for x in part if x[1]], window, text, first=i == 0)
        if i + 1 < blocks:
            docs = stored(docs)
    return docs


def hit_words(hits: Column) -> Column:
    """How many words the ranges in ``hits`` cover."""
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])


def _mark_block(docs: DataFrame, items: list, window: int, text: str, first: bool) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    counts = _document_counts(docs, {w for _, words in items for w in words}, text)
    index = sc.broadcast((items, _anchors([words for _, words in items], counts, window)))

    def start():
        known, anchors = index.value

        def find(batch: pa.RecordBatch):
            nothing = [None] * len(batch)
            ranges = nothing if first else batch.column("hits").to_pylist()
            names = nothing if first else batch.column("items").to_pylist()
            n, hits, ids = [], [], []
            for raw, before, listed in zip(texts(batch, text), ranges, names):
                words = letter_words(raw)
                found, own = [(r["start"], r["end"]) for r in before or ()], set(listed or ())
                if not anchors.keys().isdisjoint(words):
                    for item, a, b in _occurrences(words, anchors, known, window):
                        found.append((a, b))
                        if known[item][0] is not None:
                            own.add(known[item][0])
                n.append(len(words))
                hits.append([{"start": a, "end": b} for a, b in merged(found)])
                ids.append(sorted(own))
            return n, hits, ids

        return find

    return with_batch_columns(docs, FOUND, start)


def _document_counts(docs: DataFrame, vocabulary: set[bytes], text: str) -> dict[bytes, int]:
    """In how many documents each of the items' words stands."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        held, counts = shared.value, Counter()
        for batch in small_batches(batches):
            for raw in texts(batch, "text"):
                counts.update(held.intersection(letter_words(raw)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()),
                                          "n": pa.array(list(counts.values()), pa.int64())})

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n bigint")
    return {bytes(r.word): r.n for r in found.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()}


def _anchors(items: list[list[bytes]], counts: dict[bytes, int], window: int) -> dict[bytes, list]:
    """For each word that is the rarest of some window: (item, position of the
    word, first and last start of the consecutive windows that it stands for)."""
    anchors = defaultdict(list)
    for item, words in enumerate(items):
        last = None
        for begin in range(max(1, len(words) - window + 1)):
            at = min(range(begin, min(begin + window, len(words))), key=lambda i: (counts.get(words[i], 0), words[i], i))
            if last and last[1] == at:
                last[3] = begin
            else:
                last = [item, at, begin, begin]
                anchors[words[at]].append(last)
    return dict(anchors)


def _occurrences(words: list[bytes], anchors: dict, known: list, window: int):
    """(item, start, end) of each stretch of ``words`` made of whole windows."""
    for i, word in enumerate(words):
        if word not in anchors:
            continue
        for item, at, begin, last in anchors[word]:
            theirs = known[item][1]
            size = min(window, len(theirs))
            shift = i - at
            # Windows before the text's start or past its end cannot occur.
            low, high = max(begin, -shift), min(last + size, len(words) - shift)
            if high - low < size:
                continue
            left, right = at, at + 1
            while left > low and theirs[left - 1] == words[left - 1 + shift]:
                left -= 1
            while right < high and theirs[right] == words[right + shift]:
                right += 1
            if right - left >= size:
                yield item, left + shift, right + shift


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out
