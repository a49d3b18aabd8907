"""Remove long passages that an earlier document already holds.

A window is a run of consecutive words.  Counting every window of a corpus
would take a sketch as large as the corpus, so each window is counted by its
anchor: of the shorter runs inside it, the one with the smallest hash.  Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so
few anchors stand for all windows.  A merged count-min sketch then tells which
anchors may stand in two documents.  Whole copies of an earlier text are found
first and stay out of this.  Only their windows are compared exactly,
by grouping; a window that repeats is never missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.joins import join_few
from tablewise.functions.storage import stored
from tablewise.llm.batches import printed_words, run_hashes, texts, with_batch_columns, word_hashes
from tablewise.llm.decontaminate import merged
from tablewise.llm.sketch import sketch_repeats


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window, given the words' hashes."""
    inner = (window + 1) // 2
    least = run_hashes(words, inner, 0x5851F42D4C957F2D)
    span, width = window - inner + 1, 1
    while width < span:  # the least of ever longer stretches
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values without those equal to the one before, and how often each stood."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.diff(np.append(starts, len(values)))


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one space.

    Words stand between ASCII white space and are compared unchanged.  A word
    goes if a window that covers it also starts in a document with a smaller
    key.  Windows are judged on the input.  A null text has no words; texts
    shorter than a window stay.  Rows with equal keys count as one document's
    text and lose nothing to each other; a row without a key is kept whole.
    """
    digest = [F.xxhash64(text).alias("_d1"), F.xxhash64(F.lit(7), text).alias("_d2")]
    copied = (docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("id"), *digest)
              .groupBy("_d1", "_d2").agg(F.min("id").alias("_first"), F.max("id").alias("_last")).where("_first < _last").drop("_last"))
    docs = join_few(docs.select("*", *digest), copied, ["_d1", "_d2"], "left").withColumn(
        "_copy", F.coalesce(F.col(key) > F.col("_first"), F.lit(False))).drop("_d1", "_d2", "_first")
    narrow = docs.where(~F.col("_copy")).select(F.col(key).alias("id"), F.col(text).alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")

    def anchors(batch: pa.RecordBatch):
        for raw in texts(batch, "text"):
            words = printed_words(raw)
            if len(words) >= window:
                yield np.unique(_runs(window_anchors(word_hashes(words), window))[0])

    sketch = sketch_repeats(narrow, anchors)

    def candidates(batches):
        for batch in batches:
            ids, starts, first, second = [], [], [], []
            for i, raw in enumerate(texts(batch, "text")):
                words = printed_words(raw)
                if len(words) < window:
                    continue
                words = word_hashes(words)
                found, lengths = _runs(window_anchors(words, window))
                at = np.flatnonzero(np.repeat(sketch.repeated(found), lengths))
                if len(at):
                    ids.append(np.full(len(at), i))
                    starts.append(at)
                    first.append(run_hashes(words, window, 0x2545F4914F6CDD1D)[at])
                    second.append(run_hashes(words, window, 0x369DEA0F31A53F85)[at] >> np.uint64(32))
            if ids:
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(starts).astype(np.int32)),
                    pa.array(np.concatenate(first).view(np.int64)), pa.array(np.concatenate(second).astype(np.uint32).view(np.int32))],
                    names=["id", "start", "h1", "h2"])

    kind = narrow.schema["id"].dataType.simpleString()
    windows = stored(narrow.mapInArrow(candidates, f"id {kind}, start int, h1 bigint, h2 int"))
    first = stored(windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .where("first < last").drop("last"))
    ranges = (windows.join(first, ["h1", "h2"]).where("first < id")
              .groupBy("id").agg(F.sort_array(F.collect_list("start")).alias("_starts")))
    joined = docs.join(ranges.withColumnRenamed("id", key), key, "left")

    def start():
        def remove(batch: pa.RecordBatch):
            n, removed, kept = [], [], []
            for raw, starts, copy in zip(texts(batch, text), batch.column("_starts").to_pylist(), batch.column("_copy").to_pylist()):
                words = printed_words(raw)
                n.append(len(words))
                gone, left, end = 0, [], 0
                whole = [(0, len(words))] if copy and len(words) >= window else []
                for a, b in whole or merged([(s, s + window) for s in starts or ()]):
                    gone += b - a
                    left += words[end:a]
                    end = b
                removed.append(gone)
                kept.append(b" ".join(left + words[end:]).decode())
            return n, removed, kept

        return remove

    return with_batch_columns(joined, "n_words bigint, n_removed bigint, kept string", start).drop("_starts", "_copy")
