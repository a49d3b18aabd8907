"""Find toxic passages and score documents by them.

Every word gets its log-odds of standing in a toxic document rather than in
another.  A Dirichlet prior pulls the odds of a word towards those of all
words with the same beginning, and only what the counts make certain is kept,
so a rare word says little.  In a text, neutral words cost a little, and a
linear-time scan finds every stretch whose score no shorter or longer stretch
beats.  Scores in log-odds follow the extreme-value law of chance maxima, which
says how far a stretch exceeds what a clean text of that length would show.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.batches import letter_words, texts, with_batch_columns

#: Labelled documents that the model is fitted on, drawn at random.
TRAINING_ROWS = 50_000
#: Words, and as many beginnings of words, that the model keeps.
MODEL_WORDS = 50_000
#: Bytes of a word that count as its beginning.
BEGINNING = 4
#: Weight of the prior, in documents.
PRIOR = 2.0
#: Standard deviations taken off every log-odds.
CERTAINTY = 1.64
#: Smaller log-odds say more about a document's language or source than about toxicity.
LEAST_ODDS = 1.0
#: What a word without odds of its own costs a passage.
NEUTRAL = 0.1
#: Words within which a word that comes again belongs to the same passage.
REPEAT = 50

ADDED = "toxicity double, passages array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    words: dict[bytes, float]
    beginnings: dict[bytes, float]
    chance: float = 1.0  # how often a word of clean text starts a passage by chance
    base: float = -2.0
    slope: float = 1.0

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Toxic stretches with their scores."""
        own, begun = self.words, self.beginnings
        odds = {w: s for w in set(words) if (s := own.get(w) or begun.get(w[:BEGINNING], 0.0))}
        if not any(s > 0 for s in odds.values()):
            return []
        return best_stretches(damped([(i, w) for i, w in enumerate(words) if w in odds], odds))

    def evidence(self, found: list[tuple[int, int, float]], n_words: int) -> tuple[float, list]:
        """How far passages exceed chance, summed, and those that do."""
        expected = math.log(max(self.chance * n_words, 1.0))
        kept = [p for p in found if p[2] > expected]
        return sum(s - expected for *_, s in kept), kept


def damped(places: list[tuple[int, bytes]], odds: dict[bytes, float]) -> list[tuple[int, float]]:
    """The scores of words at their places.  In a row of mentions of one word,
    each at most ``REPEAT`` words after the one before, the n-th says only an
    n-th as much; further on, the word counts in full again."""
    last: dict[bytes, tuple[int, int]] = {}
    scores = []
    for i, w in places:
        before, n = last.get(w, (-REPEAT - 1, 0))
        n = n + 1 if i - before <= REPEAT else 1
        last[w] = (i, n)
        scores.append((i, odds[w] / n))
    return scores


def best_stretches(scores: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches as (start, end, score), given the places
    and scores of the words that are not neutral.

    A stack holds the candidates so far, each with the running total before
    and after it.  A new one swallows earlier ones while that raises its score.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, at = 0.0, 0
    for i, score in scores:
        total -= NEUTRAL * (i - at)
        at, before = i + 1, total
        total += score
        if score <= 0:
            continue
        start, left, right = i, before, total
        held = []
        while stack:
            if stack[-1][2] < left:
                if stack[-1][3] >= right:
                    break
                start, _, left, _ = stack.pop()
                held.clear()
            else:
                held.append(stack.pop())
        stack += reversed(held)
        stack.append((start, i + 1, left, right))
    return [(a, b, right - left) for a, b, left, right in stack]


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on up to about ``rows`` labelled documents, drawn by a hash of the key.

    Rows without a key or label are left out.  Without any toxic or any clean
    labelled document the model finds nothing.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        key, (F.col(label) > 0).alias("_toxic"))
    share = min(1.0, rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates([key])
    known = docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key).select("text", "_toxic")

    def count(batches):
        for batch in batches:
            counts = {True: Counter(), False: Counter()}
            for raw, toxic in zip(texts(batch, "text"), batch.column("_toxic").to_pylist()):
                found = set(letter_words(raw))
                counts[toxic].update(found)
                counts[toxic].update({b" " + w[:BEGINNING] for w in found} | {b""})
            both = [w for c in counts.values() for w in c]
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(both, pa.binary()),
                "toxic": pa.array([*counts[True].values(), *[0] * len(counts[False])], pa.int64()),
                "clean": pa.array([*[0] * len(counts[True]), *counts[False].values()], pa.int64())})

    counts = (known.mapInArrow(count, "word binary, toxic bigint, clean bigint")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist())
    totals = counts.where(F.length("word") == 0).first()
    if not totals or not totals.toxic or not totals.clean:
        counts.unpersist()
        return ToxicityModel({}, {})
    size = (totals.toxic, totals.clean)
    even = size[0] / sum(size)
    is_word = F.length("word") * (F.substring("word", 1, 1) != F.lit(b" ")).cast("int") > 0
    telling = F.abs(F.col("toxic") - even * (F.col("toxic") + F.col("clean"))) / F.sqrt(F.col("toxic") + F.col("clean"))

    def most_telling(which) -> list:
        return counts.where(which & (F.length("word") > 0)).orderBy(telling.desc(), "word").limit(MODEL_WORDS).collect()

    begun = {bytes(r.word)[1:]: (r.toxic, r.clean) for r in most_telling(~is_word)}
    words = {}
    for r in most_telling(is_word):
        t, c = begun.get(bytes(r.word)[:BEGINNING], (0, 0))
        words[bytes(r.word)] = _log_odds(r.toxic, r.clean, (t + even) / (t + c + 1), size)
    counts.unpersist()
    model = ToxicityModel({w: s for w, s in words.items() if s},
                          {w: s for w, (t, c) in begun.items() if (s := _log_odds(t, c, even, size))})
    return _calibrated(model, known)


def _log_odds(toxic: int, clean: int, prior: float, size: tuple[int, int]) -> float:
    """Log-odds moved towards 0 by their uncertainty."""
    t, c = toxic + PRIOR * prior, clean + PRIOR * (1 - prior)
    odds = math.log(t / size[0]) - math.log(c / size[1])
    sure = abs(odds) - CERTAINTY * math.sqrt(1 / t + 1 / c)
    return math.copysign(sure, odds) if sure >= LEAST_ODDS else 0.0


def _calibrated(model: ToxicityModel, known: DataFrame) -> ToxicityModel:
    """Fit the law of chance maxima on clean documents, then the odds that
    evidence beyond chance means a toxic one."""
    def measure(batches):
        for batch in batches:
            found = [(w := letter_words(x)) and (len(w), model.passages(w)) or (0, []) for x in texts(batch, "text")]
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("_toxic"), "n": pa.array([n for n, _ in found], pa.int64()),
                "scores": pa.array([[s for *_, s in p] for _, p in found], pa.list_(pa.float64()))})

    seen = known.mapInArrow(measure, "toxic boolean, n bigint, scores array<double>").toPandas()  # at most the training rows
    best = np.array([max(s, default=0.0) if len(s) else 0.0 for s in seen["scores"]])
    clean = ~seen["toxic"].to_numpy()
    model.chance = 1 / max(np.mean(seen["n"].to_numpy()[clean] * np.exp(-best[clean])), 1.0)
    x = np.array([model.evidence([(0, 0, v) for v in s], n)[0] for s, n in zip(seen["scores"], seen["n"])])
    x, y, b = np.minimum(x, 20.0), (~clean).astype(float), np.zeros(2)
    design = np.stack([np.ones_like(x), x], 1)
    for _ in range(30):  # Newton steps, held back a little so that separable data stay finite
        p = 1 / (1 + np.exp(-design @ b))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        b += np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * b)
    model.base, model.slope = float(b[0]), max(float(b[1]), 0.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a document is
    toxic, and ``passages``, its toxic stretches in word positions with their
    scores.  A null or empty text has no passages and the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def judged(raw: bytes | None) -> tuple[float, list]:
            words = letter_words(raw)
            x, kept = model.evidence(model.passages(words), len(words))
            return 1 / (1 + math.exp(-model.base - model.slope * min(x, 20.0))), kept

        def run(batch: pa.RecordBatch) -> Iterator[list]:
            found = [judged(raw) for raw in texts(batch, text)]
            return ([s for s, _ in found],
                    [[{"start": a, "end": b, "score": v} for a, b, v in kept] for _, kept in found])

        return run

    return with_batch_columns(docs, ADDED, start)
