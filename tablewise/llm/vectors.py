"""Compress vectors to one byte for each of their parts.

Every part position has a codebook, and a part is replaced by the number of the
nearest entry.  Parts fall into the cells of a coarse grid.  For each cell that
occurs, the least and greatest distance of its box to every entry tell which
entries can be nearest to anything in it; these are remembered, and only they
are compared exactly.  All arithmetic is on integers, so results do not depend
on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.batches import with_batch_columns

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Integer steps in a unit of a vector's component.
STEPS = 256
#: Components beyond this size have no code: their distances would not fit 64 bits.
LARGEST = 1 << 18
#: Cells that a task remembers for each part; a further one makes it start anew.
CELLS = 20_000


class Grid:
    """The nearest entries of one codebook, by cells of a grid."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # About half the distance between neighbouring entries is a cell's side.
        step = np.ptp(entries, axis=0).mean() / (2 * len(entries) ** (1 / entries.shape[1])) if entries.size else 1
        self.shift = int(np.log2(max(step, 1)))
        self.known: dict[bytes, list[int]] = {}

    def _candidates(self, cells: np.ndarray) -> list[list[int]]:
        """For each cell the entries, ascending, that no other one beats
        everywhere in the cell's box."""
        low = (cells << self.shift)[:, None]
        to_low, to_high = low - self.entries, self.entries - low - ((1 << self.shift) - 1)
        least = (np.maximum(np.maximum(to_low, to_high), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(to_low), np.abs(to_high)) ** 2).sum(2)
        return [np.flatnonzero(row).tolist() for row in least <= most.min(1, keepdims=True)]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each part's nearest entry, the first of several, and
        its squared distance."""
        cells, cell = np.unique(parts >> self.shift, axis=0, return_inverse=True)
        keys = [c.tobytes() for c in cells]
        if len(self.known) + len(keys) > CELLS:
            self.known = {}
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            self.known.update(zip([keys[i] for i in new], self._candidates(cells[new]), strict=True))
        found = [self.known[key] for key in keys]
        width = max(map(len, found))
        able = np.array([c + c[-1:] * (width - len(c)) for c in found])[cell.reshape(-1)]
        apart = ((self.entries[able] - parts[:, None]) ** 2).sum(2)
        best = apart.argmin(1)[:, None]
        return np.take_along_axis(able, best, 1)[:, 0], np.take_along_axis(apart, best, 1)[:, 0]


def is_whole(vector: Column) -> Column:
    """Neither null nor with a null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _steps(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be coded, and their components in whole steps."""
    fits = np.asarray(column.value_lengths().fill_null(-1)) == length
    flat = column.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = flat.reshape(fits.sum(), length)
    small = (np.abs(values) <= LARGEST).all(1)
    fits[fits] = small
    return fits, np.floor(values[small] * STEPS).astype(np.int64)


def _cut(values: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(values, parts, axis=1)


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for every part, in steps of 1 / ``STEPS``: one row an entry.

    They start as the parts of the vectors with the smallest keys and move
    ``rounds`` times to the mean, rounded down, of the parts nearest to them; an
    entry that is nearest to none stays.  Vectors must be whole.  Their common
    length is that of the smallest key's vector; others, and those with
    components beyond ``LARGEST``, take no part.  No vectors, no codebooks.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    able = rows.where(~F.exists("vector", lambda x: F.abs(x) > LARGEST))
    first = able.orderBy(F.col("key").asc_nulls_last(), "vector").limit(1).collect()
    if not first or not first[0].vector:
        return []
    length = len(first[0].vector)
    start = able.where(F.size("vector") == length).orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    books = _cut(np.floor(np.array([r.vector for r in start]) * STEPS).astype(np.int64), parts)
    widest = max(b.shape[1] for b in books)
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            grids = [Grid(b) for b in books]
            count = np.zeros((parts, len(books[0])), np.int64)
            total = np.zeros((*count.shape, widest), np.int64)
            for batch in batches:
                for p, part in enumerate(_cut(_steps(batch.column(0), length)[1], parts)):
                    if part.size:
                        near, _ = grids[p].nearest(part)
                        np.add.at(count[p], near, 1)
                        np.add.at(total[p, :, : part.shape[1]], near, part)
            used = np.argwhere(count)
            yield pa.RecordBatch.from_pydict({"part": used[:, 0].astype(np.int32), "entry": used[:, 1].astype(np.int32),
                                              "n": count[count > 0], "total": pa.array(list(total[count > 0]), pa.list_(pa.int64()))})

        found = rows.select("vector").mapInArrow(sums, "part int, entry int, n bigint, total array<bigint>")
        moved = [b.copy() for b in books]
        for r in found.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(widest)]).collect():
            moved[r[0]][r[1]] = np.array(r[3:3 + moved[r[0]].shape[1]]) // r[2]
        books = moved
    return books


def encode(vectors: DataFrame, codebooks: list[np.ndarray], vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, one byte for each part, and ``error``, the
    squared distance in steps between the vector and what the code stands for.
    Both are null for a vector that the codebooks cannot code: a null one, one
    of another length or one with components beyond ``LARGEST``."""
    length = sum(b.shape[1] for b in codebooks)

    def start():
        grids = [Grid(b) for b in codebooks]

        def work(batch: pa.RecordBatch):
            fits, values = _steps(batch.column(vector), length)
            codes, errors = np.zeros((len(fits), len(grids)), np.uint8), np.zeros(len(fits), np.int64)
            for p, part in enumerate(_cut(values, len(grids)) if grids and len(values) else ()):
                if part.shape[1]:
                    codes[fits, p], apart = grids[p].nearest(part)
                    errors[fits] += apart
            fits = fits & bool(grids)
            return [[c.tobytes() if ok else None for c, ok in zip(codes, fits)], pa.array(errors, mask=~fits)]

        return work

    return with_batch_columns(vectors, "code binary, error bigint", start)


def decode(coded: DataFrame, codebooks: list[np.ndarray], code: str = "code") -> DataFrame:
    """``coded`` with ``decoded``, the vectors that the codes stand for."""
    books = [((b + 0.5) / STEPS).tolist() for b in codebooks]

    def start():
        def work(batch: pa.RecordBatch):
            return [[c and [x for book, entry in zip(books, c) for x in book[entry]] for c in batch.column(code).to_pylist()]]

        return work

    return with_batch_columns(coded, "decoded array<double>", start)
