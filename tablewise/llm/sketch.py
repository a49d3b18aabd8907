"""A count-min sketch that Spark builds from all partitions of a table.

Every task counts 64-bit hashes in cells that stop at two, which is all that
"does it occur again" needs.  The tasks' sketches travel as short lists of
used cells, block by block, and are added up in two steps, so that no task
receives every other task's cells at once.  The merged sketch has a fixed size
whatever the table: a larger table makes it overestimate more, never less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Cells in each row of the sketch, as a power of two, and the number of rows.
WIDTH_BITS = 25
ROWS = 3
BLOCK_BITS = 16
#: Tasks whose cells the first of the two steps adds up.
TASKS_ADDED = 512

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
_PARTS = "block int, part int, once binary, more binary"


def _cells(hashes: np.ndarray, row: int) -> np.ndarray:
    return ((hashes * _ODD[row]) >> np.uint64(64 - WIDTH_BITS)).astype(np.int64)


def _blocks(table: np.ndarray, first: int, part: int) -> Iterator[tuple]:
    """The used cells of each block of a flat table of counts."""
    for i, cells in enumerate(table.reshape(-1, 1 << BLOCK_BITS)):
        used = np.flatnonzero(cells).astype(np.uint16)
        if len(used):
            twice = cells[used] > 1
            yield first + i, part, used[~twice].tobytes(), used[twice].tobytes()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    block, part, once, more = zip(*rows) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int32()), pa.array(part, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())],
        names=["block", "part", "once", "more"])


def _added(group: pa.Table) -> tuple[bytes, bytes]:
    """The sum of several tasks' cells of one block."""
    cells = np.zeros(1 << BLOCK_BITS, np.uint8)
    for once, more in zip(group["once"].to_pylist(), group["more"].to_pylist()):
        i = np.frombuffer(once, np.uint16)
        cells[i] = np.minimum(cells[i] + 1, 2)
        cells[np.frombuffer(more, np.uint16)] = 2
    _, _, once, more = next(_blocks(cells, 0, 0))
    return once, more


class RepeatSketch:
    """Tells which hashes may have been counted twice or more."""

    def __init__(self, shared):
        self.shared = shared

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes counted once at most."""
        found = np.ones(len(hashes), bool)
        for row, bits in enumerate(self.shared.value):
            cell = _cells(hashes, row)
            found &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return found


def sketch_repeats(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> RepeatSketch:
    """Count what ``hashes`` yields for every batch of ``df``.  Hashes in one
    yielded array must differ; two arrays that share a hash count it twice."""

    def count(batches):
        table = np.zeros((ROWS, 1 << WIDTH_BITS), np.uint8)
        for batch in batches:
            for found in hashes(batch):
                for row in range(ROWS):
                    cell = _cells(found, row)
                    table[row, cell] = np.minimum(table[row, cell] + 1, 2)
        part = TaskContext.get().partitionId() // TASKS_ADDED
        yield _batch(list(_blocks(table.reshape(-1), 0, part)))

    def add_part(key, group):
        return pa.Table.from_batches([_batch([(key[0].as_py(), key[1].as_py(), *_added(group))])])

    def add_all(key, group):
        return pa.Table.from_batches([_batch([(key[0].as_py(), 0, *_added(group))])])

    merged = (df.mapInArrow(count, _PARTS).groupBy("block", "part").applyInArrow(add_part, _PARTS)
              .groupBy("block").applyInArrow(add_all, _PARTS).select("block", "more"))
    bits = np.zeros((ROWS << WIDTH_BITS) >> 3, np.uint8)
    size = (1 << BLOCK_BITS) >> 3
    for r in merged.toLocalIterator():
        cells = np.zeros(1 << BLOCK_BITS, np.uint8)
        cells[np.frombuffer(r.more, np.uint16)] = 1
        bits[r.block * size : (r.block + 1) * size] = np.packbits(cells, bitorder="little")
    return RepeatSketch(df.sparkSession.sparkContext.broadcast(bits.reshape(ROWS, -1)))
