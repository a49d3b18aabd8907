"""Shared pieces of the operators that work on Arrow batches: adding columns
to a table, and cutting UTF-8 text into words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Letters, digits and every non-ASCII character, in lower-cased UTF-8.
LETTERS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Whatever stands between ASCII white space.
PRINTED = re.compile(rb"[^\x20\x09-\x0D]+")


def letter_words(text: bytes | None) -> list[bytes]:
    """Words of letters and digits, with A-Z lower-cased; null has none."""
    return LETTERS.findall(text.lower()) if text else []


def printed_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, unchanged; null has none."""
    return PRINTED.findall(text) if text else []


def texts(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A text column's UTF-8 bytes."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def run_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes, for
    an odd ``base``."""
    if len(words) < length:
        return words[:0]
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(base, len(words)), out=total[1:])
    # Scaling back by the run's first power makes equal runs equal anywhere.
    runs = (total[length:] - total[:-length]) * _powers(pow(base, -1, 1 << 64), len(words) - length + 1)
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0x9E3779B97F4A7C15)
    return runs ^ (runs >> np.uint64(29))


#: Rows worked on at a time, so that a task holds few texts and results at once.
ROWS_AT_ONCE = 500


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``."""
    for batch in batches:
        for i in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(i, ROWS_AT_ONCE)


def with_batch_columns(df: DataFrame, added: str, start: Callable[[], Callable]) -> DataFrame:
    """``df`` with the columns ``added`` (DDL), computed batch by batch.

    ``start`` is called once in every task and returns a function from a
    record batch to the new columns.  The batch still holds any column of
    ``df`` that has the name of a new one; the new one then replaces it.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in taken]
    schema = StructType([df.schema.fields[i] for i in kept] + new.fields)
    types = to_arrow_schema(new).types

    def run(batches):
        work = start()
        for batch in small_batches(batches):
            columns = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(work(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *columns], names=schema.names)

    return df.mapInArrow(run, schema)
