"""Fingerprints that tell how much of one text another one holds.

A fingerprint keeps every hash of five consecutive words that falls below a
fixed share of all hashes.  The same words are therefore kept or left out in
every text, however long it is, so a paragraph can be compared with a book, and
the fingerprint of several texts together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.native import bind, printed_words

#: Consecutive words of a shingle.
WORDS = 5
#: One shingle hash in this many is kept.
SCALE = 8


def fingerprint(text: Column, scale: int = SCALE) -> Column:
    """The kept shingle hashes of a text, in ascending order.

    Case and white space make no difference.  A text of fewer than five words
    is one shingle.  A null or blank text has an empty fingerprint, and so have
    many texts of fewer than ``scale`` shingles.
    """
    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WORDS)]).bitwiseAND(
            F.lit((1 << 63) - 1)))

    hashes = F.transform(printed_words(F.lower(text)), lambda word: F.xxhash64(word))
    found = bind(hashes, lambda words: F.when(F.size(words) > 0, shingles(words)))
    kept = F.filter(found, lambda h: h <= ((1 << 63) - 1) // scale)
    return F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<bigint>"))


def merged(one: Column, other: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.array_sort(F.array_union(one, other))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` holds, from 0
    to 1.  Of an empty fingerprint, another empty one holds all, any other none."""
    return F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part)).otherwise(
        (F.size(whole) == 0).cast("double"))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(prints, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text, which replaces a
    column of the same name."""
    return docs.withColumn(name, fingerprint(F.col(text)))
