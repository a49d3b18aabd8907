"""Remove lines that repeat, also with small changes, across documents.

Lines are compared by their character shingles, one from every place.  A
signature of minimum hashes has overlapping bands; lines that agree in a whole
band meet two of them, and fall into one candidate group unless a short sketch
shows that they have little else in common.  Within each group a tree of signatures
finds the lines whose shingle sets have a large enough exact Jaccard
similarity, and passes over lines that links already connect, so many near
copies of one line are not compared all with all.  Linked lines form
components, of which the first line stays.  Equal lines have one signature and
collapse in the first aggregation, however many there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.joins import join_few
from tablewise.functions.storage import release_shuffles, stored, stored_result
from tablewise.llm.batches import small_batches, texts
from tablewise.llm.components import connected_components
from tablewise.llm.jaccard import PART_SHINGLES, links_within
from tablewise.llm.native import bind

#: Characters of a shingle; one starts at every character.
SHINGLE = 5
#: Minimum hashes stand in a square of this side, a prime; a band is a line in it.
SIDE = 5
#: Directions of such lines; with 20 bands, one pair in 2,800 at a similarity of 0.8 shares none.
SLOPES = 4
#: Bands whose lines are shuffled together; all at once take more room than the lines.
BANDS_AT_ONCE = 4
#: Lines of a candidate group that one task compares at a time; larger groups are dealt into parts.
BAND_LINES = 10_000
#: Minimum hashes in a line's sketch, four bits of each.
SKETCH = 16
#: Equal ones that lines of a group need: one pair in 10,000 at a similarity of 0.8 has fewer, at 0.1 one in 300 as many.
SKETCH_EQUAL = 7
SIMILARITY = 0.8

# Two lines of the square share one hash at most, so their bands hardly depend on each other.
_BANDS = [[x * SIDE + (slope * x + y) % SIDE for x in range(SIDE)] for slope in range(SLOPES) for y in range(SIDE)]
_POINTS, _FACTORS = np.random.default_rng(11).integers(0, 1 << 32, (2, SIDE * SIDE + SKETCH), np.uint32)
_FACTORS |= np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with its text free of repeated lines, and with ``n_lines`` and
    ``n_removed``.

    Of all lines that are equal or linked by similar ones, the one in the
    document with the smallest key stays, and there the first.  Lines end at
    line feeds; those of white space alone stay and are not counted.  A null
    text stays null, a document without any line left gets an empty text.
    Rows with equal keys count as one document; a row without a key stays whole.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(r"\S"))
    lines = lines.withColumn("digest", F.xxhash64("line"))
    groups = stored_result(lambda: _similar_lines(lines, similarity))

    places = lines.select("digest", "id", "at")
    groups = groups.select(F.col("id").alias("digest"), "component")
    places = stored(join_few(places, groups, "digest", "left").select(
        F.coalesce("component", "digest").alias("group"), "id", "at"))
    first = places.groupBy("group").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = places.join(first, "group").where(F.struct("id", "at") != F.col("first"))
    gone = repeated.groupBy("id").agg(F.collect_set("at").alias("_gone")).withColumnRenamed("id", key)

    whole = F.split(text, "\n")
    kept = bind(whole, lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone"), lambda i: F.get(lines, i)))
    counted = F.size(F.filter(F.coalesce(whole, F.array().cast("array<string>")), lambda line: line.rlike(r"\S")))
    release_shuffles(docs.sparkSession)
    return join_few(docs, gone, key, "left").withColumns({
        "n_lines": counted.cast("bigint"), "n_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint"),
        text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
    }).select(*docs.drop("n_lines", "n_removed").columns, "n_lines", "n_removed")


def _shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines' shingles, one line after the other, and where each
    line's begin.  A line shorter than a shingle is one itself."""
    found = [line.decode("utf-8", "replace") for line in lines]
    gap = "\n" * SHINGLE  # no line holds a line feed
    codes = np.frombuffer((gap.join(found) + gap).encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(codes) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        hashes *= _MIX
        hashes += codes[i : i + len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    chars = np.fromiter(map(len, found), np.int64, len(found))
    counts = np.maximum(chars - SHINGLE + 1, 1)
    firsts = np.cumsum(counts) - counts
    places = np.cumsum(chars + SHINGLE) - (chars + SHINGLE)
    return hashes[np.arange(counts.sum()) + np.repeat(places - firsts, counts)], firsts


def _shingle_set(line: bytes) -> np.ndarray:
    return np.unique(_shingles([line])[0])


def _signatures(lines: list[bytes]) -> list[np.ndarray]:
    """Every line's sketch and a hash of each band's minimum hashes.  These have
    32 bits, two in a number: a line that one meets by chance differs in its sketch."""
    hashes, firsts = _shingles(lines)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    # An odd factor deals the hashes out anew.
    least = [np.minimum.reduceat((high ^ p) * f, firsts).astype(np.uint64) for p, f in zip(_POINTS, _FACTORS)]
    sketch = np.zeros(len(lines), np.uint64)
    for hashed in least[SIDE * SIDE :]:
        sketch = (sketch << np.uint64(4)) | (hashed & np.uint64(15))
    bands = []
    for band in _BANDS:
        mixed = np.zeros(len(lines), np.uint64)
        for i in band:
            mixed = (mixed ^ least[i]) * _MIX
            mixed ^= mixed >> np.uint64(32)
        bands.append(mixed & np.uint64(0xFFFFFFFF))
    pairs = [low | (high << np.uint64(32)) for low, high in zip(bands[::2], bands[1::2])]
    return [found.view(np.int64) for found in (sketch, *pairs)]


def _similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``component`` of the digests of lines that similar ones link."""
    candidates = stored_result(lambda: connected_components(_met(lines)))
    release_shuffles(lines.sparkSession)
    # Many short lines fill a part as few long ones do.
    size = F.greatest(F.length("text"), F.lit(PART_SHINGLES // BAND_LINES)).cast("bigint")
    known = lines.select(F.col("digest").alias("id"), F.col("line").alias("text"))
    members = stored(join_few(known, candidates, "id").dropDuplicates(["id"]).withColumn("n", size))
    release_shuffles(lines.sparkSession)
    return connected_components(links_within(members, round(100 * similarity, 9), _shingle_set))


def _met(lines: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from each line to lines that agree with it in a band."""
    pairs = [f"bands_{i}" for i in range(len(_BANDS) // 2)]
    names = ["sketch", *pairs]

    def sign(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), *map(pa.array, _signatures(texts(batch, "line")))], names=["digest", *names])

    signed = lines.select("digest", "line").mapInArrow(sign, ", ".join(f"{c} bigint" for c in ["digest", *names]))
    signed = stored(signed.groupBy("digest").agg(*[F.min(c).alias(c) for c in names]))
    release_shuffles(lines.sparkSession)
    links = []
    # Band b is told from the others by its number above the 32 bits.
    bands = [F.shiftrightunsigned(pair, shift).bitwiseAND(F.lit(0xFFFFFFFF)).bitwiseOR(F.lit((2 * i + shift // 32) << 32))
             for i, pair in enumerate(pairs) for shift in (0, 32)]
    for i in range(0, len(bands), BANDS_AT_ONCE):
        links.append(_linked_by_band(signed, bands[i : i + BANDS_AT_ONCE]))
        release_shuffles(lines.sparkSession)
    return reduce(DataFrame.union, links).where("a != b")


def _linked_by_band(signed: DataFrame, bands: list[Column]) -> DataFrame:
    """Each line (``a``) with two lines (``b``) of each band, others in every
    band, as far as their sketches agree.

    Lines that share a band by chance are few, so two similar ones among them
    meet each other; larger bands hold variants of one text, and these meet
    through the two.
    """
    # Both the search for the two and the links to them use one shuffle.
    dealt = signed.select("digest", "sketch", F.explode(F.array(*bands)).alias("band")).repartition("band")
    own = F.xxhash64("band")  # puts the lines of every band in another order
    order = F.col("digest").bitwiseXOR(own)
    ends = dealt.groupBy("band").agg(
        F.min(order).alias("low"), F.min_by("sketch", order).alias("low_sketch"),
        F.max(order).alias("high"), F.max_by("sketch", order).alias("high_sketch")).where("low < high")
    met = dealt.join(ends.hint("shuffle_hash"), "band").select("digest", "band", "sketch", F.explode(F.array(
        *[F.struct(F.col(end).alias("order"), F.col(f"{end}_sketch").alias("sketch")) for end in ("low", "high")])).alias("end"))
    differ = F.col("sketch").bitwiseXOR(F.col("end.sketch"))
    for shift in (1, 2):  # the lowest of each four bits tells whether any of them differs
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift))
    different = F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    return stored(met.where(different <= SKETCH - SKETCH_EQUAL).select(
        F.col("digest").alias("a"), F.col("end.order").bitwiseXOR(own).alias("b")))
