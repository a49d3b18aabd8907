"""Groups of documents that share most of their word shingles.

Documents with equal shingle sets count as one.  Minimum hashes in many bands
bring together, in one candidate group, every two documents that could be
similar enough; a pair at the threshold is missed about once in a million.
Within each group a tree of signatures finds the links exactly.  A group too
large for one task is dealt into parts.  What the parts leave apart is then
compared across them; that never involves two documents of the largest
component, so near copies are not compared all with all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.joins import join_few
from tablewise.functions.storage import stored
from tablewise.llm.batches import printed_words, run_hashes, small_batches, texts, word_hashes
from tablewise.llm.components import connected_components
from tablewise.llm.signatures import Linker, SignatureTree, bitmap_width

BANDS, BAND_SIZE = 34, 5
#: Shingles that one task compares at a time.
PART_SHINGLES = 2_000_000

_POINTS, _FACTORS = np.random.default_rng(5).integers(0, 1 << 32, (2, BANDS * BAND_SIZE, 1), np.uint32)
_FACTORS |= np.uint32(1)


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted hashes; fewer words make one."""
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(run_hashes(word_hashes(words), min(size, len(words)), 0x5851F42D4C957F2D) ^ np.uint64(len(words) < size))


def _bands(shingles: np.ndarray) -> list[int]:
    """A hash of each band.  Every minimum has an odd factor of its own that
    deals the elements out anew, so minima of small sets are independent too."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_POINTS), 0xFFFFFFFF, np.uint32)
    for part in np.array_split(high, len(high) // 512 + 1):
        np.minimum(least, ((part ^ _POINTS) * _FACTORS).min(1), out=least)
    return [xxhash.xxh3_64_intdigest(b.tobytes(), i) - (1 << 63) for i, b in enumerate(least.reshape(BANDS, BAND_SIZE))]


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component``, the smallest key that links
    lead to, for every row of ``docs``.

    Two documents link if ``percent`` of the shingles in either are in both.
    Words stand between ASCII white space, with A-Z lower-cased.  A document
    without words has no shingles and is its own component, as is one without
    a key.  Rows with equal keys are one node.
    """
    kind = docs.schema[key].dataType.simpleString()

    def shingles(raw: bytes | None) -> np.ndarray:
        return shingle_set(printed_words(raw and raw.lower()), shingle)

    def sign(batches):
        for batch in small_batches(batches):
            n, digests, bands = [], [], []
            for raw in texts(batch, "text"):
                found = shingles(raw)
                n.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(_bands(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], names=["id", "n", "digest", "bands"])

    narrow = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = stored(narrow.mapInArrow(sign, f"id {kind}, n bigint, digest binary, bands array<bigint>"))
    first = stored(signed.where("id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")))
    chosen = signed.join(first.select("digest", F.col("first").alias("id")), ["digest", "id"]).dropDuplicates(["id", "digest"])
    groups = _candidates(chosen).join(chosen.select("id", "n"), "id")
    members = stored(join_few(narrow, groups, "id").dropDuplicates(["id"]))
    links = links_within(members, percent, shingles)

    copies = join_few(signed.where("id IS NOT NULL").select("id", "digest"), first.where("copies > 1").select(
        "digest", "first"), "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.union(copies))
    return signed.join(found, "id", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def _candidates(signed: DataFrame) -> DataFrame:
    """``id`` and ``component`` of documents that agree in a band with another."""
    bands = stored(signed.select("id", F.explode("bands").alias("band")))
    centres = bands.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return connected_components(join_few(bands, centres, "band").select(F.col("id").alias("a"), "b"))


def links_within(members: DataFrame, percent: float, shingles: Callable[[bytes | None], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar texts of each group.

    ``members`` is a stored table with one row for each ``id``: its group's
    ``component``, its ``text`` and ``n``, how many shingles to count for it
    when a group is dealt into parts.  ``shingles`` gives a text's distinct
    shingles as sorted hashes.
    """
    kind = members.schema["id"].dataType.simpleString()
    parts = stored(members.groupBy("component").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts")).where("parts > 1"))
    dealt = join_few(members, parts, "component", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("id"), "parts").cast("int"))

    def within(table: pa.Table) -> pa.Table:
        found = [shingles(text) for text in texts(table, "text")]
        tree = SignatureTree(found, list(range(len(found))), bitmap_width(found))
        return _pairs(table, list(Linker(percent, list(range(len(found)))).within(tree)))

    links = stored(dealt.select("id", "component", "part", "text").groupBy("component", "part").applyInArrow(
        within, f"a {kind}, b {kind}"))
    if parts.isEmpty():
        return links
    return links.union(_links_across(dealt.where("parts > 1"), links, percent, shingles))


def _links_across(large: DataFrame, links: DataFrame, percent: float,
                  shingles: Callable[[bytes | None], np.ndarray]) -> DataFrame:
    """Links between the parts of groups that were dealt into several."""
    kind = large.schema["id"].dataType.simpleString()
    known = large.select("id", "component", "part", "parts", "n").join(
        connected_components(links).withColumnRenamed("component", "own"), "id", "left").withColumn("own", F.coalesce("own", "id"))
    main = known.groupBy("component", "own").count().groupBy("component").agg(F.max_by("own", "count").alias("main"))
    known = stored(known.join(main, "component"))
    apart = known.where("own != main")
    blocks = apart.groupBy("component").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("blocks"))
    # Every part of a group meets every block of what is apart from its main component.
    left = known.join(blocks, "component").select(
        "id", "own", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("side"))
    right = apart.join(blocks, "component").select(
        "id", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int").alias("block"), F.lit(1).alias("side"))
    both = left.union(right).join(large.select("id", "component", "text"), "id")

    def across(table: pa.Table) -> pa.Table:
        found = [shingles(text) for text in texts(table, "text")]
        sides, place, first = table["side"].to_pylist(), {}, {}
        for i, (x, own) in enumerate(zip(table["id"].to_pylist(), table["own"].to_pylist())):
            place[i] = first.setdefault(own, i)
        linker, width = Linker(percent, [place[i] for i in range(len(found))]), bitmap_width(found)
        trees = [SignatureTree([found[i] for i in some], some, width)
                 for some in ([i for i, s in enumerate(sides) if s == side] for side in (0, 1)) if some]
        return _pairs(table, list(linker.between(trees[0], trees[0].root, trees[1], trees[1].root)) if len(trees) > 1 else [])

    return both.groupBy("component", "part", "block").applyInArrow(across, f"a {kind}, b {kind}")


def _pairs(table: pa.Table, links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    ids = table["id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})
