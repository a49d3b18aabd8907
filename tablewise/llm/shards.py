"""Deal documents into shards of equal size.

Documents are ordered by a hash of their text, so equal texts are neighbours
and any source is spread over all shards.  Boundaries come from a sample that
draws documents in proportion to their size; they cut the order into many
ranges of about equal size, which are numbered in parallel.  A range that
turns out overfull, for instance because it holds a text with very many
copies, is subdivided.  The exact running size over all ranges then says where
one shard ends and the next begins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.storage import stored

#: Sampled keys for each range.
DRAWS = 32
#: Rows that one task should number at most.
ROWS_PER_RANGE = 500_000
#: A group of equal texts over this share of a shard is dealt row by row.
LARGE_GROUP = 0.005


def deal_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from
    0 without gaps in each shard) of every row.

    ``size`` is the text's UTF-8 bytes plus one; a null text has size 1 and no
    checksum.  Shards differ by about one document or group of equal texts;
    only groups larger than ``LARGE_GROUP`` of a shard are split.  Rows with
    equal or null keys each get a slot of their own.  An empty table gives an
    empty result.
    """
    rows = stored(docs.select(
        F.col(key).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.col(text).cast("binary")).alias("crc"), F.xxhash64(text).alias("place")))
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    total, ranges = max(total, 1), max(8 * shards, math.ceil(n / rows_per_range))

    groups = rows.groupBy("place").agg(F.sum("size").alias("group_size"))
    # At most shards / LARGE_GROUP groups can be that large.
    large = [r.place for r in groups.where(F.col("group_size") > LARGE_GROUP * total / shards).collect()]
    alone = F.col("place").isin(large) if large else F.lit(False)

    rows = rows.withColumns({"alone": alone, "range": _range_of(F.col("place"), _boundaries(rows, total, ranges))})
    target = total / ranges
    sizes = {r["range"]: r["bytes"] for r in rows.groupBy("range").agg(F.sum("size").alias("bytes")).collect()}
    overfull = {k: math.ceil(v / target) for k, v in sizes.items() if v > 2 * target}
    parts = F.lit(1)
    if overfull:
        parts = F.coalesce(F.create_map(*[F.lit(x) for kv in overfull.items() for x in kv])[F.col("range")], parts)
    spread = F.when(F.col("alone"), F.xxhash64("id", F.lit(1))).otherwise(F.xxhash64("place"))
    rows = rows.withColumn("part", F.pmod(spread, parts).cast("int"))

    piece = Window.partitionBy("range", "part")
    ordered = piece.orderBy("place", "id")
    group = Window.partitionBy("range", "part", "place")
    before = _sizes_before(rows)
    middle = F.when(F.col("alone"), F.col("up_to") - F.col("size") / 2).otherwise(
        F.col("group_end") - F.col("group_size") / 2)
    numbered = rows.withColumns({
        "up_to": F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
        "nth": F.row_number().over(ordered),
    }).withColumns({"group_end": F.max("up_to").over(group), "group_size": F.sum("size").over(group)})
    placed = stored(numbered.join(F.broadcast(before), ["range", "part"]).select(
        "id", "size", "crc",
        F.least(F.floor((F.col("bytes_before") + middle) / total * shards), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("nth")).alias("nth")))
    first = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("nth") - F.col("first")).alias("slot"))


def _boundaries(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Places that cut the order into ranges of about equal size."""
    draws = F.col("size") * (ranges * DRAWS / total)
    chance = F.pmod(F.xxhash64("id", "place", F.lit(2)), F.lit(1 << 30)) / (1 << 30)
    sample = sorted((r.place, r.weight) for r in
                    rows.where(chance < draws).select("place", F.greatest(draws, F.lit(1.0)).alias("weight")).collect())
    step, weight, out = sum(w for _, w in sample) / ranges, 0.0, []
    for place, w in sample:
        weight += w
        if weight >= step * (len(out) + 1) and (not out or place > out[-1]):
            out.append(place)
    return out


def _range_of(place: Column, bounds: list[int]) -> Column:
    """How many bounds are at or below ``place``: first among every
    ``step``-th bound, then within that stretch."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1

    def count(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound <= place))

    whole = count(F.lit(bounds[::step]))
    start = F.greatest(whole - 1, F.lit(0)) * step
    return start + count(F.slice(F.lit(bounds), start + 1, F.lit(step)))


def _sizes_before(rows: DataFrame) -> DataFrame:
    """The bytes and rows in all pieces before each piece: a few rows a range."""
    pieces = sorted(rows.groupBy("range", "part").agg(F.sum("size"), F.count("*")).collect())
    out, size, n = [], 0, 0
    for range_, part, bytes_, count in pieces:
        out.append((range_, part, size, n))
        size, n = size + bytes_, n + count
    return rows.sparkSession.createDataFrame(out, "range int, part int, bytes_before bigint, rows_before bigint")
