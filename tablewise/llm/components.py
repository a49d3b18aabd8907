"""Connected components of links between rows, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, for every
    id that ``links`` (columns ``a`` and ``b``) connects to another.

    Each round hangs all neighbours of a node on the smallest of them, first
    those above the node, then those below, until every component is a star.
    Rows move as single links, so no node's neighbours are gathered anywhere.
    Links to itself and repeated or null links change nothing.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = stored(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        above = _hang(both, both.where("a < b")).distinct()
        links = stored(_hang(above, above).union(_least(above)).where("a != b").distinct())


def _least(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _hang(links: DataFrame, moved: DataFrame) -> DataFrame:
    """The neighbours in ``moved``, linked to their node's smallest neighbour."""
    return moved.join(_least(links), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
