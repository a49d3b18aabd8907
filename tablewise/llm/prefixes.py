"""The tree of conversations by common beginnings, with figures for each node.

A conversation becomes a path of turn digests.  Paths are dealt to shards in
their order, so each shard holds one stretch of the tree, however many
conversations begin alike.  A shard numbers its distinct turns and packs its
part of the tree into a double array: the child of node ``s`` by turn ``c`` is
at ``base[s] + c`` and has ``check`` = ``s``.  Only nodes on a shard's first and
last path can go on in another shard; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.joins import join_few
from tablewise.functions.storage import stored
from tablewise.llm.native import printed_words

#: Turns that a shard holds at most, if paths are of about equal length.
TURNS_PER_SHARD = 200_000
#: Conversations with equal paths are gathered for ranges of so many ids.
IDS_AT_ONCE = 4096
#: Tries for a place in the double array, before one behind it is taken.
TRIES = 64
#: A turn in a path: 16 bytes of its digest and 4 for its number of words.
TURN = np.dtype([("turn", "V16"), ("words", ">u4")])

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
#: What shards say about nodes: ``node`` and ``parent`` name those that other shards may share.
PART = f"node binary, parent binary, words bigint, {NODE}"
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``path``, one ``TURN`` after the other, of every
    conversation.  Only digests of turns are gathered, not their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.concat(F.md5(F.concat(F.md5(role), text)), F.lpad(F.hex(F.size(printed_words(text))), 8, "0"))
    slim = turns.select(F.col(key).cast("bigint").alias("conv_id"), F.struct("turn", role.alias("role"), digest.alias("digest")).alias("at"))
    if ids is not None:
        slim = slim.unionByName(ids.select(F.col(key).cast("bigint").alias("conv_id")), allowMissingColumns=True)
    # Sorting puts a null turn first; a conversation without turns has no digests.
    ordered = F.sort_array(F.collect_list("at"))["digest"]
    return slim.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row for every distinct beginning of conversations.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``.  Null turns come
    first, equal ones by role and then by digest; a null role or text is empty.
    ``ids`` may name conversations that have no turns.  Rows without a key
    belong to no conversation.  No conversations give no rows.

    A node is named by the smallest conversation that passes through it,
    ``conv_id``, and its ``depth``; the root has depth 0 and a null
    ``parent_conv_id``.  ``n_convs`` conversations pass, ``ends_sha256`` digests
    the comma-joined ascending ids of those that end there.  ``n_leaves`` and
    ``saved_tokens`` sum over the node and all below it: childless nodes, and
    words that all but the first conversation need not process again.
    """
    paths = conversation_paths(turns, ids, key)
    equal = stored(paths.groupBy("path", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("stretch")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")))
    n = equal.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    shards = max(equal.sparkSession.sparkContext.defaultParallelism, math.ceil(n / TURN.itemsize / TURNS_PER_SHARD))
    dealt = equal.repartitionByRange(shards, "path").sortWithinPartitions("path", "stretch")
    found = stored(dealt.select("path", "ids").mapInArrow(_shard_nodes, PART))
    columns = [c.split()[0] for c in NODE.split(", ")]
    # Each shard adds at most the nodes of two paths to those that one task merges.
    upper = stored(found.where("node IS NOT NULL").repartition(1).mapInArrow(_merge_shared, f"node binary, {NODE}"))
    names = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    below = join_few(found.where("node IS NULL"), names, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("shared_parent", "parent_conv_id"))
    return below.select(columns).unionByName(upper.select(columns))


def _sequences(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray, np.ndarray, list[str]]:
    """Distinct paths with their number of conversations, the smallest of these
    and the digest of all.  Rows of a path follow each other."""
    paths, counts, least, digests, digest = [], [], [], [], None
    for batch in batches:
        for path, ids in zip(*(c.to_pylist() for c in batch.columns)):
            text = ",".join(map(str, ids))
            if paths and path == paths[-1]:
                digest.update(b"," + text.encode())
                digests[-1] = digest.hexdigest()
                counts[-1] += len(ids)
            else:
                digest = hashlib.sha256(text.encode())
                paths.append(path), counts.append(len(ids)), least.append(ids[0]), digests.append(digest.hexdigest())
    return paths, np.array(counts, np.int64), np.array(least, np.int64), digests


class DoubleArray:
    """A tree over paths of turn numbers, which start at 1; the root is node 0."""

    def __init__(self, size: int):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0], self.free = 0, 1

    def add_children(self, node: int, turns: np.ndarray) -> None:
        """Place the children of a node by its distinct, ascending ``turns``."""
        base, tries = max(self.free - turns[0], 0), 0
        while True:
            end = base + turns[-1] + 1
            if end > len(self.check):
                more = max(end, 2 * len(self.check)) - len(self.check)
                self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
                self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
            if (self.check[base + turns] < 0).all():
                break
            tries += 1
            base = base + 1 if tries < TRIES else np.flatnonzero(self.check >= 0)[-1]
        self.base[node] = base
        self.check[base + turns] = node
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1

    def children(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by each turn, -1 where there is none."""
        at = self.base[nodes] + turns
        inside = at < len(self.check)
        at = np.where(inside, at, 0)
        return np.where(inside & (self.check[at] == nodes) & (at > 0), at, -1)


def _pack(levels: list[tuple[np.ndarray, np.ndarray]], n_paths: int) -> tuple[DoubleArray, list[np.ndarray]]:
    """The double array of all paths, and the nodes that they reach by level.

    ``levels`` has the paths that go on and the numbers of their next turns."""
    tree = DoubleArray(sum(len(paths) for paths, _ in levels) + 2)
    at, reached = np.zeros(n_paths, np.int64), []
    for paths, turns in levels:
        nodes = at[paths]
        pairs = np.unique(np.stack([nodes, turns], 1), axis=0)
        starts = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
        for node, own in zip(pairs[starts, 0], np.split(pairs[:, 1], starts[1:])):
            tree.add_children(node, own)
        at[paths] = tree.children(nodes, turns)
        reached.append(at[paths])
    return tree, reached


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of all nodes in one shard."""
    paths, counts, least, ends = _sequences(batches)
    if not paths:
        return
    turns = np.frombuffer(b"".join(paths), TURN)
    lengths = np.array([len(p) // TURN.itemsize for p in paths])
    begins = np.cumsum(lengths) - lengths
    longest = lengths.max()
    going = [np.flatnonzero(lengths > d) for d in range(longest)]
    # Turns are numbered as they occur from the root down, so children are close together.
    order = np.concatenate([begins[g] + d for d, g in enumerate(going)] or [np.zeros(0, np.int64)])
    _, first, number = np.unique(turns["turn"][order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(1, len(first) + 1)
    cuts = np.cumsum([len(g) for g in going])[:-1]
    tree, reached = _pack(list(zip(going, np.split(rank[number], cuts) if longest else [])), len(paths))

    size = len(tree.check)
    convs, words, depth, children, leaves, saved = np.zeros((6, size), np.int64)
    name, shared, end = np.full(size, np.iinfo(np.int64).max), np.zeros(size, bool), np.zeros(len(paths), np.int64)
    convs[0], name[0], shared[0] = counts.sum(), least.min(), True
    levels = [np.zeros(1, np.int64)]
    for d, (going_on, nodes) in enumerate(zip(going, reached)):
        np.add.at(convs, nodes, counts[going_on])
        np.minimum.at(name, nodes, least[going_on])
        words[nodes], depth[nodes], end[going_on] = turns["words"][begins[going_on] + d], d + 1, nodes
        shared[nodes[(going_on == 0) | (going_on == len(paths) - 1)]] = True
        levels.append(np.unique(nodes))

    for nodes in reversed(levels):  # shared nodes add themselves when they are merged
        own = nodes[~shared[nodes]]
        leaves[own] += children[own] == 0
        saved[own] += (convs[own] - 1) * words[own]
        for total, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, tree.check[own], part)

    digests = np.full(size, NO_ENDS, object)
    digests[end] = ends
    names = {0: b""}
    for path in {0, len(paths) - 1}:
        prefix = hashlib.sha256()
        for d in range(lengths[path]):
            prefix.update(turns["turn"][begins[path] + d].tobytes())
            names[reached[d][np.searchsorted(going[d], path)]] = prefix.digest()
    all_nodes = np.concatenate(levels)
    for some in np.array_split(all_nodes, len(all_nodes) // 20_000 + 1):
        up = tree.check[some]
        closed = ~shared[up]
        yield pa.RecordBatch.from_arrays([
            pa.array([names.get(x) if s else None for x, s in zip(some, shared[some])], pa.binary()),
            pa.array([names[x] if s and node else None for x, s, node in zip(up, shared[up], some)], pa.binary()),
            pa.array(words[some]), pa.array(name[some]), pa.array(depth[some]), pa.array(name[up], mask=~closed),
            pa.array(convs[some]), pa.array(children[some]), pa.array(leaves[some]), pa.array(saved[some]),
            pa.array(digests[some], pa.string())], names=[c.split()[0] for c in PART.split(", ")])


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that several shards may hold, each merged into one."""
    found: dict[bytes, dict] = {}
    for batch in batches:
        for row in batch.to_pylist():
            node = found.setdefault(row["node"], row)
            if node is not row:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += row[c]
                if row["ends_sha256"] != NO_ENDS:
                    node["ends_sha256"] = row["ends_sha256"]
    for node in sorted(found.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if node["depth"]:
            parent = found[node["parent"]]
            node["parent_conv_id"] = parent["conv_id"]
            for c, part in (("n_children", 1), ("n_leaves", node["n_leaves"]), ("saved_tokens", node["saved_tokens"])):
                parent[c] += part
    rows = list(found.values())
    columns = ["node", *(c.split()[0] for c in NODE.split(", "))]
    types = [pa.binary(), *[pa.int64()] * 7, pa.string()]
    for i in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows[i:i + 10_000]], t) for c, t in zip(columns, types)], names=columns)
