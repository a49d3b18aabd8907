"""A tree of set signatures that finds all similar pairs among some sets.

A set's signature is a bitmap with one bit for each element's hash.  A node of
the tree holds the bits of all sets below it and the range of their sizes.
Two nodes are compared before their sets are: their common bits bound the
largest possible overlap, and if that is too small for any pair below, the
whole pair of nodes is passed over.  Sets that links already connect are not
compared again, so a group of near copies takes little more than one
comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Sets in a leaf, and nodes below a node.
LEAF, FAN = 8, 8


class _Node:
    __slots__ = ("start", "end", "bits", "least", "most", "spare", "below", "joined")


class SignatureTree:
    """Sets, as sorted arrays of distinct hashes, under one tree.

    ``group`` is a shared union-find table; ``members`` are the sets' places in it.
    """

    def __init__(self, sets: list[np.ndarray], members: list[int], width: int):
        order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))  # similar sets share their least hash
        self.sets, self.members = [sets[i] for i in order], [members[i] for i in order]
        self.sizes = np.array([len(s) for s in self.sets])
        flags = np.zeros((len(sets), width), np.uint8)
        for row, s in zip(flags, self.sets):
            row[(s % np.uint64(width)).astype(np.int64)] = 1
        self.bits = np.packbits(flags, axis=1).view(np.uint64)
        #: Elements that share a bit with another one of their set.
        self.spare = self.sizes - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        nodes = [self._node(i, min(i + LEAF, len(sets)), []) for i in range(0, len(sets), LEAF)]
        while len(nodes) > 1:
            nodes = [self._node(some[0].start, some[-1].end, some)
                     for some in (nodes[i : i + FAN] for i in range(0, len(nodes), FAN))]
        self.root = nodes[0]

    def _node(self, start: int, end: int, below: list[_Node]) -> _Node:
        node = _Node()
        node.start, node.end, node.below, node.joined = start, end, below, end - start == 1
        node.bits = np.bitwise_or.reduce([n.bits for n in below] if below else self.bits[start:end])
        node.least, node.most = self.sizes[start:end].min(), self.sizes[start:end].max()
        node.spare = self.spare[start:end].max()
        return node


class Linker:
    """Links between sets whose Jaccard similarity is at least ``percent``."""

    def __init__(self, percent: float, parents: list[int]):
        self.percent, self.parents = percent, parents

    def root(self, i: int) -> int:
        while self.parents[i] != i:
            self.parents[i] = i = self.parents[self.parents[i]]
        return i

    def _enough(self, overlap, total):
        return 100 * overlap >= self.percent * (total - overlap)

    def within(self, tree: SignatureTree) -> Iterator[tuple[int, int]]:
        """Links that connect all similar sets of one tree."""
        yield from self._inside(tree, tree.root)

    def _inside(self, tree: SignatureTree, node: _Node) -> Iterator[tuple[int, int]]:
        for i, a in enumerate(node.below):
            yield from self._inside(tree, a)
            for b in node.below[:i]:
                yield from self.between(tree, b, tree, a)
        if not node.below:
            yield from self._leaves(tree, node, tree, node)
        self._note_joined(tree, node)

    def _note_joined(self, tree: SignatureTree, node: _Node) -> None:
        node.joined = len({self.root(tree.members[i]) for i in range(node.start, node.end)}) == 1

    def between(self, left: SignatureTree, a: _Node, right: SignatureTree, b: _Node) -> Iterator[tuple[int, int]]:
        """Links between the sets below two nodes."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            if a.joined and b.joined and self.root(left.members[a.start]) == self.root(right.members[b.start]):
                continue
            if 100 * a.most < self.percent * b.least or 100 * b.most < self.percent * a.least:
                continue
            possible = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.spare, b.spare)
            if not self._enough(possible, a.least + b.least):
                continue
            if not a.below and not b.below:
                yield from self._leaves(left, a, right, b)
            elif a.below and (not b.below or a.end - a.start >= b.end - b.start):
                stack += [(x, b) for x in a.below]
            else:
                stack += [(a, x) for x in b.below]

    def _leaves(self, left: SignatureTree, a: _Node, right: SignatureTree, b: _Node) -> Iterator[tuple[int, int]]:
        x, y = slice(a.start, a.end), slice(b.start, b.end)
        possible = np.bitwise_count(left.bits[x, None] & right.bits[None, y]).sum(2, dtype=np.int64)
        possible += np.minimum(left.spare[x, None], right.spare[None, y])
        for i, j in np.argwhere(self._enough(possible, left.sizes[x, None] + right.sizes[None, y])):
            i, j = i + a.start, j + b.start
            p, q = left.members[i], right.members[j]
            if self.root(p) == self.root(q):
                continue
            s, t = left.sets[i], right.sets[j]
            if self._enough(len(np.intersect1d(s, t, assume_unique=True)), len(s) + len(t)):
                self.parents[self.root(q)] = self.root(p)
                yield p, q


def bitmap_width(sets: list[np.ndarray]) -> int:
    """Bits for signatures of these sets: about four for each element."""
    most = max(map(len, sets))
    return min(max(256, 1 << (4 * most - 1).bit_length()), 1 << 16)
