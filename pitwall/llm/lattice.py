"""Segmentation lattices of many words at once, shared over the words' common prefixes.

Distinct words form a prefix tree. Every subword piece that ends at a tree node is one edge from
the node where it starts, so a prefix that many words share is worked on once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Pieces:
    """A vocabulary of byte strings as a tree with sorted transitions."""

    def __init__(self, pieces: list[bytes]):
        nodes: dict[bytes, int] = {b"": 0}
        keys, children = [], []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    keys.append(nodes[piece[:end - 1]] << 8 | piece[end - 1])
                    children.append(nodes[piece[:end]])
        order = np.argsort(keys)
        self.keys, self.children = np.array(keys, np.int64)[order], np.array(children, np.int32)[order]
        self.first = self.step(np.zeros(256, np.int64), np.arange(256))
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The node reached by one more byte, or -1."""
        key = node.astype(np.int64) << 8 | byte
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.children[at], -1)


class Level(NamedTuple):
    """The tree nodes of one depth, numbered from ``first``, and the edges that end there.

    Edges lie in order of their end. ``starts`` has each node's first edge; a node without an
    edge cannot occur, as every single byte is a piece.
    """

    first: int
    nodes: int
    origin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    starts: np.ndarray


def lattice(words: list[bytes], pieces: Pieces) -> tuple[list[Level], np.ndarray]:
    """The levels below the root (node 0) for sorted distinct words, and each word's last node."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    begin = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(words), np.uint8)
    last = np.zeros(len(words), np.int64)
    word, at = np.flatnonzero(lengths > 0), np.zeros(int((lengths > 0).sum()), np.int64)
    levels, first, size, depth = [], 0, 1, 0
    # Pieces begun further up: the node they have reached here, where they began, and their state.
    node, origin, state = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(word):
        byte = flat[begin[word] + depth]
        new = np.r_[True, (at[1:] != at[:-1]) | (byte[1:] != byte[:-1])]
        parent, label = at[new], byte[new].astype(np.int64)
        at = np.cumsum(new) - 1
        # Every child takes over what its parent has, followed by a piece that begins at the parent.
        held = np.bincount(node, minlength=size)
        take = held[parent] + 1
        child = np.repeat(np.arange(len(parent)), take)
        inner = np.arange(len(child)) - np.repeat(np.cumsum(take) - take, take)
        fresh = inner == take[child] - 1
        source = (np.cumsum(held) - held)[parent[child]] + inner
        old = source[~fresh]
        reached = np.empty(len(child), np.int64)
        reached[fresh] = pieces.first[label]
        reached[~fresh] = pieces.step(state[old], label[child[~fresh]])
        start = np.empty(len(child), np.int64)
        start[fresh], start[~fresh] = first + parent, origin[old]
        alive = reached >= 0
        node, origin, state = child[alive], start[alive], reached[alive]
        ends = pieces.piece[state]
        whole = ends >= 0
        first, size, depth = first + size, len(parent), depth + 1
        edge = node[whole]
        levels.append(Level(first, size, origin[whole], edge, ends[whole], np.flatnonzero(np.r_[True, edge[1:] != edge[:-1]])))
        over = lengths[word] == depth
        last[word[over]] = first + at[over]
        word, at = word[~over], at[~over]
    return levels, last
