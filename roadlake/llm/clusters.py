"""Clusters of related texts of bounded size, for work that is done cluster by cluster.

A text becomes a short vector: the sum of one random direction per term, each
times the term's weight.  Texts that share heavy terms point the same way.  A
tree is learned from the vectors of a sample: a node that stands for too many
texts is split by k-means, and its parts are split further, so that a common
topic is divided by its subtopics.  Only texts that no vector tells apart, such
as copies, are dealt out by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

WIDTH = 64


@lru_cache(maxsize=2)
def _directions(terms: int) -> np.ndarray:
    return np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (terms, WIDTH))


def direction(terms: np.ndarray, weights: np.ndarray, vocabulary: int) -> np.ndarray:
    """The unit vector of a text with these terms; zeros if they weigh nothing."""
    vector = weights.astype(np.float32) @ _directions(vocabulary)[terms]
    return vector / (np.linalg.norm(vector) or 1)


def _centers(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 6) -> np.ndarray:
    """Up to ``k`` centers by k-means, started from vectors that lie far apart."""
    centers = vectors[:1]
    distance = 1 - vectors @ centers[0]
    while len(centers) < k and distance.max() > 1e-4:
        chances = np.where(distance > 1e-4, distance, 0).astype(np.float64)
        centers = np.vstack([centers, vectors[rng.choice(len(vectors), p=chances / chances.sum())]])
        distance = np.minimum(distance, 1 - vectors @ centers[-1])
    for _ in range(rounds if len(centers) > 1 else 0):
        nearest = (vectors @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), centers)
    return centers


@dataclass
class Node:
    """Centers with a node for each, or a leaf: ``parts`` clusters from number ``first``."""

    centers: np.ndarray | None = None
    children: tuple[Node, ...] = ()
    first: int = 0
    parts: int = 1

    def place(self, vectors: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The cluster of each vector; ``chance`` is a number from 0 per text that deals out what is alike."""
        if self.centers is None:
            return self.first + chance % self.parts
        nearest, found = (vectors @ self.centers.T).argmax(axis=1), np.zeros(len(vectors), np.int64)
        for i in np.unique(nearest):
            own = nearest == i
            found[own] = self.children[i].place(vectors[own], chance[own])
        return found


def learn_clusters(vectors: np.ndarray, texts_per_vector: float, most: int, split: int = 32) -> Node:
    """A tree whose clusters hold about ``most`` texts or fewer, from a sample in which a vector stands for so many texts.

    Small neighbouring leaves share a cluster as long as it has room.
    """
    rng = np.random.default_rng(0)
    used, room = 0, 0.0

    def leaf(size: float) -> Node:
        nonlocal used, room
        parts = max(1, int(np.ceil(size / most)))
        if used and size <= room:
            room -= size
            return Node(first=used - 1)
        used, room = used + parts, most - size if parts == 1 else 0.0
        return Node(first=used - parts, parts=parts)

    def grow(own: np.ndarray) -> Node:
        size = len(own) * texts_per_vector
        if size <= most:
            return leaf(size)
        centers = _centers(own, min(split, int(np.ceil(2 * size / most))), rng)
        nearest = (own @ centers.T).argmax(axis=1)
        taken = np.unique(nearest)
        if len(taken) < 2:
            return leaf(size)
        return Node(centers[taken], tuple(grow(own[nearest == i]) for i in taken))

    return grow(vectors)
