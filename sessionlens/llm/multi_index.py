"""An inverted multi-index over unit vectors.

The two halves of a vector are quantised by a codebook each; a cell is a pair of
codewords.  A vector looks for neighbours in the cells nearest to it, in the
order of how far it would have to move to fall into them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, passes: int = 12) -> np.ndarray:
    """Cluster centres by Lloyd's algorithm from random distinct points."""
    points = np.unique(points, axis=0)
    centres = points[rng.permutation(len(points))[:size]].copy()
    for _ in range(passes):
        nearest = (np.square(centres).sum(1) - 2 * points @ centres.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how far a vector searches around itself."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def moves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per half, the squared distance from each vector to the border of every codeword's region."""
        split = vectors.shape[1] // 2
        return _moves(vectors[:, :split], self.first), _moves(vectors[:, split:], self.second)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = self.moves(vectors)
        return first.argmin(1) * len(self.second) + second.argmin(1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector numbers and the cells they search.

        Both halves' codewords are taken in ascending order; each step pairs the
        next codeword of the first half with those of the second that are still
        within reach of the sum, until no vector reaches any further.
        """
        first, second = self.moves(vectors)
        by_first, by_second = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
        first, second = np.take_along_axis(first, by_first, 1), np.take_along_axis(second, by_second, 1)
        who, cells = [], []
        active = np.arange(len(vectors))
        for step in range(first.shape[1]):
            active = active[first[active, step] + second[active, 0] <= self.reach]
            if not len(active):
                break
            near, nth = np.nonzero(first[active, step][:, None] + second[active] <= self.reach)
            who.append(active[near])
            cells.append(by_first[active[near], step] * len(self.second) + by_second[active[near], nth])
        return np.concatenate(who), np.concatenate(cells)


def _moves(half: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    distance = np.square(codebook).sum(1) - 2 * half @ codebook.T
    own = distance.argmin(1)
    apart = np.sqrt(np.maximum(np.square(codebook[own][:, None] - codebook[None]).sum(2), 1e-30))
    move = np.maximum(distance - distance.min(1, keepdims=True), 0) / (2 * apart)
    move[np.arange(len(half)), own] = 0
    return np.square(move)


def fit(sample: np.ndarray, codewords: int, cosine: float, recall: float, seed: int = 7) -> MultiIndex:
    """Learn codebooks from sample vectors, and the reach that finds a share ``recall`` of neighbours.

    The reach is measured on neighbours at exactly the wanted ``cosine``: sample
    vectors moved in the directions in which other sample vectors differ.
    """
    rng = np.random.default_rng(seed)
    split = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :split], codewords, rng), _codebook(sample[:, split:], codewords, rng), 0.0)
    few = sample[rng.integers(0, len(sample), 4096)]
    ways = sample[rng.integers(0, len(sample), 4096)] - sample[rng.integers(0, len(sample), 4096)]
    ways = ways + 1e-6 * rng.normal(size=ways.shape)
    ways -= (ways * few).sum(1, keepdims=True) * few
    moved = cosine * few + np.sqrt(1 - cosine**2) * unit_vectors(ways)
    target = index.home(moved)
    first, second = index.moves(few)
    rows = np.arange(len(few))
    needed = first[rows, target // len(index.second)] + second[rows, target % len(index.second)]
    index.reach = float(np.quantile(needed, recall)) + 1e-12
    return index
