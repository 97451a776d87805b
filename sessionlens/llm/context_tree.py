"""Context-tree weighting over bytes.

A byte is eight binary decisions, each a node of a binary tree.  For every node
there is a tree of contexts, the bytes before, up to ``DEPTH`` of them.  A
context counts the zeros and ones seen after it and predicts by the
Krichevsky-Trofimov estimate (count + 1/2) / (total + 1).  The weighting mixes
the estimates of all depths, each with half the weight that is left, by how well
it would have coded the training text.

Byte strings are integers: the context, nearest byte first, then the next byte.
"""

from __future__ import annotations

import numpy as np

DEPTH = 6


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 1/2, by Stirling's series after a shift by eight."""
    shift = np.zeros(x.shape)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of any one sequence of so many zeros and ones under the estimator."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def decisions(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes (1 to 255) and bits of the eight decisions for each byte."""
    level = np.arange(8)
    return (1 << level) | (symbols[:, None] >> (8 - level)), (symbols[:, None] >> (7 - level)) & 1


class Level:
    """All contexts of one depth that some decisions belong to."""

    def __init__(self, groups: np.ndarray, bits: np.ndarray, counts: np.ndarray) -> None:
        self.keys, first, self.of = np.unique(groups, return_index=True, return_inverse=True)
        self.first = first
        self.ones = np.bincount(self.of, counts * bits, minlength=len(self.keys))
        self.total = np.bincount(self.of, counts, minlength=len(self.keys))
        self.block = log_block(self.total - self.ones, self.ones)
        self.weighted = self.block
        self.odds = np.zeros(len(self.keys))

    def estimates(self, of: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """What this depth alone predicts for bits in the contexts numbered ``of``."""
        ones = (self.ones[of] + 0.5) / (self.total[of] + 1)
        return np.where(bits == 1, ones, 1 - ones)

    def weigh(self, deeper: np.ndarray) -> None:
        """Mix the own estimate with the contexts one deeper, whose log probabilities add up to ``deeper``."""
        self.odds = np.exp(np.clip(self.block - deeper, -700, 700))
        self.weighted = np.logaddexp(self.block, deeper) - np.log(2)


def mixed(level: Level, of: np.ndarray, bits: np.ndarray, deeper: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Predictions of a depth and all below it; where nothing deeper was ``seen``, the depth's own."""
    own, odds = level.estimates(of, bits), level.odds[of]
    return np.where(seen, (odds * own + deeper) / (odds + 1), own)


def subtree(strings: np.ndarray, counts: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, Level]:
    """Predict each string's last byte from its context, mixed over depths ``top`` to ``DEPTH``.

    ``strings`` must be all distinct strings whose first ``top`` context bytes
    agree with one of them.  Returns the probabilities of the eight decisions,
    whether the context of depth ``top`` was seen, and that depth's contexts.
    """
    nodes, bits = decisions(strings & 255)
    bits, repeated = bits.ravel(), np.repeat(counts.astype(float), 8)
    below = None
    for depth in range(DEPTH, top - 1, -1):
        context = strings >> (8 * (DEPTH + 1 - depth))
        level = Level(((context << 8)[:, None] | nodes).ravel(), bits, repeated)
        if below is None:
            prediction = level.estimates(level.of, bits)
        else:
            level.weigh(np.bincount(level.of[below.first], below.weighted, minlength=len(level.keys)))
            prediction = mixed(level, level.of, bits, prediction, seen)
        seen, below = level.total[level.of] > 0, level
    return prediction.reshape(-1, 8), seen.reshape(-1, 8), below
