"""DartMinHash signatures of weighted sets.

Every element owns an endless strip whose width is its weight.  Hashed darts
fall on the strips at unit rate; a dart's distance along the strip is its rank
and another hash deals it to one of k coordinates.  The signature keeps each
coordinate's earliest dart.  Two sets agree in a coordinate with a chance equal
to their weighted Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.  Only about k ln k darts are thrown per set, however
many elements it has.
"""

from __future__ import annotations

import numpy as np

from sessionlens.llm.texts import scrambled

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to (0, 1]."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def _darts(keys: np.ndarray, weights: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts inside the elements' regions up to rank ``reach``: element, hash and rank.

    The weight axis is cut at 1, 2, 4, ...; each cut has its own stream of darts,
    so an element of weight w reads log2(w) streams and the same dart appears
    for every weight that covers it.
    """
    found = []
    low, width, cut = 0.0, 1.0, 1
    inside = np.arange(len(keys))
    while len(inside):
        live, state = inside, scrambled(keys[inside] ^ np.uint64(cut))
        rank = np.zeros(len(live))
        while len(live):
            rank = rank - np.log(_uniform(state)) / width
            near = rank <= reach[live]
            live, state, rank = live[near], scrambled(state[near] + _STEP), rank[near]
            covered = low + width * _uniform(scrambled(~state)) <= weights[live]
            found.append((live[covered], state[covered], rank[covered]))
        low, width, cut = low + width, low + width, cut + 1
        inside = inside[weights[inside] > low]
    return tuple(np.concatenate(part) for part in zip(*found))


def signatures(keys: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, k: int) -> np.ndarray:
    """Signatures (``sets`` x ``k`` hashes) of the sets whose elements are ``keys`` with positive ``weights``.

    ``owner`` numbers each element's set.  A set without elements gets zeros.
    """
    result = np.zeros((sets, k), np.uint64)
    total = np.bincount(owner, weights, minlength=sets)
    darts = k * (np.log(k) + 1.0)
    todo = total > 0
    while todo.any():
        used = todo[owner]
        reach = darts / total[owner[used]]
        element, dart, rank = _darts(keys[used], weights[used], reach)
        slot = owner[used][element] * k + (dart % np.uint64(k)).astype(np.int64)
        best = np.full(sets * k, np.inf)
        np.minimum.at(best, slot, rank)
        first = rank == best[slot]
        filled = np.zeros(sets * k, np.uint64)
        filled[slot[first]] = dart[first]
        full = todo & np.isfinite(best.reshape(sets, k)).all(axis=1)
        result[full] = filled.reshape(sets, k)[full]
        todo &= ~full
        darts *= 2
    return result
