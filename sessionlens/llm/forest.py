"""Connected groups inside one block of compared rows."""

from __future__ import annotations

import numpy as np


def spanning_forest(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the connected row with the smallest id."""
    n = len(ids)
    by_id = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(by_id, by_id)]
    root = np.full(n, -1)
    for start in range(n):
        if root[start] < 0:
            root[start], front = start, np.array([start])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = start
    result = np.empty(n, np.int64)
    result[by_id] = by_id[root]
    return result
