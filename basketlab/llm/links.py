"""Groups of linked nodes inside one task."""

from __future__ import annotations

import numpy as np


def smallest_reachable(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node the smallest id it is connected with by the links (i, j)."""
    label = ids.copy()
    while True:
        best = label.copy()
        np.minimum.at(best, i, label[j])
        np.minimum.at(best, j, label[i])
        if (best == label).all():
            return label
        label = best
