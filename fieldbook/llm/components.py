"""Components of links held in memory, for the small groups within one task."""

from __future__ import annotations

import numpy as np


def spanning_labels(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of ``n_nodes`` nodes over links ``left``-``right``."""
    labels = np.arange(n_nodes)
    while True:
        lower = np.minimum(labels[left], labels[right])
        after = labels.copy()
        np.minimum.at(after, left, lower)
        np.minimum.at(after, right, lower)
        after = after[after]
        if np.array_equal(after, labels):
            return labels
        labels = after
