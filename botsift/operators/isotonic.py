"""Monotone fits by pooling neighbours that break the order."""

from __future__ import annotations

import numpy as np


def pool_neighbours(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never-decreasing values nearest to ``means`` by weighted squares.

    ``means`` are in order of the score they belong to.
    """
    value, weight, size = [], [], []
    for m, w in zip(means.tolist(), weights.tolist(), strict=True):
        n = 1
        while value and value[-1] >= m:
            total = weight[-1] + w
            m = (value.pop() * weight[-1] + m * w) / total
            weight.pop()
            w, n = total, n + size.pop()
        value.append(m)
        weight.append(w)
        size.append(n)
    return np.repeat(value, size) if value else np.zeros(0)
