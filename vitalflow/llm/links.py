"""Groups of linked rows inside one task."""

from __future__ import annotations

import numpy as np


class Groups:
    """Disjoint groups of ``n`` numbered items, joined by arrays of links at a time."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put both ends of every link into one group."""
        a, b = self.root[a], self.root[b]
        while len(a := a[apart := a != b]):
            b = b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (further := self.root[self.root])).any():
                self.root = further
            a, b = self.root[a], self.root[b]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Links that hold the groups together: each item with the smallest of its group."""
        items = np.flatnonzero(self.root != np.arange(len(self.root)))
        return items, self.root[items]
