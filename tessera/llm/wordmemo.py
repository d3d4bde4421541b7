"""Per-process memory of values computed once for each distinct word.

Text repeats its words, so a value that depends on one word alone is computed
for new words only.  The memory holds at most ``limit`` words between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class WordMemo:
    """Map words to rows of a matrix (``width`` values each) that ``compute`` fills."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.at: dict[bytes, int] = {}
        self.values: np.ndarray | None = None

    def rows(self, words: list[bytes]) -> np.ndarray:
        """The row of each word in ``values``, valid until the next call."""
        new = set(words).difference(self.at)
        if new and len(self.at) + len(new) > self.limit:
            self.at, self.values, new = {}, None, set(words)
        if new:
            order = sorted(new)
            got = self.compute(order)
            self.at.update(zip(order, range(len(self.at), len(self.at) + len(order)), strict=True))
            self.values = got if self.values is None else np.concatenate([self.values, got])
        return np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))

    def sums(self, texts: list[list[bytes]]) -> np.ndarray:
        """The values of each text's words, summed; many texts at a time keep ``compute`` busy."""
        rows = self.rows(list(chain.from_iterable(texts)))
        end = np.cumsum([0, *map(len, texts)])
        if not len(rows):
            return np.zeros((len(texts), 1))
        total = np.concatenate([np.zeros((1, self.values.shape[1]), self.values.dtype), np.cumsum(self.values[rows], axis=0)])
        return total[end[1:]] - total[end[:-1]]
