"""A run-length grammar of a sequence, built by recompression, that tells how far two positions agree.

Levels alternate: blocks of one repeated symbol become one symbol, then pairs of
neighbours do.  Which symbols begin a pair and which end one depends on the
symbol alone, so equal stretches are cut alike wherever they lie, but for a
symbol at either end.  Comparing two positions therefore climbs the levels
while whole symbols agree and comes down again where they don't: a few steps a
level, for all queries at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd


class Level(NamedTuple):
    symbols: np.ndarray
    parent: np.ndarray  # by symbol of this level
    first: np.ndarray  # by symbol of the next level: its first and last symbol here
    last: np.ndarray
    blocks: bool


class Grammar:
    """``symbols`` must begin and end with symbols that occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        symbols, known = pd.factorize(np.asarray(symbols, np.int64))
        distinct, turn = len(known), 0
        while distinct < len(symbols):
            blocks, turn = turn % 2 == 0, turn + 1
            if blocks:
                joined = symbols[1:] == symbols[:-1]
                if not joined.any():
                    continue
            else:
                # drawn anew on each level, or a short sequence might never shrink
                side = ((symbols + turn) * 0x9E3779B97F4A7C1 >> 33) & 1
                joined = side[:-1] < side[1:]
            first = np.flatnonzero(np.concatenate([[True], ~joined]))
            last = np.append(first[1:], len(symbols)) - 1
            with_what = last - first if blocks else np.where(last > first, symbols[last] + 1, 0)
            parent = np.repeat(np.arange(len(first)), last - first + 1)
            self.levels.append(Level(symbols, parent, first, last, blocks))
            symbols, known = pd.factorize(symbols[first] * (len(parent) + 1) + with_what)
            distinct = len(known)

    def extension(self, one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from each pair of different positions on, these included; ``step`` is 1 (forward) or -1."""
        a, b = np.array(one), np.array(other)
        met = np.full(len(a), len(self.levels))  # the level where they differ; on the last all symbols do
        climbing = np.arange(len(a))
        for k, level in enumerate(self.levels):
            x, y = a[climbing], b[climbing]
            near = level.first if step > 0 else level.last

            def whole() -> np.ndarray:
                return (near[level.parent[x]] == x) & (near[level.parent[y]] == y)

            equal = level.symbols[x] == level.symbols[y]
            move = np.where(equal & ~whole(), self._agreed(level, x, y, step), 0)
            x, y = x + step * move, y + step * move
            up = equal & whole()
            a[climbing], b[climbing] = np.where(up, level.parent[x], x), np.where(up, level.parent[y], y)
            met[climbing[~up]] = k
            climbing = climbing[up]
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            down = np.flatnonzero(met > k)
            near = level.first if step > 0 else level.last
            x, y = near[a[down]], near[b[down]]
            move = np.where(level.symbols[x] == level.symbols[y], self._agreed(level, x, y, step), 0)
            a[down], b[down] = x + step * move, y + step * move
        return np.abs(a - one)

    @staticmethod
    def _agreed(level: Level, x: np.ndarray, y: np.ndarray, step: int):
        """How many symbols to pass where ``x`` and ``y`` hold the same one: one of a pair, or what both blocks have left."""
        if not level.blocks:
            return 1
        far = level.last if step > 0 else level.first
        return np.minimum(np.abs(far[level.parent[x]] - x), np.abs(far[level.parent[y]] - y)) + 1
