"""Build a run-length grammar by recompression and use it to answer longest common extension (LCE) queries.

Two steps alternate until one symbol remains. Block compression creates a rule for each run of ``k`` copies of ``a``.
Pair compression partitions the symbols into left and right sets, and creates a rule for each adjacent left-right
pair. Both steps are local, so equal substrings are parsed identically except at their boundaries. A query
therefore takes one step per level up the derivation tree and one per level down, regardless of the match length.
Rule bodies are dictionary-encoded rather than hashed, so the results are exact.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickframe.llm.arrays import mix64


class Level(NamedTuple):
    """One derivation tree level. Symbol ``s`` of the next level expands to ``symbols[bounds[s]:bounds[s + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    has_blocks: bool

    def mirrored(self) -> "Level":
        return Level(
            self.symbols[::-1], len(self.symbols) - self.bounds[::-1], self.has_blocks
        )

    def agree(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the two positions in each column hold the same symbol."""
        return self.symbols[positions[0]] == self.symbols[positions[1]]

    def step(self, positions: np.ndarray, parents: np.ndarray) -> np.ndarray:
        """Return how many matching symbols each pair of positions can skip in one step within its parent rules."""
        return self.agree(positions) * (
            (self.bounds[parents + 1] - positions).min(axis=0) if self.has_blocks else 1
        )


def recompress(symbols: np.ndarray) -> list[Level]:
    """Build the grammar levels, lowest first, for a sequence of fewer than 2**30 small non-negative integers.

    Pair compression removes a quarter of the symbols on average, so the levels total a few times the input size.
    """
    levels = []
    next_symbol_id = int(symbols.max(initial=0)) + 1
    for iteration in count():
        if len(symbols) <= 1:
            return levels
        has_blocks = iteration % 2 == 0
        if has_blocks:
            merges_with_next = symbols[:-1] == symbols[1:]
        else:
            is_left = (
                mix64(symbols.astype(np.uint64) + np.uint64(iteration << 32)).view(
                    np.int64
                )
                < 0
            )
            merges_with_next = is_left[:-1] & ~is_left[1:]
        if not merges_with_next.any():
            continue
        bounds = np.flatnonzero(np.concatenate([[True], ~merges_with_next, [True]]))
        levels.append(Level(symbols, bounds, has_blocks))

        sizes = np.diff(bounds)
        merged = np.flatnonzero(sizes > 1)
        tails = sizes[merged] if has_blocks else symbols[bounds[merged] + 1]
        symbols = symbols[bounds[:-1]]
        rules = pa.array(
            symbols[merged].astype(np.int64) << 32 | tails
        ).dictionary_encode()
        symbols[merged] = next_symbol_id + rules.indices.to_numpy()
        next_symbol_id += len(rules.dictionary)


def common_extensions(levels: list[Level], positions: np.ndarray) -> np.ndarray:
    """Return the longest common extension length for each column of two distinct ``positions``.

    The sequence must end with a unique sentinel symbol.
    """
    cursors = positions.copy()
    ascending = np.arange(positions.shape[1])
    stopped_by_level = []
    for level in levels:
        current = cursors[:, ascending]
        parents = np.searchsorted(level.bounds, current, "right") - 1
        is_inside = (level.bounds[parents] != current).any(axis=0)
        current += is_inside * level.step(current, parents)
        parents += level.bounds[parents + 1] == current
        can_ascend = (level.bounds[parents] == current).all(axis=0) & level.agree(
            current
        )
        cursors[:, ascending] = np.where(can_ascend, parents, current)
        stopped_by_level.append(ascending[~can_ascend])
        ascending = ascending[can_ascend]
        if len(ascending) == 0:
            break

    # Two different rules share at most their first block or symbol, after which their bodies differ too.
    descending = ascending
    for level, stopped in reversed(list(zip(levels, stopped_by_level))):
        parents = cursors[:, descending]
        current = level.bounds[parents]
        cursors[:, descending] = current + level.step(current, parents)
        descending = np.concatenate([descending, stopped])
    return cursors[0] - positions[0]
