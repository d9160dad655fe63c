"""Greedy string tiling of two token sequences with running Karp-Rabin hashes (Wise 1993)."""

from typing import NamedTuple

import numpy as np

from tickframe.llm.arrays import GOLDEN

_INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64))


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start offsets in the item and the document."""

    item_start: int
    doc_start: int
    length: int


class _Tokens:
    """Token hashes with a mask of marked tokens. Prefix sums give the Karp-Rabin hash of any window in O(1)."""

    def __init__(self, tokens: np.ndarray):
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.append(
            np.uint64(0), np.cumsum(tokens * np.cumprod(np.full(len(tokens), GOLDEN)))
        )
        self._unshift = np.cumprod(np.full(len(tokens), _INVERSE))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every window that contains no marked tokens."""
        n_marked = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest match of unmarked tokens, down to ``min_match`` tokens.

    Ties are broken by the earliest offset in the item, then in the document.
    """
    item_tokens = _Tokens(item)
    doc_tokens = _Tokens(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while length := _longest_match(item_tokens, doc_tokens, min_match, max_length):
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item_tokens.free_windows(
            length
        ), doc_tokens.free_windows(length)
        has_match = np.isin(item_hashes, doc_hashes)
        for item_start, item_hash in zip(
            item_starts[has_match].tolist(), item_hashes[has_match]
        ):
            item_span = slice(item_start, item_start + length)
            if item_tokens.marked[item_span].any():
                continue
            for doc_start in doc_starts[doc_hashes == item_hash].tolist():
                doc_span = slice(doc_start, doc_start + length)
                if not doc_tokens.marked[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_tokens.marked[item_span] = doc_tokens.marked[doc_span] = True
                    tiles.append(Tile(item_start, doc_start, length))
                    break
        max_length = length - 1
    return tiles


def _longest_match(
    item: _Tokens, doc: _Tokens, min_length: int, max_length: int
) -> int:
    """Binary search the range for the greatest length at which unmarked windows share a hash. Return 0 if none do."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        _, hashes = item.free_windows(length)
        if len(hashes) and np.isin(doc.free_windows(length)[1], hashes).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length
