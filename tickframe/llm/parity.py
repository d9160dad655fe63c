"""Parity sketches of shingle sets, and join keys for finding similar sets.

A set's sketch is a vector of 2**64 bits in which each shingle flips the bit indexed by its hash. Shared shingles
cancel, so the Hamming distance of two sketches is at most the size of the sets' symmetric difference. The vector is
never materialized. It is used in two forms, neither of which can overestimate that distance:

* split into blocks, each hashed by XORing its shingles. Sets that differ in at most ``k`` shingles differ in at most
  ``k`` blocks, so they share at least one of any ``k + 1`` blocks. A block hash is a join key with 64 bits of entropy;
* XOR-folded to a few bits per shingle, to compare two sets without reading their shingles.

``k`` grows with set size, so the number of blocks is fixed per size band, which spans one power of two to the next.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickframe.llm.arrays import (
    Lists,
    mix64,
    sizes_to_offsets,
    raw_values,
    window_hashes,
    word_hashes,
)

# The lowest bits of a key hold its band.
BAND_MASK = 63
# Sets below 128 shingles share a band, with enough blocks that their keys don't collide just because the sets are small.
_FIRST_BAND, _MIN_BLOCKS = 6, 64
# Extra blocks let a set skip the high-frequency ones caused by boilerplate.
_BLOCKS_PER_DIFFERENCE = 1.3


@dataclass(frozen=True)
class JaccardParams:
    """Sets of ``shingle_words``-word shingles are linked if their Jaccard similarity is at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent between 50 and 100"
            )


def shingle_sets(texts: pa.Array, params: JaccardParams) -> Lists:
    """Return each text's sorted, distinct shingle hashes. Short texts with at least one word are padded to one shingle."""
    words = word_hashes(raw_values(pc.ascii_lower(texts)))
    n_missing = np.maximum(params.shingle_words - words.sizes, 0) * (words.sizes > 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], n_missing), 0)
    return window_hashes(
        Lists(padded, sizes_to_offsets(words.sizes + n_missing)), params.shingle_words
    ).distinct()


def set_digests(sets: Lists) -> pa.Array:
    """Return a 16-byte digest per set for detecting exact duplicates."""
    halves = np.column_stack([sets.sums(sets.values), sets.sums(mix64(sets.values))])
    return Lists(halves.ravel(), 2 * np.arange(len(halves) + 1)).to_binary_array()


def size_bands(
    sizes: np.ndarray, params: JaccardParams
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a membership mask, each set's band and its maximum difference from a linked set, primary bands first.

    A pair is matched in the band of its smaller set, so a set near the bottom of its band is also assigned to the one below.
    """
    min_match_sizes = -(-sizes * params.min_percent // 100)
    primary_bands, lowest_bands = (
        np.maximum(np.frexp(n)[1].astype(np.int64) - 1, _FIRST_BAND)
        for n in (sizes, min_match_sizes)
    )
    for is_member, bands in (
        (sizes > 0, primary_bands),
        (lowest_bands < primary_bands, lowest_bands),
    ):
        yield is_member, bands, _max_difference(
            np.minimum(sizes, (2 << bands) - 1), params
        )


def block_keys(sets: Lists, params: JaccardParams) -> Lists:
    """Return each set's join keys: one per non-empty block in each of its bands.

    Two linked sets can agree on empty blocks alone only if neither has more non-empty blocks than the allowed difference.
    These sparse sets get an extra key that represents all empty blocks of the band.
    """
    keys, row_indices = [], []
    for is_member, bands, max_differences in size_bands(sets.sizes, params):
        members = sets.where(np.repeat(is_member, sets.sizes))
        n_blocks = np.ceil(
            _BLOCKS_PER_DIFFERENCE * (_max_difference((2 << bands) - 1, params) + 1)
        )
        n_blocks = np.repeat(
            np.maximum(n_blocks, _MIN_BLOCKS).astype(np.uint64), members.sizes
        )
        blocks = Lists(
            (members.values >> np.uint64(32)) * n_blocks >> np.uint64(32),
            members.offsets,
        )
        starts = np.flatnonzero(blocks.run_starts())
        hashes = Lists(
            mix64(np.bitwise_xor.reduceat(members.values, starts)),
            np.searchsorted(starts, members.offsets),
        )
        sparse_rows = np.flatnonzero(is_member & (hashes.sizes <= max_differences))
        keys += [
            hashes.values.view(np.int64) & ~BAND_MASK | np.repeat(bands, hashes.sizes),
            bands[sparse_rows],
        ]
        row_indices += [hashes.rows, sparse_rows]
    keys = np.concatenate(keys)
    row_indices = np.concatenate(row_indices)
    return Lists(
        keys[row_indices.argsort(kind="stable")],
        sizes_to_offsets(np.bincount(row_indices, minlength=len(sets.sizes))),
    )


def folded_sketches(sets: Lists, params: JaccardParams) -> Lists:
    """Fold each set's sketch into 64-bit words at 4-8 bits per shingle. XORing its halves folds it down one band."""
    _, bands, _ = next(size_bands(sets.sizes, params))
    n_words = 1 << (bands - 3)
    offsets = sizes_to_offsets(n_words)
    bit_indices = sets.values.view(np.int64) & np.repeat(64 * n_words - 1, sets.sizes)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        np.repeat(offsets[:-1], sets.sizes) + (bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    return Lists(words, offsets)


def _max_difference(sizes: np.ndarray, params: JaccardParams) -> np.ndarray:
    return sizes * (100 - params.min_percent) // params.min_percent
