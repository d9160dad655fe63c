"""Remove word spans from a batch of texts, and group those spans by row."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tickframe.llm.arrays import Lists, is_whitespace, raw_values, spans


class Words:
    """A batch of texts split into words on ASCII whitespace. Word indices run across all rows of the batch."""

    def __init__(self, texts: pa.Array):
        self._bytes = raw_values(texts)
        self._in_word = ~is_whitespace(self._bytes.values)
        (self._starts, self.offsets), self._ends = spans(self._bytes, self._in_word)
        self.sizes = np.diff(self.offsets)

    def numbered(self) -> Lists:
        """Dictionary-encode the words as zero-based integer ids, one per distinct word."""
        byte_offsets = np.append(0, np.cumsum(self._ends - self._starts))
        words = Lists(self._bytes.values[self._in_word], byte_offsets).to_binary_array()
        return Lists(words.dictionary_encode().indices.to_numpy(), self.offsets)

    def row_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def listed(self, starts: np.ndarray, fields: Mapping[str, np.ndarray]) -> pa.Array:
        """Group spans by row, as structs of a row-relative ``start`` and ``fields``. ``starts`` must be ascending."""
        structs = pa.record_batch(
            {"start": starts - self.offsets[self.row_of(starts)], **fields}
        ).to_struct_array()
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(starts, self.offsets), pa.int32()), structs
        )

    def without(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Remove word spans, which may overlap, and return each row's ``n_removed`` and remaining ``text``.

        Each word is removed with its leading whitespace, so the text after a removed span keeps its line break.
        """
        size = len(self._starts) + 1
        is_removed = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )
        removed_idx = np.flatnonzero(is_removed)
        deltas = np.zeros(len(self._in_word) + 1, np.int8)
        deltas[
            np.maximum(
                np.append(0, self._ends)[removed_idx],
                self._bytes.offsets[self.row_of(removed_idx)],
            )
        ] += 1
        deltas[self._ends[removed_idx]] -= 1
        remaining_bytes = self._bytes.where(np.cumsum(deltas[:-1], dtype=np.int8) == 0)
        n_removed = np.diff(np.searchsorted(removed_idx, self.offsets))
        return {
            "n_removed": n_removed,
            "text": remaining_bytes.to_binary_array().view(pa.string()),
        }
