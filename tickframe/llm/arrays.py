"""Flat NumPy views of Arrow text batches, for vectorized processing without per-word or per-character loops."""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20 times the size of the text and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that batches of empty rows are also bounded.
ROW_BYTES = 32

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "other",
)
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Lists(NamedTuple):
    """A ragged array stored as flat values and offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``weights``, a numeric or boolean array aligned with ``values``."""
        return np.add.reduceat(
            np.append(weights, weights.dtype.type(0)), self.offsets[:-1]
        ) * (self.sizes > 0)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values with a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Lists":
        """Return the distinct values of each row in ascending order."""
        sorted_lists = Lists(self.values.copy(), self.offsets)
        for row_index in np.flatnonzero(self.sizes > 1):
            sorted_lists.row(row_index).sort()
        return sorted_lists.where(sorted_lists.run_starts())

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets] = True
        return is_run_start[:-1]

    def to_list_array(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.view(np.int64)
        )

    def to_binary_array(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``0 .. size - 1`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole rows to about ``target_bytes`` of ``column`` per batch, regardless of input batch boundaries."""
    pending, position = [], 0
    for batch in batches:
        byte_offsets = position + sizes_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        start, position = 0, byte_offsets[-1]
        for end in np.flatnonzero(np.diff(byte_offsets // target_bytes)) + 1:
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, start = [], end
        if start < len(batch):
            pending.append(pa.concat_batches([batch[start:]]))
    if pending:
        yield pa.concat_batches(pending)


def raw_values(column: pa.Array, dtype: np.dtype | str = "u1") -> Lists:
    """View the bytes of a string or binary column as ``dtype`` values. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Lists(values, (offsets - offsets[0]) // values.itemsize)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_blocks(block_starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(n_remaining, 8)).astype(np.uint64)
        return mix64(
            mix64(uint64_view[block_starts] << excess_bits)
            + n_remaining.astype(np.uint64) * GOLDEN
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
    block_starts = np.repeat(
        starts[long_spans] + 8, n_extra_blocks
    ) + 8 * local_indices(n_extra_blocks)
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(
            block_starts, np.repeat(ends[long_spans], n_extra_blocks) - block_starts
        ),
        sizes_to_offsets(n_extra_blocks)[:-1],
    )
    return hashes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def spans(texts: Lists, mask: np.ndarray) -> tuple[Lists, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of the maximal byte runs selected by ``mask``."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    return (
        Lists(starts, np.searchsorted(starts, texts.offsets)),
        np.flatnonzero(mask & ~continues_span[1:]) + 1,
    )


def word_hashes(texts: Lists, mask: np.ndarray | None = None) -> Lists:
    """Hash each word, defined as a run of bytes selected by ``mask`` (non-whitespace bytes by default)."""
    starts, ends = spans(texts, ~is_whitespace(texts.values) if mask is None else mask)
    return Lists(span_hashes(texts.values, starts.values, ends), starts.offsets)


def window_starts(words: Lists, ngram_size: int) -> Lists:
    """Return the start index in ``words.values`` of each n-gram. N-grams never cross row boundaries."""
    sizes = np.maximum(words.sizes - ngram_size + 1, 0)
    offsets = sizes_to_offsets(sizes)
    return Lists(
        np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], sizes),
        offsets,
    )


def window_hashes(words: Lists, ngram_size: int) -> Lists:
    """Hash each n-gram of ``ngram_size`` consecutive words within a row."""
    n_windows = max(len(words.values) - ngram_size + 1, 0)
    hashes = words.values[:n_windows].copy()
    for shift in range(1, ngram_size):
        hashes *= GOLDEN
        hashes += words.values[shift : shift + n_windows]
    starts = window_starts(words, ngram_size)
    return Lists(mix64(hashes[starts.values]), starts.offsets)


def repeated_word_counts(words: Lists, ngram_size: int) -> np.ndarray:
    """Count the words in each row that are covered by an n-gram occurring more than once in that row."""
    ngrams = window_hashes(words, ngram_size)
    counts = np.zeros(len(words.sizes), np.int64)
    for row_index in np.flatnonzero(ngrams.distinct().sizes < ngrams.sizes):
        _, inverse, ngram_counts = np.unique(
            ngrams.row(row_index), return_inverse=True, return_counts=True
        )
        counts[row_index] = (
            np.minimum(
                np.diff(np.flatnonzero(ngram_counts[inverse] > 1)), ngram_size
            ).sum()
            + ngram_size
        )
    return counts


def histograms(bins: Lists, n_bins: int) -> np.ndarray:
    """Return a matrix of per-row counts for each bin index below ``n_bins``."""
    n_rows = len(bins.sizes)
    flat_indices = np.repeat(np.arange(n_rows) * n_bins, bins.sizes) + bins.values
    return np.bincount(flat_indices, minlength=n_rows * n_bins).reshape(n_rows, n_bins)


def character_histograms(texts: Lists) -> np.ndarray:
    """Count the code points in each of ``CHARACTER_CLASSES`` for every text."""
    n_classes = len(CHARACTER_CLASSES)
    # UTF-8 continuation bytes map to an extra class that is dropped from the result.
    class_lookup = bytes(
        _character_class(bytes([byte])) if byte < 0x80 else n_classes
        for byte in range(256)
    )
    classes = np.frombuffer(bytearray(texts.values).translate(class_lookup), np.uint8)

    lead_indices = np.flatnonzero(texts.values >= 0xC0)
    uint32_view = np.ndarray(
        len(classes) + 1,
        ">u4",
        np.concatenate([texts.values, np.zeros(4, np.uint8)]),
        strides=(1,),
    )
    excess_bits = 8 * (texts.values[lead_indices] < 0xE0) + 8 * (
        texts.values[lead_indices] < 0xF0
    )
    encodings, inverse = np.unique(
        uint32_view[lead_indices] >> excess_bits << excess_bits, return_inverse=True
    )
    classes[lead_indices] = np.array(
        [_character_class(code.to_bytes(4)) for code in encodings.tolist()], np.uint8
    )[inverse]
    return histograms(Lists(classes, texts.offsets), n_classes + 1)[:, :n_classes]


def _character_class(encoded: bytes) -> int:
    character = encoded.decode(errors="replace")[0]
    category = unicodedata.category(character)
    class_name = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(
        "space" if character.isspace() else "stop" if character in ".," else class_name
    )
