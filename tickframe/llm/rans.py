"""Static range asymmetric numeral system (rANS) codec for token id blocks (Duda 2013, interleaved as in Giesen 2014).

Token ``i`` belongs to lane ``i % n_lanes``. Each lane has a 64-bit state and all share one stream of 32-bit words,
so advancing all lanes takes a few vectorized operations. The block layout is little-endian::

    "rANS", n_tokens u32, n_lanes u32, segment_tokens u32, CRC-32 of the frequency table u32
    one checkpoint per segment: first word u32, CRC-32 of the segment's ids u32, n_lanes states u64
    encoded words, u32

Decoding can start at any checkpoint.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

_HEADER, _MAGIC = "<4sIIII", b"rANS"
_WORD_BITS = np.uint64(32)
# Renormalization keeps states between this lower bound and 2**63.
_LOWEST_STATE = np.uint64(1 << 31)
# A checkpoint takes eight bytes per lane, about 1.5% of a lane's encoded output over this many steps.
_SEGMENT_STEPS = 512
_MAX_LANES = 2048


class CorruptBlock(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """The number of slots assigned to each token id, out of ``2**precision``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.precision = np.uint64(max(int(self.frequencies.sum()), 1).bit_length() - 1)
        self.checksum = zlib.crc32(np.trim_zeros(frequencies, "b").astype("<u4"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts to sum to a power of two, giving every observed id at least one slot."""
        is_present = counts > 0
        if not is_present.any():
            return cls(counts)
        n_slots = 1 << max(20, int(is_present.sum()).bit_length() + 4)
        frequencies = (counts / counts.sum() * (n_slots - is_present.sum())).astype(
            np.int64
        ) + is_present
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"),
            self.frequencies.astype(np.int64),
        )


def encode_block(
    ids: np.ndarray, table: FrequencyTable, max_lanes: int = _MAX_LANES
) -> bytes:
    """Encode ids, which must all have slots in ``table``. Encoding runs backwards so that decoding runs forwards."""
    ids = ids.astype("<u4")
    n_lanes = min(max(len(ids) // _SEGMENT_STEPS, 1), max_lanes)
    segment_tokens = n_lanes * _SEGMENT_STEPS
    checkpoints = np.zeros(-(-len(ids) // segment_tokens), _checkpoint_type(n_lanes))
    all_states = np.full(n_lanes, _LOWEST_STATE)
    words, n_words = [], 0
    for offset in reversed(range(0, len(ids), n_lanes)):
        step_ids = ids[offset : offset + n_lanes].astype(np.intp)
        states = all_states[: len(step_ids)]
        frequencies = table.frequencies[step_ids]
        if not frequencies.all():
            raise ValueError("An id has no slot in the frequency table")
        renorm_lanes = np.flatnonzero(
            states >> (np.uint64(63) - table.precision) >= frequencies
        )
        words.append(states[renorm_lanes].astype("<u4"))
        n_words += len(renorm_lanes)
        states[renorm_lanes] >>= _WORD_BITS
        quotients, remainders = np.divmod(states, frequencies)
        states[:] = (
            (quotients << table.precision) + remainders + table.first_slots[step_ids]
        )
        if offset % segment_tokens == 0:
            checkpoints[offset // segment_tokens] = (
                n_words,
                zlib.crc32(ids[offset : offset + segment_tokens]),
                all_states,
            )
    checkpoints["first_word"] = n_words - checkpoints["first_word"]
    header = struct.pack(
        _HEADER, _MAGIC, len(ids), n_lanes, segment_tokens, table.checksum
    )
    return b"".join([header, checkpoints.tobytes(), *reversed(words)])


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids from ``start`` to ``stop``. Only segments overlapping that range are decoded and verified."""
    try:
        magic, n_tokens, n_lanes, segment_tokens, table_checksum = struct.unpack_from(
            _HEADER, block
        )
        body = memoryview(block)[struct.calcsize(_HEADER) :]
        checkpoints = np.frombuffer(
            body, _checkpoint_type(n_lanes), -(-n_tokens // segment_tokens)
        )
        words = np.frombuffer(body, "<u4", offset=checkpoints.nbytes)
    except (struct.error, ValueError, ZeroDivisionError) as error:
        raise CorruptBlock("The block doesn't fit its header") from error
    stop = n_tokens if stop is None else stop
    if magic != _MAGIC or table_checksum != table.checksum or stop > n_tokens:
        raise CorruptBlock(
            "The block has another format, frequency table or length than expected"
        )

    chunks = [np.empty(0, "<u4")]
    for offset in range(start - start % segment_tokens, stop, segment_tokens):
        ids = _decode_segment(
            checkpoints[offset // segment_tokens],
            words,
            min(segment_tokens, n_tokens - offset),
            table,
        )
        chunks.append(ids[max(start - offset, 0) : stop - offset])
    return np.concatenate(chunks)


def _checkpoint_type(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, n_tokens: int, table: FrequencyTable
) -> np.ndarray:
    all_states = checkpoint["states"].copy()
    word_offset = int(checkpoint["first_word"])
    ids = np.empty(n_tokens, "<u4")
    slot_mask = np.uint64(len(table.id_of_slot) - 1)
    for offset in range(0, n_tokens, len(all_states)):
        states = all_states[: n_tokens - offset]
        slots = states & slot_mask
        step_ids = ids[offset : offset + len(states)] = table.id_of_slot[
            slots.view(np.int64)
        ].astype(np.intp)
        states[:] = (
            table.frequencies[step_ids] * (states >> table.precision)
            + slots
            - table.first_slots[step_ids]
        )
        renorm_lanes = np.flatnonzero(states < _LOWEST_STATE)
        if word_offset + len(renorm_lanes) > len(words):
            raise CorruptBlock("The block ends early")
        states[renorm_lanes] = (
            states[renorm_lanes] << _WORD_BITS
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint["checksum"]:
        raise CorruptBlock("The decoded ids don't match their checksum")
    return ids
