"""A hash table of words that is built once and then used for vectorized lookups.

Arrow's ``index_in`` rebuilds its hash table on every call, which costs more than the lookups for a block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeldex.llm import arrays

# A key holds a word's bytes, with the length in the last byte. Longer words fall back to Arrow.
_KEY_BYTES = 16
_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view("<u8")
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_SLOTS_PER_WORD = 4
_WORD_BATCH_SIZE = 2**15


class WordTable:
    """Maps distinct words to their ranks. Words are compared in full, so hash collisions don't affect results."""

    def __init__(self, words: pa.Array):
        (low, high), is_long = _encode_keys(words), _is_long(words)
        self._low = np.insert(low, 0, 0)
        self._high = np.insert(high, 0, 0)
        self._long_words = words.filter(is_long)
        self._long_ranks = np.append(np.flatnonzero(is_long) + 1, 0)
        self._bits = (_SLOTS_PER_WORD * len(words) + 1).bit_length()
        self._ranks = np.zeros(1 << self._bits, np.uint32)
        pending = np.flatnonzero(~is_long) + 1
        slots = self._first_slots(low, high)[~is_long]
        while len(pending):
            free_idx = np.flatnonzero(self._ranks[slots] == 0)
            claimed_slots, first_idx = np.unique(slots[free_idx], return_index=True)
            self._ranks[claimed_slots] = pending[free_idx[first_idx]]
            collided = self._ranks[slots] != pending
            pending = pending[collided]
            slots = self._next_slots(slots[collided])

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's one-based position in the table's word list, or 0 if it is not found."""
        ranks = np.empty(len(words), np.uint32)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch_slice = slice(start, start + _WORD_BATCH_SIZE)
            ranks[batch_slice] = self._find(*_encode_keys(words[batch_slice]))
        if len(long_idx := np.flatnonzero(_is_long(words))):
            positions = pc.index_in(words.take(long_idx), self._long_words).fill_null(
                -1
            )
            ranks[long_idx] = self._long_ranks[positions.to_numpy()]
        return ranks

    def _find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        slots = self._first_slots(low, high)
        ranks, pending = self._probe(slots, low, high)
        while len(pending):
            slots[pending] = self._next_slots(slots[pending])
            ranks[pending], collided = self._probe(
                slots[pending], low[pending], high[pending]
            )
            pending = pending[collided]
        return ranks

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        hashes = high * _HASH_MULTIPLIERS[0] + low
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIERS[1]
        return (hashes >> (64 - self._bits)).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._ranks) - 1)

    def _probe(
        self, slots: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks stored in ``slots`` and the indices of the probes that hit a different word."""
        ranks = self._ranks.take(slots).astype(np.int64)
        is_mismatch = (self._low.take(ranks) != low) | (self._high.take(ranks) != high)
        return ranks, np.flatnonzero(is_mismatch & (ranks != 0))


def _is_long(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() >= _KEY_BYTES


def _encode_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the low and high 64 bits of each word's key."""
    data, offsets = arrays.as_bytes(words)
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=1)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = windows[offsets[:-1]].view("<u8").reshape(-1, 2)
    keys &= _MASKS.take(lengths, axis=0)
    return keys[:, 0].copy(), keys[:, 1] | lengths.view(np.uint64) << 56
