"""A compact, read-only hash table mapping short strings to small counts."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from clicktrail.llm.characters import get_offsets_and_bytes

# A key is the string padded to this many bytes, followed by its byte length.
KEY_BYTES = 15
# Odd constants with well-distributed bits, for multiplicative hashing of a key's two halves.
HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class TokenLengthTable:
    """Open-addressing hash table over two flat arrays, with 17 bytes per slot and at most 50% load.

    Full keys are stored, so a hash collision never returns another string's length. Strings may be
    up to `KEY_BYTES` bytes long, and stored lengths range from 1 to 255.
    """

    def __init__(self, strings: pa.Array, lengths: list[int]):
        self._bits = max(1, 2 * len(strings) - 1).bit_length()
        self._keys = np.zeros((2**self._bits, 2), np.uint64)
        self._lengths = np.zeros(2**self._bits, np.uint8)
        keys = _pack_keys(strings)
        for key, slot, length in zip(keys, self._home_slots(keys).tolist(), lengths):
            while self._lengths[slot]:
                slot = (slot + 1) % len(self._lengths)
            self._keys[slot], self._lengths[slot] = key, length

    def __len__(self) -> int:
        return int(np.count_nonzero(self._lengths))

    def look_up(self, strings: pa.Array) -> np.ndarray:
        """Return the stored length for each string, or 0 if it is not in the table."""
        keys = _pack_keys(strings)
        lengths = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            hit_mask = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[hit_mask]] = self._lengths[slots[hit_mask]]
            probe_mask = ~hit_mask & (self._lengths[slots] > 0)
            pending = pending[probe_mask]
            slots = (slots[probe_mask] + 1) % len(self._lengths)
        return lengths

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys @ HASH_MULTIPLIERS) >> np.uint64(64 - self._bits)).astype(
            np.int64
        )


def _pack_keys(strings: pa.Array) -> np.ndarray:
    offsets, data = get_offsets_and_bytes(strings)
    byte_lengths = np.diff(offsets)
    keys = sliding_window_view(np.pad(data, (0, KEY_BYTES + 1)), KEY_BYTES + 1)[
        offsets[:-1]
    ]
    keys *= np.arange(KEY_BYTES + 1) < byte_lengths[:, None]
    keys[:, KEY_BYTES] = np.minimum(byte_lengths, KEY_BYTES + 1)
    return keys.view(np.uint64)
