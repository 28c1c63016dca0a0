"""64-bit hashes of words and word windows, and a hash table with vectorized lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillbook.llm.batches import lengths_to_offsets

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that every input bit affects the high bits."""
    return (values ^ (values >> np.uint64(32))) * _MULTIPLIER


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and each text's offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return hashes[words.indices.to_numpy()], word_offsets[parts.offsets.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for step in range(width):
        window_hashes = mix64(window_hashes + hashes[step : step + n_windows])
    return window_hashes


class IntegerHashTable:
    """An immutable map from distinct non-negative integers to values, using linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._values = np.full(1 << self._bits, default, values.dtype)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or the default if the key is missing."""
        flat_keys = keys.ravel()
        slots = self._home(flat_keys)
        pending = np.arange(len(flat_keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[
                (slot_keys != flat_keys[pending]) & (slot_keys != _EMPTY_SLOT)
            ]
            slots[pending] = self._next(slots[pending])
        return self._values[slots].reshape(keys.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys.astype(np.uint64)) >> np.uint64(64 - self._bits)).astype(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
