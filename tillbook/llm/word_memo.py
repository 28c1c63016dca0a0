"""Per-task cache of word token ids, backed by fixed-size flat arrays.

A dict would use ten times a word's size in Python object overhead. Instead, each word hashes to one
slot, which points to its most recent entry. Comparing against the stored word confirms a cache hit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.batches import byte_view
from tillbook.llm.hashing import mix64

MAX_ENTRIES = 3 << 19
_SLOTS_PER_ENTRY = 3
_WORD_BYTES, _ID_BYTES = 14, 22


class WordCache:
    """Cache of up to ``entries`` words at 56 bytes each, cleared when full."""

    def __init__(self, entries: int = MAX_ENTRIES):
        self._entry_in_slot = np.zeros(_SLOTS_PER_ENTRY * entries, np.int32)
        self._words = _AppendOnlyByteStore(entries, _WORD_BYTES)
        self._ids = _AppendOnlyByteStore(entries, _ID_BYTES)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return packed token ids for an array of distinct words, encoding only cache misses."""
        slots = _hash_words(words) % len(self._entry_in_slot)
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._words.take(entries), words.cast(pa.binary()))
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)
        self._remember(
            slots[is_miss.to_numpy(zero_copy_only=False)], new_words, new_ids
        )
        return ids

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        if self._words.has_room(words) and self._ids.has_room(ids):
            self._entry_in_slot[slots] = self._words.size + np.arange(len(words))
            self._words.extend(words)
            self._ids.extend(ids)
        else:
            self._entry_in_slot[:] = 0
            self._words.size = self._ids.size = 1


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word's length together with its first, middle and last eight bytes."""
    data, offsets = byte_view(words)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    lengths = np.diff(offsets)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    tail_offsets = np.maximum(lengths - 8, 0)
    hashes = lengths.astype(np.uint64)
    for window_offset in (0, tail_offsets // 2, tail_offsets):
        hashes = mix64(
            hashes + (uint64_windows[offsets[:-1] + window_offset] << excess_bits)
        )
    return (hashes >> np.uint64(32)).astype(np.int64)


class _AppendOnlyByteStore:
    """Append-only buffer of byte strings. Index 0 is an empty sentinel for a missing entry."""

    def __init__(self, entries: int, bytes_per_entry: int):
        self._data = np.empty(entries * bytes_per_entry, np.uint8)
        self._offsets = np.zeros(entries + 1, np.int32)
        self.size = 1

    def take(self, entries: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(entries)

    def has_room(self, values: pa.Array) -> bool:
        end = int(self._offsets[self.size]) + len(byte_view(values)[0])
        return end <= len(self._data) and self.size + len(values) < len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        (data, offsets), start = byte_view(values), self._offsets[self.size]
        self._data[start : start + len(data)] = data
        self._offsets[self.size : self.size + len(offsets)] = start + offsets
        self.size += len(values)
