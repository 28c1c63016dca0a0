"""Byte-level prediction by partial matching (PPM) with static counts.

A byte is predicted from the longest context in which it was seen. Each longer known context first
adds an escape cost, using method C: the escape count is the context's number of distinct
successors. Bytes that a longer context would have predicted are excluded from the shorter ones, so
the probabilities of all 256 bytes sum to 1 and the code lengths are exact (Moffat, "Implementing
the PPM data compression scheme", 1990).

An n-gram is packed into one integer, with each byte stored as its value plus one in nine bits and
the last byte in the lowest bits. Shifting drops the last byte to give the context; masking drops
the leading bytes to give a suffix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import byte_view
from tillbook.llm.hashing import IntegerHashTable

SYMBOL_BITS = 9
MAX_ORDER = 6


def suffix_mask(length: int) -> int:
    return (1 << SYMBOL_BITS * length) - 1


_MASKS = np.array([suffix_mask(length) for length in range(MAX_ORDER + 2)])


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's n-gram (up to ``order`` preceding bytes of its text) and text offsets."""
    data, offsets = byte_view(texts)
    symbols = np.concatenate([np.zeros(order, np.uint16), data + np.uint16(1)])
    ngrams = np.zeros(len(data), np.int64)
    for step in range(order + 1):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[step : step + len(data)]
    for position in range(order):
        prefix_indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[prefix_indices] &= suffix_mask(position + 1)
    return ngrams, offsets


class ContextTree:
    """PPM model for one language. The n-gram counts must include every suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._order = order
        contexts, context_idx = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
        n_successors = np.bincount(context_idx)
        totals = np.bincount(context_idx, counts) + n_successors
        self._byte_bits = IntegerHashTable(
            ngrams, np.log2(totals[context_idx] / counts), default=np.nan
        )

        # Exclusion rescales the shorter context by a factor that depends only on the longer one.
        excluded = np.bincount(
            context_idx,
            IntegerHashTable(ngrams, counts, default=0)[_drop_first_byte(ngrams)],
        )
        backoff_totals = totals[np.searchsorted(contexts, _drop_first_byte(contexts))]
        remaining_prob = np.where(
            contexts == 0, 1 - n_successors / 256, 1 - excluded / backoff_totals
        )
        escape_bits = np.log2(totals / n_successors * remaining_prob)
        self._escape_bits = IntegerHashTable(contexts, escape_bits, default=0.0)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for length in range(self._order + 1, 0, -1):
            rows = np.flatnonzero(pending & (ngrams > suffix_mask(length - 1)))
            suffixes = ngrams[rows] & suffix_mask(length)
            cost = self._byte_bits[suffixes]
            pending[rows] = is_escape = np.isnan(cost)
            cost[is_escape] = self._escape_bits[suffixes[is_escape] >> SYMBOL_BITS]
            bits[rows] += cost
        return bits + 8 * pending


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram without its first byte."""
    return ngrams & _MASKS[np.maximum(np.searchsorted(_MASKS, ngrams) - 1, 0)]
