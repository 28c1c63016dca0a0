"""Build hashed term vectors from three feature groups, for latent semantic analysis.

Word features capture topic. Shape features capture formatting: they are character trigrams taken
after collapsing each run of lowercase letters, uppercase letters or digits to one symbol. Repeat
distance features capture repetition as the distance to a word bigram's previous occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import byte_view, offsets_to_row_indices
from tillbook.llm.hashing import mix64, hash_windows, hash_words

_WORD_BITS, _SHAPE_BITS, _ECHO_TERMS = 10, 9, 8
NUM_TERMS = (1 << _WORD_BITS) + (1 << _SHAPE_BITS) + _ECHO_TERMS

_SIGN_OF_BYTE = np.arange(256, dtype=np.uint8)
_SIGN_OF_BYTE[ord("a") : ord("z") + 1] = _SIGN_OF_BYTE[0x80:] = ord("a")
_SIGN_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SIGN_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row of ``NUM_TERMS`` weights per full text, all zero if the text has no words.

    Each weight is the square root of the term's relative frequency within its feature group, so
    each group has unit L2 norm regardless of text length.
    """
    word_hashes, word_offsets = hash_words(texts)
    row_indices = offsets_to_row_indices(word_offsets)
    feature_groups = (
        (row_indices, _top_bits(word_hashes, _WORD_BITS), 1 << _WORD_BITS),
        (*_extract_shape_terms(texts), 1 << _SHAPE_BITS),
        (*_extract_repeat_distance_terms(word_hashes, row_indices), _ECHO_TERMS),
    )
    vectors = np.hstack(
        [_sqrt_term_frequencies(*group, len(texts)) for group in feature_groups]
    )
    vectors[np.diff(word_offsets) == 0] = 0
    return vectors


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _sqrt_term_frequencies(
    row_indices: np.ndarray, terms: np.ndarray, n_terms: int, n_rows: int
) -> np.ndarray:
    counts = np.bincount(
        row_indices * n_terms + terms, minlength=n_rows * n_terms
    ).reshape(n_rows, n_terms)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _hash_windows(
    values: np.ndarray, row_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of windows that do not cross a text boundary."""
    hashes = hash_windows(values, width)
    start_rows = row_indices[: len(hashes)]
    is_within_text = start_rows == row_indices[width - 1 :]
    return start_rows[is_within_text], hashes[is_within_text]


def _extract_shape_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(texts)
    symbols = _SIGN_OF_BYTE.take(data)
    is_alphanumeric = (
        (symbols == ord("a")) | (symbols == ord("A")) | (symbols == ord("0"))
    )
    keep_mask = np.ones(len(symbols) + 1, bool)
    keep_mask[1:-1] = ~is_alphanumeric[1:] | (symbols[1:] != symbols[:-1])
    keep_mask[offsets] = True
    keep_indices = np.flatnonzero(keep_mask[:-1])
    row_indices = offsets_to_row_indices(np.searchsorted(keep_indices, offsets))
    row_indices, hashes = _hash_windows(
        symbols[keep_indices].astype(np.uint64), row_indices, 3
    )
    return row_indices, _top_bits(hashes, _SHAPE_BITS)


def _extract_repeat_distance_terms(
    word_hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each bigram to the octal digit count of its repeat distance, or 0 on first occurrence."""
    row_indices, bigrams = _hash_windows(word_hashes, row_indices, 2)
    position_bits = np.uint64(len(bigrams).bit_length())
    keys = (
        mix64(bigrams + row_indices.astype(np.uint64)) >> position_bits << position_bits
    )
    sorted_entries = np.sort(keys | np.arange(len(bigrams), dtype=np.uint64))
    keys = sorted_entries >> position_bits
    positions = (sorted_entries - (keys << position_bits)).astype(np.int64)
    repeat_indices = np.flatnonzero(keys[1:] == keys[:-1])
    _, distance_bits = np.frexp(
        positions[repeat_indices + 1] - positions[repeat_indices]
    )
    terms = np.zeros(len(bigrams), np.int64)
    terms[positions[repeat_indices + 1]] = np.minimum(
        (distance_bits + 2) // 3, _ECHO_TERMS - 1
    )
    return row_indices, terms
