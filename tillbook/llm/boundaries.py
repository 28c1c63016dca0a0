"""Boundaries at which a text can be split without changing its tokenization.

Most tokenizers never merge across words, so a text's tokens are the concatenated tokens of its
chunks. This allows encoding a long text in chunks and encoding a frequent word only once.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import byte_view, strings_from_offsets


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
# Bytes that may start ASCII or Unicode whitespace, or a special token such as <|endoftext|>.
_UNSAFE_START_MASK = _byte_mask([*range(0x21), *b"<[\xc2\xe1\xe2\xe3\xef"])
# ASCII whitespace, and the last byte of U+2581, which SentencePiece treats as a space.
_UNSAFE_END_MASK = _byte_mask([*range(0x21), 0x81])

_PROBE_TEXTS = (
    "One of the best, in the end. It's 3.14, or 1 000 000,\nof course...\nA 'b' (c) - d.",
    " a  b   c\n\nd \ne\n f\r\ng\th \u00a0i\u00a0 j\u2003 k ",
    "Grüße aus Köln. ΟΔΟΣ ΣΑΣ, 東京 タワー e\u0301 \u0301x 🙂 y\u2581 z e.g., www.example.com",
    "a <|endoftext|> b<|endoftext|> c <s> d </s>\ne [SEP] f",
)


@dataclass(frozen=True)
class SplitBoundaries:
    """Splits before a single separator between two words, and before punctuation after a letter."""

    separators: bytes = b""
    punctuation: bytes = b""
    # For tokenizers that add their own prefix space to every text.
    drops_separator: bool = False

    def split(self, texts: pa.Array, spacing: int = 1) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of chunks and the offsets that delimit each text's chunks.

        Each text is split at the first boundary after every ``spacing`` bytes. An empty text has
        no chunks, and a span without boundaries is not split.
        """
        data, offsets = byte_view(texts)
        split_points = self._cuts(data, offsets)
        if spacing > 1:
            text_start = offsets[np.searchsorted(offsets, split_points, "right") - 1]
            window_start = split_points - (split_points - text_start) % spacing
            split_points = split_points[
                (window_start > text_start) & (np.diff(window_start, prepend=-1) > 0)
            ]
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[split_points] = is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        chunk_offsets = np.searchsorted(edges, offsets)
        if self.drops_separator:
            data = np.delete(data, split_points)
            edges = edges - np.searchsorted(split_points, edges)
        return strings_from_offsets(data, edges, pa.string()), chunk_offsets

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        delimiter_table = _byte_mask(self.separators + self.punctuation).tobytes()
        is_delimiter = np.append(
            np.frombuffer(data.tobytes().translate(delimiter_table), bool), False
        )
        # The bytes on both sides of a split point must belong to the same text.
        is_delimiter[offsets] = is_delimiter[offsets - 1] = False
        positions = np.flatnonzero(is_delimiter)
        before = data[positions - 1]
        after = data[positions + 1]
        between_words = ~(_UNSAFE_END_MASK[before] | _UNSAFE_START_MASK[after])
        return positions[
            np.where(
                _byte_mask(self.separators)[data[positions]],
                between_words,
                _LETTER_MASK[before],
            )
        ]


_CANDIDATE_BOUNDARIES = (
    SplitBoundaries(b" \n", b'!"#$%&)*,.:;?'),
    SplitBoundaries(b" "),
    SplitBoundaries(b" ", drops_separator=True),
)


def find_safe_boundaries(
    encode: Callable[[list[str]], list[bytes]], added_tokens: Iterable[str]
) -> SplitBoundaries:
    """Return the finest boundaries that preserve the probe texts' token ids, or no boundaries."""

    def preserves_token_ids(boundaries: SplitBoundaries, text: str) -> bool:
        chunks, _ = boundaries.split(pa.array([text]))
        return [b"".join(encode(chunks.to_pylist()))] == encode([text])

    probe_texts = [
        *_PROBE_TEXTS,
        *(f"a  {token} b{token}\nc" for token in added_tokens),
    ]
    for boundaries in _CANDIDATE_BOUNDARIES:
        if all(preserves_token_ids(boundaries, text) for text in probe_texts):
            return boundaries
    return SplitBoundaries()
