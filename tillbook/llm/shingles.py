"""Word shingling, Jaccard similarity thresholds and signatures for candidate pair generation."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.hashing import mix64, hash_windows, hash_words

# Number of signatures that two similar sets are guaranteed to share.
SHARED_SIGNATURES = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and the minimum Jaccard index for two texts to count as similar."""

    words: int
    numerator: int
    denominator: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> SimilarityConfig:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1."
            )
        return cls(
            shingle_words,
            *Fraction(threshold).limit_denominator(10**6).as_integer_ratio(),
        )

    def holds(self, intersection_size, union_size):
        """Check the Jaccard threshold using integer arithmetic on scalars, arrays or columns."""
        return intersection_size * self.denominator >= union_size * self.numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than the shingle size yields a single shingle of all its words.
        """
        word_hashes, word_offsets = hash_words(pc.ascii_lower(texts))
        window_hashes = hash_windows(word_hashes, self.words)
        sets = []
        for start, end in pairwise(word_offsets.tolist()):
            if end - start >= self.words:
                hashes = np.sort(window_hashes[start : end - self.words + 1])
                sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
            else:
                sets.append(hash_windows(word_hashes[start:end], max(end - start, 1)))
        return sets

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return prefix-filter signatures, each the hash of a whole bucket of shingles.

        Similar sets differ in at most ``d`` shingles, so at most ``d`` hash buckets differ. Under a
        common bucket ordering, their first ``d + k`` buckets must therefore have ``k`` in common.
        The largest buckets rank first, since unrelated sets are least likely to match on those. The
        smaller set of a pair determines the bucket count, so signatures are generated for every
        bucket count that a matching set could use.
        """
        size = len(shingles)
        prefixes = [np.empty(0, np.uint64)]
        min_match_size = -(-size * self.numerator // self.denominator)
        bit_widths = range(self._group_bits(min_match_size), self._group_bits(size) + 1)
        for bits in bit_widths if size else ():
            buckets = np.arange(1 << bits, dtype=np.uint64)
            offsets = np.append(
                np.searchsorted(shingles, buckets << np.uint64(64 - bits)), size
            )
            sums = np.append(np.uint64(0), np.cumsum(shingles))[offsets]
            bucket_hashes = mix64(
                sums[1:] - sums[:-1] + mix64(buckets + np.uint64(1 << bits))
            )
            size_ranks = (255 - np.minimum(offsets[1:] - offsets[:-1], 255)).astype(
                np.uint64
            )
            ranked = np.sort(
                size_ranks << np.uint64(56) | bucket_hashes >> np.uint64(8)
            )
            prefixes.append(ranked[: min(self._signing_groups(size), (4 << bits) // 5)])
        return np.concatenate(prefixes)

    def _signing_groups(self, size: int) -> int:
        max_differences = size * (self.denominator - self.numerator) // self.numerator
        return max_differences + SHARED_SIGNATURES

    def _group_bits(self, size: int) -> int:
        """Return log2 of a bucket count that leaves at least the smallest 20% out of the prefix."""
        return (-(-5 * self._signing_groups(size) // 4) - 1).bit_length()
