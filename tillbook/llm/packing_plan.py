"""Plan a bin packing from a histogram of piece lengths.

First, the reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin
packing problem", 1990) fixes sequences of up to three pieces that are guaranteed to appear in some
optimal packing. Best-fit decreasing then places the rest. Both steps process equal-length pieces
and equally full sequences in bulk, so runtime and plan size depend on capacity, not corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Consecutive sequences, each with ``per_sequence`` pieces of ``length`` from ``offset`` on."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int

    @property
    def pieces(self) -> int:
        return self.sequences * self.per_sequence


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Return runs that hold exactly the given pieces, with consecutive sequence ids from 0."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    runs, next_sequence_id = [], 0
    for lengths, num_copies in extract_dominant_sets(counts):
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            runs.append(Run(length, next_sequence_id, num_copies, 1, offset))
        next_sequence_id += num_copies
    return [*runs, *_pack_best_fit(counts, next_sequence_id)]


def extract_dominant_sets(counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Remove all dominant sets from ``counts`` in place, yielding each with its number of copies.

    ``counts[n]`` is the number of pieces of length ``n``, up to the capacity. Removing pieces only
    eliminates alternatives, so a set stays dominant until its own pieces are exhausted.
    """
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _find_dominant_partners(counts, length)) is not None
            ):
                required = Counter((length, *partners))
                num_copies = min(
                    int(counts[size]) // per_copy for size, per_copy in required.items()
                )
                for size, per_copy in required.items():
                    counts[size] -= num_copies * per_copy
                changed = True
                yield (length, *partners), num_copies


def _find_dominant_partners(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return up to two lengths that form a dominant set with this piece, or None if not found."""
    free_space = len(counts) - 1 - length
    candidate_counts = counts[: free_space + 1].copy()
    if length <= free_space:
        candidate_counts[length] -= 1
    # Lengths of the pieces that fit, ascending. The checks below need at most three per length.
    sizes = np.repeat(np.arange(free_space + 1), np.minimum(candidate_counts, 3))
    if not len(sizes):
        return ()
    largest = int(sizes[-1])
    if largest == free_space or len(sizes) == 1 or sizes[:2].sum() > free_space:
        return (largest,)
    if len(sizes) > 2 and sizes[:3].sum() <= free_space:
        return None

    # Two more pieces fit, but not three. Pair each with the largest earlier piece that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(sizes, free_space - sizes, "right"), np.arange(len(sizes))
        )
        - 1
    )
    if (sizes + sizes[pair_indices])[pair_indices >= 0].max() <= largest:
        return (largest,)
    pair_idx = pair_indices[-1]
    next_two = sizes[pair_idx + 1 : pair_idx + 3]
    if pair_idx >= 0 and (len(next_two) < 2 or next_two.sum() > free_space):
        return largest, int(sizes[pair_idx])
    return None


def _pack_best_fit(counts: np.ndarray, next_sequence_id: int) -> Iterator[Run]:
    """Run best-fit decreasing: place each piece, longest first, in the fullest sequence it fits."""
    capacity = len(counts) - 1
    # Ranges of equally full sequences as (free space, first id, count). The last range holds enough
    # empty sequences for all pieces.
    bin_ranges = [(capacity, next_sequence_id, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, first_id, num_available = bin_ranges.pop(
                bisect_left(bin_ranges, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_available, remaining // per_sequence)
            yield Run(length, first_id, num_used, per_sequence, capacity - free_space)
            remaining -= num_used * per_sequence
            insort(bin_ranges, (free_space - per_sequence * length, first_id, num_used))
            if num_used < num_available:
                insort(
                    bin_ranges,
                    (free_space, first_id + num_used, num_available - num_used),
                )
