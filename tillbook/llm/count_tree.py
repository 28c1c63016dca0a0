"""An R-tree over count vectors for similarity joins on a bounded number of sets.

Shingles are hashed into buckets, and each set is represented by its vector of bucket counts. The
sum of the element-wise minima of two vectors is an upper bound on the overlap of their sets. The
same bound on the corners of two bounding boxes prunes all pairs under two nodes at once. The
remaining candidate pairs are verified against the actual sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from tillbook.llm.shingles import SimilarityConfig

LEAF_CAPACITY = 48
FANOUT = 4
_FEWEST_GROUPS, _MOST_GROUPS = 16, 4096


@dataclass(frozen=True, eq=False)
class Node:
    """An R-tree node with its members' bounding box and their minimum and maximum set size."""

    members: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: tuple[Node, ...]


class CountTrees:
    """Bulk-loads and joins R-trees over the count vectors of a collection of sets."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: SimilarityConfig):
        self._sets, self._similarity = sets, similarity
        self._sizes = np.array([len(shingles) for shingles in sets])
        # Differences cancel out within a bucket, so the bound needs about one bucket per shingle.
        n_buckets = min(max(int(self._sizes.mean()), _FEWEST_GROUPS), _MOST_GROUPS)
        counts = np.stack([_count_vector(shingles, n_buckets) for shingles in sets])
        self._points = counts.astype(np.min_scalar_type(counts.max()))

    def tree(self, members: np.ndarray) -> Node:
        """Build a tree over the given set indices, splitting top-down on the widest dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        min_size = int(sizes.min())
        max_size = int(sizes.max())
        children = ()
        if len(members) > LEAF_CAPACITY:
            sizes_compatible = self._similarity.holds(min_size, max_size)
            sort_key = (
                points[:, points.var(axis=0, dtype=np.float32).argmax()]
                if sizes_compatible
                else sizes
            )
            n_children = min(FANOUT, -(-len(members) // LEAF_CAPACITY))
            sorted_members = members[np.argsort(sort_key, kind="stable")]
            children = tuple(map(self.tree, np.array_split(sorted_members, n_children)))
        return Node(
            members,
            points.min(axis=0),
            points.max(axis=0),
            min_size,
            max_size,
            children,
        )

    def candidates(
        self, left: Node, right: Node, is_settled: Callable[[Node, Node], bool]
    ) -> Iterator[np.ndarray]:
        """Yield the candidate set pairs that pass the overlap bound, one array per leaf pair.

        Pass the same tree twice for a self-join. Node pairs that satisfy ``is_settled`` are skipped.
        """
        if is_settled(left, right) or not self._may_link(left, right):
            return
        if not (left.children or right.children):
            yield self._leaf_pairs(left, right)
            return
        if left is right:
            pairs = [
                *zip(left.children, left.children),
                *combinations(left.children, 2),
            ]
        else:
            pairs = product(left.children or [left], right.children or [right])
        for pair in pairs:
            yield from self.candidates(*pair, is_settled)

    def jaccard(self, left_idx: int, right_idx: int) -> float | None:
        """Return the Jaccard similarity of two sets, or None if it is below the threshold."""
        combined = np.sort(
            np.concatenate([self._sets[left_idx], self._sets[right_idx]])
        )
        overlap = int(np.count_nonzero(combined[1:] == combined[:-1]))
        union = len(combined) - overlap
        return overlap / union if self._similarity.holds(overlap, union) else None

    def _may_link(self, left: Node, right: Node) -> bool:
        if left is right:
            return True
        # Lower bounds on the set difference between any set in one box and any set in the other.
        left_only = int((left.lower - np.minimum(left.lower, right.upper)).sum())
        right_only = int((right.lower - np.minimum(right.lower, left.upper)).sum())
        overlap_bound = int(np.minimum(left.upper, right.upper).sum())
        overlap = min(
            overlap_bound, left.largest - left_only, right.largest - right_only
        )
        union = max(
            overlap + left_only + right_only, left.smallest + right.smallest - overlap
        )
        return self._similarity.holds(overlap, union)

    def _leaf_pairs(self, left: Node, right: Node) -> np.ndarray:
        left_members = left.members
        right_members = right.members
        minima = np.minimum(
            self._points[left_members, None], self._points[right_members]
        )
        overlap = minima.sum(axis=2, dtype=np.min_scalar_type(left.largest)).astype(
            np.int64
        )
        union = self._sizes[left_members, None] + self._sizes[right_members] - overlap
        rows, columns = np.nonzero(self._similarity.holds(overlap, union))
        pairs = np.column_stack([left_members[rows], right_members[columns]])
        return pairs[rows < columns] if left is right else pairs


def _count_vector(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    bucket_ids = (shingles >> np.uint64(32)).astype(np.int64) % n_buckets
    return np.bincount(bucket_ids, minlength=n_buckets).astype(np.uint32)
