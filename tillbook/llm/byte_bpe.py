"""Vectorized byte-level BPE based on a rank table.

Pieces of similar length form the rows of a padded id matrix. Each step merges the leftmost
lowest-ranked pair in every row and shifts the remaining ids left; rows with no mergeable pair are
removed. The ids match tiktoken's for ordinary text. tiktoken does not encode any documents here; it
is queried once for the characters its Unicode version supports, so that pre-tokenization matches.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.llm.batches import (
    apply_batch_udf,
    byte_view,
    list_view,
    map_texts,
    strings_from_offsets,
)
from tillbook.llm.hashing import IntegerHashTable
from tillbook.llm.texts import select_id_and_text
from tillbook.llm.tokenization import Encoder, IdFormat, resolve_vocabulary_path

# The split pattern of the public 50k rank files: contractions, letters, digits, other, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in row length. Longer pieces use an equivalent heap-based merge.
WIDEST_MATRIX = 1024

_PADDING = _NO_MERGE = np.iinfo(np.int32).max
_NONCHARACTER = "\uffff"


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    form: IdFormat = IdFormat.LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids`` using a ``.tiktoken`` file, without a shuffle.

    Each match of ``pattern`` is encoded independently, and special tokens are treated as ordinary
    text. Null or empty text yields no tokens. Duplicate rows and null ids are preserved.
    """
    codec = docs.sparkSession.sparkContext.broadcast(ByteBpe.load(ranks_file, pattern))
    return map_texts(
        select_id_and_text(docs),
        lambda ids, texts: (ids, form.column(*codec.value.ids(texts))),
        f"doc_id long, token_ids {form.value}",
    )


def decode(token_ids: Column, ranks_file: str) -> Column:
    """Decode ids in either format to bytes. Null yields no bytes; an unknown id raises an error."""
    codec = SparkSession.active().sparkContext.broadcast(ByteBpe.load(ranks_file))
    return apply_batch_udf(lambda batch: codec.value.decode(batch), "binary", token_ids)


class ByteBpe(Encoder):
    """BPE codec for a ``.tiktoken`` file, with one Base64 token and its rank (its id) per line."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__(vocabulary)
        self._pattern = regex.compile(pattern)
        self._too_new = _find_unsupported_characters()

    @classmethod
    def load(cls, ranks_file: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        return cls(resolve_vocabulary_path(ranks_file).read_bytes(), pattern)

    @property
    def id_limit(self) -> int:
        return max(self._ranks.values()) + 1

    def encode_each(self, texts: list[str]) -> list[bytes]:
        matches = [[piece.encode() for piece in self._split(text)] for text in texts]
        ids = dict(
            self._encode_pieces({piece for pieces in matches for piece in pieces})
        )
        return [b"".join([ids[piece] for piece in pieces]) for pieces in matches]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        if pa.types.is_nested(token_ids.type):
            ids, id_offsets = list_view(token_ids)
        else:
            packed, offsets = byte_view(token_ids)
            ids, id_offsets = packed.view("<u4"), offsets // 4
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("An id is not in the table of ranks.")
        data, byte_offsets = byte_view(tokens)
        return strings_from_offsets(data, byte_offsets[id_offsets], pa.binary())

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        fields = self._vocabulary.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(token_by_rank.get, range(self.id_limit)), pa.large_binary())

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([value])] for value in range(256)], np.int32)

    @cached_property
    def _merges(self) -> IntegerHashTable:
        """Lookup table from each mergeable token pair to the rank of the merged token."""
        ranks = self._ranks
        merge_rules = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merge_rules, np.int32).reshape(-1, 3).T
        return IntegerHashTable(_pair_keys(left, right), merged, default=_NO_MERGE)

    def _split(self, text: str) -> list[str]:
        """Return the pattern's matches, treating characters unknown to tiktoken as unassigned."""
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join(
            _NONCHARACTER if char in self._too_new else char for char in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
        buckets = defaultdict(list)
        for piece in pieces:
            if piece in self._ranks:
                yield piece, array("i", [self._ranks[piece]]).tobytes()
            elif len(piece) > WIDEST_MATRIX:
                yield piece, array("i", _merge_by_heap(piece, self._ranks)).tobytes()
            else:
                buckets[len(piece).bit_length()].append(piece)
        for bucket in buckets.values():
            for row, ids in self._merge_rows(self._padded(bucket)):
                yield bucket[row], ids

    def _padded(self, pieces: list[bytes]) -> np.ndarray:
        """Build a matrix with one row of byte ids per piece, padded on both sides."""
        lengths = np.array([len(piece) for piece in pieces])
        columns = np.arange(lengths.max() + 2)
        matrix = np.full((len(pieces), len(columns)), _PADDING, np.int32)
        is_token = (columns > 0) & (columns <= lengths[:, None])
        matrix[is_token] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        return matrix

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield each row's original index and final ids once it has no merges left."""
        original_rows = np.arange(len(ids))
        ranks = self._merges[_pair_keys(ids[:, :-1], ids[:, 1:])]
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            active = merged != _NO_MERGE
            yield from zip(
                original_rows[~active].tolist(), _strip_padding(ids[~active])
            )

            original_rows = original_rows[active]
            merge_pos = merge_pos[active]
            merged = merged[active]
            ids = _drop_cells(ids[active], merge_pos)
            ranks = _drop_cells(ranks[active], merge_pos)
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._merges[
                _pair_keys(ids[rows, merge_pos - 1], merged)
            ]
            ranks[rows, merge_pos] = self._merges[
                _pair_keys(merged, ids[rows, merge_pos + 1])
            ]


@cache
def _find_unsupported_characters() -> frozenset[str]:
    """Return the characters that are assigned in the regex package but unassigned in tiktoken."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    # Without merges, the token ids are the raw bytes of the pattern's matches.
    ranks = {bytes([value]): value for value in range(256)}
    probe_encoding = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return frozenset(
        bytes(
            probe_encoding.encode_ordinary(regex.sub(r"\p{Cn}+", "", all_chars))
        ).decode()
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_cells(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Drop the cell at the given position in each row, leaving one fewer column."""
    is_before = np.arange(matrix.shape[1] - 1) < positions[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])


def _strip_padding(ids: np.ndarray) -> list[bytes]:
    is_token = ids != _PADDING
    data = ids[is_token].tobytes()
    ends = (4 * is_token.sum(axis=1).cumsum()).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one long piece in O(n log n), with the same merge order as the matrix method."""
    end_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if middle in start_by_end and middle in end_by_start:
            start = start_by_end[middle]
            end = end_by_start[middle]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for middle in range(1, len(piece)):
        push_candidate(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]
