"""Batch encoders that wrap public tokenizers with a per-word cache.

The vocabulary file is read once on the driver and broadcast, so executors need no local copy.
No BOS or EOS token is added, nothing is truncated or padded, and special tokens inside a text
follow the default behaviour of the underlying tokenizer library.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from array import array
from enum import Enum
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.batches import (
    byte_view,
    lists_from_offsets,
    strings_from_offsets,
    segment_sums,
)
from tillbook.llm.boundaries import SplitBoundaries, find_safe_boundaries
from tillbook.llm.word_memo import WordCache

_WORDS_PER_CALL = 256


def resolve_vocabulary_path(name: str) -> Path:
    """Return the path of a vocabulary file, resolving bare file names against TOKENIZER_DIR."""
    return Path(name) if os.sep in name else Path(os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Encodes batches of texts by splitting them into words and encoding only uncached words."""

    def __init__(self, vocabulary: bytes):
        self._vocabulary = vocabulary

    @property
    @abstractmethod
    def id_limit(self) -> int:
        """The largest token id plus one."""

    @abstractmethod
    def encode_each(self, texts: list[str]) -> list[bytes]:
        """Encode each text independently, returning token ids as packed 32-bit integers."""

    @cached_property
    def boundaries(self) -> SplitBoundaries:
        return find_safe_boundaries(self.encode_each, self._added_tokens())

    def ids(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, ending each text with ``end_id`` if given."""
        packed, word_indices, word_offsets = self._encode_words(texts)
        data, byte_offsets = byte_view(packed.take(word_indices))
        ids = data.view(np.int32)
        offsets = byte_offsets[word_offsets] // 4
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without concatenating the token ids."""
        packed, word_indices, word_offsets = self._encode_words(texts)
        return segment_sums(
            np.diff(byte_view(packed)[1])[word_indices] // 4, word_offsets
        )

    def _added_tokens(self) -> list[str]:
        """Return the added tokens, which match anywhere in a text and must never be split."""
        return []

    def _encode_new(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        return pa.array(self.encode_each(texts) if texts else [], pa.binary())

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    def _encode_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return token ids per distinct word, dictionary indices and per-text word offsets."""
        parts, word_offsets = self.boundaries.split(texts)
        words = parts.dictionary_encode()
        packed = self._memo.ids_of(words.dictionary, self._encode_new)
        return packed, words.indices.to_numpy(), word_offsets


class JsonEncoder(Encoder):
    """Encoder backed by a Hugging Face tokenizers ``.json`` file."""

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def id_limit(self) -> int:
        return max(self._library.get_vocab().values()) + 1

    def encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def _added_tokens(self) -> list[str]:
        return [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """Mask of end-of-word token ids, or None if words are not guaranteed to end in one."""
        suffix = getattr(self._library.model, "end_of_word_suffix", None)
        vocab = self._library.get_vocab() if suffix else {}
        if not all(f"{byte}{suffix}" in vocab for byte in ByteLevel.alphabet()):
            return None
        return np.isin(
            range(self.id_limit),
            [vocab[token] for token in vocab if token.endswith(suffix)],
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, concatenating alphabetic ones into chunks to halve the cost.

        Falls back to per-word encoding unless the result can be split at end-of-word tokens.
        """
        separators = self.boundaries.separators.decode()
        if self._ends_word is None or not separators:
            return super()._encode_new(words)
        is_alpha = pc.match_substring_regex(words, rf"^[{separators}]\p{{L}}+$")
        data, offsets = byte_view(words.filter(is_alpha))
        chunks = strings_from_offsets(
            data, np.append(offsets[::_WORDS_PER_CALL], len(data)), pa.string()
        )
        packed, _ = byte_view(super()._encode_new(chunks))
        token_offsets = np.append(
            0, np.flatnonzero(self._ends_word[packed.view(np.int32)]) + 1
        )
        if len(token_offsets) != len(offsets):
            return super()._encode_new(words)
        alpha_ids = strings_from_offsets(packed, 4 * token_offsets, pa.binary())
        ids = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()), is_alpha, alpha_ids
        )
        is_non_alpha = pc.invert(is_alpha)
        return pc.replace_with_mask(
            ids, is_non_alpha, super()._encode_new(words.filter(is_non_alpha))
        )


class SentencePieceEncoder(Encoder):
    """Encoder backed by a SentencePiece ``.model`` file."""

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._vocabulary)

    @property
    def id_limit(self) -> int:
        return self._library.vocab_size()

    def encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            array("i", ids).tobytes()
            for ids in self._library.encode(texts, num_threads=1)
        ]


def load_encoder(tokenizer: str) -> Encoder:
    """Load the encoder for a ``.json`` or ``.model`` tokenizer file."""
    path = resolve_vocabulary_path(tokenizer)
    encoder_classes = {".json": JsonEncoder, ".model": SentencePieceEncoder}
    if path.suffix not in encoder_classes:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
    return encoder_classes[path.suffix](path.read_bytes())


class IdFormat(Enum):
    """Storage format of a token id column. The enum value is the Spark SQL type."""

    LIST = "array<int>"
    # Little-endian unsigned 32-bit integers, the layout that checksums and data loaders expect.
    BYTES = "binary"

    def column(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build an Arrow array with one value per slice of ``ids`` between consecutive offsets."""
        if self is IdFormat.LIST:
            return lists_from_offsets(ids.astype(np.int32, copy=False), offsets)
        return strings_from_offsets(
            ids.astype("<u4").view(np.uint8), 4 * offsets, pa.binary()
        )
