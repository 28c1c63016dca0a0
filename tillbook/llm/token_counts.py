"""Count tokens in one pass without a shuffle. Python workers return only lengths, not tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.batches import (
    BATCH_BYTES,
    Columns,
    slice_by_bytes,
    byte_view,
    map_texts,
    segment_sums,
)
from tillbook.llm.texts import select_id_and_text
from tillbook.llm.tokenization import Encoder, load_encoder


def count_tokens(
    docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size (``n_bytes``) and token count (``n_tokens``).

    Texts are encoded in batches of about ``batch_bytes``. Longer texts are split across batches at
    boundaries that preserve tokenization, so counts do not depend on the batch size. Null and empty
    texts have zero bytes and zero tokens. Duplicate rows and null ids are kept.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer))

    def count_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        byte_lengths = np.diff(byte_view(texts)[1])
        if byte_lengths.max() > batch_bytes:
            return (
                doc_ids,
                byte_lengths,
                _count_tokens_chunked(encoder.value, texts, batch_bytes),
            )
        return doc_ids, byte_lengths, encoder.value.lengths(texts)

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_texts(select_id_and_text(docs), count_batch, schema, batch_bytes)


def _count_tokens_chunked(
    encoder: Encoder, texts: pa.Array, batch_bytes: int
) -> np.ndarray:
    chunks, chunk_offsets = encoder.boundaries.split(texts, spacing=batch_bytes // 4)
    token_counts = [
        encoder.lengths(chunks[rows]) for rows in slice_by_bytes(chunks, batch_bytes)
    ]
    return segment_sums(np.concatenate(token_counts), chunk_offsets)
