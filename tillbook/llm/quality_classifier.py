"""Score text quality with a weighted k-nearest-neighbours classifier.

Labelled texts are embedded with latent semantic analysis and broadcast. Each text in the corpus is
then compared with all of them in blocks, without a shuffle or an approximate index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Columns,
    apply_batch_udf,
    list_view,
    lists_from_offsets,
    map_texts,
)
from tillbook.llm.term_vectors import NUM_TERMS, compute_term_vectors
from tillbook.llm.texts import select_id_and_text, whole_text
from tillbook.operators.joins import semi_join

_BLOCK_ROWS = 64
# Cosine similarities within this tolerance are tied. It is well above floating-point error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model: the projection from terms to latent space and the labelled unit embeddings."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4096,
        dimensions: int = 48,
        neighbours: int = 7,
    ) -> QualityClassifier:
        """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``.

        At most ``max_examples`` are sampled by id hash, which bounds the data collected and
        broadcast. Null labels and labels with no matching document are ignored, and multiple labels
        for one id are averaged. If several texts share an id, the last in sort order is used.
        """
        examples = (
            _build_training_examples(docs, labels, max_examples)
            .toArrow()
            .sort_by("doc_id")
        )
        term_vectors = list_view(examples["terms"].combine_chunks())[0].reshape(
            -1, NUM_TERMS
        )
        has_words = term_vectors.any(axis=1)
        term_vectors = term_vectors[has_words]
        blocks = np.array_split(term_vectors, len(term_vectors) // 512 + 1)
        projection = _compute_latent_axes(blocks, dimensions)
        embeddings = np.vstack([block @ projection for block in blocks])
        quality = examples["quality"].to_numpy()[has_words]
        return cls(projection, _normalize_rows(embeddings), quality, neighbours)

    def score(self, text: Column | str = "text") -> Column:
        """Return the similarity-weighted mean label of a text's nearest neighbours, from 0 to 1.

        All examples tied with the k-th neighbour are included. Texts that are null or have no words
        score 0. If the model has no examples, every text with words scores 1.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        return apply_batch_udf(
            lambda texts: model.value.score_batch(texts), "double", whole_text(text)
        )

    def score_batch(self, texts: pa.Array) -> pa.Array:
        term_vectors = compute_term_vectors(texts)
        scores = term_vectors.any(axis=1).astype(np.float64)
        if len(self.labels):
            embeddings = _normalize_rows(term_vectors @ self.projection)
            for start in range(0, len(texts), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                scores[block] *= self._vote(embeddings[block] @ self.examples.T)
        return pa.array(scores.round(6))

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
        row_idx, neighbour_idx = np.nonzero(similarities >= kth_similarity - _EPSILON)
        # Weight by inverse squared distance so one close neighbour outweighs a few distant ones.
        weights = 1 / (1.01 - similarities[row_idx, neighbour_idx])
        return np.bincount(row_idx, weights * self.labels[neighbour_idx]) / np.bincount(
            row_idx, weights
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts_df = select_id_and_text(docs)
    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    sampled_labels = (
        semi_join(mean_labels, texts_df, ["doc_id"])
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    grouped_texts = texts_df.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "quality"
    )

    def vectorize_batch(
        doc_ids: pa.Array, quality: pa.Array, texts: pa.Array
    ) -> Columns:
        term_vectors = compute_term_vectors(texts).astype(np.float32)
        return (
            doc_ids,
            quality,
            lists_from_offsets(
                term_vectors.ravel(), NUM_TERMS * np.arange(len(term_vectors) + 1)
            ),
        )

    schema = "doc_id long, quality double, terms array<float>"
    return map_texts(
        grouped_texts.agg(F.max("text").alias("text")), vectorize_batch, schema
    )


def _compute_latent_axes(blocks: list[np.ndarray], dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the document-term matrix, as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block.astype(np.float64) for block in blocks)
    )
    return np.ascontiguousarray(
        eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
