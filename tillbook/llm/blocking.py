"""Assign documents to blocks so that every pair of similar documents shares at least one block.

A tree index over the whole corpus does not fit in one task, and in hundreds of dimensions bounding
boxes overlap too much to partition the work. Documents are therefore first grouped by blocking keys
that similar documents are guaranteed to share. A document with no shared key gets no block. Keys
with the same minimum ``doc_id`` are merged into one block with that id, so near-duplicates are
compared a few times rather than once per key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    list_view,
    lists_from_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tillbook.llm.shingles import SHARED_SIGNATURES, SimilarityConfig
from tillbook.operators.joins import (
    broadcast_if_small,
    lookup,
    semi_join,
    anti_join,
    union_by_name,
)
from tillbook.session import materialize

# Minimum occurrences in the sample for a signature to be treated as a hot key.
_SAMPLE_HITS = 8
_BUNDLE_BYTES = 4 << 20


def to_hash_list_array(hashes: list[np.ndarray]) -> pa.Array:
    """Convert arrays of unsigned hashes to a single ``array<long>`` column."""
    offsets = lengths_to_offsets([len(row_hashes) for row_hashes in hashes])
    return lists_from_offsets(np.concatenate(hashes).view(np.int64), offsets)


def select_docs_by_id(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return distinct rows with the given ids. Small id sets are broadcast to avoid a corpus shuffle."""
    ids_df = materialize(ids_df.select("doc_id").distinct())
    return docs_df.join(
        broadcast_if_small(ids_df, ids_df.count()), "doc_id", "left_semi"
    ).distinct()


def assign_blocks(
    docs_df: DataFrame,
    signatures_df: DataFrame,
    similarity: SimilarityConfig,
    hot_key_threshold: int,
) -> DataFrame:
    """Block documents by their ``signatures``, returning ``block``, ``doc_id`` and ``centrality``.

    A signature shared by more than roughly ``hot_key_threshold`` documents is a hot key, caused by
    boilerplate or a large near-duplicate cluster, and forms no block. Similar documents share several
    signatures, so a pair can only be missed if both have at least that many hot keys; such documents
    are also blocked by their rarest shingles. Hot keys are detected by sampling, which does not
    affect correctness.
    """
    keys_df = signatures_df.select("doc_id", F.explode("signatures").alias("key"))
    min_hits = min(_SAMPLE_HITS, hot_key_threshold)
    sample_counts_df = (
        keys_df.sample(min_hits / hot_key_threshold, seed=0).groupBy("key").count()
    )
    hot_keys_df = materialize(
        sample_counts_df.filter(F.col("count") >= min_hits).select("key")
    )
    hot_keys_df = broadcast_if_small(hot_keys_df, n_hot_keys := hot_keys_df.count())

    key_window = Window.partitionBy("key")
    assignments_df = anti_join(keys_df, hot_keys_df, ["key"]).select(
        "doc_id",
        F.min("doc_id").over(key_window).alias("block"),
        F.max("doc_id").over(key_window).alias("last"),
        F.lit(0).alias("centrality"),
    )
    if n_hot_keys:
        hot_key_counts_df = (
            semi_join(keys_df, hot_keys_df, ["key"]).groupBy("doc_id").count()
        )
        hot_key_docs_df = select_docs_by_id(
            docs_df, hot_key_counts_df.filter(F.col("count") >= SHARED_SIGNATURES)
        )
        assignments_df = union_by_name(
            [assignments_df, _block_by_prefix_filter(hot_key_docs_df, similarity)]
        )
    non_singleton_assignments = assignments_df.filter("block < last").groupBy(
        "block", "doc_id"
    )
    return non_singleton_assignments.agg(F.max("centrality").alias("centrality"))


def _block_by_prefix_filter(
    docs_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Block by prefix filtering, skipping frequent shingles that alone cannot meet the threshold.

    This excludes boilerplate unless it makes up nearly all of a document. Documents are hashed into
    bundles of a few megabytes. Each bundle emits one partial count and receives one global count per
    shingle, regardless of how many of its documents contain it.

    ``place`` is a shingle's rank in its document, most frequent first, and bounds the overlap of any
    pair for which it is the rarest shared shingle. If that bound is too low even against the smallest
    set containing the shingle, the document is excluded from that block. ``centrality`` is the global
    count of a document's rarest shingle, which is highest for the original in a near-duplicate cluster.
    """

    def count_shingles(bundle_docs: pa.Table) -> pa.Table:
        shingle_sets = similarity.shingle_sets(bundle_docs["text"].combine_chunks())
        keys, counts = np.unique(
            np.concatenate(shingle_sets).view(np.int64), return_counts=True
        )
        bundle_ids = pa.repeat(bundle_docs["bundle"][0], len(keys))
        return pa.table({"bundle": bundle_ids, "key": keys, "count": counts})

    def select_prefix_shingles(
        bundle_docs: pa.Table, shared_shingles: pa.Table
    ) -> pa.Table:
        shingle_sets = to_hash_list_array(
            similarity.shingle_sets(bundle_docs["text"].combine_chunks())
        )
        keys, offsets = list_view(shingle_sets)
        match_indices = pc.index_in(keys, shared_shingles["key"].combine_chunks())
        doc_freqs = shared_shingles["total"].take(match_indices).fill_null(1).to_numpy()
        doc_indices = offsets_to_row_indices(offsets)
        frequency_order = np.lexsort((keys, -doc_freqs, doc_indices))
        ranks = np.arange(len(keys)) - offsets[doc_indices] + 1
        set_sizes = np.diff(offsets)[doc_indices]
        doc_freqs = doc_freqs[frequency_order]
        columns = {
            "doc_id": bundle_docs["doc_id"].take(doc_indices),
            "key": keys[frequency_order],
            "place": ranks,
            "size": set_sizes,
            "centrality": doc_freqs[offsets[doc_indices + 1] - 1],
        }
        return pa.table(columns).filter(
            similarity.holds(ranks, set_sizes) & (doc_freqs > 1)
        )

    docs_df = materialize(docs_df)
    n_bundles = (
        docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BUNDLE_BYTES + 1
    docs_by_bundle = docs_df.withColumn(
        "bundle", F.pmod(F.xxhash64("doc_id"), n_bundles)
    ).groupBy("bundle")
    partial_counts_df = materialize(
        docs_by_bundle.applyInArrow(count_shingles, "bundle long, key long, count long")
    )
    doc_freqs_df = (
        partial_counts_df.groupBy("key")
        .agg(F.sum("count").alias("total"))
        .filter("total > 1")
    )
    freqs_by_bundle = lookup(
        partial_counts_df.drop("count"), doc_freqs_df, ["key"], "inner"
    ).groupBy("bundle")
    schema = "doc_id long, key long, place long, size long, centrality long"
    prefixes_df = materialize(
        docs_by_bundle.cogroup(freqs_by_bundle).applyInArrow(
            select_prefix_shingles, schema
        )
    )
    key_stats_df = prefixes_df.groupBy("key").agg(
        F.min("doc_id").alias("block"),
        F.max("doc_id").alias("last"),
        F.min("size").alias("least"),
    )
    can_meet_threshold = similarity.holds(
        F.col("place"), F.expr("size + least - place")
    )
    return lookup(prefixes_df, key_stats_df, ["key"], "inner").filter(
        can_meet_threshold
    )
