"""Exact self-join of a corpus on the Jaccard similarity of word shingles.

1. One pass computes each document's shingle set digest and signatures. Equal sets are deduplicated.
2. The rest are assigned to blocks so every similar pair shares one (:mod:`tillbook.llm.blocking`).
3. Blocks are split into tiles of bounded size (:mod:`tillbook.llm.tiles`).
4. Count-vector R-trees find and verify each tile's candidates (:mod:`tillbook.llm.count_tree`).

No step drops a true match. Shingles are compared by 64-bit hashes, so the probability of a
collision between two texts of a thousand words is about 1e-13.

Words are split on ASCII whitespace, with A to Z lowercased. Null texts, texts without words and
rows with a null id never match. Rows that share an id are treated as one document with the union
of their matches.
"""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm import tiles
from tillbook.llm.batches import Columns, map_texts
from tillbook.llm.blocking import to_hash_list_array, assign_blocks, select_docs_by_id
from tillbook.llm.shingles import SimilarityConfig
from tillbook.llm.texts import select_id_and_text
from tillbook.operators.components import find_component_roots
from tillbook.operators.joins import broadcast_if_small, lookup, anti_join
from tillbook.session import materialize


class JaccardJoin:
    """Finds document pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``crowd`` and ``page_bytes`` only control how the work is partitioned, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        crowd: int = 256,
        page_bytes: int = 4 << 20,
    ):
        self._docs = docs
        self._rows = select_id_and_text(docs)
        self._similarity = SimilarityConfig.of(shingle_words, threshold)
        self._crowd, self._page_bytes = crowd, page_bytes

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (min id with the same set)."""
        return lookup(self._sketches, self._copies, ["doc_id", "digest"]).select(
            "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of :meth:`classes` as ``left`` < ``right``, with ``jaccard``.

        A cluster of n near duplicates has up to n * n / 2 pairs; :meth:`groups` avoids listing them.
        """
        pages = tiles.assign_pages(self._members, self._page_bytes)
        return self._search(
            pages, tiles.open_page_partners(), tiles.all_links
        ).distinct()

    def groups(self) -> DataFrame:
        """Return :meth:`classes` plus ``component_id``, the smallest id in the connected component.

        The first pass searches small blocks exhaustively. In a large block it joins each page only
        with itself and the first page, which connects most of a near-duplicate cluster. The second
        pass compares the documents outside the block's main component with all the others.
        """
        pages = materialize(tiles.assign_pages(self._members, self._page_bytes))
        edges = self._search(pages, tiles.first_page_partners(), tiles.connecting_links)
        duplicate_edges = self._copies.select("class_id", "doc_id")
        roots = find_component_roots(
            edges.select("left", "right").union(duplicate_edges)
        )
        groups = _relabel_components(
            self.classes().withColumn("label", F.col("doc_id")), roots
        )

        large_block_members = pages.filter("pages > 2").select(*self._members.columns)
        if not large_block_members.isEmpty():
            members = _flag_outside_main_component(
                materialize(_relabel_components(large_block_members, roots))
            )
            pages = tiles.assign_pages(materialize(members), self._page_bytes)
            edges = self._search(
                pages, tiles.open_page_partners(), tiles.connecting_links
            )
            groups = _relabel_components(
                groups, find_component_roots(edges.select("left", "right"))
            )
        return groups.selectExpr(
            "doc_id", "n_shingles", "label AS component_id", "class_id"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the corpus, keeping the full row with the smallest id in each group.

        Ties on that id go to the row whose JSON sorts first. Rows with a null id are all kept. The
        corpus is shuffled only if many documents are dropped.
        """
        id_counts = (
            self.groups()
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", "component_id")
            .count()
        )
        affected_ids = materialize(
            id_counts.filter("doc_id <> component_id OR count > 1")
        )
        ids = broadcast_if_small(affected_ids, affected_ids.count())
        docs = self._docs
        unaffected_docs = docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
        if affected_ids.filter("doc_id = component_id").isEmpty():
            return unaffected_docs
        is_canonical = (docs["doc_id"] == ids["doc_id"]) & (
            ids["doc_id"] == ids["component_id"]
        )
        tied_rows = docs.join(ids, is_canonical, "left_semi").select(
            "doc_id", F.struct("*").alias("row")
        )
        first_rows = tied_rows.groupBy("doc_id").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        return unaffected_docs.union(first_rows.select("row.*"))

    @cached_property
    def _sketches(self) -> DataFrame:
        similarity = self._similarity

        def compute_sketches(ids: pa.Array, texts: pa.Array) -> Columns:
            sets = similarity.shingle_sets(texts)
            signatures = to_hash_list_array(
                [similarity.signatures(shingles) for shingles in sets]
            )
            return (
                ids,
                list(map(len, sets)),
                list(map(xxh3_128_digest, sets)),
                signatures,
            )

        schema = "doc_id long, n_shingles long, digest binary, signatures array<long>"
        return materialize(map_texts(self._rows, compute_sketches, schema))

    @property
    def _linkable(self) -> DataFrame:
        return self._sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    @cached_property
    def _copies(self) -> DataFrame:
        """The ``doc_id``, ``digest`` and ``class_id`` of sets that duplicate a smaller id's set."""
        digests = self._linkable.select("doc_id", "digest")
        classes = digests.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"), F.max("doc_id").alias("last")
        )
        shared_digests = classes.filter("class_id < last").drop("last")
        duplicates = lookup(digests, shared_digests, ["digest"], "inner").filter(
            "doc_id > class_id"
        )
        return materialize(duplicates.distinct())

    @cached_property
    def _blocks(self) -> DataFrame:
        duplicates = broadcast_if_small(self._copies, self._copies.count())
        representatives = anti_join(self._linkable, duplicates, ["doc_id", "digest"])
        return materialize(
            assign_blocks(self._rows, representatives, self._similarity, self._crowd)
        )

    @cached_property
    def _texts(self) -> DataFrame:
        """Documents assigned to a block. Tiles use texts, which are smaller than shingle sets."""
        texts = select_docs_by_id(self._rows, self._blocks).filter(
            F.col("text").rlike(r"\S")
        )
        return materialize(texts.withColumn("weight", tiles.document_weight("text")))

    @property
    def _members(self) -> DataFrame:
        """Initial block members, each with ``is_open`` set and its own id as component label."""
        weights = self._texts.groupBy("doc_id").agg(F.sum("weight").alias("weight"))
        members = lookup(self._blocks, weights, ["doc_id"], "inner")
        return members.withColumns({"label": F.col("doc_id"), "is_open": F.lit(True)})

    def _search(
        self, pages: DataFrame, partners: Column, search_fn: tiles.TileSearch
    ) -> DataFrame:
        texts = self._texts.drop("weight")
        return tiles.search_tiles(pages, partners, texts, search_fn, self._similarity)


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.toDF("label", "root"), ["label"])
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")


def _flag_outside_main_component(members: DataFrame) -> DataFrame:
    """Set ``is_open`` for members whose label is not the most frequent one in their block."""
    label_counts = members.groupBy("block", "label").count()
    main_labels = label_counts.groupBy("block").agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )
    flagged = lookup(members, main_labels, ["block"]).withColumn(
        "is_open", F.expr("label <> main")
    )
    return flagged.drop("main")
