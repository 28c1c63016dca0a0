"""Run similarity search on arbitrarily large blocks by splitting them into bounded-size tiles.

A block's documents are hash-partitioned into pages of roughly equal byte size. A tile consists of
one or two pages; a task builds an R-tree over each page of a tile and joins the trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import Columns, map_partitions, iter_text_batches
from tillbook.llm.count_tree import CountTrees, Node
from tillbook.llm.shingles import SimilarityConfig
from tillbook.operators.joins import lookup

# Minimum document weight, which bounds the number of pairs in a tile of short documents.
_MIN_DOC_BYTES = 2048
_LINKS_PER_BATCH = 10_000


class TileEntry(NamedTuple):
    """A document in a tile. Documents with the same ``label`` are already known to be connected."""

    tile: list[int]
    page: int
    label: int
    shingles: np.ndarray


Link = tuple[int, int, float | None]
TileSearch = Callable[[list[TileEntry], SimilarityConfig], Iterator[Link]]


def document_weight(text_col: str) -> Column:
    """Return the weight used to size pages: the byte length, but at least ``_MIN_DOC_BYTES``."""
    return F.greatest(F.octet_length(text_col), F.lit(_MIN_DOC_BYTES)).cast("long")


def assign_pages(members: DataFrame, page_bytes: int) -> DataFrame:
    """Add each member's ``page`` and its block's page counts, ``pages`` and ``open_pages``.

    Expects the columns ``block``, ``doc_id``, ``weight``, ``centrality`` and ``is_open``. Only
    pairs with at least one open member need comparing, so open members get dedicated pages, which
    come first. The most central one goes on page 0, since it is the most likely to link the others.
    """

    def count_pages(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / page_bytes
        )

    open_pages = count_pages(F.col("is_open"))
    closed_pages = count_pages(~F.col("is_open"))
    block_stats = members.groupBy("block").agg(
        open_pages.alias("open_pages"),
        (open_pages + closed_pages).alias("pages"),
        F.max(F.struct("is_open", "centrality", "doc_id"))["doc_id"].alias("centre"),
    )
    page_expr = """CASE
        WHEN doc_id = centre THEN 0
        WHEN is_open THEN pmod(xxhash64(block, doc_id), open_pages)
        ELSE open_pages + pmod(xxhash64(block, doc_id), pages - open_pages)
    END"""
    members_to_search = lookup(
        members, block_stats.filter("open_pages > 0"), ["block"], "inner"
    )
    return members_to_search.withColumn("page", F.expr(page_expr))


def first_page_partners() -> Column:
    """Pair each page with itself and page 0, keeping the work linear in the block size."""
    return F.expr("if(page = 0, sequence(0L, pages - 1), array(0L, page))")


def open_page_partners() -> Column:
    """Pair each page with every open page for an exhaustive search."""
    return F.expr("sequence(0L, if(is_open, pages, open_pages) - 1)")


def search_tiles(
    pages: DataFrame,
    partner_pages: Column,
    texts: DataFrame,
    search_fn: TileSearch,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Run ``search_fn`` on every tile and return links as ``left``, ``right`` and ``jaccard``."""
    tile_assignments = pages.withColumn("partner", F.explode(partner_pages)).select(
        F.array(
            "block", F.least("page", "partner"), F.greatest("page", "partner")
        ).alias("tile"),
        "page",
        "label",
        "doc_id",
    )
    tiles = lookup(tile_assignments, texts, ["doc_id"], "inner").select(
        "tile", "page", "label", "text"
    )

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[TileEntry]:
        for *keys, batch_texts in iter_text_batches(batches):
            values = [column.to_pylist() for column in keys]
            yield from map(TileEntry, *values, similarity.shingle_sets(batch_texts))

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries_by_tile = groupby(iter_entries(batches), attrgetter("tile"))
        links = (
            link
            for _, tile in entries_by_tile
            for link in search_fn(list(tile), similarity)
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield list(zip(*link_batch))

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_partitions(
        sorted_tiles, find_links, "left long, right long, jaccard double"
    )


def all_links(tile: list[TileEntry], similarity: SimilarityConfig) -> Iterator[Link]:
    """Yield every similar pair in a tile, with the smaller label first."""
    trees, roots = _build_tile_index(tile, similarity)
    for pairs in trees.candidates(*roots, is_settled=lambda left, right: False):
        for i, j in pairs.tolist():
            labels = sorted({tile[i].label, tile[j].label})
            if len(labels) == 2 and (jaccard := trees.jaccard(i, j)):
                yield *labels, jaccard


def connecting_links(
    tile: list[TileEntry], similarity: SimilarityConfig
) -> Iterator[Link]:
    """Link each label to the smallest label in its connected component within the tile.

    Pairs and nodes that are already connected are skipped, so a cluster of near duplicates costs
    about one verification per member.
    """
    trees, roots = _build_tile_index(tile, similarity)
    labels = np.array([entry.label for entry in tile])
    components = labels.copy()

    def is_same_component(left: Node, right: Node) -> bool:
        member_components = components[np.concatenate([left.members, right.members])]
        return bool((member_components == member_components[0]).all())

    for pairs in trees.candidates(*roots, is_same_component):
        for i, j in pairs[components[pairs[:, 0]] != components[pairs[:, 1]]].tolist():
            if components[i] != components[j] and trees.jaccard(i, j):
                low, high = sorted((components[i], components[j]))
                components[components == high] = low
    label_pairs = set(zip(components.tolist(), labels.tolist()))
    return ((low, high, None) for low, high in label_pairs if low != high)


def _build_tile_index(
    tile: list[TileEntry], similarity: SimilarityConfig
) -> tuple[CountTrees, tuple[Node, Node]]:
    trees = CountTrees([entry.shingles for entry in tile], similarity)
    pages = np.array([entry.page for entry in tile])
    roots = [trees.tree(np.flatnonzero(pages == page)) for page in set(pages.tolist())]
    return trees, (roots[0], roots[-1])
