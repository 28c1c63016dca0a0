"""Tests that the Jaccard join matches a brute-force comparison regardless of partitioning."""

import re
import string
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tillbook.llm import jobs
from tillbook.llm.count_tree import CountTrees
from tillbook.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from tillbook.llm.jaccard_join import JaccardJoin
from tillbook.llm.shingles import SHARED_SIGNATURES, SimilarityConfig
from tillbook.llm.tiles import TileEntry, all_links, connecting_links, search_tiles

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_near_duplicates(seed, num_texts, num_words):
    """Generate texts by lightly editing earlier ones, so many pairs have borderline similarity."""
    rng = Random(seed)
    variants = [generate_text(seed, num_words).split()]
    while len(variants) < num_texts:
        edited = list(rng.choice(variants))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randint(0, 2)] = [f"w{rng.randrange(999)}"]
        variants.append(edited)
    return [" ".join(variant) for variant in variants]


def generate_corpus():
    boilerplate = generate_text(99, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE\ttwo",
        "É",
        "é",
        *generate_near_duplicates(1, 110, 70),
        *generate_near_duplicates(2, 8, 400),
    ]
    texts += [
        text
        for seed in range(3, 25)
        for text in generate_near_duplicates(seed, 4, 3 * seed)
    ]
    texts += [f"{boilerplate} {generate_text(100 + size, size)}" for size in range(40)]
    return list(zip(Random(0).sample(range(-50, 900), len(texts)), texts))


def reference_shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(sets, threshold):
    return [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in combinations(sorted(filter(sets.get, sets)), 2)
        if len(sets[left] & sets[right])
        >= Fraction(str(threshold)) * len(sets[left] | sets[right])
    ]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right, _ in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("width", "threshold", "division"),
    [
        (3, 0.9, {}),
        (5, 0.8, {"crowd": 4, "page_bytes": 12_000}),
        (3, 0.9, {"page_bytes": 9000}),
    ],
    ids=["whole blocks", "crowded", "small pages"],
)
def test_groups_and_pairs_match_brute_force(spark, width, threshold, division):
    sets = {
        doc_id: reference_shingles(text, width) for doc_id, text in generate_corpus()
    }
    edges = reference_similar_pairs(sets, threshold)
    component_ids = reference_components(sets, edges)
    canonical_ids = reference_components(sets, reference_similar_pairs(sets, 1))
    join = JaccardJoin(
        create_documents_df(spark, generate_corpus()), width, threshold, **division
    )
    expected = [
        (key, len(sets[key]), component_ids[key], canonical_ids[key]) for key in sets
    ]
    assert_same_rows(join.groups(), expected)
    canonical_edges = [
        edge for edge in edges if all(canonical_ids[node] == node for node in edge[:2])
    ]
    assert_same_rows(join.pairs(), canonical_edges)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1])
def test_sets_at_the_threshold_share_enough_signatures(threshold):
    config = SimilarityConfig.of(1, threshold)
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 300), *range(1, 300)]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        num_differences = int(union_size * (1 - Fraction(str(threshold))))
        num_left_only = rng.choice([0, num_differences // 2, num_differences])
        left, right = (
            hashes[: union_size - num_differences + num_left_only],
            hashes[num_left_only:],
        )
        signatures = [set(config.signatures(np.sort(side))) for side in (left, right)]
        assert len(signatures[0] & signatures[1]) >= SHARED_SIGNATURES


def test_count_tree_prunes_candidates_without_false_negatives():
    texts = [
        text
        for seed in range(8)
        for text in generate_near_duplicates(seed, 60, 40 + 9 * seed)
    ]
    config = SimilarityConfig.of(3, 0.8)
    sets = config.shingle_sets(pa.array(texts))
    tile = [TileEntry([0], 0, doc_id, shingles) for doc_id, shingles in enumerate(sets)]
    expected = reference_similar_pairs(
        dict(enumerate(reference_shingles(text, 3) for text in texts)), 0.8
    )
    assert_same_rows(list(all_links(tile, config)), expected)

    trees = CountTrees(sets, config)
    root = trees.tree(np.arange(len(sets)))
    leaf_pairs = list(trees.candidates(root, root, lambda left, right: False))
    num_leaves = sum(len(child.children) for child in root.children)
    assert len(leaf_pairs) < num_leaves * (num_leaves + 1) / 2 * 0.7
    assert sum(map(len, leaf_pairs)) < 3 * len(expected)


def test_near_duplicate_cluster_needs_one_verification_per_duplicate(monkeypatch):
    config = SimilarityConfig.of(5, 0.8)
    calls = []
    original_jaccard = CountTrees.jaccard
    monkeypatch.setattr(
        CountTrees, "jaccard", lambda *args: calls.append(1) or original_jaccard(*args)
    )
    sets = config.shingle_sets(
        pa.array([f"{generate_text(1)} {i}" for i in range(1000)])
    )
    tile = [TileEntry([0], 0, doc_id, shingles) for doc_id, shingles in enumerate(sets)]
    assert sorted(connecting_links(tile, config)) == [
        (0, n, None) for n in range(1, 1000)
    ]
    assert len(calls) == 999


@pytest.mark.parametrize("edits", [3, 4], ids=["alike the original", "just too far"])
def test_many_variants_of_one_document_avoid_all_pairs_comparison(
    spark, monkeypatch, edits
):
    def generate_variant(seed):
        words = generate_text(1, 150).split()
        for pos in Random(seed).sample(range(5, 145, 5), edits):
            words[pos] = f"w{seed}"
        return " ".join(words)

    def search_tiles_spy(pages, partners, *args):
        assignment_counts.append(pages.select(F.explode(partners)).count())
        return search_tiles(pages, partners, *args)

    assignment_counts = []
    monkeypatch.setattr("tillbook.llm.tiles.search_tiles", search_tiles_spy)
    docs = create_documents_df(
        spark,
        [
            (500, generate_text(1, 150)),
            *[(n, generate_variant(n)) for n in range(1, 1200, 2)],
        ],
    )
    groups = JaccardJoin(docs, crowd=2, page_bytes=30_000).groups()
    assert groups.select("component_id").distinct().count() == (
        1 if edits == 3 else 601
    )
    assert assignment_counts[0] < 601 * 20 and not any(assignment_counts[1:])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 30_000)
    short_text = generate_text(2)
    retained_rows = [
        (1, long_text),
        (3, short_text),
        (5, None),
        (6, None),
        (7, " "),
        (None, long_text),
        (None, long_text),
    ]
    duplicate_rows = [
        (1, long_text),
        (2, long_text + " more"),
        (4, short_text.upper()),
        (4, generate_text(3)),
        (8, generate_text(3)),
    ]
    join = JaccardJoin(create_documents_df(spark, retained_rows + duplicate_rows))
    assert_same_rows(join.survivors(), create_documents_df(spark, retained_rows))


def test_empty_table_has_no_groups(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.groups().collect() == join.pairs().collect() == []


def test_groups_match_sql_definition(spark, medium_sample):
    groups = jobs.near_duplicate_groups(spark, medium_sample)
    assert_matches_sql(groups, NEAR_DUPLICATE_GROUPS_SQL, medium_sample)
