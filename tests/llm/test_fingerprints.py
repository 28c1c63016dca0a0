"""Tests for Merkle tree fingerprints: root hash uniqueness, diff spans and similarity."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
)
from tillbook.llm.fingerprints import (
    build_tree,
    compare,
    compare_trees,
    compare_versions,
    fingerprint,
    merkle_tree,
)

LINES = [f"Zeile {i}: {generate_text(i, 8)} 🙂\n" for i in range(200)]


def extract_spans(text, spans):
    return [text[span["start"] : span["start"] + span["length"]] for span in spans]


def test_short_texts_have_unique_root_hashes():
    texts = [
        "".join(chars) for size in range(7) for chars in product("a \n", repeat=size)
    ]
    assert len({build_tree(text)["root"] for text in texts}) == len(texts)


def test_diff_locates_edits_and_most_sections_are_unchanged():
    lines = ["new start\n", *LINES[:90], "changed\n", *LINES[92:150], *LINES[151:]]
    before, after = "".join(LINES), "".join(lines)
    old_tree = build_tree(before)
    new_tree = build_tree(after)
    diff = compare_trees(old_tree, new_tree)
    assert extract_spans(before, diff["removed"]) == [LINES[90] + LINES[91], LINES[150]]
    assert extract_spans(after, diff["added"]) == ["new start\n", "changed\n"]
    assert diff["likeness"] == pytest.approx(0.99, abs=0.005)
    changed = [
        section
        for section in new_tree["sections"]
        if section not in old_tree["sections"]
    ]
    assert len(changed) <= 5 < len(new_tree["sections"]) / 3


def test_diff_narrows_edit_in_long_line_to_one_sentence():
    sentences = [generate_text(seed, 12) for seed in range(100)]
    before = " ".join(sentences)
    after = before.replace(sentences[60], f"Inserted {sentences[60]}")
    diff = compare_trees(build_tree(before), build_tree(after))
    [removed], [added] = extract_spans(before, diff["removed"]), extract_spans(
        after, diff["added"]
    )
    assert f"{sentences[60]} ".startswith(removed) and added == f"Inserted {removed}"


@pytest.mark.parametrize("separator", ["", " ", "。"])
def test_replacing_half_of_a_line_halves_similarity(separator):
    def build_line_tree(*numbers):
        return build_tree(separator.join(map(str, numbers)))

    original = build_line_tree(*range(1000, 2000))
    diff = compare_trees(
        original, build_line_tree(*range(1000, 1500), *range(7000, 7500))
    )
    assert diff["likeness"] == pytest.approx(0.5, abs=0.02)
    assert compare_trees(original, build_line_tree(*range(7000, 8000)))["likeness"] == 0


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("aé🙂 .。\r\n"), st.integers(1, 400)), min_size=1
    )
)
def test_phrases_cover_every_code_point(runs):
    text = "".join(character * count for character, count in runs)
    diff = compare_trees(build_tree(text), build_tree(""))
    assert diff == {
        "likeness": 0,
        "removed": [{"start": 0, "length": len(text)}],
        "added": [],
    }


@settings(deadline=None, derandomize=True)
@given(st.text("ab\n"), st.text("ab\n"))
def test_similarity_is_symmetric_and_bounded(left, right):
    forward = compare_trees(build_tree(left), build_tree(right))
    reverse = compare_trees(build_tree(right), build_tree(left))
    assert 0 <= forward["likeness"] == reverse["likeness"] <= 1
    assert (forward["removed"], forward["added"]) == (
        reverse["added"],
        reverse["removed"],
    )


def test_compare_versions_matches_tree_comparison(spark):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    versions = (F.col("text"), F.substring("text", 1, 300), F.lit(None).cast("string"))
    tree = merkle_tree("text")
    other_trees = map(merkle_tree, versions)
    expected_col = F.array(
        *[F.struct(other["root"], compare(tree, other)) for other in other_trees]
    )
    result_df = docs.select(
        compare_versions("text", *versions), F.struct(tree["root"], expected_col)
    )
    assert [actual == expected for actual, expected in result_df.collect()] == [
        True
    ] * len(EDGE_CASE_DOCUMENTS)


def test_fingerprint_handles_edge_case_documents(spark):
    trees = fingerprint(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    tree = F.col("tree")
    other_trees = (tree, merkle_tree(F.lit("")), F.when(F.lit(False), tree))
    actual = trees.select(
        "doc_id", "fingerprint", *[compare(tree, o)["likeness"] for o in other_trees]
    )
    expected = [
        (doc_id, build_tree(text or "")["root"], 1.0, float(not text), None)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(actual, expected)
    assert fingerprint(create_documents_df(spark, [])).collect() == []
