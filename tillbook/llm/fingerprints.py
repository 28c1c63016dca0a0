"""Merkle trees over a text's sections and paragraphs.

Equal roots mean equal texts. If the roots differ, only the differing sections are traversed, and
their unmatched paragraphs contain the edits. The comparison does not need the original texts.

A paragraph is a line with its trailing newlines. A section ends at a blank line, and also after
roughly every eighth paragraph, chosen by its digest (content-defined chunking), so that an
insertion does not shift later boundaries. Each paragraph also stores checksums of its phrases to
locate an edit within a long line.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tillbook.llm.batches import apply_row_udf
from tillbook.llm.texts import whole_text

TREE_TYPE = """struct<
    root: string,
    sections: array<struct<
        digest: binary,
        length: long,
        paragraphs: array<struct<digest: binary, length: long, phrases: binary>>
    >>
>"""
COMPARISON_TYPE = """struct<
    likeness: double,
    removed: array<struct<start: long, length: long>>,
    added: array<struct<start: long, length: long>>
>"""
VERSIONS_TYPE = f"""struct<
    root: string, versions: array<struct<root: string, changes: {COMPARISON_TYPE}>>
>"""

PARAGRAPHS_PER_SECTION = 8

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*|\n+")
# A phrase ends at the end of a sentence, or after the word that takes it past 32 code points.
_SENTENCE_TERMINATORS = ".!?。！？"
_PHRASE_PATTERN = re.compile(
    rf"(?!\Z)[^{_SENTENCE_TERMINATORS}]{{,32}}[^\s{_SENTENCE_TERMINATORS}]{{,32}}[\s{_SENTENCE_TERMINATORS}]{{,32}}"
)
# Each phrase is stored as seven checksum bytes followed by its length.
_PHRASE_STRUCT = struct.Struct("7sB")

# A section, paragraph or phrase, paired with its start offset in the text in code points.
_PositionedNode = tuple[int, dict]


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``tree`` and root hash as ``fingerprint``, without a shuffle.

    Null and empty texts both get the root of a tree with no sections. Duplicate rows and null ids
    are preserved.
    """
    trees = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.withColumn("fingerprint", F.col("tree.root"))


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text, as ``TREE_TYPE``. Lengths are in code points."""
    return apply_row_udf(build_tree, TREE_TYPE, whole_text(text))


def compare(before: Column, after: Column) -> Column:
    """Return the diff of two trees as ``COMPARISON_TYPE``, or null if either tree is null.

    ``removed`` holds spans of the first text and ``added`` spans of the second, in zero-based code
    points. ``likeness`` is the fraction of both texts outside these spans, or 1 for two empty
    texts. Moving a paragraph or phrase does not count as an edit.
    """
    return apply_row_udf(compare_trees, COMPARISON_TYPE, before, after)


def compare_versions(text: Column | str, *versions: Column | str) -> Column:
    """Return a text's root and each version's root and ``changes`` from it, as ``VERSIONS_TYPE``.

    Equivalent to :func:`compare` on the texts' trees, but the trees never leave the Python worker.
    A null text or version is treated as empty.
    """

    def compare_row(*texts: str) -> dict:
        base_tree, *version_trees = map(build_tree, texts)
        diffs = [
            {"root": tree["root"], "changes": compare_trees(base_tree, tree)}
            for tree in version_trees
        ]
        return {"root": base_tree["root"], "versions": diffs}

    return apply_row_udf(
        compare_row, VERSIONS_TYPE, *map(whole_text, (text, *versions))
    )


def build_tree(text: str) -> dict:
    sections, paragraphs = [], []
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        digest = _digest(b"paragraph", paragraph.rstrip("\n").encode())
        phrases = b"".join(map(_pack_phrase, _PHRASE_PATTERN.findall(paragraph)))
        paragraphs.append(
            {"digest": digest, "length": len(paragraph), "phrases": phrases}
        )
        if paragraph.endswith("\n\n") or digest[0] % PARAGRAPHS_PER_SECTION == 0:
            sections.append(_build_section(paragraphs))
            paragraphs = []
    if paragraphs:
        sections.append(_build_section(paragraphs))
    return {"root": _digest_nodes(b"document", sections).hex(), "sections": sections}


def compare_trees(before: dict | None, after: dict | None) -> dict | None:
    if before is None or after is None:
        return None
    if before["root"] == after["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    sides = [(0, before)], [(0, after)]
    for get_children in (
        itemgetter("sections"),
        itemgetter("paragraphs"),
        _unpack_phrases,
    ):
        sides = _find_unmatched_nodes(
            *[list(_expand_children(side, get_children)) for side in sides]
        )
    removed, added = map(_merge_spans, sides)
    edited_length = sum(span["length"] for span in removed + added)
    total_length = sum(
        section["length"] for section in before["sections"] + after["sections"]
    )
    return {
        "likeness": 1 - edited_length / total_length,
        "removed": removed,
        "added": added,
    }


def _digest(level: bytes, content: bytes) -> bytes:
    return blake2b(content, digest_size=16, person=level).digest()


def _digest_nodes(level: bytes, nodes: list[dict]) -> bytes:
    # Hash the lengths too, to cover the trailing newlines that paragraph digests exclude.
    parts = [node["digest"] + node["length"].to_bytes(8, "little") for node in nodes]
    return _digest(level, b"".join(parts))


def _build_section(paragraphs: list[dict]) -> dict:
    return {
        "digest": _digest_nodes(b"section", paragraphs),
        "length": sum(paragraph["length"] for paragraph in paragraphs),
        "paragraphs": paragraphs,
    }


def _pack_phrase(phrase: str) -> bytes:
    return _PHRASE_STRUCT.pack(xxh3_64_digest(phrase.encode()), len(phrase))


def _unpack_phrases(paragraph: dict) -> list[dict]:
    unpacked = _PHRASE_STRUCT.iter_unpack(paragraph["phrases"])
    return [{"digest": digest, "length": length} for digest, length in unpacked]


def _expand_children(
    nodes: list[_PositionedNode], get_children: Callable[[dict], list[dict]]
) -> Iterator[_PositionedNode]:
    for start, node in nodes:
        for child in get_children(node):
            yield start, child
            start += child["length"]


def _find_unmatched_nodes(
    left: list[_PositionedNode], right: list[_PositionedNode]
) -> Iterator[list[_PositionedNode]]:
    """Yield each side's unmatched nodes after matching equal digests one-to-one."""
    for nodes, other_nodes in ((left, right), (right, left)):
        digest_counts = Counter(node["digest"] for _, node in other_nodes)
        unmatched = []
        for start, node in nodes:
            if digest_counts.get(node["digest"]):
                digest_counts[node["digest"]] -= 1
            else:
                unmatched.append((start, node))
        yield unmatched


def _merge_spans(phrases: Iterable[_PositionedNode]) -> list[dict]:
    spans: list[dict] = []
    for start, phrase in phrases:
        if spans and spans[-1]["start"] + spans[-1]["length"] == start:
            spans[-1]["length"] += phrase["length"]
        else:
            spans.append({"start": start, "length": phrase["length"]})
    return spans
