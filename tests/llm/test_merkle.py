"""Tests for Merkle tree hashing, similarity and paragraph-level diffs."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from trastienda.llm.merkle import (
    fingerprints,
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
)
from trastienda.operators.frames import create_local_dataframe

LINES = [make_prose(n, 8) for n in range(40)]


def reference_root_hash(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", line)[:32])
        if not line or sections[-1][-1][0] in "0123":
            sections.append([])
    return digest(
        "root", *(digest("section", *leaves)[:32] for leaves in sections if leaves)
    )


def test_root_hashes_are_equal_iff_texts_are_equal(corpus):
    texts = ["a\nb", "b\na", "a\n\nb", "a\nb\n", "a:b", "\n".join(LINES * 2_000)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    roots = fingerprints(corpus(rows)).select("doc_id", "tree.root").collect()
    assert Counter(map(tuple, roots)) == Counter(
        (n, reference_root_hash(text)) for n, text in rows
    )
    assert len({row.root for row in roots}) == len({text or "" for _, text in rows})


def test_inserting_paragraph_preserves_later_section_hashes(corpus):
    docs = corpus([(1, "\n".join(LINES)), (2, "\n".join(["A new opening.", *LINES]))])
    old, new = (
        fingerprints(docs).orderBy("doc_id").select("tree.sections.digest").collect()
    )
    assert len(old.digest) > 5 and len(set(old.digest) - set(new.digest)) <= 1


def test_similarity_weights_shared_paragraphs_by_length(spark):
    pairs = [
        ("a\nb", "a\nb", 1),
        (None, "", 1),
        ("a", "b", 0),
        ("12345\nb", "c\n12345", 0.75),
    ]
    pairs_df = create_local_dataframe(
        spark, pairs, "one string, other string, expected double"
    )
    similarity = tree_similarity(merkle_tree(F.col("one")), merkle_tree(F.col("other")))
    for expected, actual in pairs_df.select("expected", similarity).collect():
        assert actual == pytest.approx(expected)


def test_diff_reports_added_removed_and_moved_paragraphs(corpus):
    text = "\n".join(LINES)
    edited_text = "\n".join(
        [*LINES[:5], "Inserted.", *LINES[5:30], "Reworded.", *LINES[31:]]
    )
    old = [
        (1, text),
        (1, text),
        (2, text),
        (3, "a\nb"),
        (4, "x\nx"),
        (5, None),
        (None, "old"),
    ]
    new = [
        (1, text),
        (2, edited_text),
        (3, "b\na"),
        (4, "x"),
        (6, "fresh"),
        (None, "new"),
    ]
    edits = diff_paragraphs(
        fingerprints(corpus(old)), fingerprints(corpus(new))
    ).collect()
    assert sorted((edit.doc_id, edit.change, edit.paragraph) for edit in edits) == [
        (2, "added", 5),
        (2, "added", 31),
        (2, "removed", 30),
        (3, "moved", 0),
        (3, "moved", 1),
        (4, "removed", 1),
        (5, "removed", 0),
        (6, "added", 0),
    ]


def test_empty_corpus_returns_no_trees_or_edits(corpus):
    trees = fingerprints(corpus([]))
    assert trees.collect() == diff_paragraphs(trees, trees).collect() == []
