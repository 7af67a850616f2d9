"""Tests for closed-syncmer fingerprints and positional matching."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patloom.llm import fingerprints
from patloom.llm.arrays import grams
from patloom.llm.fingerprints import Anchors, Syncmers, fingerprint_documents
from tests.llm.corpus import EDGE_CASE_ROWS, SHARED, prose

SYNCMERS = Syncmers()


def compare(first, second):
    return SYNCMERS.compare(SYNCMERS.anchors(first), SYNCMERS.anchors(second))


@settings(max_examples=100)
@given(st.text("abé😀", min_size=8, max_size=60))
def test_anchors_are_closed_syncmers_and_boundary_kmers(text):
    def is_closed_syncmer(kmer):
        smers = [
            grams(np.array([*map(ord, kmer[i : i + 3])], np.uint64), 3)[0]
            for i in range(6)
        ]
        return min(smers) in (smers[0], smers[-1])

    last = len(text) - 8
    anchors = Syncmers(8, 3).anchors(text)
    assert anchors.places.tolist() == [
        i
        for i in range(last + 1)
        if i in (0, last) or is_closed_syncmer(text[i : i + 8])
    ]
    assert np.diff(anchors.places).max(initial=0) <= 5
    kmers = [text[i : i + 8] for i in anchors.places]
    assert (
        len(set(kmers))
        == len(set(anchors.hashes))
        == len(set(zip(kmers, anchors.hashes)))
    )


def test_fingerprint_round_trips_and_is_independent_of_chunk_size(monkeypatch):
    text = prose(0, 400)
    anchors = SYNCMERS.anchors(text)
    assert all(map(np.array_equal, Anchors.parse(anchors.fingerprint()), anchors))
    monkeypatch.setattr(fingerprints, "_STRETCH_CHARS", 7)
    assert SYNCMERS.anchors(text).fingerprint() == anchors.fingerprint()


def test_locates_moved_passage_in_both_texts():
    passage, prefix, suffix = prose(1, 100), prose(2, 50) + "|", "#" + prose(3, 70)
    first, second = prefix + passage, passage + suffix
    similarity, [(first_start, second_start, length)] = compare(first, second)
    assert first_start - second_start == len(prefix)
    assert (
        first[first_start : first_start + length]
        == second[second_start : second_start + length]
    )
    assert length >= len(passage) - 2 * (SYNCMERS.k - SYNCMERS.s)
    assert similarity == pytest.approx(2 * length / (len(first) + len(second)))


@pytest.mark.parametrize(
    "first, second, likeness",
    [
        ("", "", 1),
        ("", "a", 0),
        ("a", "a", 1),
        ("a", "a\0", 0),
        ("ab" * 99, "ab" * 99, 1),
        (SHARED, prose(9, 60), 0),
    ],
)
def test_similarity_boundary_cases(first, second, likeness):
    assert compare(first, second)[0] == likeness


def test_single_character_edit_changes_fingerprint():
    variants = [SHARED[:i] + "!" + SHARED[i + 1 :] for i in range(len(SHARED))]
    assert (
        len({SYNCMERS.anchors(text).fingerprint() for text in [SHARED, *variants]})
        == len(SHARED) + 1
    )


def test_handles_edge_case_rows(odd_docs):
    result = fingerprint_documents(
        odd_docs.withColumn("other", F.lit(SHARED)), ["other"]
    ).collect()
    assert [(row.doc_id, row.fingerprint, row.near_other) for row in result] == [
        (doc_id, SYNCMERS.anchors(text or "").fingerprint(), float(text == SHARED))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert result[0].other_passages == [(0, 0, len(SHARED))]


def test_handles_empty_input(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
