"""Tests for the suffix automaton and substring deduplication."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patloom.llm import queries, queries_sql
from patloom.llm.automaton import SuffixAutomaton
from patloom.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpus import LONG, documents, prose, words_of
from tests.support import assert_matches_sql, rows


def expected_deduplicated_texts(texts, window_size):
    """Yield the expected rows by checking each word n-gram against the set of all earlier n-grams."""
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        spans = [
            list(indices)
            for is_removed, indices in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), kept_text


@settings(max_examples=300)
@given(st.text("ab", max_size=30), st.text("abc", max_size=30), st.integers(1, 5))
def test_automaton_finds_first_occurrence_of_each_window(text, query, size):
    windows = {
        end: query[end - size + 1 : end + 1] for end in range(size - 1, len(query))
    }
    expected = [
        (end, text.index(window) + size - 1)
        for end, window in windows.items()
        if window in text
    ]
    assert list(SuffixAutomaton(text).matches(query, size)) == expected


@pytest.mark.parametrize(
    "shard_words, block_bytes", [(30, 400), (100_000, 400), (100_000, 1 << 20)]
)
def test_deduplicates_repetitive_text_regardless_of_sharding(
    spark, as_if_large, shard_words, block_bytes
):
    texts = [
        prose(seed, random.Random(seed).randrange(40), vocabulary=4)
        for seed in range(90)
    ]
    result = remove_repeated_spans(documents(spark, texts), 5, shard_words, block_bytes)
    assert rows(result) == list(expected_deduplicated_texts(texts, 5))


def test_passages_at_length_threshold_and_in_long_texts(spark):
    passage = prose(7, 20).split()
    texts = [
        " ".join(passage[:10]),
        " ".join(passage[10:]),
        "\n".join(passage),
        " ".join(["short", *passage[:19], "of", "it"]),
        " ".join(["whole", *passage, "inside"]).replace(" ", " \t"),
        " ".join(passage).upper(),
        "again " * 50,
        LONG,
        f"start {LONG} end",
    ]
    result = rows(remove_repeated_spans(documents(spark, texts)))
    assert [row[2] for row in result] == [0, 0, 0, 0, 20, 0, 49, 0, 120_000]
    assert result == list(expected_deduplicated_texts(texts, 20))


def test_edge_case_rows(odd_docs):
    result = remove_repeated_spans(odd_docs).collect()
    assert len(result) == odd_docs.count()
    assert Counter(
        (row.doc_id, row.n_removed) for row in result if row.n_removed
    ) == Counter([(2, 60), (None, 60), (7, 50)])
    assert [
        (row.n_words, row.kept_text) for row in result if row.doc_id in (3, 4, 5)
    ] == [(0, "")] * 3


def test_empty_input(no_docs):
    assert remove_repeated_spans(no_docs).count() == 0


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        queries_sql.REPEATED_PASSAGES,
        sample_dir,
    )
