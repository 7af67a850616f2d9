"""Tests for n-gram language model scoring with Stupid Backoff."""

import math
from collections import Counter

import pytest

from patloom.llm import queries
from patloom.llm.documents import read_documents
from patloom.llm.lm_scoring import score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, words_of
from tests.support import rows


def count_ngrams(texts, order):
    counts = Counter()
    for words in (words_of((text or "").lower()) for text in texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def score(text, counts, order=3, leave_one_out=True):
    """Compute the reference log10 score by applying the standard Stupid Backoff recursion to each word."""
    excluded_counts = count_ngrams([text] * leave_one_out, order)

    def likelihood(ngram):
        count = counts[ngram] - excluded_counts[ngram]
        context_count = counts[ngram[:-1]] - excluded_counts[ngram[:-1]]
        if len(ngram) == 1:
            return max(count, 0.5) / max(context_count, 1)
        return count / context_count if count else 0.4 * likelihood(ngram[1:])

    words = words_of((text or "").lower())
    return sum(
        math.log10(likelihood(tuple(words[max(i - order + 1, 0) : i + 1])))
        for i in range(len(words))
    )


def collect_scores(result):
    return [value for _, value in rows(result.select("doc_id", "log10_score"))]


def test_score_matches_hand_computed_value(spark):
    result = score_documents(
        documents(spark, ["A b x"]), documents(spark, ["a b c", "a d"])
    ).first()
    likelihood = 2 / 5 * 1 / 2 * 0.4 * 0.4 * 0.5 / 5
    assert (result.n_words, result.n_unseen, result.n_backoffs) == (3, 1, 2)
    assert result.log10_score == pytest.approx(math.log10(likelihood))
    assert result.perplexity == pytest.approx(likelihood ** (-1 / 3))


@pytest.mark.parametrize("order", [1, 4])
def test_counts_are_aggregated_across_blocks(spark, order):
    texts = [prose(seed, seed % 40, vocabulary=6) for seed in range(80)]
    counts = count_ngrams(texts, order)
    result = score_documents(documents(spark, texts), order=order, block_bytes=500)
    assert collect_scores(result) == pytest.approx(
        [score(text, counts, order) for text in texts]
    )


def test_handles_edge_case_rows(odd_docs):
    texts = [text for _, text, *_ in EDGE_CASE_ROWS]
    counts = count_ngrams(texts, 3)
    result = score_documents(odd_docs).collect()
    assert sorted(row.log10_score for row in result) == pytest.approx(
        sorted(score(text, counts) for text in texts)
    )
    assert Counter(row.doc_id for row in result) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert sorted(row.doc_id for row in result if row.perplexity is None) == [3, 4, 5]


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert score_documents(no_docs, order=1).count() == 0
    assert rows(score_documents(documents(spark, [None]), order=2)) == [
        (0, 0, 0, 0, 0.0, None)
    ]


def test_sample_data_matches_reference_scores(spark, sample_dir):
    texts = [
        text
        for _, text in rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    ]
    counts = count_ngrams(texts, 3)
    assert collect_scores(queries.backoff_scores(spark, sample_dir)) == pytest.approx(
        [score(t, counts) for t in texts]
    )
