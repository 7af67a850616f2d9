"""Tests for MinHash candidate generation, Bayesian pruning and near-duplicate grouping."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patloom.llm import queries, queries_sql
from patloom.llm.arrays import flatten_bytes
from patloom.llm.minhash import NUM_HASHES, Similarity
from patloom.llm.near_dedup import drop_near_duplicates, loners, near_duplicates
from tests.llm.corpus import LONG, documents, replace_words, prose, words_of
from tests.support import assert_matches_sql, rows

STRICT_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def components(texts, similarity):
    """Compute connected components by all-pairs Jaccard comparison, labelling each with its smallest id."""
    size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    tokenized = [words_of((text or "").encode().lower().decode()) for text in texts]
    shingles = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def sketch_overlapping_pairs(n_shared, n_unique):
    """Return sketches and LSH bands for 300 text pairs with ``n_shared`` common and ``n_unique`` unique words per text."""
    pair_words = [
        [f"{pair}:{n}" for n in range(n_shared + 2 * n_unique)] for pair in range(300)
    ]
    texts = [
        " ".join(part)
        for words in pair_words
        for part in (words[: n_shared + n_unique], words[n_unique:])
    ]
    signatures = Similarity(1, 0.85).sign(pa.array(texts))
    return flatten_bytes(signatures["sketch"])[0].reshape(-1, NUM_HASHES), np.array(
        signatures["bands"].to_pylist()
    )


def test_pairs_at_threshold_become_candidates_and_are_not_pruned():
    sketches, bands = sketch_overlapping_pairs(170, 15)
    assert (sketches[::2] == sketches[1::2]).mean() == pytest.approx(0.85, abs=0.01)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert all(
        len(STRICT_SIMILARITY.survivors(sketches, i, np.array([i + 1])))
        for i in range(0, 600, 2)
    )


def test_pairs_well_below_threshold_are_pruned():
    sketches, _ = sketch_overlapping_pairs(120, 40)
    assert not any(
        len(STRICT_SIMILARITY.survivors(sketches, i, np.array([i + 1])))
        for i in range(0, 600, 2)
    )


def test_lower_miss_probability_prunes_less():
    high_recall = Similarity(3, 0.85, miss_probability=1e-9)
    assert high_recall.banding[1] < STRICT_SIMILARITY.banding[1]
    assert all(np.less(high_recall.least_matches, STRICT_SIMILARITY.least_matches))


def test_handles_exact_threshold_transitive_matches_and_short_texts(spark):
    words = [f"w{n}" for n in range(60)]
    texts = [
        " ".join(words[:22]),
        " ".join(words[:19]),
        " ".join(words[30:52]),
        " ".join(words[30:48]),
    ]
    texts += [
        " ".join(f"c{n}" for n in range(start, start + 100))
        for start in range(0, 42, 6)
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "one",
        "É x",
        "é x",
        "a b c a b",
        "b c a b c",
        LONG,
        replace_words(LONG, 0, 1000),
    ]
    result = rows(
        near_duplicates(documents(spark, texts), STRICT_SIMILARITY).drop("address")
    )
    assert [row[2] for row in result] == [
        0,
        0,
        2,
        3,
        *[4] * 7,
        11,
        11,
        13,
        14,
        15,
        16,
        16,
        18,
        18,
    ]
    assert result == components(texts, STRICT_SIMILARITY)


def test_slicing_large_bucket_preserves_connected_components(spark, as_if_large):
    base = prose(0, 200)
    near_copies = [replace_words(base, seed, 1) for seed in range(40)]
    variants = [replace_words(base, seed, 8) for seed in range(40, 70)]
    texts = (
        near_copies
        + variants
        + [replace_words(text, 100 + seed, 5) for seed, text in enumerate(variants)]
    )
    texts += [replace_words(base, seed, 14) for seed in range(200, 205)]
    expected = components(texts, STRICT_SIMILARITY)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 40
    assert (
        rows(
            near_duplicates(
                documents(spark, texts), STRICT_SIMILARITY, slice_bytes=10_000
            ).drop("address")
        )
        == expected
    )


def test_prefilter_excludes_only_texts_that_cannot_reach_threshold(spark):
    boilerplate = " ".join(f"w{n}" for n in range(19))
    texts = [boilerplate, f"{boilerplate} a b c", f"{boilerplate} d e f g"]
    assert rows(
        loners(documents(spark, texts).toDF("node", "text"), STRICT_SIMILARITY)
    ) == [(2,)]
    assert [row[2] for row in components(texts, STRICT_SIMILARITY)] == [0, 0, 2]


def test_handles_edge_case_rows(odd_docs):
    result = rows(near_duplicates(odd_docs).select("doc_id", "component_id", "kept"))
    assert len(result) == odd_docs.count()
    assert [row for row in result if not row[2]] == [(None, 1, False), (2, 1, False)]
    assert all(
        doc_id == component_id for doc_id, component_id, is_kept in result if is_kept
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert [row[0] for row in rows(deduped_df)] == [None, -9, 1, 3, 4, 5, 6, 7, 8, 8]


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        sample_dir,
    )
