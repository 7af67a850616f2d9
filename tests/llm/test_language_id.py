"""Tests for language identification by cross-parsing."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patloom.llm import queries
from patloom.llm.documents import read_documents
from patloom.llm.language_id import (
    CrossParser,
    LanguageModel,
    Reference,
    identify_languages,
    filter_by_language,
    phrase_counts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import make_df, rows

ENGLISH = "The weather was fine, and so the children walked through the fields to the house of their grandmother. "
GERMAN = "Das Wetter war schön, und so gingen die Kinder über die Felder zum Haus ihrer Großmutter. "
RUSSIAN = "Погода была хорошая, и поэтому дети пошли через поля к дому своей бабушки. "


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, RUSSIAN, "ru"),
        (4, "zzz", None),
        (5, "123", "digits"),
    ]
    return LanguageModel.fit(
        make_df(spark, "doc_id BIGINT, text STRING, lang STRING", training_rows)
    )


@settings(max_examples=100)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=200))
def test_phrase_counts_match_greedy_longest_match_parsing(reference_text, text):
    n_phrases = start = 0
    while start < len(text):
        ends = (
            end
            for end in range(start + 1, len(text) + 1)
            if text[start:end] in reference_text
        )
        n_phrases, start = n_phrases + 1, max(ends, default=start + 1)
    counts, sizes = phrase_counts(
        [CrossParser(Reference.of(reference_text.encode()))],
        pa.array(["cab", text, "d"]),
    )
    assert (counts[0, 1], sizes[1]) == (n_phrases, len(text))


def test_identifies_language_of_unseen_sentences(spark, model):
    texts = [
        "THEIR CHILDREN WALKED HOME",
        "die schöne Mutter ging",
        "дети дома",
        "12 + 3!",
        None,
    ]
    texts.append(ENGLISH + GERMAN * 9999)
    assert model.languages == ("de", "en", "ru")
    result = rows(identify_languages(documents(spark, texts), model))
    assert [row[1] for row in result] == ["en", "de", "ru", "und", "und", "de"]
    assert [row[2] > 0.9 for row in result] == [True, True, True, False, False, True]


def test_tie_resolves_to_first_language(spark):
    tied_model = LanguageModel(("a", "b"), (Reference.of(b"same text"),) * 2)
    assert identify_languages(documents(spark, ["same"]), tied_model).first()[1:3] == (
        "a",
        0.5,
    )


def test_filter_drops_unknown_scripts_and_excluded_languages(spark, model):
    docs = documents(spark, [ENGLISH, GERMAN, "這是模型從未見過的文字", "", None])
    assert [row[0] for row in rows(filter_by_language(docs, model))] == [0, 1]
    assert [row[0] for row in rows(filter_by_language(docs, model, ["de"]))] == [1]


def test_handles_edge_case_rows(odd_docs):
    model = LanguageModel.fit(odd_docs)
    predictions = [
        (row.doc_id, row.lang_pred)
        for row in identify_languages(odd_docs, model).collect()
    ]
    assert predictions == [
        (doc_id, "und" if doc_id in (3, 4, 5) else "en")
        for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert filter_by_language(odd_docs, model).columns == odd_docs.columns


def test_handles_empty_training_set(odd_docs, no_docs):
    model = LanguageModel.fit(no_docs)
    assert identify_languages(no_docs, model).count() == 0
    assert {row.lang_pred for row in identify_languages(odd_docs, model).collect()} == {
        "und"
    }
    assert filter_by_language(odd_docs, model).count() == len(EDGE_CASE_ROWS) - 3


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_documents(spark, sample_dir)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    corrupted_df = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(F.col("lang")),
    )
    corrupted_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    result = rows(queries.predicted_languages(spark, str(tmp_path)))
    assert result == rows(queries.predicted_languages(spark, sample_dir))
    assert [row[0] for row in result if row[1]] == sorted(held_out_ids)
    assert sum(row[2] == true_labels[row[0]] for row in result if row[1]) >= 0.98 * len(
        held_out_ids
    )
