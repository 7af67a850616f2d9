"""Tests for block-based exact deduplication."""

from pyspark.sql import functions as F

from patloom.llm import exact_dedup, queries, queries_sql
from patloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import LONG, EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, rows, settings

# Covers texts that are prefixes of others, swapped blocks, odd block counts, and heavy skew towards one block.
EDGE_CASE_TEXTS = ["abcd" * n for n in range(9)] * 2 + [
    "abcdefgh",
    "efghabcd",
    "abcdefg",
    "abcdefgh ",
    "Abcd",
    "äbc",
    "abcd\0",
]


def expected_duplicate_groups(texts):
    groups = [
        [other_id for other_id, other_text in enumerate(texts) if other_text == text]
        for text in texts
    ]
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in enumerate(groups)
    ]


def found(docs, block_bytes):
    return rows(
        exact_duplicates(docs, block_bytes).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )


def test_block_ids_are_consistent_across_partitions_and_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert found(documents(spark, EDGE_CASE_TEXTS), 4) == expected_duplicate_groups(
            EDGE_CASE_TEXTS
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup.F,
        "xxhash64",
        lambda column: F.pmod(F.hash(column), F.lit(2)).cast("long"),
    )
    assert found(documents(spark, EDGE_CASE_TEXTS), 8) == expected_duplicate_groups(
        EDGE_CASE_TEXTS
    )


def test_distinguishes_long_texts_by_last_character(spark):
    texts = [LONG + "a", LONG + "b", LONG + "a"]
    assert found(documents(spark, texts), 1 << 18) == expected_duplicate_groups(texts)


def test_edge_case_rows_match_sql(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.exact_duplicate_groups(spark, str(tmp_path))
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATE_GROUPS, str(tmp_path))


def test_dedup_keeps_one_complete_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs, 1 << 20)
    assert deduped_df.columns == odd_docs.columns
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        {text or "" for _, text, *_ in EDGE_CASE_ROWS}
    )
    assert [row[0] for row in rows(deduped_df)] == [None, -9, 2, 4, 5, 6, 7, 8, 8]
    assert set(rows(deduped_df)) <= set(rows(odd_docs))


def test_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).count() == 0


def test_sample_data_matches_sql(spark, sample_dir):
    result = queries.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATE_GROUPS, sample_dir)
