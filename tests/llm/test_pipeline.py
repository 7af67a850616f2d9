"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from patloom.llm.documents import read_documents
from patloom.storage.scratch import materialize
from tests.llm.corpus import COLUMNS
from tests.support import make_df, rows


def collect_ids_by_stage(spark, docs):
    """Return doc_id counts per stage, asserting that all but the last preserve the schema and emit only input rows."""
    ids = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        input_df, docs = docs, materialize(stage_fn(spark, docs, ""))
        if name != "packing":
            assert docs.dtypes == input_df.dtypes and set(rows(docs)) <= set(
                rows(input_df)
            )
        ids[name] = Counter(
            row.doc_id
            for row in (
                docs.filter("piece = 0") if name == "packing" else docs
            ).collect()
        )
    return ids


def test_each_stage_drops_expected_injected_rows(spark, sample_dir):
    sample_df = read_documents(spark, sample_dir)
    # Reverse the word order to get a new text in the same language.
    text = " ".join(
        sample_df.filter("n_chars > 3000").orderBy("doc_id").first().text.split()[::-1]
    )
    injected_rows = [
        (5000, "12 34 !!"),
        (5001, "這是沒有標記的語言" * 9),
        (5002, text),
        (5003, text),
        (5004, f"{text} end"),
    ]
    ids = collect_ids_by_stage(
        spark,
        sample_df.union(
            make_df(
                spark, COLUMNS, [(*row, None, "src0", None) for row in injected_rows]
            )
        ),
    )

    assert ids["language_id"].keys() - range(1000) == {5002, 5003, 5004}
    assert len(ids["language_id"]) >= 995
    assert ids["exact_dedup"].keys() - range(1000) == {5003, 5004}
    assert ids["near_dedup"].keys() - range(1000) == {5003}
    assert (
        ids["mixing"].keys() < ids["near_dedup"].keys()
        and 1 < max(ids["mixing"].values()) <= 3
    )
    assert ids["packing"] == ids["mixing"]


def test_handles_edge_case_rows(spark, odd_docs):
    ids = collect_ids_by_stage(spark, odd_docs.filter("doc_id IS DISTINCT FROM -9"))
    assert ids["language_id"] == Counter([1, 2, 6, 7, 7, 8, 8, None, None])
    assert ids["exact_dedup"] == ids["near_dedup"] == Counter([2, 6, 7, 8, 8, None])
    assert ids["packing"] == ids["mixing"] == Counter({2: 3, 6: 1, 7: 3, 8: 6, None: 3})


def test_run_returns_packed_pieces_and_handles_empty_input(spark, no_docs, tmp_path):
    df = make_df(
        spark,
        COLUMNS,
        [(1, "some words", "en", "a", 10), (2, "some words", "en", "a", 10)],
    )
    for name, docs in (("two", df), ("none", no_docs)):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
    assert rows(
        corpus_pipeline.run(spark, str(tmp_path / "two")).drop("token_ids")
    ) == [(2, 0, 0, 3, 0, 0)]
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
