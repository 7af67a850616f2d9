"""Tests for the helpers shared by the corpus operators."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patloom.llm.arrays import Words, slices
from patloom.llm.lineup import with_prefix_sum
from patloom.llm.workers import prepare_workers
from tests import support
from tests.llm.corpus import words_of


@settings(max_examples=200)
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0😀", max_size=8), max_size=5))
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


def test_slices_preserve_rows_and_have_bounded_size():
    texts = ["x" * size for size in (10, 5000, 0, 0, 300, 300, 300, 300)]
    batches = list(
        slices(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]],
            1000,
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        len(batch) and sum(map(len, batch["text"].to_pylist()[:-1])) < 1000
        for batch in batches
    )


def test_prefix_sum_spreads_skewed_group_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 8000, 0, id % 5) AS kind", "xxhash64(id) AS draw"
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": 8}):
        ranked = (
            with_prefix_sum(df, "kind", F.lit(1))
            .withColumn("task", F.spark_partition_id())
            .filter("kind = 0")
            .collect()
        )
    assert [row.before for row in sorted(ranked, key=lambda row: row.draw)] == list(
        range(8200)
    )
    assert (
        max(
            sum(row.task == partition_id for row in ranked) for partition_id in range(8)
        )
        < 8200 / 4
    )


def test_package_is_shipped_to_executors_once(spark):
    prepare_workers(spark)
    prepare_workers(spark)
    assert (
        sum(
            path.endswith(".zip") and "/patloom-" in path
            for path in spark.sparkContext.listFiles
        )
        == 1
    )


def test_sets_arrow_batch_limit_unless_already_configured(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with support.settings(spark, {key: "1m"}):
        prepare_workers(spark)
        assert spark.conf.get(key) == "1m"
    prepare_workers(spark)
    assert spark.conf.get(key) == "8m"
