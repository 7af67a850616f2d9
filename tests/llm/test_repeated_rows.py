"""Tests for data skew caused by many duplicate rows with the same id and text."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patloom.llm import queries
from patloom.llm.exact_dedup import count_repeats
from patloom.llm.lineup import with_prefix_sum, range_bucket_key
from patloom.llm.staging import stage
from tests.llm.corpus import replace_words, prose
from tests.support import LARGE_INPUT_CONF, make_df, rows, settings

TEXT = prose(0, 200)


@pytest.fixture(scope="module")
def repeats_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("repeats")
    records = (
        [(None, TEXT, "a")] * 30
        + [(1, TEXT, "a")] * 30
        + [(2, replace_words(TEXT, 0, 1), "a")]
    )
    records += [(doc_id, prose(doc_id, 200), "b") for doc_id in range(3, 20)]
    docs = make_df(spark, "doc_id BIGINT, text STRING, source STRING", records)
    docs.repartition(3).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_duplicate_keys_are_spread_across_buckets_with_correct_prefix_sums(
    spark, as_if_large
):
    sort_keys = [-(2**63), -1, 4, *[5] * 60, 6, *[7] * 60, 8, *[2**62] * 60, 2**63 - 1]
    df = stage(
        make_df(
            spark, "kind INT, draw BIGINT", [(0, key) for key in sort_keys]
        ).repartition(3),
        "draws",
    )
    assert max(rows(df.groupBy(range_bucket_key(df)).count().select("count"))) < (25,)
    prefix_sums = accumulate((key % 3 + 1 for key in sort_keys), initial=0)
    result = with_prefix_sum(df, "kind", F.pmod("draw", F.lit(3)) + 1)
    assert rows(result.select("draw", "before")) == list(zip(sort_keys, prefix_sums))


def test_duplicates_are_counted_before_shuffle():
    data = {"doc_id": [0, None, 0, 0, None, None], "variant": [1, 1, 2, 1, 1, 1]}
    batch, counts = count_repeats(pa.record_batch(data))
    keys = zip(*batch.to_pydict().values())
    assert dict(zip(keys, counts)) == {(0, 1): 2, (0, 2): 1, (None, 1): 3}


def test_exact_dedup_keeps_one_row_per_group(spark, repeats_dir, as_if_large):
    result = Counter(
        rows(queries.exact_duplicate_groups(spark, repeats_dir).drop("text_sha256"))
    )
    singletons = {(doc_id, doc_id, 1, True): 1 for doc_id in range(2, 20)}
    assert result == {
        (None, 1, 60, False): 30,
        (1, 1, 60, False): 29,
        (1, 1, 60, True): 1,
        **singletons,
    }


def test_finds_near_duplicate_of_repeated_row(spark, repeats_dir, as_if_large):
    result = Counter(
        rows(
            queries.near_duplicate_groups(spark, repeats_dir).select(
                "doc_id", "component_id"
            )
        )
    )
    assert result == {
        (None, 1): 30,
        (1, 1): 30,
        (2, 1): 1,
        **{(doc_id, doc_id): 1 for doc_id in range(3, 20)},
    }


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.source_mix])
def test_skew_handling_does_not_change_results(spark, repeats_dir, query):
    expected = rows(query(spark, repeats_dir))
    with settings(spark, LARGE_INPUT_CONF):
        assert rows(query(spark, repeats_dir)) == expected
