"""Tests for apportionment-based source mixing."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from patloom.llm import queries
from patloom.llm.mixing import Mix, MixConfig, allocate_shard_quotas, named_weights
from tests.llm.corpus import EDGE_CASE_ROWS, prose, words_of
from tests.support import executed_plan, make_df, rows, settings


def make_source_documents(spark, sizes_by_source, partitions=3):
    doc_specs = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    data = [
        (doc_id, prose(doc_id, size), source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return make_df(
        spark, "doc_id BIGINT, text STRING, source STRING", data
    ).repartition(partitions)


def expected_targets(sizes):
    """Compute targets for weights 5, 2, 1, iteratively capping at 3x the source size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * rate > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * rate for source, weight in weights.items()
            }
        capped, weights = capped | over_cap, {
            source: weights[source] for source in weights.keys() - over_cap.keys()
        }


def assert_matches_targets(result):
    sizes, sampled_words = Counter(), Counter()
    for row in result:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_targets(sizes)
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        assert sampled_words[row.source] == pytest.approx(
            row.target, rel=0.003, abs=1.5
        )


@pytest.mark.parametrize(
    "targets",
    [[7, 7, 7], [1000, *[3] * 30], random.Random(0).sample(range(1, 300), 12)],
)
def test_quotas_match_sequential_sainte_lague_allocation(spark, targets):
    n_blocks = round(sum(targets) / 3)
    allocated = [0] * len(targets)
    expected = Counter()
    for shard in range(5):
        for _ in range(n_blocks * shard // 5, n_blocks * (shard + 1) // 5):
            selected = max(
                range(len(targets)),
                key=lambda source: Fraction(targets[source], 2 * allocated[source] + 1),
            )
            allocated[selected] += 1
            expected[selected, shard] += 1
    data = [
        (source, float(target), float(sum(targets)), 3)
        for source, target in enumerate(targets)
    ]
    quotas = allocate_shard_quotas(
        make_df(
            spark,
            "origin INT, target DOUBLE, mix_words DOUBLE, block_words BIGINT",
            data,
        ),
        5,
    )
    assert (
        Counter({(row.origin, row.shard): row.quota for row in quotas.collect()})
        == expected
    )


def test_small_source_is_capped_and_blocks_have_equal_size(spark):
    docs = make_source_documents(
        spark, {"small": [10, 10], "large": [35] * 10, None: [50] * 4, "unwanted": [30]}
    )
    config = MixConfig(
        named_weights({"small": 6, "large": 2, None: 1}),
        shards=3,
        max_block_words=20,
        precision=1,
    )
    mix = Mix(docs, config)
    totals = mix.documents().groupBy("source", "target").sum("taken")
    assert rows(totals) == [
        (None, 180.0, 180),
        ("large", 360.0, 360),
        ("small", 60.0, 60),
        ("unwanted", 0.0, 0),
    ]
    blocks = mix.segments().groupBy("shard", "source", "block").sum("words").collect()
    assert {n_words for *_, n_words in blocks} == {20}
    expected_quotas = {
        (shard, source): n
        for shard in range(3)
        for source, n in (("small", 1), ("large", 6), (None, 3))
    }
    assert Counter((block.shard, block.source) for block in blocks) == expected_quotas
    assert {
        (row.shard, row.source): row.quota for row in mix.quotas().collect()
    } == expected_quotas


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_documents(partitions, seed):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            docs = make_source_documents(spark, {"a": [5] * 60}, partitions)
            return rows(
                Mix(
                    docs, MixConfig(named_weights({"a": 1}), budget=0.5, seed=seed)
                ).documents()
            )

    assert sample_documents(2, 0) == sample_documents(7, 0) != sample_documents(2, 1)


def test_handles_edge_case_rows(odd_docs):
    mix = Mix(odd_docs, queries.STANDARD_MIX)
    result = mix.documents().collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (r[0], len(words_of(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert_matches_targets(result)
    assert mix.rows().columns == odd_docs.columns
    expected_copies = Counter(
        row.doc_id
        for row in result
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    )
    assert Counter(row.doc_id for row in mix.rows().collect()) == expected_copies


def test_handles_empty_input_and_empty_text(spark, no_docs):
    assert Mix(no_docs, queries.STANDARD_MIX).rows().count() == 0
    assert rows(
        Mix(make_source_documents(spark, {"a": [0]}), queries.STANDARD_MIX).documents()
    ) == [(0, 0, 0, 0.0, 0, "a")]


def test_mixes_sample_data_without_python_udfs(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    assert_matches_targets(result.collect())
    assert not any(
        node in executed_plan(result)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
