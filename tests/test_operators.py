"""Tests for the relational operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from patloom.operators import conform, dedupe, ranking, skew
from patloom.operators.cooccurrence import count_cooccurrences
from patloom.operators.distribution import Distribution
from patloom.operators.history import version_history
from patloom.schemas import CLEAN_SCHEMAS
from patloom.plans.bridge import build_bridge
from patloom.settings import HASHED_PARTITION_BYTES, ROWS_PER_SLICE, SMALL_INPUT_BYTES
from patloom.storage.scratch import materialize
from patloom.sources.naming import HEADER_ALIASES
from tests.support import (
    executed_plan,
    make_raw_extract,
    make_df,
    rows,
    collect_ordered_rows,
    settings,
)


def test_standardize_columns_prefers_first_alias_and_last_duplicate_header(spark):
    raw = make_raw_extract(
        spark,
        "Patent_Number, ID ,title,Title ,patent_title",
        [("number", "id", "early", "late", "other")],
    )
    conformed = conform.standardize_columns(raw, HEADER_ALIASES["patents"])
    assert conformed.columns == [
        "row_id",
        "Patent_Number",
        "patent_id",
        "title_4",
        "title",
        "patent_title",
    ]
    assert rows(conformed.select("patent_id", "title")) == [("id", "late")]


def test_ensure_columns_adds_missing_and_drops_extra_columns(spark):
    raw = make_raw_extract(spark, "name,extra,inventor_id", [("Ada", "x", "I1")])
    df = conform.ensure_columns(raw, CLEAN_SCHEMAS["inventors"])
    assert rows(df) == [("I1", "Ada", None)]


def test_require_keys_casts_to_string_and_drops_blank_keys(spark):
    df = make_raw_extract(spark, "id", [(None,), ("  ",), (" 007",), ("7",)])
    assert rows(conform.require_keys(df, "id").select("id")) == [("007",), ("7",)]
    assert rows(
        conform.require_keys(make_df(spark, "id INT", [(7,), (None,)]), "id")
    ) == [("7",)]
    assert conform.require_keys(df, "id", "absent").isEmpty()


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(spark, partitions):
    df = make_raw_extract(
        spark,
        "id,a,b",
        [("k", None, "1"), ("k", "x", "2"), ("k", "y", None), ("j", "z", "3")],
    )
    df = df.repartition(partitions)
    assert rows(dedupe.keep_first(df, "id")) == [
        (0, "k", None, "1"),
        (3, "j", "z", "3"),
    ]
    assert rows(dedupe.keep_last(df, "id")) == [(2, "k", "y", None), (3, "j", "z", "3")]


def test_union_batches_is_idempotent(spark):
    first, second = (
        make_df(spark, "id INT, v STRING", batch)
        for batch in ([(1, None)], [(1, "late"), (2, "new")])
    )
    for batches in ([first, second], [first, second, second, first]):
        assert rows(dedupe.union_batches(batches, "id")) == [
            (1, None, 1),
            (2, "new", 2),
        ]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3000, numPartitions=4).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1], ids=["hot key known", "hot key unknown"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how, first_key):
    lookup_df = spark.range(first_key, 2000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert rows(skew.lookup(skewed, lookup_df, "key", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )

    def max_partition_size(joined):
        return max(
            count for _, count in rows(joined.groupBy(F.spark_partition_id()).count())
        )

    with settings(spark, {"spark.sql.adaptive.enabled": False, ROWS_PER_SLICE.key: 30}):
        assert max_partition_size(skewed.join(lookup_df, "key", "left")) > 1000
        assert max_partition_size(skew.lookup(skewed, lookup_df, "key", "left")) < 600


def test_hot_key_list_is_capped_and_remaining_keys_still_join(spark, as_if_large):
    lookup_df = spark.range(100).withColumnRenamed("id", "key")
    fact_df = spark.range(2000).withColumn("key", F.col("id") % 100)
    hot_keys = skew.HotKeys(fact_df, "key")
    assert hot_keys.slices.count() == 16
    assert hot_keys.lookup(fact_df, lookup_df).count() == 2000


@pytest.mark.parametrize(
    ("limits", "strategy"),
    [
        ({}, "BroadcastHashJoin [key"),
        ({"spark.sql.autoBroadcastJoinThreshold": 100}, "ShuffledHashJoin [key"),
        (
            {
                "spark.sql.autoBroadcastJoinThreshold": 100,
                HASHED_PARTITION_BYTES.key: 100,
            },
            "SortMergeJoin [key",
        ),
    ],
)
def test_join_strategy_depends_on_lookup_table_size(spark, skewed, limits, strategy):
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    with settings(spark, {SMALL_INPUT_BYTES.key: 0, **limits}):
        assert strategy in executed_plan(skew.lookup(skewed, lookup_df, "key", "left"))


def test_tiled_join_matches_plain_join_and_spreads_output_across_partitions(
    spark, as_if_large
):
    sizes = {
        "both": (60, 40),
        "left": (50, 2),
        "right": (1, 30),
        "neither": (2, 2),
        "unmatched": (20, 0),
    }
    left, right = (
        make_df(
            spark,
            f"key STRING, {name} INT",
            [(key, n) for key, size in sizes.items() for n in range(size[side])],
        )
        for side, name in enumerate("ab")
    )
    tiled = skew.tiled_join(
        left, right, skew.LargeGroups(left, "key"), skew.LargeGroups(right, "key")
    )
    assert rows(tiled) == rows(left.join(right, "key"))
    assert (
        max(count for _, count in rows(tiled.groupBy(F.spark_partition_id()).count()))
        < 60 * 40 / 3
    )


def test_high_fanout_patent_in_small_input_is_tiled_by_default(spark):
    inventors, companies = (
        materialize(
            spark.range(6000).selectExpr("'P1' AS patent_id", f"string(id) AS {name}")
        )
        for name in ("inventor_id", "company_id")
    )
    assert skew.is_small(inventors)
    partition_sizes = [
        n
        for _, n in rows(
            build_bridge(inventors, companies).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 6000**2
        and len(partition_sizes) > 3
        and max(partition_sizes) < 6000**2 / 2
    )


def test_hot_key_of_duplicate_rows_is_neither_clustered_nor_tiled(spark, as_if_large):
    duplicates = make_df(spark, "key STRING, member INT", [("hot", 1)] * 100)
    groups = skew.LargeGroups(duplicates, "key")
    assert groups.slices is None
    assert groups.cluster(duplicates) is duplicates


def test_cooccurrence_counts_are_exact(spark, as_if_large):
    groups = {"large": range(25), "small": [3, 4, 40], "single": [7]}
    members = make_df(
        spark,
        "g STRING, m INT",
        [(group, member) for group, ids in groups.items() for member in ids],
    )
    expected = Counter(pair for ids in groups.values() for pair in combinations(ids, 2))
    pair_counts = count_cooccurrences(
        members, skew.LargeGroups(members, "g"), "m", ("a", "b", "n")
    )
    assert {(a, b): n for a, b, n in rows(pair_counts)} == expected


def test_top_k_adds_row_numbers_and_rejects_negative_k(spark):
    df = make_df(spark, "name STRING, n INT", [("c", 1), ("b", 2), ("a", 2)])
    assert collect_ordered_rows(ranking.top_k(df, [F.desc("n"), "name"], 2)) == [
        (1, "a", 2),
        (2, "b", 2),
    ]
    assert ranking.top_k(df, ["name"], 0).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        ranking.top_k(df, ["name"], -1)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    df = make_df(spark, "id INT, n INT", list(enumerate([5, 9, 9, 1, 5, 5])))
    assert [rank for *_, rank in rows(ranking.with_rank(df, "n", "rank"))] == [
        3,
        1,
        1,
        6,
        3,
        3,
    ]


@pytest.mark.parametrize("n", [0, 2, 4, 25, 100, 199, 200, 500])
def test_first_rows_matches_sort_and_limit_at_boundaries(spark, as_if_large, n):
    data = [(i // 70, f"{i * 7919 % 200:03d}") for i in range(200)]
    assert (
        rows(ranking.first_rows(make_df(spark, "a INT, b STRING", data), ["a", "b"], n))
        == sorted(data)[:n]
    )


def test_sample_has_exact_size_and_depends_only_on_keys_and_seed(spark):
    df = spark.range(6000)
    sample = rows(ranking.sample_fixed_size(df, "id", 5000))
    assert len(set(sample)) == 5000
    assert sum(key < 3000 for (key,) in sample) == pytest.approx(2500, abs=75)
    assert rows(ranking.sample_fixed_size(df.repartition(5), "id", 5000)) == sample
    assert rows(ranking.sample_fixed_size(df, "id", 5000, seed=1)) != sample
    assert ranking.sample_fixed_size(spark.range(6), "id", 5000).count() == 6


def test_histogram_and_density_match_numpy(spark):
    values = np.append(np.random.default_rng(0).integers(3, 400, 500), [3, 1000])
    distribution = Distribution(
        make_df(spark, "v BIGINT", [(None,), *((int(value),) for value in values)]), "v"
    )
    counts, edges = np.histogram(values, 50)
    bins = np.column_stack([range(50), edges[:-1], edges[1:], counts])
    np.testing.assert_allclose(rows(distribution.histogram()), bins)

    grid = np.linspace(3, 1000, 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kde = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    kde[kde < 1e-15] = 0
    expected = np.column_stack([range(200), grid, kde, kde * len(values) * 997 / 50])
    np.testing.assert_allclose(rows(distribution.density()), expected, rtol=1e-9)


def test_constant_values_fill_one_bin_and_have_no_density(spark):
    distribution = Distribution(make_df(spark, "v INT", [(7,)] * 3), "v")
    assert [row for row in rows(distribution.histogram()) if row[3]] == [
        (25, 7.0, pytest.approx(7.02), 3)
    ]
    assert distribution.density().isEmpty()


@pytest.mark.parametrize("stickiness", [0.0, 0.7, 0.98, 1.0])
def test_version_history_is_continuous_across_hot_key_partitions(spark, stickiness):
    rng = random.Random(5)
    events, state = [("hot", None, None, "x")], "x"
    for i in range(300):
        state = state if rng.random() < stickiness else rng.choice(["x", "y", None])
        events.append(
            (rng.choice(["hot", "hot", "hot", f"k{i % 9}"]), i // 3, i, state)
        )

    expected = []
    for key in sorted({event[0] for event in events}):
        runs = [
            next(run)
            for _, run in groupby(
                (event for event in events if event[0] == key), lambda event: event[3]
            )
        ]
        ends = [run[1] for run in runs[1:]] + [None]
        expected += [
            (key, index + 1, run[3], run[1], end)
            for index, (run, end) in enumerate(zip(runs, ends))
        ]

    df = make_df(
        spark,
        "key STRING, at INT, id INT, state STRING",
        rng.sample(events, len(events)),
    )
    assert rows(version_history(df, "key", ["state"], "at", "id")) == expected
