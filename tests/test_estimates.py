"""Tests that sketch-based estimates are within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from patloom.plans import sketches
from patloom.queries import analytics, analytics_sql, cleaning_sql, quality
from tests.support import rows, sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_rollup_is_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT year, country, count(DISTINCT patent_id), count(DISTINCT inventor_id)
        FROM ({analytics_sql.DATED_TRIPLES}) GROUP BY CUBE (year, country) HAVING count(*) > 0"""
    estimates = rows(analytics.approx_distinct_rollup(spark, data_dir))
    for estimated, exact in zip(estimates, sql_rows(sql, data_dir), strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.03, abs=1)


def test_percentiles_are_observed_lengths_within_rank_error(spark, data_dir):
    lengths = defaultdict(list)
    sql = f"SELECT year, length(abstract) FROM ({cleaning_sql.CLEAN_PATENTS}) WHERE year IS NOT NULL AND abstract <> ''"
    for year, length in sql_rows(sql, data_dir):
        lengths[year].append(length)
    result = rows(analytics.approx_abstract_length_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (year, percentile) for year in lengths for percentile in sketches.PERCENTILES
    ]
    for year, percentile, length, count in result:
        min_rank = bisect_left(lengths[year], length) + 1
        max_rank = bisect_right(lengths[year], length)
        tolerance = 0.01 * count + 1
        assert count == len(lengths[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_heavy_hitters(result, exact_counts):
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        key for key, *_ in result
    }
    for key, estimate, total_rows in result:
        assert total_rows == total and exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters(spark, data_dir):
    result = rows(quality.approx_heavy_keys(spark, data_dir))
    table_by_column = {
        "inventor_id": "raw_inventors",
        "location_id": "raw_inventors",
        "assignee_id": "raw_assignees",
    }
    for column, table in table_by_column.items():
        counts = Counter(
            key
            for (key,) in sql_rows(
                f"SELECT {cleaning_sql.key(column)} FROM {table}", data_dir
            )
            if key
        )
        assert_heavy_hitters([row[1:] for row in result if row[0] == column], counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 200 == 0, "spread")
        .when(row_id < 2012, "early")
        .when(row_id > 398_500, "too rare")
    )
    df = spark.range(400_000, numPartitions=5).select(
        F.coalesce(key, row_id.cast("string")).alias("key")
    )
    result = [row[1:] for row in rows(sketches.find_heavy_hitters({"key": df}))]
    assert [key for key, *_ in result] == ["early", "spread"]
    assert_heavy_hitters(result, Counter(df.toArrow()["key"].to_pylist()))
