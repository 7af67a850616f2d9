"""Tests for physical plan properties that affect performance at scale."""

import re
from collections import Counter

import pytest

from patloom.jobs import refresh
from patloom.operators.ranking import held_locally
from patloom.plans import analyses, model, rankings
from patloom.plans import reports as report_plans
from patloom.queries import analytics, cleaning, deliveries, quality, reports
from patloom.sources import delimited, multiline
from patloom.storage import scratch
from tests import golden
from tests.support import executed_plan, settings, sum_shuffle_metric

LAZY_QUERIES = [
    cleaning.clean_patents,
    cleaning.clean_inventors,
    cleaning.build_relationships,
    deliveries.scan_delimited_files,
    reports.top_inventors,
    reports.country_share,
    reports.star_view,
    quality.audit_foreign_keys,
    quality.profile_raw_columns,
    analytics.company_portfolios,
    analytics.inventor_moves,
]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, awkward_dir, as_if_large, query):
    assert not re.search(
        "Python|MapInArrow|Cartesian|NestedLoop",
        executed_plan(query(spark, awkward_dir)),
    )


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(reports.patents_by_year(spark, sample_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "row_id:bigint,patent_id:string,patent_date:string"
    ]
    assert "PushedFilters: [IsNotNull(patent_id)]" in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = executed_plan(cleaning.clean_companies(spark, sample_dir))
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_min_by")


def test_bridge_join_shuffles_each_side_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            executed_plan(cleaning.build_relationships(spark, sample_dir)).count(
                "Exchange hashpartitioning"
            )
            == 2
        )


def test_ranking_avoids_bridge_expansion_and_global_sort(spark, sample_dir):
    plan = executed_plan(reports.inventor_ranking(spark, sample_dir))
    assert "LeftSemi" in plan and "company_id#" not in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_locations_are_broadcast_only_below_threshold(spark, sample_dir):
    assert "BroadcastHashJoin [location_id" in executed_plan(
        cleaning.clean_inventors(spark, sample_dir)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        assert "Broadcast" not in executed_plan(
            cleaning.clean_inventors(spark, sample_dir)
        )


def capture_scans_and_results(monkeypatch, run):
    """Capture the DataFrames ``run`` writes or collects; return full-scan counts per raw table and those DataFrames."""
    scans, results = Counter(), []

    def track_scans(action):
        def wrapper(df, *args):
            scans.update(re.findall(r"/(raw_\w+)\.parquet", executed_plan(df)))
            results.append(df)
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(scratch, "write_table", track_scans(scratch.write_table))
    for module in (model, rankings, report_plans):
        monkeypatch.setattr(module, "held_locally", track_scans(held_locally))
    run()
    return scans, results


def test_reports_reuse_intermediate_results(spark, sample_dir, monkeypatch):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        scans, _ = capture_scans_and_results(
            monkeypatch, lambda: reports.report_json(spark, sample_dir)
        )
    assert scans == {
        "raw_inventors": 2,
        "raw_assignees": 2,
        "raw_patents": 1,
        "raw_locations": 1,
    }


def test_patent_details_avoids_bridge_expansion(spark, sample_dir, monkeypatch):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        scans, (patents, links) = capture_scans_and_results(
            monkeypatch, lambda: reports.patent_details(spark, sample_dir)
        )
        assert scans == {"raw_inventors": 2, "raw_assignees": 2, "raw_patents": 1}
        assert (
            patents.columns == ["patent_id", "year"]
            and sum_shuffle_metric(links, "shuffleRecordsWritten") < 1000
        )


def test_refresh_parses_each_raw_file_once_and_no_output_files(
    spark, tmp_path, monkeypatch
):
    parsed_paths = []
    original_read = multiline.read_pieces
    monkeypatch.setattr(
        multiline,
        "read_pieces",
        lambda *args: parsed_paths.append(args[1]) or original_read(*args),
    )
    raw = golden.deliver(tmp_path / "raw")
    refresh.full_refresh(
        spark,
        raw,
        *(str(tmp_path / name) for name in ("clean", "warehouse", "reports")),
    )
    assert sorted(parsed_paths) == sorted(map(str, (tmp_path / "raw").iterdir()))


def test_read_delimited_supports_column_pruning(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,title,abstract\nP1,Valve,Long\nP2\n")
    titles = delimited.read_delimited(spark, tmp_path / "a.csv").select("title")
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        read_schemas = re.findall("ReadSchema: struct<(.*)>", executed_plan(titles))
    assert read_schemas == ["is_header:boolean,shape:struct<width:int>,field_1:string"]
    assert [row.title for row in titles.collect()] == ["Valve", None]


@pytest.mark.parametrize("analysis", ["patents_by_country", "patent_details"])
def test_sql_analyses_use_aqe_skew_join_for_hot_inventor_key(spark, analysis):
    base_df = spark.range(0, 30_000, 1, 6).selectExpr("id", "string(id) AS key")
    skewed_key_expr = "if(id % 3 = 0, '0', key) AS inventor_id"
    tables = {
        "patents": base_df.selectExpr(
            "key AS patent_id", "key AS title", "2020 AS year"
        ),
        "inventors": base_df.selectExpr(
            "key AS inventor_id", "key AS name", "'US' AS country"
        ),
        "companies": base_df.selectExpr("key AS company_id", "key AS name"),
        "relationships": base_df.selectExpr(
            "key AS patent_id", skewed_key_expr, "key AS company_id"
        ),
    }
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, scaled_down_conf):
        analyses.register_temp_views(tables)
        assert "SortMergeJoin(skew=true) [inventor_id" in executed_plan(
            analyses.run_sql(spark, analysis)
        )
