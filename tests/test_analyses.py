"""Tests for rankings, stored SQL, dashboard datasets and audits, using tables small enough to verify by hand."""

import pytest

from patloom.plans import (
    analyses,
    audits,
    countries,
    dashboard,
    rankings,
    reports,
    search,
)
from tests import golden
from tests.support import make_df, rows, collect_ordered_rows


@pytest.mark.parametrize("name", analyses.STORED_ANALYSES)
@pytest.mark.parametrize("model", [golden.extract_model, golden.stored_model])
def test_rankings(spark, model, name):
    assert (
        collect_ordered_rows(getattr(rankings, name)(model(spark)))
        == golden.ANALYSES[name]
    )


@pytest.mark.parametrize("name", analyses.STORED_ANALYSES)
@pytest.mark.parametrize(
    "inventors",
    [golden.CLEAN["inventors"], [("I2", "Ken Ito", None), ("I3", "Ada Ng", "US")]],
)
def test_stored_sql_matches_rankings_with_and_without_orphans(spark, name, inventors):
    model = golden.stored_model(spark, inventors=inventors)
    analyses.register_temp_views(model.warehouse_tables())
    sql_df = analyses.run_sql(spark, name)
    ranking_df = getattr(rankings, name)(model)
    assert sql_df.dtypes == ranking_df.dtypes
    assert collect_ordered_rows(sql_df) == collect_ordered_rows(ranking_df)


def test_sql_parameters_are_bound_as_values(spark):
    analyses.register_temp_views(golden.stored_model(spark).warehouse_tables())
    sql = "SELECT company_id FROM companies WHERE name = :name"
    assert rows(analyses.run_sql(spark, sql, {"name": "Bolt"})) == [("C2",)]
    # Simulate a SQL injection attempt.
    assert rows(analyses.run_sql(spark, sql, {"name": "x' OR '1' = '1"})) == []
    assert analyses.run_sql(spark, "SELECT * FROM patents LIMIT ?", [4]).count() == 4
    assert analyses.run_sql(spark, "top_inventors", {"top_n": 2}).count() == 2


def test_limit_counts_rows_and_can_truncate_ties(spark):
    assert [
        row[-1]
        for row in rows(rankings.inventor_ranking(golden.stored_model(spark), 3))
    ] == [1, 1, 3]


def test_country_share_uses_total_patents_as_denominator(spark):
    shares = rankings.country_share(golden.stored_model(spark)).select(
        "country", "share"
    )
    assert collect_ordered_rows(shares) == [
        ("JP", 0.3333),
        ("US", 0.3333),
        ("NA", 0.1667),
        ("UNK", 0.1667),
    ]
    assert {
        row[-1]
        for row in rows(rankings.country_share(golden.stored_model(spark, patents=[])))
    } == {None}


def test_orphans_are_excluded_from_reports_but_included_in_dashboard(spark):
    model = golden.stored_model(spark, inventors=golden.CLEAN["inventors"][:2])
    assert rankings.top_inventors(model).count() == 2
    assert [row[-1] for row in rows(dashboard.top_inventors(model))] == [
        "Ada Ng",
        "Ken Ito",
        None,
        None,
        None,
    ]
    assert rows(audits.audit_bridge_links(model)) == [
        ("relationships.company_id", 9, 0, 0),
        ("relationships.inventor_id", 9, 3, 3),
        ("relationships.patent_id", 9, 0, 0),
    ]


def test_null_country_is_included_in_reports_but_excluded_from_dashboard(spark):
    model = golden.stored_model(
        spark, inventors=[("I1", "Ada Ng", None), ("I5", "Roe", "")]
    )
    assert rows(rankings.patents_by_country(model)) == [(None, 2, 1), ("", 1, 2)]
    assert rows(dashboard.top_countries(model)) == [(1, "", 1)]


def test_recent_years_are_ranked_by_year_not_patent_count(spark):
    assert rows(dashboard.recent_years(golden.stored_model(spark), 2)) == [
        (1, 2021, 1),
        (2, 2020, 2),
    ]


def test_key_audits_detect_invalid_keys(spark):
    model = golden.stored_model(
        spark, companies=[("C1", "Acme"), ("C1", None), (" C1", "Acme"), (None, "Bolt")]
    )
    assert rows(audits.audit_clean_keys(model.warehouse_tables())) == [
        ("companies", 4, 1, 1, 2, 1),
        ("inventors", 5, 0, 0, 0, 0),
        ("patents", 6, 0, 0, 0, 0),
        ("relationships", 9, 0, 0, 0, 0),
    ]


def test_text_report_uses_thousands_separators_and_keeps_empty_sections(spark):
    entries = [
        ("total", 1, "patents", 1234567),
        ("country_trends", 1, "", 12345),
        ("country_trends", 2, "US", 5),
    ]
    lines = reports.build_report_lines(
        make_df(spark, "section STRING, position INT, label STRING, n BIGINT", entries),
        top_n=1,
    )
    expected = [
        "Total Patents: 1,234,567",
        "Top Inventors:",
        "Top Companies:",
        "Top Countries:",
        "  1.  - 12,345",
    ]
    assert [line for _, line in rows(lines)][1:] == expected


def test_search_is_case_insensitive_and_deduplicates_terms(spark):
    patents = golden.stored_model(spark).patents
    result = rows(search.keyword_search(patents, "beam valve"))
    assert [row[:2] for row in result] == [("P1", 2), ("P5", 1)]
    assert rows(search.keyword_search(patents, "BEAM, Valve; beam!")) == result
    assert rows(search.keyword_search(patents, "beam valve", limit=1)) == result[1:]
    with pytest.raises(ValueError, match="No words"):
        search.keyword_search(patents, "?!")


def test_negative_forecast_is_clamped_to_zero(spark):
    forecasts = countries.forecast_patents(
        golden.stored_model(spark), 2018, 2019, years_ahead=1
    )
    assert rows(forecasts) == [("JP", 2020, -1.0, 0.0), ("US", 2020, -2.0, 0.0)]
