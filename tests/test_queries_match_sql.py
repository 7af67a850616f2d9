"""Check that each query with a SQL equivalent matches it exactly on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patloom.queries import (
    analytics,
    analytics_sql,
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    deliveries,
    deliveries_sql,
    inspection,
    inspection_sql,
    listings,
    listings_sql,
    maintenance,
    maintenance_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, settings

QUERY_SQL_PAIRS = [
    (deliveries.resolve_source_files, deliveries_sql.SOURCE_FILES),
    (deliveries.detect_delimiters, deliveries_sql.DELIMITERS),
    (deliveries.scan_delimited_files, deliveries_sql.DATA_RECORDS),
    (deliveries.resolve_header_aliases, deliveries_sql.HEADER_MATCHES),
    (deliveries.delivery_health, deliveries_sql.DELIVERY_HEALTH),
    (deliveries.ingest_patent_files, deliveries_sql.PATENTS_PER_DROP),
    (deliveries.ingest_inventor_files, deliveries_sql.INVENTORS_PER_DROP),
    (deliveries.ingest_pair_files, deliveries_sql.PAIRS_PER_DROP),
    (cleaning.clean_locations, cleaning_sql.CLEAN_LOCATIONS),
    (cleaning.clean_abstracts, cleaning_sql.CLEAN_ABSTRACTS),
    (cleaning.clean_patents, cleaning_sql.CLEAN_PATENTS),
    (cleaning.clean_inventors, cleaning_sql.CLEAN_INVENTORS),
    (cleaning.clean_companies, cleaning_sql.CLEAN_COMPANIES),
    (
        cleaning.clean_companies_with_individuals,
        cleaning_sql.CLEAN_COMPANIES_WITH_INDIVIDUALS,
    ),
    (cleaning.clean_alt_patents, cleaning_sql.CLEAN_ALT_PATENTS),
    (cleaning.clean_alt_inventors, cleaning_sql.CLEAN_ALT_INVENTORS),
    (cleaning.corrected_alt_patents, cleaning_sql.CORRECTED_ALT_PATENTS),
    (cleaning.merged_inventors, cleaning_sql.MERGED_INVENTORS),
    (cleaning.inventor_pairs, cleaning_sql.INVENTOR_PAIRS),
    (cleaning.company_pairs, cleaning_sql.COMPANY_PAIRS),
    (cleaning.build_relationships, cleaning_sql.RELATIONSHIPS),
    (reports.total_patents, reports_sql.TOTAL_PATENTS),
    (reports.top_inventors, reports_sql.TOP_INVENTORS),
    (reports.top_companies, reports_sql.TOP_COMPANIES),
    (reports.patents_by_country, reports_sql.PATENTS_BY_COUNTRY),
    (reports.patents_by_year, reports_sql.PATENTS_BY_YEAR),
    (reports.patent_details, reports_sql.PATENT_DETAILS),
    (reports.repeat_inventors, reports_sql.REPEAT_INVENTORS),
    (reports.inventor_ranking, reports_sql.INVENTOR_RANKING),
    (reports.country_share, reports_sql.COUNTRY_SHARE),
    (reports.star_view, reports_sql.DENORMALIZED_TABLE),
    (reports.patent_star_table, reports_sql.DENORMALIZED_TABLE),
    (reports.stored_analyses, reports_sql.STORED_ANALYSES),
    (reports.report_csv, reports_sql.CSV_REPORT_LINES),
    (reports.report_json, reports_sql.JSON_REPORT),
    (reports.report_text, reports_sql.TEXT_REPORT),
    (dashboard.summary_cards, dashboard_sql.SUMMARY_CARDS),
    (dashboard.year_trend, dashboard_sql.YEAR_TREND),
    (dashboard.recent_years, dashboard_sql.RECENT_YEARS),
    (dashboard.company_chart, dashboard_sql.COMPANY_CHART),
    (dashboard.inventor_chart, dashboard_sql.INVENTOR_CHART),
    (dashboard.country_chart, dashboard_sql.COUNTRY_CHART),
    (dashboard.abstract_length_chart, dashboard_sql.ABSTRACT_LENGTH_CHART),
    (dashboard.table_previews, dashboard_sql.TABLE_PREVIEWS),
    (dashboard.abstract_lengths, dashboard_sql.ABSTRACT_LENGTHS),
    (dashboard.abstract_length_histogram, dashboard_sql.ABSTRACT_LENGTH_HISTOGRAM),
    (dashboard.abstract_length_density, dashboard_sql.ABSTRACT_LENGTH_DENSITY),
    (dashboard.sample_abstract_lengths, dashboard_sql.SAMPLED_ABSTRACT_LENGTHS),
    (dashboard.title_length_histogram, dashboard_sql.TITLE_LENGTH_HISTOGRAM),
    (dashboard.title_length_density, dashboard_sql.TITLE_LENGTH_DENSITY),
    (quality.audit_primary_keys, quality_sql.KEY_VIOLATIONS),
    (quality.audit_foreign_keys, quality_sql.FOREIGN_KEY_VIOLATIONS),
    (quality.audit_conflicting_keys, quality_sql.CONFLICTING_KEYS),
    (quality.profile_raw_columns, quality_sql.COLUMN_PROFILES),
    (quality.unfilled_columns, quality_sql.ALL_NULL_COLUMNS),
    (quality.link_coverage_by_year, quality_sql.LINK_COVERAGE),
    (quality.reconcile_patent_extracts, quality_sql.EXTRACT_DIFFERENCES),
    (maintenance.export_inventors, cleaning_sql.CLEAN_INVENTORS),
    (maintenance.export_all_patents, maintenance_sql.ALL_PATENTS),
    (maintenance.load_warehouse, maintenance_sql.WAREHOUSE_PARTITIONS),
    (maintenance.load_and_audit, maintenance_sql.WAREHOUSE_AUDIT),
    (maintenance.load_and_size_patents, maintenance_sql.PATENT_SIZES),
    (maintenance.load_trial_warehouse, maintenance_sql.TRIAL_WAREHOUSE),
    (maintenance.load_capped_tables, maintenance_sql.TRIAL_LOADS),
    (maintenance.union_patent_batches, maintenance_sql.MERGED_PATENTS),
    (maintenance.upsert_patents, maintenance_sql.UPDATED_PATENTS),
    (maintenance.patent_history, maintenance_sql.PATENT_HISTORY),
    (maintenance.patents_as_of, maintenance_sql.PATENTS_AS_OF),
    (streams.stream_year_counts, reports_sql.PATENTS_BY_YEAR),
    (streams.stream_relationships, streams_sql.TIMED_RELATIONSHIPS),
    (streams.stream_abstract_upsert, streams_sql.LATEST_ABSTRACTS),
    (streams.stream_company_totals, streams_sql.COMPANY_TOTALS),
    (streams.stream_update_windows, streams_sql.DAILY_CHANGES),
    (streams.stream_unassigned_patents, streams_sql.UNASSIGNED_PATENTS),
    (analytics.country_year_trends, analytics_sql.COUNTRY_YEAR_TRENDS),
    (analytics.forecast_country_patents, analytics_sql.COUNTRY_FORECASTS),
    (analytics.country_collaboration, analytics_sql.COUNTRY_COLLABORATION),
    (analytics.patent_count_cube, analytics_sql.PATENT_COUNT_CUBE),
    (analytics.top_companies_per_year, analytics_sql.TOP_COMPANIES_PER_YEAR),
    (analytics.company_portfolios, analytics_sql.COMPANY_PORTFOLIOS),
    (analytics.company_growth, analytics_sql.COMPANY_GROWTH),
    (analytics.ownership_concentration, analytics_sql.OWNERSHIP_CONCENTRATION),
    (analytics.company_co_ownership, analytics_sql.COMPANY_CO_OWNERSHIP),
    (analytics.company_name_variants, analytics_sql.COMPANY_NAME_VARIANTS),
    (analytics.inventor_careers, analytics_sql.INVENTOR_CAREERS),
    (analytics.inventor_moves, analytics_sql.INVENTOR_MOVES),
    (analytics.company_talent_flows, analytics_sql.TALENT_FLOWS),
    (analytics.inventor_cohort_retention, analytics_sql.COHORT_RETENTION),
    (analytics.team_size_by_year, analytics_sql.TEAM_SIZES),
    (analytics.inventor_namesakes, analytics_sql.DUPLICATE_INVENTORS),
    (analytics.export_patent_documents, analytics_sql.PATENT_DOCUMENTS),
    (analytics.rising_title_terms, analytics_sql.RISING_TITLE_TERMS),
    (analytics.patent_keyword_search, analytics_sql.KEYWORD_MATCHES),
    (network.coinventor_edges, network_sql.COINVENTOR_EDGES),
    (network.inventor_triangles, network_sql.INVENTOR_TRIANGLES),
    (inspection.conformed_alt_patents, inspection_sql.CONFORMED_ALT_PATENTS),
    (inspection.patent_extracts_aligned, inspection_sql.PATENT_EXTRACTS_ALIGNED),
    (inspection.linkable_assignee_rows, inspection_sql.LINKABLE_ASSIGNEE_ROWS),
    (inspection.alt_extract_pairs, inspection_sql.ALT_EXTRACT_PAIRS),
    (inspection.first_patent_rows, inspection_sql.FIRST_PATENT_ROWS),
    (inspection.latest_inventor_rows, inspection_sql.LATEST_INVENTOR_ROWS),
    (inspection.leading_inventor_rows, inspection_sql.LEADING_INVENTOR_ROWS),
    (inspection.changes_without_redeliveries, inspection_sql.DEDUPLICATED_CHANGES),
    (inspection.located_inventor_rows, cleaning_sql.INVENTOR_ROWS),
    (inspection.traced_ids, inspection_sql.TRACED_IDS),
    (inspection.traced_abstracts, inspection_sql.TRACED_ABSTRACTS),
    (inspection.traced_titles, inspection_sql.TRACED_TITLES),
    (inspection.traced_countries, inspection_sql.TRACED_COUNTRIES),
    (inspection.traced_inventor_names, inspection_sql.TRACED_INVENTOR_NAMES),
    (inspection.traced_owner_names, inspection_sql.TRACED_OWNER_NAMES),
    (inspection.traced_dates, inspection_sql.TRACED_DATES),
    (inspection.traced_date_years, inspection_sql.TRACED_DATE_YEARS),
    (inspection.traced_supplier_years, inspection_sql.TRACED_SUPPLIER_YEARS),
    (listings.inventor_directory, listings_sql.INVENTOR_DIRECTORY),
    (listings.dated_patents, cleaning_sql.PATENT_YEARS),
    (listings.returning_inventors, listings_sql.RETURNING_INVENTORS),
    (listings.inventors_per_country, listings_sql.INVENTORS_PER_COUNTRY),
    (listings.patents_per_inventor, listings_sql.PATENTS_PER_INVENTOR),
    (listings.bridge_with_inventor_names, listings_sql.BRIDGE_WITH_INVENTOR_NAMES),
    (listings.bridge_with_countries, listings_sql.BRIDGE_WITH_COUNTRIES),
    (listings.patents_per_company, listings_sql.PATENTS_PER_COMPANY),
    (listings.company_ranks, listings_sql.COMPANY_RANKS),
    (listings.countries_by_inventors, listings_sql.COUNTRIES_BY_INVENTORS),
    (listings.patents_newest_first, cleaning_sql.PATENT_METADATA),
    (listings.largest_teams, listings_sql.LARGEST_TEAMS),
    (listings.inventor_sample, listings_sql.INVENTOR_SAMPLE),
    (listings.company_shares, listings_sql.COMPANY_SHARES),
    (listings.company_captions, listings_sql.COMPANY_CAPTIONS),
    (listings.company_leaders_json, listings_sql.TOP_COMPANIES_JSON),
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Compare each selected query with its SQL on one dataset and return a future per query.

    Comparisons run concurrently because small queries leave most cores idle.
    The edge-case dataset uses the query plans intended for large inputs.
    """
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with settings(
        spark, LARGE_INPUT_CONF if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(compare, query, sql)
            for query, sql in QUERY_SQL_PAIRS
            if query in selected
        }


@pytest.mark.parametrize("query", [query for query, _ in QUERY_SQL_PAIRS])
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
