"""Check analytics and audit queries against hand-computed results on a small dataset.

The dataset includes ties, years without patents, undated patents, and orphaned patent and location references.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from patloom.queries import analytics, deliveries, listings, maintenance, quality
from tests.support import rows, collect_ordered_rows, write_raw_tables

# Patent ID -> (title, date, inventor IDs, assignee IDs). P9 is referenced but missing from raw_patents.
PATENTS = {
    "P1": ("Wet valve", "2016-01-01", "ab", "X"),
    "P2": ("Valve seal", "2016-02-02", "a", "Y"),
    "P3": ("Laser", "2017-03-03", "abc", "XY"),
    "P4": ("Laser valve laser", "2021-04-04", "ad", "Z"),
    "P5": ("Laser lens", "2021-05-05", "b", "X"),
    "P6": ("Idea", None, "c", ""),
    "P7": ("Seal", "2016-07-07", "ad", "Y"),
    "P8": ("Sketch", "junk", "", ""),
    "P9": (None, None, "bc", "Z"),
}
INVENTORS = {
    "a": ("Ada", "Ng", "L1"),
    "b": ("Bo", "Li", "L2"),
    "c": ("ADA", "NG", "L1"),
    "d": ("Di", "Po", "L9"),
}
COMPANIES = {"X": "Acme Inc", "Y": "ACME Corp.", "Z": "Zeta"}


def make_march_timestamp(day):
    return datetime(2025, 3, day, tzinfo=UTC)


def add_ingestion_metadata(records):
    return [
        (row_id, *record, make_march_timestamp(1))
        for row_id, record in enumerate(records)
    ]


TABLES = {
    "raw_patents": add_ingestion_metadata(
        [
            (patent_id, None, title, patent_date)
            for patent_id, (title, patent_date, *_) in PATENTS.items()
            if title
        ]
        + [("P1", None, "Dry valve", "1999-01-01")]
    ),
    "raw_abstracts": add_ingestion_metadata([("P1", "Text"), ("P2", " ")]),
    "raw_inventors": add_ingestion_metadata(
        [
            (patent_id, inventor_id, *INVENTORS[inventor_id])
            for patent_id, (*_, inventor_ids, _) in PATENTS.items()
            for inventor_id in inventor_ids
        ]
        + [("P2", "a", "Ada", "Ng", "L2")]
    ),
    "raw_assignees": add_ingestion_metadata(
        [
            (patent_id, assignee_id, COMPANIES[assignee_id], None, None)
            for patent_id, (*_, assignee_ids) in PATENTS.items()
            for assignee_id in assignee_ids
        ]
    ),
    "raw_locations": [
        (0, "L1", "Austin", "US"),
        (1, "L2", " ", " de"),
        (2, "L3", None, None),
    ],
    "alt_patents": [
        (0, "P1", "Wet valve", None, None, "2016-01-01", None),
        (1, "P2", "Valve seal", None, None, None, None),
        (2, "A1", "Other", None, None, None, None),
    ],
    "alt_inventors": [
        (0, "P1", "a", "", "Ada", None, None, None),
        (1, "P1", "b", None, None, "Li", None, None),
    ],
    "patent_updates": [
        (
            2,
            "P1",
            "upsert",
            "Wins the tie",
            None,
            make_march_timestamp(2),
            make_march_timestamp(3),
        ),
        (
            1,
            "P1",
            "upsert",
            "Loses the tie",
            None,
            make_march_timestamp(2),
            make_march_timestamp(4),
        ),
        (
            3,
            "P1",
            "upsert",
            "Too late",
            None,
            make_march_timestamp(11),
            make_march_timestamp(11),
        ),
        (
            4,
            "P2",
            "withdraw",
            None,
            None,
            make_march_timestamp(10),
            make_march_timestamp(12),
        ),
    ],
    "landing_files": [
        (10, 1, "patents.csv", "ID, Patent_Title ,title\nP1,a,b\nP2\nP3,a,b,c\n"),
        (11, 1, "g_patent.csv", "id,abstract\nP1,not the chosen file\n"),
    ],
}

# Each query maps to ((filter condition, select expression), expected rows).
SELECT_ALL = ("true", "*")
EXPECTED_RESULTS = {
    analytics.country_year_trends: (
        SELECT_ALL,
        [
            ("DE", 2016, 1, 1 / 2, 1 / 3, None),
            ("DE", 2017, 1, 1 / 3, 1.0, 0.0),
            ("DE", 2021, 1, 1.0, 1 / 2, None),
            ("UNK", 2016, 1, 1 / 2, 1 / 3, None),
            ("UNK", 2021, 1, 1 / 2, 1 / 2, None),
            ("US", 2016, 3, 2.0, 1.0, None),
            ("US", 2017, 1, 2 / 3, 1.0, -2 / 3),
            ("US", 2021, 1, 1 / 2, 1 / 2, None),
        ],
    ),
    analytics.country_collaboration: (SELECT_ALL, [("DE", "US", 3, 3 / 8)]),
    analytics.patent_count_cube: (
        ("year IS NULL OR (country IS NULL AND company_id IS NULL)", "*"),
        [
            *[
                (None, None, None, 6),
                (None, None, "X", 3),
                (None, None, "Y", 3),
                (None, None, "Z", 1),
            ],
            *[(None, "DE", None, 3), (None, "DE", "X", 3), (None, "DE", "Y", 1)],
            *[(None, "UNK", None, 2), (None, "UNK", "Y", 1), (None, "UNK", "Z", 1)],
            *[
                (None, "US", None, 5),
                (None, "US", "X", 2),
                (None, "US", "Y", 3),
                (None, "US", "Z", 1),
            ],
            *[(2016, None, None, 3), (2017, None, None, 1), (2021, None, None, 2)],
        ],
    ),
    analytics.top_companies_per_year: (
        SELECT_ALL,
        [
            (2016, 1, "Y", "ACME Corp.", 2, None),
            (2016, 2, "X", "Acme Inc", 1, None),
            (2017, 1, "Y", "ACME Corp.", 1, 1),
            (2017, 2, "X", "Acme Inc", 1, 2),
            (2021, 1, "X", "Acme Inc", 1, None),
            (2021, 2, "Z", "Zeta", 1, None),
        ],
    ),
    analytics.company_portfolios: (
        SELECT_ALL,
        [
            ("X", "Acme Inc", 3, 3, 2, 1, 2016, 2021, "b"),
            ("Y", "ACME Corp.", 3, 4, 3, 1, 2016, 2017, "a"),
            ("Z", "Zeta", 2, 4, 3, 0, 2021, 2021, "a"),
        ],
    ),
    analytics.company_growth: (
        SELECT_ALL,
        [
            *[
                ("X", 2016, 1, 1, 1),
                ("X", 2017, 1, 2, 2),
                ("X", 2018, 0, 2, 2),
                ("X", 2019, 0, 2, 2),
            ],
            *[("X", 2020, 0, 2, 2), ("X", 2021, 1, 2, 3)],
            *[("Y", 2016, 2, 2, 2), ("Y", 2017, 1, 3, 3), ("Z", 2021, 1, 1, 1)],
        ],
    ),
    analytics.ownership_concentration: (
        SELECT_ALL,
        [(2016, 2, 3, 5 / 9, 1), (2017, 2, 2, 0.5, 1), (2021, 2, 2, 0.5, 1)],
    ),
    analytics.company_co_ownership: (SELECT_ALL, [("X", "Y", 1, 1 / 3, 1 / 3)]),
    analytics.company_name_variants: (
        SELECT_ALL,
        [("X", "acme", "X", 5), ("Y", "acme", "X", 5)],
    ),
    analytics.inventor_careers: (
        SELECT_ALL,
        [
            ("a", 5, 3, 1, 2016, 2021, 2),
            ("b", 4, 3, 2, 2016, 2021, 2),
            ("c", 2, 3, 3, 2017, 2017, 1),
            ("d", 2, 2, 3, 2016, 2021, 1),
        ],
    ),
    analytics.inventor_moves: (
        SELECT_ALL,
        [
            ("a", 2017, 2016, "Y", "X"),
            ("a", 2021, 2017, "X", "Z"),
            ("d", 2021, 2016, "Y", "Z"),
        ],
    ),
    analytics.company_talent_flows: (
        SELECT_ALL,
        [
            *[("X", 2017, 1, 0, 1), ("X", 2021, 0, 1, -1)],
            *[("Y", 2017, 0, 1, -1), ("Y", 2021, 0, 1, -1), ("Z", 2021, 2, 0, 2)],
        ],
    ),
    analytics.inventor_cohort_retention: (
        SELECT_ALL,
        [
            (2016, 0, 3, 3, 1.0),
            (2016, 1, 2, 3, 2 / 3),
            (2016, 5, 3, 3, 1.0),
            (2017, 0, 1, 1, 1.0),
        ],
    ),
    analytics.team_size_by_year: (
        SELECT_ALL,
        [
            (2016, 3, 1, 5 / 3, 2.0, 2),
            (2017, 1, 0, 3.0, 3.0, 3),
            (2021, 2, 1, 1.5, 1.5, 2),
        ],
    ),
    analytics.inventor_namesakes: (
        SELECT_ALL,
        [
            ("X", "ada ng", ("a", "c"), 2),
            ("Y", "ada ng", ("a", "c"), 3),
            ("Z", "ada ng", ("a", "c"), 2),
        ],
    ),
    analytics.export_patent_documents: (
        ("patent_id IN ('P1', 'P6', 'P8', 'P9')", "*"),
        [
            (
                "P1",
                "Wet valve",
                "Text",
                date(2016, 1, 1),
                (("a", "Ada Ng", "US"), ("b", "Bo Li", "DE")),
            )
            + ((("X", "Acme Inc"),),),
            ("P6", "Idea", "", None, (("c", "ADA NG", "US"),), ()),
            ("P8", "Sketch", "", None, (), ()),
        ],
    ),
    analytics.rising_title_terms: (
        SELECT_ALL,
        [("laser", 2, 1, 2, 1.5), ("lens", 1, 0, 1, 2.0), ("valve", 3, 2, 1, 2 / 3)],
    ),
    quality.audit_conflicting_keys: (
        SELECT_ALL,
        [
            ("inventor_country", "a", 2, "US", 1),
            ("patent_title", "P1", 2, "Wet valve", 1),
        ],
    ),
    quality.profile_raw_columns: (
        (
            "table_name = 'raw_locations' OR column_name = 'patent_type'",
            "* EXCEPT (table_name)",
        ),
        [
            ("disambig_city", 1, 1, 0, 1, 6, False),
            ("disambig_country", 1, 0, 1, 2, 3, False),
            ("location_id", 0, 0, 0, 3, 2, False),
            ("patent_type", 9, 0, 0, 0, None, True),
        ],
    ),
    quality.link_coverage_by_year: (
        SELECT_ALL,
        [
            (None, 2, 0, 1, 0, 1, 2),
            (2016, 3, 3, 0, 0, 0, 2),
            (2017, 1, 1, 0, 0, 0, 1),
            (2021, 2, 2, 0, 0, 0, 2),
        ],
    ),
    quality.reconcile_patent_extracts: (
        ("patent_id <= 'P3'", "*"),
        [
            ("A1", "alt_only", None, "Other", None, None),
            ("P2", "changed", "Valve seal", "Valve seal", date(2016, 2, 2), None),
            ("P3", "main_only", "Laser", None, date(2017, 3, 3), None),
        ],
    ),
    quality.unfilled_columns: (
        ("all_null", "column_name"),
        [("country_code",), ("location_id",)],
    ),
    deliveries.delivery_health: (
        SELECT_ALL,
        [(1, "patents", 10, 3, 1, 1, ("abstract", "filing_date", "year"))],
    ),
    deliveries.resolve_header_aliases: (
        ("true", "* EXCEPT (source)"),
        [
            (10, "abstract", None, None),
            (10, "filing_date", None, None),
            (10, "patent_id", 1, "ID"),
            (10, "title", 3, "title"),
            (10, "year", None, None),
        ],
    ),
    maintenance.patents_as_of: (
        ("patent_id <= 'P3'", "title"),
        [("Laser",), ("Wins the tie",)],
    ),
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def results(spark, small_dir):
    """Return a future per query. Queries run concurrently because small queries leave most cores idle."""

    def run_query(query, condition, columns):
        return rows(query(spark, small_dir).filter(condition).selectExpr(columns))

    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(run_query, query, *selection)
            for query, (selection, _) in EXPECTED_RESULTS.items()
        }


def round_floats(records):
    return [
        tuple(round(value, 12) if isinstance(value, float) else value for value in row)
        for row in records
    ]


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_matches_expected_result(results, query):
    assert round_floats(results[query].result()) == round_floats(
        EXPECTED_RESULTS[query][1]
    )


def test_patents_are_sorted_by_date_descending_with_nulls_last(spark, small_dir):
    ordered_rows = collect_ordered_rows(listings.patents_newest_first(spark, small_dir))
    assert [row[0] for row in ordered_rows] == [
        "P4",
        "P5",
        "P3",
        "P1",
        "P2",
        "P7",
        "P6",
        "P8",
    ]
