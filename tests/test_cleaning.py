"""Tests for the cleaning rules and the data model built on them."""

import pytest

from patloom.plans import cleaning
from patloom.plans.bridge import build_bridge
from patloom.schemas import CLEAN_SCHEMAS
from tests import golden
from tests.support import make_raw_extract, make_df, rows


@pytest.mark.parametrize("name", golden.CLEAN)
def test_clean_tables(spark, name):
    df = getattr(golden.extract_model(spark), name)
    assert rows(df) == golden.CLEAN[name]
    assert df.schema.simpleString() == CLEAN_SCHEMAS[name].simpleString()


@pytest.mark.parametrize(
    "view",
    [
        "inventor_links",
        "company_links",
        "country_links",
        "dated_inventor_links",
        "dated_company_links",
    ],
)
def test_links_from_extracts_match_links_from_bridge_table(spark, view):
    assert rows(getattr(golden.extract_model(spark), view)) == rows(
        getattr(golden.stored_model(spark), view)
    )


def test_bridge_is_cross_product_of_trimmed_distinct_keys_per_patent(spark):
    inventors = make_raw_extract(
        spark,
        "patent_id,inventor_id",
        [("P", "a"), (" P", "a "), ("P", "b"), ("P", " "), ("Q", "a")],
    )
    companies = make_raw_extract(
        spark,
        "patent_id,company_id",
        [("P", "x"), ("P", "y"), ("P\t", "z"), ("P", "x"), (None, "x")],
    )
    assert rows(build_bridge(inventors, companies)) == [
        ("P", i, c) for i in "ab" for c in "xyz"
    ]


def test_falls_back_to_individual_name_when_enabled_or_organization_column_is_missing(
    spark,
):
    assert rows(golden.extract_model(spark, individual_fallback=True).companies)[2] == (
        "C3",
        "Jo Park",
    )
    no_org_df = make_raw_extract(spark, *golden.RAW["companies"]).drop(
        "disambig_assignee_organization"
    )
    assert [name for _, name in rows(cleaning.clean_companies(no_org_df))] == [
        "Unknown Company"
    ] * 2 + ["Jo Park"]


@pytest.mark.parametrize(
    ("keep_inline", "expected"), [(False, ["", ""]), (True, ["", "inline"])]
)
def test_inline_abstract_is_kept_only_when_enabled(spark, keep_inline, expected):
    patents = cleaning.clean_patents(
        make_raw_extract(spark, "id,abstract", [("P1", "inline"), ("P2", " inline ")])
    )
    abstracts = cleaning.clean_abstracts(
        make_raw_extract(spark, "patent_id,abstract", [("P1", None)])
    )
    assert [
        row[2]
        for row in rows(cleaning.attach_abstracts(patents, abstracts, keep_inline))
    ] == expected


def test_year_column_takes_precedence_over_date(spark):
    years = ["2020.0", "2020.5", None]
    raw_df = make_raw_extract(
        spark,
        "id,date,Year",
        [(str(i), "1999-01-01", year) for i, year in enumerate(years)],
    )
    assert [row[-1] for row in rows(cleaning.clean_patents(raw_df))] == [
        2020,
        None,
        None,
    ]


def test_id_only_extract_is_filled_with_defaults(spark):
    assert rows(cleaning.clean_patents(make_raw_extract(spark, "id", [("P1",)]))) == [
        ("P1", "Unknown Title", "", None, None)
    ]


@pytest.mark.parametrize(
    ("stated", "expected"), [(None, "JP"), ("", "JP"), ("fr", "UNK"), (" ", "UNK")]
)
def test_any_non_empty_country_disables_location_lookup_for_all_rows(
    spark, stated, expected
):
    raw_df = make_raw_extract(
        spark, "id,country,location_id", [("I1", None, " L1 "), (None, stated, None)]
    )
    locations = make_df(spark, CLEAN_SCHEMAS["locations"], [("L1", "JP")])
    assert rows(cleaning.clean_inventors(raw_df, locations)) == [
        ("I1", "Unknown Inventor", expected)
    ]


def test_name_parts_are_used_only_when_full_name_column_is_missing(spark):
    raw_df = make_raw_extract(
        spark, "id,full_name,first_name", [("I1", None, "Ada"), ("I2", "  ", " ")]
    )
    assert rows(cleaning.inventor_rows(raw_df).select("inventor_id", "name")) == [
        ("I1", "Unknown Inventor"),
        ("I2", ""),
    ]
    from_parts_df = cleaning.inventor_rows(raw_df.drop("full_name")).select(
        "inventor_id", "name"
    )
    assert rows(from_parts_df) == [("I1", "Ada"), ("I2", "Unknown Inventor")]
