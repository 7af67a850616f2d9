"""Analytical queries on countries, companies, inventors and patent text."""

from pyspark.sql import DataFrame, SparkSession

from patloom.jobs import publish
from patloom.plans import (
    companies,
    countries,
    dashboard,
    identities,
    inventors,
    search,
    sketches,
)
from patloom.plans.model import ExtractModel
from patloom.storage.scratch import new_folder


def country_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whole and fractional patent counts per country and year, with share and year-over-year growth."""
    return countries.country_year_trends(ExtractModel.from_parquet(spark, data_dir))


def forecast_country_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's patent counts for 2025-2027 from its 2015-2024 linear trend."""
    return countries.forecast_patents(
        ExtractModel.from_parquet(spark, data_dir), first_year=2015, last_year=2024
    )


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-invented patents for each pair of countries."""
    return countries.country_collaboration(ExtractModel.from_parquet(spark, data_dir))


def patent_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a cube of exact distinct patent counts by year, country and company."""
    return publish.publish_count_cube(
        ExtractModel.from_parquet(spark, data_dir), new_folder(spark, "cube")
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patent and inventor counts by year and country by rolling up stored sketches."""
    model = ExtractModel.from_parquet(spark, data_dir)
    return sketches.roll_up_sketches(
        publish.publish_distinct_summaries(model, new_folder(spark, "summaries"))
    )


def top_companies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten companies by patent count, with their rank in the previous year."""
    return companies.top_companies_per_year(ExtractModel.from_parquet(spark, data_dir))


def company_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's patents and inventors."""
    return companies.company_portfolios(ExtractModel.from_parquet(spark, data_dir))


def company_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled yearly patent counts per company, with rolling five-year and cumulative totals."""
    return companies.company_growth(ExtractModel.from_parquet(spark, data_dir))


def ownership_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure patent ownership concentration per year (Herfindahl-Hirschman index and top-ten share)."""
    return companies.ownership_concentration(ExtractModel.from_parquet(spark, data_dir))


def company_co_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-owned patents for each pair of companies."""
    return companies.company_co_ownership(ExtractModel.from_parquet(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids whose names differ only in case, punctuation or legal suffix."""
    return identities.company_name_variants(ExtractModel.from_parquet(spark, data_dir))


def inventor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a career summary and overall rank for each inventor."""
    return inventors.inventor_careers(ExtractModel.from_parquet(spark, data_dir))


def inventor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventors' moves from one company to another."""
    return inventors.inventor_moves(ExtractModel.from_parquet(spark, data_dir))


def company_talent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventor arrivals from and departures to other companies, per company and year."""
    return inventors.talent_flows(ExtractModel.from_parquet(spark, data_dir))


def inventor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention per first-patent-year cohort: how many inventors patent again in later years."""
    return inventors.cohort_retention(ExtractModel.from_parquet(spark, data_dir))


def team_size_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventor team size statistics per year."""
    return inventors.team_size_by_year(ExtractModel.from_parquet(spark, data_dir))


def inventor_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate inventors: different ids with the same name at the same company."""
    return identities.find_duplicate_inventors(
        ExtractModel.from_parquet(spark, data_dir)
    )


def export_patent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return one nested JSON record per patent, with its inventors and assignees."""
    return publish.export_documents(
        ExtractModel.from_parquet(spark, data_dir), new_folder(spark, "documents")
    )


def rising_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 title terms with the highest growth in patent count from 2015-2019 to 2020-2024."""
    patents_df = ExtractModel.from_parquet(spark, data_dir).bibliography
    return search.rising_title_terms(
        patents_df, earlier=(2015, 2019), recent=(2020, 2024)
    )


def patent_keyword_search(
    spark: SparkSession,
    data_dir: str,
    words: str = "porous battery separator",
    limit: int = 100,
) -> DataFrame:
    """Return the patents whose title and abstract best match the search terms in ``words``."""
    return search.keyword_search(
        ExtractModel.from_parquet(spark, data_dir).patents, words, limit
    )


def approx_abstract_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of abstract length per year."""
    return sketches.length_quantiles(
        dashboard.abstract_lengths(ExtractModel.from_parquet(spark, data_dir).patents)
    )
