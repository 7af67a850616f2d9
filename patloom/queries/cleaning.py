"""Queries that build the cleaned tables and the patent-inventor-company bridge table."""

from pyspark.sql import DataFrame, SparkSession

from patloom.operators.dedupe import union_batches
from patloom.plans import cleaning
from patloom.plans.model import ExtractModel
from patloom.sources.tables import read_raw


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location, with its country."""
    return ExtractModel.from_parquet(spark, data_dir).locations


def clean_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest abstract for each patent."""
    return ExtractModel.from_parquet(spark, data_dir).abstracts


def clean_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per patent, with its abstract."""
    return ExtractModel.from_parquet(spark, data_dir).patents


def clean_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inventor, with their full name and the country of their first location."""
    return ExtractModel.from_parquet(spark, data_dir).inventors


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per owner. Owners who are people go by ``Unknown Company``."""
    return ExtractModel.from_parquet(spark, data_dir).companies


def clean_companies_with_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per assignee, keeping individuals' names. ``kind`` distinguishes them from organizations."""
    return cleaning.clean_companies(
        read_raw(spark, data_dir, "raw_assignees"), "kind", individual_fallback=True
    )


def clean_alt_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the alternate patent extract, which has different headers, inline abstracts and its own year column."""
    return cleaning.clean_patents(read_raw(spark, data_dir, "alt_patents"))


def clean_alt_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the alternate inventor extract, which has full name and country columns."""
    return cleaning.clean_inventors(
        read_raw(spark, data_dir, "alt_inventors"), clean_locations(spark, data_dir)
    )


def corrected_alt_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alternate patent extract, overriding inline abstracts with the abstracts table where available."""
    patents_df = clean_alt_patents(spark, data_dir)
    abstracts_df = clean_abstracts(spark, data_dir)
    return cleaning.attach_abstracts(patents_df, abstracts_df, keep_inline=True)


def merged_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both inventor extracts and deduplicate by id, giving precedence to the main extract."""
    return union_batches(
        [clean_inventors(spark, data_dir), clean_alt_inventors(spark, data_dir)],
        "inventor_id",
    )


def inventor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct patent-inventor pairs."""
    return cleaning.inventor_pair_rows(
        read_raw(spark, data_dir, "raw_inventors")
    ).distinct()


def company_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct patent-company ownership pairs."""
    return cleaning.company_pair_rows(
        read_raw(spark, data_dir, "raw_assignees")
    ).distinct()


def build_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table, which pairs every inventor of a patent with each of its assignees."""
    return ExtractModel.from_parquet(spark, data_dir).relationships
