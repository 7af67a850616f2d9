"""Data quality audits of the raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from patloom.operators.conform import union_with_label
from patloom.plans import audits, cleaning, sketches
from patloom.plans.model import ExtractModel
from patloom.sources.tables import SOURCE_TABLES, read_raw


def _read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in SOURCE_TABLES.values()}


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, duplicate keys and missing names in each raw extract."""
    return audits.audit_raw_keys(_read_extracts(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference a nonexistent patent, inventor, company or location."""
    return audits.audit_extract_links(ExtractModel.from_parquet(spark, data_dir))


def audit_conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with conflicting attribute values and report what keep-first deduplication discards."""
    return audits.find_conflicting_keys(ExtractModel.from_parquet(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column for nulls, blanks, whitespace padding, cardinality and maximum length."""
    profiles = {
        name: audits.profile_columns(df)
        for name, df in _read_extracts(spark, data_dir).items()
    }
    return union_with_label("table_name", profiles)


def unfilled_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all-null columns in the alternate inventor extract. An all-null country triggers the location lookup."""
    return audits.all_null_columns(read_raw(spark, data_dir, "alt_inventors"))


def link_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year that lack an inventor, assignee or abstract.

    Patents missing an inventor or assignee are excluded from the rankings.
    """
    return audits.patent_link_coverage(ExtractModel.from_parquet(spark, data_dir))


def reconcile_patent_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patents that differ between the main and alternate extracts."""
    main_df, alt_df = (
        cleaning.clean_patents(read_raw(spark, data_dir, name))
        for name in ("raw_patents", "alt_patents")
    )
    return audits.reconcile_patents(main_df, alt_df)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: inventor, location and assignee IDs on at least 0.5% of rows, which may be over-merged."""
    inventors, assignees = (
        read_raw(spark, data_dir, name) for name in ("raw_inventors", "raw_assignees")
    )
    return sketches.find_heavy_hitters(
        {"inventor_id": inventors, "location_id": inventors, "assignee_id": assignees}
    )
