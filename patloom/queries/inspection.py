"""Row-level output of individual cleaning steps alongside their input, for tracing how values are derived."""

from pyspark.sql import DataFrame, SparkSession

from patloom.functions import parsing, text
from patloom.operators.conform import ensure_columns, require_keys, union_with_label
from patloom.operators.dedupe import keep_first, keep_last
from patloom.operators.ranking import first_rows
from patloom.plans import cleaning
from patloom.schemas import LONG, ROW_ID, TEXT, UNKNOWN_TITLE, schema_of
from patloom.sources.naming import HEADER_ALIASES, OWNER_FIRST_NAME, OWNER_LAST_NAME
from patloom.sources.tables import read_raw


def conformed_alt_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alternate patent extract with canonical column names and unchanged values."""
    return cleaning.conform(read_raw(spark, data_dir, "alt_patents"), "patents")


def patent_extracts_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both patent extracts under a common schema, filling missing columns with nulls."""
    schema = schema_of(row_id=LONG, **dict.fromkeys(HEADER_ALIASES["patents"], TEXT))
    extracts = {
        name: read_raw(spark, data_dir, name) for name in ("raw_patents", "alt_patents")
    }
    aligned = {
        name: ensure_columns(cleaning.conform(df, "patents"), schema)
        for name, df in extracts.items()
    }
    return union_with_label("table_name", aligned)


def linkable_assignee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignee rows that have both a patent ID and an assignee ID."""
    df = read_raw(spark, data_dir, "raw_assignees").select(
        ROW_ID, "patent_id", "assignee_id"
    )
    return require_keys(df, "patent_id", "assignee_id")


def alt_extract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct patent-inventor pairs in each alternate extract.

    An extract without an inventor column yields no rows instead of raising an error.
    """
    extracts = {
        name: read_raw(spark, data_dir, name)
        for name in ("alt_inventors", "alt_patents")
    }
    pairs = {
        name: cleaning.inventor_pair_rows(df).distinct()
        for name, df in extracts.items()
    }
    return union_with_label("table_name", pairs)


def first_patent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw row for each patent, which is the source of its cleaned record."""
    df = require_keys(read_raw(spark, data_dir, "raw_patents"), "patent_id")
    return keep_first(df, "patent_id").drop("loaded_at")


def latest_inventor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last raw row for each inventor, which has their latest name spelling and location."""
    df = require_keys(read_raw(spark, data_dir, "raw_inventors"), "inventor_id")
    return keep_last(df, "inventor_id").drop("loaded_at")


def leading_inventor_rows(
    spark: SparkSession, data_dir: str, rows: int = 12_000
) -> DataFrame:
    """Return the first rows of the inventor extract in source file order, which differs from storage order."""
    return first_rows(
        read_raw(spark, data_dir, "raw_inventors").drop("loaded_at"), [ROW_ID], rows
    )


def changes_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed to remove redelivered records."""
    return read_raw(spark, data_dir, "patent_updates").distinct()


def located_inventor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventor row with the country looked up from that row's location."""
    raw_df = read_raw(spark, data_dir, "raw_inventors")
    locations = cleaning.clean_locations(read_raw(spark, data_dir, "raw_locations"))
    return cleaning.with_location_country(
        cleaning.inventor_rows(raw_df), raw_df, locations
    ).drop("patent_id", "location_id")


def traced_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw patent ID alongside its normalized key."""
    df = read_raw(spark, data_dir, "raw_patents").select(ROW_ID, "patent_id")
    return df.withColumn("clean_id", text.normalize_key("patent_id"))


def traced_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw abstract alongside its cleaned text."""
    df = read_raw(spark, data_dir, "raw_abstracts").select(ROW_ID, "patent_abstract")
    return df.withColumn("abstract", text.fill_and_strip("patent_abstract"))


def traced_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw title alongside its cleaned value."""
    df = read_raw(spark, data_dir, "raw_patents").select(ROW_ID, "patent_title")
    return df.withColumn("title", text.default_if_empty("patent_title", UNKNOWN_TITLE))


def traced_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country code in the alternate inventor extract alongside its normalized value."""
    df = read_raw(spark, data_dir, "alt_inventors").select(ROW_ID, "country_code")
    return df.withColumn("country", text.normalize_country("country_code"))


def traced_inventor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventor row's first and last name alongside the derived full name."""
    df = cleaning.conform(read_raw(spark, data_dir, "raw_inventors"), "inventors")
    return df.select(
        ROW_ID,
        "name_first",
        "name_last",
        text.full_name("name_first", "name_last").alias("name"),
    )


def traced_owner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignee row's organization and derived name, which falls back to the individual's name."""
    organization_col = "disambig_assignee_organization"
    name = text.assignee_name(organization_col, OWNER_FIRST_NAME, OWNER_LAST_NAME)
    return read_raw(spark, data_dir, "raw_assignees").select(
        ROW_ID, organization_col, name.alias("name")
    )


def traced_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string alongside the parsed date."""
    df = read_raw(spark, data_dir, "raw_patents").select(ROW_ID, "patent_date")
    return df.withColumn("filing_date", parsing.parse_date("patent_date"))


def traced_date_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application date in the alternate patent extract alongside its year."""
    df = read_raw(spark, data_dir, "alt_patents").select(ROW_ID, "application_date")
    return df.withColumn("year", parsing.extract_year("application_date"))


def traced_supplier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw year in the alternate patent extract alongside the parsed integer."""
    df = read_raw(spark, data_dir, "alt_patents").select(ROW_ID, "year")
    return df.withColumn("clean_year", parsing.coerce_integer("year"))
