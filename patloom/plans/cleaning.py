"""Clean raw extracts into the canonical tables.

Extracts may use any accepted column aliases and must have a ``row_id`` column that gives their file order. The
``*_rows`` functions are row-level transformations that also work on streams. The ``clean_*`` functions then
deduplicate the entire input, keeping one whole row per id. Rows with a null or blank id are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions.parsing import coerce_integer, parse_date
from patloom.functions.text import (
    assignee_name,
    default_if_empty,
    fill_and_strip,
    full_name,
    normalize_country,
    normalize_key,
)
from patloom.operators.conform import (
    resolve_aliases,
    require_keys,
    standardize_columns,
    with_text_columns,
)
from patloom.operators.dedupe import keep_first, keep_last
from patloom.operators.skew import HotKeys
from patloom.schemas import (
    CLEAN_SCHEMAS,
    ROW_ID,
    UNKNOWN_COMPANY,
    UNKNOWN_COUNTRY,
    UNKNOWN_INVENTOR,
    UNKNOWN_TITLE,
)
from patloom.sources.naming import (
    HEADER_ALIASES,
    INDIVIDUAL_OWNER_ALIASES,
    OWNER_FIRST_NAME,
    OWNER_LAST_NAME,
)


def conform(raw: DataFrame, source: str) -> DataFrame:
    """Rename an extract's columns to the canonical names for its source."""
    return standardize_columns(raw, HEADER_ALIASES[source])


def _has_column(raw: DataFrame, source: str, column: str) -> bool:
    """Return whether an extract has a column under any of its aliases."""
    return column in resolve_aliases(raw.columns, HEADER_ALIASES[source])


def _filter_valid_keys(raw: DataFrame, source: str, *keys: str) -> DataFrame:
    """Return the rows that have all of ``keys`` populated, with every canonical column of the source."""
    return require_keys(
        with_text_columns(conform(raw, source), *HEADER_ALIASES[source]), *keys
    )


def prepare_location_rows(raw: DataFrame) -> DataFrame:
    """Return ``row_id, location_id, country`` for every row with an id."""
    rows = _filter_valid_keys(raw, "locations", "location_id")
    return rows.select(
        ROW_ID, "location_id", normalize_country("country").alias("country")
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Deduplicate locations, keeping the country from the first row per id."""
    return keep_first(prepare_location_rows(raw), "location_id").drop(ROW_ID)


def prepare_abstract_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """``row_id, patent_id, abstract`` and the ``carried`` columns for every row with an id."""
    abstract = fill_and_strip("patent_abstract").alias("abstract")
    return _filter_valid_keys(raw, "abstracts", "patent_id").select(
        ROW_ID, "patent_id", abstract, *carried
    )


def clean_abstracts(raw: DataFrame) -> DataFrame:
    """Keep the last abstract per patent, even if it is empty, because later rows are corrections."""
    return keep_last(prepare_abstract_rows(raw), "patent_id").drop(ROW_ID)


def clean_patent_fields(rows: DataFrame, has_year: Column) -> DataFrame:
    """Cast and normalize the conformed ``title``, ``abstract``, ``filing_date`` and ``year``.

    If the source provides a year column, it takes precedence, even when it is null or conflicts with the date.
    """
    cleaned = rows.withColumns(
        {
            "title": default_if_empty("title", UNKNOWN_TITLE),
            "abstract": fill_and_strip("abstract"),
            "filing_date": parse_date("filing_date"),
        }
    )
    year = F.when(has_year, coerce_integer("year")).otherwise(F.year("filing_date"))
    return cleaned.withColumn("year", year)


def prepare_patent_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """Return the typed patent columns, any inline abstract and the ``carried`` columns for every row with an id."""
    rows = _filter_valid_keys(raw, "patents", "patent_id")
    cleaned = clean_patent_fields(
        rows, has_year=F.lit(_has_column(raw, "patents", "year"))
    )
    return cleaned.select(*CLEAN_SCHEMAS["patents"].names, *carried)


def clean_patents(raw: DataFrame, *carried: str) -> DataFrame:
    """Clean and deduplicate patents, keeping the first row per id with its inline abstract and ``carried`` columns."""
    return keep_first(prepare_patent_rows(raw, ROW_ID), "patent_id").select(
        *CLEAN_SCHEMAS["patents"].names, *carried
    )


def attach_abstracts(
    patents: DataFrame, abstracts: DataFrame, keep_inline: bool = False
) -> DataFrame:
    """Left-join the clean abstracts onto the patents.

    An unmatched patent gets an empty abstract or, with ``keep_inline``, keeps its inline abstract.
    """
    fallback = F.col("abstract") if keep_inline else F.lit("")
    joined = patents.join(
        abstracts.withColumnRenamed("abstract", "_delivered"), "patent_id", "left"
    )
    return joined.withColumn("abstract", F.coalesce("_delivered", fallback)).select(
        *patents.columns
    )


def inventor_name(has_name: Column) -> Column:
    """Return the full name column if the source provides one, otherwise concatenate the first and last names."""
    concatenated = F.coalesce(
        F.nullif(full_name("name_first", "name_last"), F.lit("")),
        F.lit(UNKNOWN_INVENTOR),
    )
    return F.when(has_name, default_if_empty("name", UNKNOWN_INVENTOR)).otherwise(
        concatenated
    )


def inventor_rows(raw: DataFrame) -> DataFrame:
    """``row_id, patent_id, inventor_id, name, country, location_id`` for every row with an inventor id.

    ``country`` is the row's own; it has not been looked up yet.
    """
    rows = _filter_valid_keys(raw, "inventors", "inventor_id")
    return rows.select(
        ROW_ID,
        normalize_key("patent_id").alias("patent_id"),
        "inventor_id",
        inventor_name(has_name=F.lit(_has_column(raw, "inventors", "name"))).alias(
            "name"
        ),
        normalize_country("country").alias("country"),
        normalize_key("location_id").alias("location_id"),
    )


def has_values(table: DataFrame, column: str) -> bool:
    """Return whether any row has a non-empty value in a column. The scan stops at the first match."""
    return column in table.columns and not table.filter(F.col(column) != "").isEmpty()


def with_location_country(
    rows: DataFrame, raw: DataFrame, locations: DataFrame
) -> DataFrame:
    """Look up ``country`` by location for ``rows`` derived from the inventor extract ``raw``, defaulting to ``UNK``."""
    joined = HotKeys(raw, "location_id", inventor_rows).lookup(
        rows.drop("country"), locations, "left"
    )
    return joined.withColumn(
        "country", F.coalesce("country", F.lit(UNKNOWN_COUNTRY))
    ).select(*rows.columns)


def clean_inventors(raw: DataFrame, locations: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate inventors, keeping the name, country and ``carried`` columns from the first row per id.

    If any row of the extract has a country, its country column is used for all rows. Otherwise, countries are looked
    up in the clean ``locations``.
    """
    inventors = keep_first(inventor_rows(raw), "inventor_id")
    if not has_values(conform(raw, "inventors"), "country"):
        inventors = with_location_country(inventors, raw, locations)
    return inventors.select("inventor_id", "name", "country", *carried)


def company_rows(raw: DataFrame, individual_fallback: bool = False) -> DataFrame:
    """Return ``row_id, company_id, name, kind`` for every row with an owner id.

    An individual owner's name is used only with ``individual_fallback``, or if the extract has no organization
    column. ``kind`` is the owner type: ``organization``, ``individual`` or ``unknown``.
    """
    person_cols = (OWNER_FIRST_NAME, OWNER_LAST_NAME)
    rows = with_text_columns(
        standardize_columns(raw, INDIVIDUAL_OWNER_ALIASES), *person_cols
    )
    use_individual_name = individual_fallback or not _has_column(
        raw, "companies", "name"
    )
    name = assignee_name("name", *person_cols) if use_individual_name else F.col("name")
    kind = (
        F.when(F.col("name") != "", "organization")
        .when(full_name(*person_cols) != "", "individual")
        .otherwise("unknown")
    )
    companies = _filter_valid_keys(rows, "companies", "company_id").select(
        ROW_ID, "company_id", name.alias("name"), kind.alias("kind")
    )
    return companies.withColumn("name", default_if_empty("name", UNKNOWN_COMPANY))


def clean_companies(
    raw: DataFrame, *carried: str, individual_fallback: bool = False
) -> DataFrame:
    """Deduplicate owners, keeping the name and ``carried`` columns from the first row per id."""
    return keep_first(company_rows(raw, individual_fallback), "company_id").select(
        "company_id", "name", *carried
    )


def inventor_pair_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """``patent_id, inventor_id`` and the ``carried`` columns for every row with both ids, repeats included."""
    rows = _filter_valid_keys(raw, "inventors", "patent_id", "inventor_id")
    return rows.select("patent_id", "inventor_id", *carried)


def company_pair_rows(raw: DataFrame, *carried: str) -> DataFrame:
    """``patent_id, company_id`` and the ``carried`` columns for every row with both ids, repeats included."""
    rows = _filter_valid_keys(raw, "companies", "patent_id", "company_id")
    return rows.select("patent_id", "company_id", *carried)
