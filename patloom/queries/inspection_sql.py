"""DuckDB SQL equivalents of the individual cleaning steps."""

from patloom.queries import cleaning_sql as clean
from patloom.queries.cleaning_sql import first_per_key, key


def _valid_key_rows_sql(table: str, key_col: str) -> str:
    return f"""
        SELECT * FROM (SELECT * EXCLUDE (loaded_at) REPLACE ({key(key_col)} AS {key_col}) FROM {table})
        WHERE {key_col} IS NOT NULL"""


CONFORMED_ALT_PATENTS = """
    SELECT row_id, patent_number AS patent_id, title, abstract, patent_date, application_date AS filing_date, year
    FROM alt_patents"""

PATENT_EXTRACTS_ALIGNED = f"""
    SELECT 'alt_patents' AS table_name, * EXCLUDE (patent_date) FROM ({CONFORMED_ALT_PATENTS})
    UNION ALL SELECT 'raw_patents', row_id, patent_id, patent_title, NULL, patent_date, NULL FROM raw_patents"""

LINKABLE_ASSIGNEE_ROWS = f"""
    SELECT *
    FROM (SELECT row_id, {key('patent_id')} AS patent_id, {key('assignee_id')} AS assignee_id FROM raw_assignees)
    WHERE patent_id IS NOT NULL AND assignee_id IS NOT NULL"""

ALT_EXTRACT_PAIRS = f"""
    SELECT DISTINCT 'alt_inventors' AS table_name, *
    FROM (SELECT {key('patent_id')} AS patent_id, {key('inventor')} AS inventor_id FROM alt_inventors)
    WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL"""

FIRST_PATENT_ROWS = first_per_key(
    _valid_key_rows_sql("raw_patents", "patent_id"), "patent_id"
)

LATEST_INVENTOR_ROWS = first_per_key(
    _valid_key_rows_sql("raw_inventors", "inventor_id"), "inventor_id", "row_id DESC"
)

LEADING_INVENTOR_ROWS = (
    "SELECT * EXCLUDE (loaded_at) FROM raw_inventors ORDER BY row_id LIMIT 12000"
)

DEDUPLICATED_CHANGES = f"""
    SELECT * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at, received_at AT TIME ZONE 'UTC' AS received_at)
    FROM ({first_per_key('SELECT * FROM patent_updates', 'change_id', 'change_id')})"""

TRACED_IDS = (
    f"SELECT row_id, patent_id, {key('patent_id')} AS clean_id FROM raw_patents"
)

TRACED_ABSTRACTS = f"""
    SELECT row_id, patent_abstract, {clean.text_or_default('patent_abstract', '')} AS abstract FROM raw_abstracts"""

TRACED_TITLES = f"""
    SELECT row_id, patent_title, {clean.text_or_default('patent_title', 'Unknown Title')} AS title FROM raw_patents"""

TRACED_COUNTRIES = f"SELECT row_id, country_code, {clean.country('country_code')} AS country FROM alt_inventors"

TRACED_INVENTOR_NAMES = f"""
    SELECT row_id, disambig_inventor_name_first AS name_first, disambig_inventor_name_last AS name_last,
        {clean.INVENTOR_NAME} AS name
    FROM raw_inventors"""

TRACED_OWNER_NAMES = f"""
    SELECT row_id, disambig_assignee_organization,
        coalesce(nullif(disambig_assignee_organization, ''), {clean.OWNER_NAME}) AS name
    FROM raw_assignees"""

TRACED_DATES = f"SELECT row_id, patent_date, {clean.date('patent_date')} AS filing_date FROM raw_patents"

TRACED_DATE_YEARS = f"""
    SELECT row_id, application_date, CAST(year({clean.date('application_date')}) AS INT) AS year FROM alt_patents"""

TRACED_SUPPLIER_YEARS = (
    f"SELECT row_id, year, {clean.parse_integer('year')} AS clean_year FROM alt_patents"
)
