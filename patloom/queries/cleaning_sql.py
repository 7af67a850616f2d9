"""DuckDB reference SQL for the cleaning rules and cleaned tables. The other SQL modules build on these."""

_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def stripped(value: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({value}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def key(value: str) -> str:
    """Return SQL that trims an id and converts blanks to null."""
    return f"nullif({stripped(value)}, '')"


def text_or_default(value: str, default: str) -> str:
    """Return SQL that replaces null or empty text with ``default``, then trims it."""
    return stripped(f"coalesce(nullif({value}, ''), '{default}')")


def country(value: str) -> str:
    """Return SQL that trims and uppercases a country code, defaulting to ``UNK`` if null or empty."""
    return f"upper({text_or_default(value, 'UNK')})"


def concat_name(first_name: str, last_name: str) -> str:
    """Return SQL that concatenates first and last names into a full name."""
    return stripped(f"coalesce({first_name}, '') || ' ' || coalesce({last_name}, '')")


def date(value: str) -> str:
    """Return SQL that parses a date in any of the three supported formats, yielding null if invalid."""
    return rf"""list_transform([{stripped(value)}], lambda t: CAST(CASE
        WHEN regexp_matches(t, '^0000|/0000$') THEN NULL
        WHEN regexp_matches(t, '^\d{{4}}-\d\d-\d\d($|[ T])') THEN try_strptime(t[:10], '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime(t, '%m/%d/%Y')
        WHEN regexp_full_match(t, '\d{{8}}') THEN try_strptime(t, '%Y%m%d')
    END AS DATE))[1]"""


def parse_integer(value: str) -> str:
    """Return SQL that parses a 32-bit integer, allowing a trailing decimal point and zeros."""
    trimmed = stripped(value)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?\d+(\.0*)?')
        THEN TRY_CAST(split_part({trimmed}, '.', 1) AS INT) END"""


def tokenize(value: str) -> str:
    """Return SQL that splits text into lowercase alphanumeric tokens."""
    return rf"list_transform(regexp_extract_all({value}, '[\p{{L}}\p{{Nd}}]+'), lambda w: lower(w))"


def first_per_key(query: str, keys: str, order_by: str = "row_id") -> str:
    """Return SQL that deduplicates ``query`` on ``keys``, keeping the first row according to ``order_by``."""
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


INVENTOR_NAME = concat_name(
    "disambig_inventor_name_first", "disambig_inventor_name_last"
)
OWNER_NAME = concat_name(
    "disambig_assignee_individual_name_first", "disambig_assignee_individual_name_last"
)

LOCATION_ROWS = f"""
    SELECT row_id, {key('r.location_id')} AS location_id, {country('disambig_country')} AS country
    FROM raw_locations r WHERE {key('r.location_id')} IS NOT NULL"""

CLEAN_LOCATIONS = (
    f"SELECT location_id, country FROM ({first_per_key(LOCATION_ROWS, 'location_id')})"
)

ABSTRACT_ROWS = f"""
    SELECT row_id, {key('r.patent_id')} AS patent_id, {text_or_default('patent_abstract', '')} AS abstract, loaded_at
    FROM raw_abstracts r WHERE {key('r.patent_id')} IS NOT NULL"""

LATEST_ABSTRACT_ROWS = first_per_key(ABSTRACT_ROWS, "patent_id", "row_id DESC")

CLEAN_ABSTRACTS = f"SELECT patent_id, abstract FROM ({LATEST_ABSTRACT_ROWS})"

PATENT_ROWS = f"""
    SELECT row_id, {key('r.patent_id')} AS patent_id, {text_or_default('patent_title', 'Unknown Title')} AS title,
        {date('patent_date')} AS filing_date, loaded_at
    FROM raw_patents r WHERE {key('r.patent_id')} IS NOT NULL"""

PATENT_METADATA = f"""
    SELECT patent_id, title, filing_date, CAST(year(filing_date) AS INT) AS year
    FROM ({first_per_key(PATENT_ROWS, 'patent_id')})"""

PATENT_YEARS = f"SELECT patent_id, year FROM ({PATENT_METADATA}) WHERE year IS NOT NULL"

CLEAN_PATENTS = f"""
    SELECT patent_id, title, coalesce(abstract, '') AS abstract, filing_date, year
    FROM ({PATENT_METADATA}) LEFT JOIN ({CLEAN_ABSTRACTS}) USING (patent_id)"""

INVENTOR_ROWS = f"""
    SELECT row_id, {key('r.inventor_id')} AS inventor_id, {text_or_default(INVENTOR_NAME, 'Unknown Inventor')} AS name,
        coalesce(l.country, 'UNK') AS country
    FROM raw_inventors r LEFT JOIN ({CLEAN_LOCATIONS}) l ON l.location_id = {key('r.location_id')}
    WHERE {key('r.inventor_id')} IS NOT NULL"""

CLEAN_INVENTORS = f"SELECT inventor_id, name, country FROM ({first_per_key(INVENTOR_ROWS, 'inventor_id')})"

COMPANY_ROWS = f"""
    SELECT row_id, {key('assignee_id')} AS company_id,
        {text_or_default('disambig_assignee_organization', 'Unknown Company')} AS name,
        disambig_assignee_organization <> '' AS is_organization, nullif({OWNER_NAME}, '') AS person
    FROM raw_assignees WHERE {key('assignee_id')} IS NOT NULL"""

CLEAN_COMPANIES = (
    f"SELECT company_id, name FROM ({first_per_key(COMPANY_ROWS, 'company_id')})"
)

CLEAN_COMPANIES_WITH_INDIVIDUALS = f"""
    SELECT company_id, CASE WHEN is_organization THEN name ELSE coalesce(person, name) END AS name,
        CASE WHEN is_organization THEN 'organization' WHEN person IS NULL THEN 'unknown' ELSE 'individual' END AS kind
    FROM ({first_per_key(COMPANY_ROWS, 'company_id')})"""

_ALT_PATENT_ROWS = f"""
    SELECT row_id, {key('patent_number')} AS patent_id, {text_or_default('r.title', 'Unknown Title')} AS title,
        {text_or_default('r.abstract', '')} AS abstract, {date('application_date')} AS filing_date,
        {parse_integer('r.year')} AS year
    FROM alt_patents r WHERE {key('patent_number')} IS NOT NULL"""

CLEAN_ALT_PATENTS = (
    f"SELECT * EXCLUDE (row_id) FROM ({first_per_key(_ALT_PATENT_ROWS, 'patent_id')})"
)

_ALT_INVENTOR_ROWS = f"""
    SELECT row_id, {key('inventor')} AS inventor_id, {text_or_default('full_name', 'Unknown Inventor')} AS name,
        CASE WHEN EXISTS (SELECT 1 FROM alt_inventors WHERE country_code <> '') THEN {country('country_code')}
            ELSE coalesce(l.country, 'UNK') END AS country
    FROM alt_inventors r LEFT JOIN ({CLEAN_LOCATIONS}) l ON l.location_id = {key('r.location_id')}
    WHERE {key('inventor')} IS NOT NULL"""

CLEAN_ALT_INVENTORS = f"SELECT * EXCLUDE (row_id) FROM ({first_per_key(_ALT_INVENTOR_ROWS, 'inventor_id')})"

CORRECTED_ALT_PATENTS = f"""
    SELECT patent_id, title, coalesce(a.abstract, p.abstract) AS abstract, filing_date, year
    FROM ({CLEAN_ALT_PATENTS}) p LEFT JOIN ({CLEAN_ABSTRACTS}) a USING (patent_id)"""

MERGED_INVENTORS = f"""
    SELECT *, 1 AS batch FROM ({CLEAN_INVENTORS})
    UNION ALL SELECT *, 2 FROM ({CLEAN_ALT_INVENTORS}) ANTI JOIN ({CLEAN_INVENTORS}) USING (inventor_id)"""


def _first_occurrences_sql(table: str, id_column: str, entity: str) -> str:
    return f"""
        SELECT patent_id, {entity}_id, min(row_id) AS {entity}_row, min(loaded_at) AS {entity}_at
        FROM (SELECT row_id, loaded_at, {key('patent_id')} AS patent_id, {key(id_column)} AS {entity}_id FROM {table})
        WHERE patent_id IS NOT NULL AND {entity}_id IS NOT NULL GROUP BY ALL"""


INVENTOR_FIRST_OCCURRENCES = _first_occurrences_sql(
    "raw_inventors", "inventor_id", "inventor"
)
COMPANY_FIRST_OCCURRENCES = _first_occurrences_sql(
    "raw_assignees", "assignee_id", "company"
)

INVENTOR_PAIRS = f"SELECT patent_id, inventor_id FROM ({INVENTOR_FIRST_OCCURRENCES})"
COMPANY_PAIRS = f"SELECT patent_id, company_id FROM ({COMPANY_FIRST_OCCURRENCES})"

RELATIONSHIPS = (
    f"SELECT * FROM ({INVENTOR_PAIRS}) JOIN ({COMPANY_PAIRS}) USING (patent_id)"
)
