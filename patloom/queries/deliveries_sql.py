"""DuckDB reference SQL for the delivery queries. Assumes the input files have balanced quotes."""

from patloom.queries.cleaning_sql import (
    country,
    date,
    first_per_key,
    concat_name,
    key,
    stripped,
    text_or_default,
    parse_integer,
)
from patloom.sources.naming import FILE_STEMS, HEADER_ALIASES, candidate_names

_CANDIDATES = ", ".join(
    str((source, file_name, priority))
    for source in FILE_STEMS
    for priority, file_name in enumerate(candidate_names(source))
)
_ALIASES = ", ".join(
    str((source, target, alias, priority))
    for source, aliases_by_target in HEADER_ALIASES.items()
    for target, aliases in aliases_by_target.items()
    for priority, alias in enumerate(aliases)
)

SOURCE_FILES = f"""
    SELECT d.drop_id, source, arg_min(file_id, place) AS file_id, arg_min(file_name, place) AS file_name,
        CASE WHEN count(file_id) > 0 THEN 'found' WHEN source = 'patents' THEN 'missing_required'
            ELSE 'missing_optional' END AS status
    FROM (SELECT drop_id, unnest({list(FILE_STEMS)}) AS source FROM landing_files GROUP BY drop_id) d
    JOIN (VALUES {_CANDIDATES}) c(source, candidate, place) USING (source)
    LEFT JOIN landing_files f ON f.drop_id = d.drop_id AND f.file_name = c.candidate
    GROUP BY d.drop_id, source"""

DELIMITERS = """
    SELECT file_id,
        CASE WHEN by_suffix OR len(string_split(start, chr(9))) > len(string_split(start, ',')) THEN 'tab'
            ELSE 'comma' END AS delimiter,
        CASE WHEN by_suffix THEN 'suffix' ELSE 'content' END AS decided_by
    FROM (SELECT file_id, lower(file_name) LIKE '%.tsv' AS by_suffix, content[:5000] AS start FROM landing_files)"""

_ALL_RECORDS = rf"""
    WITH texts AS (
        SELECT file_id, CASE delimiter WHEN 'tab' THEN chr(9) ELSE ',' END AS sep,
            regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:[^"\r\n]|"[^"]*")+') AS records
        FROM landing_files JOIN ({DELIMITERS}) USING (file_id))
    SELECT file_id, CAST(number - 1 AS INT) AS record_no,
        list_transform(
            regexp_extract_all(record || sep, '((?:"[^"]*")+|[^' || sep || ']*)' || sep, 1),
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM (SELECT file_id, sep, unnest(records) AS record, generate_subscripts(records, 1) AS number FROM texts)"""

DATA_RECORDS = f"""
    WITH records AS ({_ALL_RECORDS})
    SELECT file_id, r.record_no, r.fields,
        CASE sign(len(r.fields) - len(h.fields)) WHEN 0 THEN 'ok' WHEN 1 THEN 'long' ELSE 'short' END AS status
    FROM records r JOIN records h USING (file_id) WHERE h.record_no = 0 AND r.record_no > 0"""

HEADER_MATCHES = f"""
    WITH headers AS (
        SELECT file_id, unnest(fields) AS header, CAST(generate_subscripts(fields, 1) AS INT) AS column_no
        FROM ({_ALL_RECORDS}) WHERE record_no = 0)
    SELECT f.file_id, target, source, column_no, header
    FROM ({SOURCE_FILES}) f JOIN (VALUES {_ALIASES}) a(source, target, accepted, place) USING (source)
    LEFT JOIN headers h ON h.file_id = f.file_id AND lower({stripped('header')}) = accepted
    WHERE status = 'found'
    QUALIFY row_number() OVER (PARTITION BY f.file_id, target ORDER BY header IS NULL, place, column_no DESC) = 1"""

DELIVERY_HEALTH = f"""
    SELECT drop_id, source, file_id, CAST(count(record_no) AS INT) AS records,
        CAST(count(*) FILTER (status = 'short') AS INT) AS short_records,
        CAST(count(*) FILTER (status = 'long') AS INT) AS long_records, coalesce(lacking, []) AS missing_columns
    FROM (SELECT file_id, source, list(target ORDER BY target) FILTER (column_no IS NULL) AS lacking
        FROM ({HEADER_MATCHES}) GROUP BY ALL)
    JOIN landing_files USING (file_id) LEFT JOIN ({DATA_RECORDS}) USING (file_id)
    GROUP BY drop_id, source, file_id, lacking"""


def _conformed_records_sql(source: str) -> str:
    column_exprs = ", ".join(
        f"any_value(fields[column_no]) FILTER (target = '{target}') AS raw_{target}, "
        f"count(column_no) FILTER (target = '{target}') > 0 AS has_{target}"
        for target in HEADER_ALIASES[source]
    )
    return f"""
        SELECT drop_id, record_no, {column_exprs}
        FROM ({DATA_RECORDS}) JOIN ({HEADER_MATCHES}) USING (file_id) JOIN landing_files USING (file_id)
        WHERE source = '{source}' AND status <> 'long' GROUP BY drop_id, record_no"""


_PATENT_RECORDS = f"""
    SELECT drop_id, record_no, {key('raw_patent_id')} AS patent_id, {text_or_default('raw_title', 'Unknown Title')} AS title,
        {text_or_default('raw_abstract', '')} AS abstract, {date('raw_filing_date')} AS filing_date,
        CASE WHEN has_year THEN {parse_integer('raw_year')} ELSE CAST(year({date('raw_filing_date')}) AS INT) END AS year
    FROM ({_conformed_records_sql('patents')}) WHERE patent_id IS NOT NULL"""

PATENTS_PER_DROP = f"""
    SELECT * EXCLUDE (record_no) FROM ({first_per_key(_PATENT_RECORDS, 'drop_id, patent_id', 'record_no')})"""

_LOCATION_RECORDS = f"""
    SELECT drop_id, record_no, {key('raw_location_id')} AS location_id, raw_country FROM ({_conformed_records_sql('locations')})"""

_INVENTOR_RECORDS = f"""
    SELECT drop_id, record_no, {key('raw_inventor_id')} AS inventor_id, {key('raw_location_id')} AS location_id,
        CASE WHEN has_name THEN raw_name ELSE {concat_name('raw_name_first', 'raw_name_last')} END AS given_name,
        raw_country, count(raw_country) OVER (PARTITION BY drop_id) > 0 AS states_country
    FROM ({_conformed_records_sql('inventors')})"""

INVENTORS_PER_DROP = f"""
    SELECT drop_id, inventor_id, {text_or_default('given_name', 'Unknown Inventor')} AS name,
        {country('CASE WHEN states_country THEN i.raw_country ELSE l.raw_country END')} AS country
    FROM ({first_per_key(_INVENTOR_RECORDS, 'drop_id, inventor_id', 'record_no')}) i
    LEFT JOIN ({first_per_key(_LOCATION_RECORDS, 'drop_id, location_id', 'record_no')}) l USING (drop_id, location_id)
    WHERE inventor_id IS NOT NULL"""

PAIRS_PER_DROP = " UNION ".join(
    f"""SELECT drop_id, '{source}' AS source, {key('raw_patent_id')} AS patent_id, {key(id_column)} AS entity_id
        FROM ({_conformed_records_sql(source)}) WHERE patent_id IS NOT NULL AND entity_id IS NOT NULL"""
    for source, id_column in (
        ("inventors", "raw_inventor_id"),
        ("companies", "raw_company_id"),
    )
)
