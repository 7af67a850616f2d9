"""DuckDB SQL equivalents of the results persisted by the load and update jobs."""

from patloom.queries import cleaning_sql as clean
from patloom.queries.cleaning_sql import date, key, stripped, text_or_default
from patloom.queries.dashboard_sql import TABLE_SIZES

WAREHOUSE_PARTITIONS = f"""
    SELECT 'patents' AS table_name, coalesce(CAST(year AS TEXT), 'undated') AS slice, count(*) AS row_count
    FROM ({clean.PATENT_METADATA}) GROUP BY year
    UNION ALL SELECT 'inventors', country, count(*) FROM ({clean.CLEAN_INVENTORS}) GROUP BY country
    UNION ALL SELECT table_name, 'all', row_count FROM ({TABLE_SIZES}) WHERE position > 2"""

WAREHOUSE_AUDIT = f"""
    SELECT table_name, row_count, 0::BIGINT AS null_key_rows, 0::BIGINT AS duplicate_keys, 0::BIGINT AS surplus_rows,
        CASE table_name WHEN 'companies' THEN (SELECT count(*) FROM ({clean.CLEAN_COMPANIES}) WHERE name = '')
            ELSE 0 END AS nameless_rows
    FROM ({TABLE_SIZES})"""

PATENT_SIZES = f"""
    SELECT patent_id, count(*) AS link_count, count(DISTINCT company_id) AS company_count
    FROM ({clean.RELATIONSHIPS}) GROUP BY patent_id"""


def _numbered_ids_sql(source_sql: str, key_col: str) -> str:
    return f"SELECT {key_col} AS id, row_number() OVER (ORDER BY min(row_id)) AS place FROM ({source_sql}) GROUP BY {key_col}"


def _capped_load_sql(limit: int, table: str) -> str:
    return f"""
        SELECT {limit} AS cap, '{table}' AS table_name, count(*) FILTER (place <= {limit}) AS loaded_rows,
            count(*) FILTER (place > {limit}) AS cut_rows, arg_max(id, place) FILTER (place <= {limit}) AS last_key,
            count(*) FILTER (place <= {limit} AND coalesce(last_parent > {limit}, true)) AS orphan_rows
        FROM {table}"""


_CAPPED_TABLES = " UNION ALL ".join(
    _capped_load_sql(limit, table)
    for limit in (1000, 500000)
    for table in ("patents", "inventors", "companies", "relationships")
)

TRIAL_LOADS = f"""
    WITH patents AS (SELECT *, 0 AS last_parent FROM ({_numbered_ids_sql(clean.PATENT_ROWS, 'patent_id')})),
    inventors AS (SELECT *, 0 AS last_parent FROM ({_numbered_ids_sql(clean.INVENTOR_ROWS, 'inventor_id')})),
    companies AS (SELECT *, 0 AS last_parent FROM ({_numbered_ids_sql(clean.COMPANY_ROWS, 'company_id')})),
    relationships AS (
        SELECT concat_ws('|', patent_id, inventor_id, company_id) AS id,
            row_number() OVER (ORDER BY inventor_row, company_row) AS place,
            CASE WHEN p.place IS NOT NULL THEN greatest(p.place, i.place, c.place) END AS last_parent
        FROM ({clean.INVENTOR_FIRST_OCCURRENCES}) JOIN ({clean.COMPANY_FIRST_OCCURRENCES}) USING (patent_id)
        LEFT JOIN patents p ON p.id = patent_id
        JOIN inventors i ON i.id = inventor_id JOIN companies c ON c.id = company_id)
    {_CAPPED_TABLES}"""

MERGED_PATENTS = f"""
    SELECT *, 1 AS batch FROM ({clean.CLEAN_PATENTS})
    UNION ALL SELECT *, 2 FROM ({clean.CLEAN_ALT_PATENTS}) ANTI JOIN ({clean.PATENT_METADATA}) USING (patent_id)"""

ALL_PATENTS = f"SELECT * EXCLUDE (batch) FROM ({MERGED_PATENTS})"

VALID_CHANGES = f"""
    SELECT DISTINCT change_id, {key('u.patent_id')} AS patent_id, kind = 'withdraw' AS withdrawn,
        CASE kind WHEN 'upsert' THEN {text_or_default('patent_title', 'Unknown Title')} END AS title,
        CASE kind WHEN 'upsert' THEN {date('patent_date')} END AS filing_date, changed_at, received_at
    FROM (SELECT *, lower({stripped('change_type')}) AS kind FROM patent_updates) u
    WHERE {key('u.patent_id')} IS NOT NULL AND changed_at IS NOT NULL AND kind IN ('upsert', 'withdraw')"""

UPDATED_PATENTS = f"""
    WITH deciding AS ({clean.first_per_key(VALID_CHANGES, 'patent_id', 'changed_at DESC, change_id DESC')})
    SELECT *, NULL::BIGINT AS last_change_id FROM ({clean.CLEAN_PATENTS}) ANTI JOIN deciding USING (patent_id)
    UNION ALL SELECT patent_id, title, coalesce(abstract, ''), filing_date, CAST(year(filing_date) AS INT), change_id
    FROM deciding LEFT JOIN ({clean.CLEAN_ABSTRACTS}) USING (patent_id) WHERE NOT withdrawn"""

PATENT_HISTORY = f"""
    WITH states AS (
        SELECT patent_id, title, filing_date, withdrawn, changed_at, change_id FROM ({VALID_CHANGES})
        UNION ALL SELECT patent_id, title, filing_date, false, NULL, NULL FROM ({clean.PATENT_METADATA})),
    changed AS (
        SELECT * FROM states QUALIFY (title, filing_date, withdrawn) IS DISTINCT FROM
            lag((title, filing_date, withdrawn))
                OVER (PARTITION BY patent_id ORDER BY changed_at NULLS FIRST, change_id))
    SELECT patent_id, CAST(row_number() OVER w AS INT) AS version, title, filing_date, withdrawn,
        changed_at AT TIME ZONE 'UTC' AS valid_from, (lead(changed_at) OVER w) AT TIME ZONE 'UTC' AS valid_to
    FROM changed WINDOW w AS (PARTITION BY patent_id ORDER BY changed_at NULLS FIRST, change_id)"""

_VERSIONS_UP_TO_CUTOFF = f"SELECT * FROM ({PATENT_HISTORY}) WHERE valid_from IS NULL OR valid_from <= TIMESTAMP '2025-03-10'"

PATENTS_AS_OF = f"""
    SELECT patent_id, version, title, filing_date
    FROM ({clean.first_per_key(_VERSIONS_UP_TO_CUTOFF, 'patent_id', 'version DESC')}) WHERE NOT withdrawn"""

TRIAL_WAREHOUSE = f"SELECT * EXCLUDE (cap) FROM ({TRIAL_LOADS}) WHERE cap = 500000"
