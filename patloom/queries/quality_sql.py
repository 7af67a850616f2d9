"""DuckDB SQL equivalents of the data quality audits."""

from patloom.queries import cleaning_sql as clean
from patloom.queries.cleaning_sql import key, stripped


def _key_audit_sql(
    table: str, key_cols: list[str], missing_name_expr: str = "false"
) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER (missing) AS null_key_rows,
            count(DISTINCT k) FILTER (NOT missing AND copies > 1) AS duplicate_keys,
            count(*) FILTER (NOT missing) - count(DISTINCT k) FILTER (NOT missing) AS surplus_rows,
            count(*) FILTER (nameless) AS nameless_rows
        FROM (SELECT *, list_count(k) < len(k) AS missing, count(*) OVER (PARTITION BY k) AS copies
            FROM (SELECT [{', '.join(map(key, key_cols))}] AS k, {missing_name_expr} AS nameless FROM {table}))"""


KEY_VIOLATIONS = " UNION ALL ".join(
    [
        _key_audit_sql("raw_patents", ["patent_id"]),
        _key_audit_sql("raw_abstracts", ["patent_id"]),
        _key_audit_sql(
            "raw_inventors", ["patent_id", "inventor_id"], f"{clean.INVENTOR_NAME} = ''"
        ),
        _key_audit_sql(
            "raw_assignees",
            ["patent_id", "assignee_id"],
            f"{clean.OWNER_NAME} = '' AND {key('disambig_assignee_organization')} IS NULL",
        ),
        _key_audit_sql("raw_locations", ["location_id"]),
    ]
)

_USED_LOCATIONS = f"SELECT {key('r.location_id')} AS location_id FROM raw_inventors r"

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}.{key_col}' AS link, count(*) AS checked_rows, count(*) FILTER (p.{key_col} IS NULL) AS orphan_rows,
            count(DISTINCT c.{key_col}) FILTER (p.{key_col} IS NULL) AS orphan_ids
        FROM ({child_sql}) c LEFT JOIN ({parent_sql}) p ON p.{key_col} = c.{key_col} WHERE c.{key_col} IS NOT NULL"""
    for table, key_col, child_sql, parent_sql in (
        ("relationships", "patent_id", clean.RELATIONSHIPS, clean.PATENT_METADATA),
        ("relationships", "inventor_id", clean.RELATIONSHIPS, clean.CLEAN_INVENTORS),
        ("relationships", "company_id", clean.RELATIONSHIPS, clean.CLEAN_COMPANIES),
        ("abstracts", "patent_id", clean.CLEAN_ABSTRACTS, clean.PATENT_METADATA),
        ("raw_inventors", "location_id", _USED_LOCATIONS, clean.CLEAN_LOCATIONS),
    )
)

CONFLICTING_KEYS = " UNION ALL ".join(
    f"""SELECT '{attribute}' AS attribute, entity_id, count(DISTINCT v) AS value_count, kept_value,
            count(*) FILTER (v <> kept_value) AS dissenting_rows
        FROM (SELECT {key_col} AS entity_id, {value_col} AS v,
            first_value({value_col}) OVER (PARTITION BY {key_col} ORDER BY row_id) AS kept_value FROM ({source_sql}))
        GROUP BY entity_id, kept_value HAVING value_count > 1"""
    for attribute, source_sql, key_col, value_col in (
        ("patent_title", clean.PATENT_ROWS, "patent_id", "title"),
        ("inventor_name", clean.INVENTOR_ROWS, "inventor_id", "name"),
        ("inventor_country", clean.INVENTOR_ROWS, "inventor_id", "country"),
        ("company_name", clean.COMPANY_ROWS, "company_id", "name"),
        ("location_country", clean.LOCATION_ROWS, "location_id", "country"),
    )
)


def _unpivot_sql(table: str) -> str:
    """Build SQL that unpivots the string columns to one row per value.

    Each column also gets a placeholder row with a null ``row_id``, so an empty table still lists its columns.
    """
    return f"""
        (SELECT COLUMNS(lambda c: c <> 'loaded_at') FROM {table} UNION ALL BY NAME SELECT NULL AS row_id)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))"""


COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, count(row_id) - count(v) AS null_count,
            count(*) FILTER (s = '') AS blank_count, count(*) FILTER (s <> '' AND s <> v) AS padded_count,
            count(DISTINCT nullif(s, '')) AS distinct_count, CAST(max(length(v)) AS INT) AS max_length,
            count(v) = 0 AS all_null
        FROM (SELECT *, {stripped('v')} AS s FROM {_unpivot_sql(table)}) GROUP BY column_name"""
    for table in (
        "raw_patents",
        "raw_abstracts",
        "raw_inventors",
        "raw_assignees",
        "raw_locations",
    )
)

ALL_NULL_COLUMNS = f"SELECT column_name, count(v) = 0 AS all_null FROM {_unpivot_sql('alt_inventors')} GROUP BY column_name"

LINK_COVERAGE = f"""
    SELECT year, count(*) AS patent_count, count(*) FILTER (staffed AND is_owned) AS linked,
        count(*) FILTER (staffed AND NOT is_owned) AS inventor_only,
        count(*) FILTER (is_owned AND NOT staffed) AS company_only,
        count(*) FILTER (NOT staffed AND NOT is_owned) AS unlinked, count(*) FILTER (abstract = '') AS without_abstract
    FROM (SELECT *, patent_id IN (SELECT patent_id FROM ({clean.INVENTOR_PAIRS})) AS staffed,
        patent_id IN (SELECT patent_id FROM ({clean.COMPANY_PAIRS})) AS is_owned FROM ({clean.CLEAN_PATENTS}))
    GROUP BY year"""

EXTRACT_DIFFERENCES = f"""
    SELECT patent_id,
        CASE WHEN a.title IS NULL THEN 'main_only' WHEN m.title IS NULL THEN 'alt_only' ELSE 'changed' END AS status,
        m.title AS main_title, a.title AS alt_title, m.filing_date AS main_date, a.filing_date AS alt_date
    FROM ({clean.PATENT_METADATA}) m FULL JOIN ({clean.CLEAN_ALT_PATENTS}) a USING (patent_id)
    WHERE m.title IS DISTINCT FROM a.title OR m.filing_date IS DISTINCT FROM a.filing_date"""
