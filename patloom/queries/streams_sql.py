"""DuckDB SQL for the expected output of each streaming job after all available input is processed."""

from patloom.queries import cleaning_sql as clean
from patloom.queries.maintenance_sql import VALID_CHANGES

TIMED_RELATIONSHIPS = f"""
    SELECT patent_id, inventor_id, company_id, greatest(inventor_at, company_at) AT TIME ZONE 'UTC' AS linked_at
    FROM ({clean.INVENTOR_FIRST_OCCURRENCES}) JOIN ({clean.COMPANY_FIRST_OCCURRENCES}) USING (patent_id)"""

LATEST_ABSTRACTS = f"""
    SELECT patent_id, abstract, row_id AS source_row_id, loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM ({clean.LATEST_ABSTRACT_ROWS})"""

COMPANY_TOTALS = f"""
    SELECT company_id, count(*) AS patent_count, min(company_at) AT TIME ZONE 'UTC' AS first_gain_at,
        max(company_at) AT TIME ZONE 'UTC' AS last_gain_at
    FROM ({clean.COMPANY_FIRST_OCCURRENCES}) GROUP BY company_id"""

DAILY_CHANGES = f"""
    SELECT CAST(CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AS window_start,
        count(*) FILTER (NOT withdrawn) AS upserts, count(*) FILTER (withdrawn) AS withdrawals,
        count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_changes
    FROM ({VALID_CHANGES}) GROUP BY ALL"""

UNASSIGNED_PATENTS = f"""
    SELECT patent_id, seen AT TIME ZONE 'UTC' AS first_seen_at, assigned AT TIME ZONE 'UTC' AS assigned_at
    FROM (SELECT patent_id, min(loaded_at) AS seen FROM ({clean.PATENT_ROWS}) GROUP BY ALL)
    LEFT JOIN (SELECT patent_id, min(company_at) AS assigned FROM ({clean.COMPANY_FIRST_OCCURRENCES}) GROUP BY ALL)
        USING (patent_id)
    WHERE seen + INTERVAL 720 HOUR < (SELECT max(loaded_at) FROM raw_patents)
        AND (assigned IS NULL OR assigned > seen + INTERVAL 720 HOUR)"""
