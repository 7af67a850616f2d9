"""DuckDB SQL equivalents of the listing queries."""

from patloom.queries import cleaning_sql as clean
from patloom.queries.reports_sql import (
    RANKED_COMPANIES,
    RANKED_INVENTORS,
    TOP_COMPANIES,
    TOTAL_PATENTS,
    position,
    share,
)

LARGEST_TEAMS = f"""
    SELECT {position('count(*) DESC, patent_id')}, patent_id, count(*) AS inventor_count
    FROM ({clean.INVENTOR_PAIRS}) GROUP BY patent_id QUALIFY position <= 10"""

INVENTOR_DIRECTORY = (
    f"SELECT name AS inventor_name, inventor_id FROM ({clean.CLEAN_INVENTORS})"
)

INVENTOR_SAMPLE = f"SELECT * FROM ({clean.CLEAN_INVENTORS}) ORDER BY md5('42:' || inventor_id) LIMIT 5000"

PATENTS_PER_INVENTOR = f"SELECT inventor_id, patent_count FROM ({RANKED_INVENTORS})"

RETURNING_INVENTORS = f"SELECT inventor_id, patent_count, name FROM ({RANKED_INVENTORS}) WHERE patent_count >= 2"

INVENTORS_PER_COUNTRY = f"SELECT country, count(*) AS inventor_count FROM ({clean.CLEAN_INVENTORS}) GROUP BY country"

COUNTRIES_BY_INVENTORS = f"SELECT {position('inventor_count DESC, country')}, * FROM ({INVENTORS_PER_COUNTRY})"

PATENTS_PER_COMPANY = f"SELECT company_id, patent_count, name FROM ({RANKED_COMPANIES})"

COMPANY_RANKS = (
    f"SELECT company_id, patent_count, name, patent_rank FROM ({RANKED_COMPANIES})"
)

COMPANY_SHARES = f"""
    SELECT *, {share('patent_count', 'total_patents')} AS share
    FROM (SELECT *, ({TOTAL_PATENTS}) AS total_patents FROM ({PATENTS_PER_COMPANY}))"""

COMPANY_CAPTIONS = (
    f"SELECT *, printf('%,d', patent_count) AS caption FROM ({PATENTS_PER_COMPANY})"
)

TOP_COMPANIES_JSON = f"""
    SELECT CAST(to_json(ARRAY(
        SELECT struct_pack(company_name, patent_count) FROM ({TOP_COMPANIES}) ORDER BY position)) AS TEXT) AS leaders"""

BRIDGE_WITH_INVENTOR_NAMES = f"""
    SELECT r.*, name FROM ({clean.RELATIONSHIPS}) r JOIN ({clean.CLEAN_INVENTORS}) USING (inventor_id)"""

BRIDGE_WITH_COUNTRIES = f"""
    SELECT r.*, country FROM ({clean.RELATIONSHIPS}) r LEFT JOIN ({clean.CLEAN_INVENTORS}) USING (inventor_id)"""
