"""DuckDB SQL for the rankings and reports, computed directly from the full relationships table."""

from patloom.queries.cleaning_sql import (
    PATENT_METADATA,
    CLEAN_COMPANIES,
    CLEAN_INVENTORS,
    PATENT_YEARS,
    RELATIONSHIPS,
)


def position(order_by: str) -> str:
    """Return the SQL for a 1-based row number aliased as ``position``."""
    return f"CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS position"


def share(count: str, total: str) -> str:
    """Return the SQL for ``count / total``, rounded half up to four decimal places."""
    return f"(({count} * 20000 + {total}) // nullif(2 * {total}, 0)) / 10000"


TOTAL_PATENTS = f"SELECT count(*) AS total_patents FROM ({PATENT_METADATA})"

RANKED_INVENTORS = f"""
    SELECT *, {position('patent_count DESC, name, inventor_id')},
        rank() OVER (ORDER BY patent_count DESC) AS patent_rank
    FROM (SELECT inventor_id, name, count(DISTINCT patent_id) AS patent_count
        FROM ({RELATIONSHIPS}) JOIN ({CLEAN_INVENTORS}) USING (inventor_id) GROUP BY ALL)"""

RANKED_COMPANIES = f"""
    SELECT *, {position('patent_count DESC, name, company_id')}, rank() OVER (ORDER BY patent_count DESC) AS patent_rank
    FROM (SELECT company_id, name, count(DISTINCT patent_id) AS patent_count
        FROM ({RELATIONSHIPS}) JOIN ({CLEAN_COMPANIES}) USING (company_id) GROUP BY ALL)"""

TOP_INVENTORS = f"SELECT position, name AS inventor_name, patent_count FROM ({RANKED_INVENTORS}) WHERE position <= 10"

TOP_COMPANIES = f"SELECT position, name AS company_name, patent_count FROM ({RANKED_COMPANIES}) WHERE position <= 10"

PATENTS_BY_COUNTRY = f"""
    SELECT country, count(DISTINCT patent_id) AS patent_count, {position('patent_count DESC, country')}
    FROM ({RELATIONSHIPS}) JOIN ({CLEAN_INVENTORS}) USING (inventor_id) GROUP BY country"""

PATENTS_BY_YEAR = (
    f"SELECT year, count(*) AS patent_count FROM ({PATENT_YEARS}) GROUP BY year"
)

DENORMALIZED_TABLE = f"""
    SELECT patent_id, inventor_id, company_id, title, filing_date, year, i.name AS inventor_name, country,
        c.name AS company_name
    FROM ({RELATIONSHIPS}) JOIN ({PATENT_METADATA}) USING (patent_id)
    JOIN ({CLEAN_INVENTORS}) i USING (inventor_id) JOIN ({CLEAN_COMPANIES}) c USING (company_id)"""

PATENT_DETAILS = f"""
    SELECT {position('year DESC NULLS LAST, patent_id, inventor_id, company_id')}, patent_id, title, year,
        inventor_name, company_name
    FROM ({DENORMALIZED_TABLE}) QUALIFY position <= 100"""

REPEAT_INVENTORS = f"""
    SELECT position, name AS inventor_name, patent_count AS patents, count(*) OVER () AS qualifying_inventors
    FROM ({RANKED_INVENTORS}) WHERE patent_count >= 2 QUALIFY position <= 10"""

INVENTOR_RANKING = f"""
    SELECT position, name AS inventor_name, patent_count, patent_rank FROM ({RANKED_INVENTORS}) WHERE position <= 10"""

COUNTRY_SHARE = f"""
    SELECT *, {share('patent_count', 'total_patents')} AS share
    FROM (SELECT country, position, patent_count, ({TOTAL_PATENTS}) AS total_patents FROM ({PATENTS_BY_COUNTRY}))
    WHERE position <= 10"""

STORED_ANALYSES = f"""
    WITH leaders AS (SELECT * FROM ({RANKED_INVENTORS}) WHERE position <= 25)
    SELECT 'top_inventors' AS query_name, position, name AS label, patent_count AS n FROM leaders
    UNION ALL SELECT 'top_companies', position, name, patent_count FROM ({RANKED_COMPANIES}) WHERE position <= 25
    UNION ALL SELECT 'patents_by_country', position, country, patent_count FROM ({PATENTS_BY_COUNTRY})
    UNION ALL SELECT 'patents_by_year', {position('year')}, CAST(year AS TEXT), patent_count FROM ({PATENTS_BY_YEAR})
    UNION ALL SELECT 'patent_details', position, patent_id, year FROM ({PATENT_DETAILS})
    UNION ALL SELECT 'repeat_inventors', position, name, patent_count FROM leaders WHERE patent_count >= 2
    UNION ALL SELECT 'inventor_ranking', position, name, patent_rank FROM leaders"""

CSV_REPORT_LINES = f"""
    SELECT 'top_inventors' AS section, position, inventor_name AS label, patent_count AS n FROM ({TOP_INVENTORS})
    UNION ALL SELECT 'top_companies', * FROM ({TOP_COMPANIES})
    UNION ALL SELECT 'country_trends', position, country, patent_count FROM ({PATENTS_BY_COUNTRY})
    UNION ALL SELECT 'trends_over_time', {position('year')}, year::TEXT, patent_count FROM ({PATENTS_BY_YEAR})"""

JSON_REPORT = f"""
    SELECT ({TOTAL_PATENTS}) AS total_patents,
        ARRAY(SELECT struct_pack(name := inventor_name, patents := patent_count) FROM ({TOP_INVENTORS})
            ORDER BY position) AS top_inventors,
        ARRAY(SELECT struct_pack(name := company_name, patents := patent_count) FROM ({TOP_COMPANIES})
            ORDER BY position) AS top_companies,
        ARRAY(SELECT struct_pack(country, share) FROM ({COUNTRY_SHARE}) ORDER BY position) AS top_countries"""

TEXT_REPORT = f"""
    SELECT CAST(row_number() OVER (ORDER BY part, place) AS INT) AS line_no, line FROM (
        SELECT * FROM (VALUES (0, 0, '================== PATENT REPORT =================='), (1, 0, 'Top Inventors:'),
            (2, 0, 'Top Companies:'), (3, 0, 'Top Countries:')) fixed(part, place, line)
        UNION ALL SELECT 0, 1, printf('Total Patents: %,d', total_patents) FROM ({TOTAL_PATENTS})
        UNION ALL SELECT list_position(['top_inventors', 'top_companies', 'country_trends'], section), position,
            printf('  %d. %s - %,d', position, label, n)
        FROM ({CSV_REPORT_LINES}) WHERE position <= 10 AND section <> 'trends_over_time')"""
