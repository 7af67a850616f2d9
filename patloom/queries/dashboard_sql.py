"""DuckDB reference SQL for the dashboard datasets."""

from patloom.queries import cleaning_sql as clean
from patloom.queries.reports_sql import (
    PATENTS_BY_COUNTRY,
    PATENTS_BY_YEAR,
    RANKED_COMPANIES,
    RANKED_INVENTORS,
    position,
)

TABLE_SIZES = f"""
    SELECT 1 AS position, 'patents' AS table_name, count(*) AS row_count FROM ({clean.PATENT_METADATA})
    UNION ALL SELECT 2, 'inventors', count(*) FROM ({clean.CLEAN_INVENTORS})
    UNION ALL SELECT 3, 'companies', count(*) FROM ({clean.CLEAN_COMPANIES})
    UNION ALL SELECT 4, 'relationships', count(*) FROM ({clean.RELATIONSHIPS})"""

NUMBERED_CARDS = f"""
    SELECT position, 'Total ' || upper(table_name[1]) || table_name[2:] AS metric, row_count AS value
    FROM ({TABLE_SIZES})"""

SUMMARY_CARDS = f"SELECT metric, value FROM ({NUMBERED_CARDS})"

YEAR_TREND = f"SELECT {position('year')}, * FROM ({PATENTS_BY_YEAR})"

RECENT_YEARS = (
    f"SELECT {position('year DESC')}, * FROM ({PATENTS_BY_YEAR}) QUALIFY position <= 15"
)

COMPANY_CHART = f"""
    SELECT {position('patent_count DESC, company_id')}, *
    FROM (SELECT company_id, patent_count, name FROM ({RANKED_COMPANIES})) QUALIFY position <= 15"""

INVENTOR_CHART = f"""
    SELECT {position('patent_count DESC, inventor_id')}, *
    FROM (SELECT inventor_id, patent_count, name FROM ({RANKED_INVENTORS})) QUALIFY position <= 15"""

COUNTRY_CHART = f"SELECT position, country, patent_count FROM ({PATENTS_BY_COUNTRY}) WHERE position <= 15"

TABLE_PREVIEWS = " UNION ALL ".join(
    f"""(SELECT '{table_name}' AS table_name, {position(keys)}, CAST(to_json(t) AS TEXT) AS record
        FROM ({query}) t QUALIFY position <= 5)"""
    for table_name, query, keys in (
        ("patents", clean.CLEAN_PATENTS, "patent_id"),
        ("inventors", clean.CLEAN_INVENTORS, "inventor_id"),
        ("companies", clean.CLEAN_COMPANIES, "company_id"),
        ("relationships", clean.RELATIONSHIPS, "patent_id, inventor_id, company_id"),
        ("locations", clean.CLEAN_LOCATIONS, "location_id"),
    )
)

ABSTRACT_LENGTHS = f"SELECT patent_id, CAST(length(abstract) AS INT) AS abstract_length FROM ({clean.CLEAN_PATENTS})"

SAMPLED_ABSTRACT_LENGTHS = (
    f"SELECT * FROM ({ABSTRACT_LENGTHS}) ORDER BY md5('42:' || patent_id) LIMIT 5000"
)


def _histogram_sql(values_query: str) -> str:
    return f"""
        WITH data(v) AS ({values_query}),
        span AS (SELECT min(v) - pad AS lo, max(v) + pad AS hi
            FROM (SELECT v, if(min(v) OVER () = max(v) OVER (), 0.5, 0) AS pad FROM data) GROUP BY pad),
        bins AS (SELECT CAST(unnest(range(50)) AS INT) AS bin, lo, hi FROM span)
        SELECT bin, lo + bin * ((hi - lo) / 50) AS bin_start, lo + (bin + 1) * ((hi - lo) / 50) AS bin_end,
            count(v) AS n
        FROM bins LEFT JOIN data
            ON (v - lo) * 50 >= bin * (hi - lo) AND ((v - lo) * 50 < (bin + 1) * (hi - lo) OR bin = 49)
        GROUP BY ALL"""


def _density_sql(values_query: str) -> str:
    return f"""
        WITH data(v) AS ({values_query}),
        grid AS (SELECT CAST(unnest(range(200)) AS INT) AS point, * FROM (
            SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, list(v) AS vs
            FROM data HAVING hi > lo)),
        curve AS (SELECT *, list_avg([exp(-pow((x - v) / h, 2) / 2) FOR v IN vs]) / (h * sqrt(2 * pi())) AS estimate
            FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM grid))
        SELECT point, x, CASE WHEN estimate < 1e-15 THEN 0 ELSE estimate END AS density,
            density * n * (hi - lo) / 50 AS scaled
        FROM curve"""


_ABSTRACT_VALUES = f"SELECT length(abstract) FROM ({clean.CLEAN_PATENTS})"
_TITLE_VALUES = f"SELECT length(title) FROM ({clean.PATENT_METADATA})"

ABSTRACT_LENGTH_HISTOGRAM = _histogram_sql(_ABSTRACT_VALUES)
ABSTRACT_LENGTH_DENSITY = _density_sql(_ABSTRACT_VALUES)
TITLE_LENGTH_HISTOGRAM = _histogram_sql(_TITLE_VALUES)
TITLE_LENGTH_DENSITY = _density_sql(_TITLE_VALUES)

ABSTRACT_LENGTH_CHART = f"""
    SELECT 'bars' AS layer, (bin_start + bin_end) / 2 AS x, CAST(n AS DOUBLE) AS y FROM ({ABSTRACT_LENGTH_HISTOGRAM})
    UNION ALL SELECT 'curve', x, scaled FROM ({ABSTRACT_LENGTH_DENSITY})"""
