"""DuckDB reference SQL for the analytical queries, computed directly from the full bridge table."""

from patloom.queries import cleaning_sql as clean
from patloom.queries.cleaning_sql import first_per_key, tokenize
from patloom.queries.reports_sql import PATENTS_BY_YEAR, position

_TRIPLES = f"""
    SELECT patent_id, inventor_id, company_id, country, year
    FROM ({clean.RELATIONSHIPS}) JOIN ({clean.CLEAN_INVENTORS}) USING (inventor_id)
    LEFT JOIN ({clean.PATENT_YEARS}) USING (patent_id)"""

DATED_TRIPLES = f"SELECT * FROM ({_TRIPLES}) WHERE year IS NOT NULL"

_YEARLY_COMPANY_PATENT_COUNTS = f"SELECT company_id, year, count(DISTINCT patent_id) AS patent_count FROM ({DATED_TRIPLES}) GROUP BY ALL"

COUNTRY_YEAR_TRENDS = f"""
    WITH credits AS (
        SELECT *, 1 / count(*) OVER (PARTITION BY patent_id) AS credit
        FROM (SELECT DISTINCT patent_id, inventor_id, country, year FROM ({DATED_TRIPLES}))),
    yearly AS (
        SELECT country, year, count(DISTINCT patent_id) AS patent_count, sum(credit) AS fractional_count
        FROM credits GROUP BY ALL)
    SELECT y.*, y.patent_count / t.patent_count AS share, (y.patent_count - b.patent_count) / b.patent_count AS growth
    FROM yearly y JOIN ({PATENTS_BY_YEAR}) t ON t.year = y.year
    LEFT JOIN yearly b ON b.country = y.country AND b.year = y.year - 1"""

COUNTRY_FORECASTS = f"""
    WITH recent AS (SELECT * FROM ({DATED_TRIPLES}) WHERE year BETWEEN 2015 AND 2024),
    counts AS (
        SELECT country, year, count(DISTINCT patent_id) AS n
        FROM (SELECT country, unnest(range(2015, 2025)) AS year FROM recent GROUP BY country)
        LEFT JOIN recent USING (country, year) GROUP BY ALL),
    lines AS (SELECT country, regr_slope(n, year) AS m, regr_intercept(n, year) AS b FROM counts GROUP BY country)
    SELECT country, year, round(m, 4) AS slope, round(greatest(b + m * year, 0), 4) AS forecast
    FROM (SELECT *, unnest([2025, 2026, 2027]) AS year FROM lines)"""

COUNTRY_COLLABORATION = f"""
    WITH presence AS (
        SELECT *, count(*) OVER (PARTITION BY country) AS total FROM (
            SELECT DISTINCT patent_id, country FROM ({clean.INVENTOR_PAIRS})
            JOIN ({clean.CLEAN_INVENTORS}) USING (inventor_id) WHERE country NOT IN ('UNK', '')))
    SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_patents,
        count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM presence a JOIN presence b ON a.patent_id = b.patent_id AND a.country < b.country
    GROUP BY a.country, b.country, a.total, b.total"""

PATENT_COUNT_CUBE = f"""
    SELECT year, country, company_id, count(DISTINCT patent_id) AS patent_count
    FROM ({DATED_TRIPLES}) GROUP BY CUBE (year, country, company_id) HAVING count(*) > 0"""

TOP_COMPANIES_PER_YEAR = f"""
    WITH standings AS (
        SELECT year,
            CAST(row_number() OVER (PARTITION BY year ORDER BY patent_count DESC, name, company_id) AS INT) AS position,
            company_id, name AS company_name, patent_count
        FROM ({_YEARLY_COMPANY_PATENT_COUNTS}) JOIN ({clean.CLEAN_COMPANIES}) USING (company_id))
    SELECT s.*, b.position AS previous_position
    FROM standings s LEFT JOIN standings b ON b.company_id = s.company_id AND b.year = s.year - 1
    WHERE s.position <= 10"""

COMPANY_PORTFOLIOS = f"""
    SELECT company_id, name, count(DISTINCT patent_id) AS patent_count, count(DISTINCT inventor_id) AS inventor_count,
        count(DISTINCT country) AS country_count, count(DISTINCT patent_id) FILTER (owners > 1) AS co_owned_count,
        min(year) AS first_year, max(year) AS last_year,
        first(inventor_id ORDER BY together DESC, inventor_id) AS top_inventor_id
    FROM (SELECT *, count(DISTINCT company_id) OVER (PARTITION BY patent_id) AS owners,
        count(*) OVER (PARTITION BY company_id, inventor_id) AS together FROM ({_TRIPLES}))
    JOIN ({clean.CLEAN_COMPANIES}) USING (company_id) GROUP BY company_id, name"""

COMPANY_GROWTH = f"""
    WITH holdings AS ({_YEARLY_COMPANY_PATENT_COUNTS}),
    years AS (SELECT company_id, CAST(unnest(range(min(year), max(year) + 1)) AS INT) AS year FROM holdings GROUP BY 1)
    SELECT company_id, y.year,
        CAST(sum(CASE WHEN h.year = y.year THEN patent_count ELSE 0 END) AS BIGINT) AS patent_count,
        CAST(sum(CASE WHEN h.year > y.year - 5 THEN patent_count ELSE 0 END) AS BIGINT) AS five_year_count,
        CAST(sum(patent_count) AS BIGINT) AS cumulative_count
    FROM years y JOIN holdings h USING (company_id) WHERE h.year <= y.year GROUP BY company_id, y.year"""

OWNERSHIP_CONCENTRATION = f"""
    SELECT year, count(*) AS company_count, CAST(sum(patent_count) AS BIGINT) AS holding_count,
        sum(part * part) AS hhi, sum(part) FILTER (place <= 10) AS top_ten_share
    FROM (SELECT *, patent_count / sum(patent_count) OVER (PARTITION BY year) AS part,
        row_number() OVER (PARTITION BY year ORDER BY patent_count DESC) AS place FROM ({_YEARLY_COMPANY_PATENT_COUNTS}))
    GROUP BY year"""

COMPANY_CO_OWNERSHIP = f"""
    WITH holdings AS (SELECT *, count(*) OVER (PARTITION BY company_id) AS total FROM ({clean.COMPANY_PAIRS}))
    SELECT a.company_id AS company_a, b.company_id AS company_b, count(*) AS shared_patents,
        count(*) / a.total AS share_of_a, count(*) / b.total AS share_of_b
    FROM holdings a JOIN holdings b ON a.patent_id = b.patent_id AND a.company_id < b.company_id
    GROUP BY a.company_id, b.company_id, a.total, b.total"""

COMPANY_NAME_VARIANTS = f"""
    WITH keyed AS (
        SELECT company_id, regexp_replace(array_to_string({tokenize('name')}, ' '),
            '( (inc|corp|corporation|co|ltd|limited|llc|gmbh|ag))+$', '') AS name_key
        FROM ({clean.CLEAN_COMPANIES}) WHERE name <> 'Unknown Company'),
    holdings AS (
        SELECT *, count(patent_id) OVER (PARTITION BY company_id) AS own
        FROM keyed LEFT JOIN ({clean.COMPANY_PAIRS}) USING (company_id) WHERE name_key <> '')
    SELECT company_id, name_key, canonical_id, group_patent_count FROM keyed JOIN (
        SELECT name_key, first(company_id ORDER BY own DESC, company_id) AS canonical_id,
            count(DISTINCT patent_id) AS group_patent_count
        FROM holdings GROUP BY name_key HAVING count(DISTINCT company_id) > 1) USING (name_key)"""

INVENTOR_CAREERS = f"""
    WITH triples AS ({_TRIPLES}),
    active AS (SELECT DISTINCT inventor_id, year FROM triples WHERE year IS NOT NULL),
    runs AS (
        SELECT inventor_id, count(*) AS streak
        FROM (SELECT *, year - rank() OVER (PARTITION BY inventor_id ORDER BY year) AS run FROM active)
        GROUP BY inventor_id, run)
    SELECT inventor_id, count(DISTINCT patent_id) AS patent_count, count(DISTINCT company_id) AS company_count,
        rank() OVER (ORDER BY patent_count DESC) AS patent_rank, min(year) AS first_year, max(year) AS last_year,
        CAST(coalesce(max(streak), 0) AS INT) AS longest_streak
    FROM triples LEFT JOIN runs USING (inventor_id) GROUP BY inventor_id"""

_YEARLY_EMPLOYERS = f"SELECT inventor_id, year, company_id, count(*) AS n FROM ({DATED_TRIPLES}) GROUP BY ALL"

INVENTOR_MOVES = f"""
    WITH main AS ({first_per_key(_YEARLY_EMPLOYERS, 'inventor_id, year', 'n DESC, company_id')})
    SELECT m.inventor_id, m.year, b.year AS previous_year, b.company_id AS from_company_id,
        m.company_id AS to_company_id
    FROM main m ASOF JOIN main b ON b.inventor_id = m.inventor_id AND m.year > b.year
    WHERE b.company_id <> m.company_id"""

TALENT_FLOWS = f"""
    WITH moves AS ({INVENTOR_MOVES})
    SELECT company_id, year, coalesce(won, 0) AS arrivals, coalesce(lost, 0) AS departures, arrivals - departures AS net
    FROM (SELECT to_company_id AS company_id, year, count(*) AS won FROM moves GROUP BY ALL)
    FULL JOIN (SELECT from_company_id AS company_id, year, count(*) AS lost FROM moves GROUP BY ALL)
        USING (company_id, year)"""

COHORT_RETENTION = f"""
    WITH active AS (SELECT * FROM ({clean.INVENTOR_PAIRS}) JOIN ({clean.PATENT_YEARS}) USING (patent_id)),
    cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size
        FROM (SELECT inventor_id, min(year) AS cohort_year FROM active GROUP BY ALL))
    SELECT cohort_year, year - cohort_year AS years_since, count(DISTINCT inventor_id) AS active_inventors, cohort_size,
        count(DISTINCT inventor_id) / cohort_size AS retention
    FROM active JOIN cohorts USING (inventor_id) GROUP BY cohort_year, year, cohort_size"""

TEAM_SIZES = f"""
    SELECT year, count(*) AS patent_count, count(*) FILTER (size = 1) AS solo_count, avg(size) AS mean_size,
        median(size) AS median_size, max(size) AS max_size
    FROM (SELECT patent_id, count(*) AS size FROM ({clean.INVENTOR_PAIRS}) GROUP BY ALL)
    JOIN ({clean.PATENT_YEARS}) USING (patent_id) GROUP BY year"""

DUPLICATE_INVENTORS = f"""
    SELECT company_id, name_key, list_sort(list(DISTINCT inventor_id)) AS inventor_ids,
        count(DISTINCT patent_id) AS patent_count
    FROM ({clean.RELATIONSHIPS}) JOIN (
        SELECT inventor_id, array_to_string({tokenize('name')}, ' ') AS name_key
        FROM ({clean.CLEAN_INVENTORS}) WHERE name <> 'Unknown Inventor') USING (inventor_id)
    WHERE name_key <> '' GROUP BY ALL HAVING count(DISTINCT inventor_id) > 1"""

PATENT_DOCUMENTS = f"""
    SELECT patent_id, title, abstract, filing_date, coalesce(people, []) AS inventors, coalesce(owners, []) AS companies
    FROM ({clean.CLEAN_PATENTS})
    LEFT JOIN (SELECT patent_id, list(struct_pack(inventor_id, name, country) ORDER BY inventor_id) AS people
        FROM ({clean.INVENTOR_PAIRS}) JOIN ({clean.CLEAN_INVENTORS}) USING (inventor_id) GROUP BY 1) USING (patent_id)
    LEFT JOIN (SELECT patent_id, list(struct_pack(company_id, name) ORDER BY company_id) AS owners
        FROM ({clean.COMPANY_PAIRS}) JOIN ({clean.CLEAN_COMPANIES}) USING (company_id) GROUP BY 1) USING (patent_id)"""

RISING_TITLE_TERMS = f"""
    WITH counts AS (
        SELECT word, count(DISTINCT patent_id) FILTER (year BETWEEN 2015 AND 2019) AS earlier_count,
            count(DISTINCT patent_id) FILTER (year BETWEEN 2020 AND 2024) AS recent_count,
            (recent_count + 1) / (earlier_count + 1) AS growth
        FROM (SELECT *, unnest({tokenize('title')}) AS word FROM ({clean.PATENT_METADATA}) WHERE title <> 'Unknown Title')
        GROUP BY word HAVING recent_count > 0)
    SELECT word, {position('growth DESC, recent_count DESC, word')}, earlier_count, recent_count, growth
    FROM counts QUALIFY position <= 100"""

KEYWORD_MATCHES = f"""
    WITH texts AS (
        SELECT *, len(words) AS l, avg(len(words)) OVER () AS a, count(*) OVER () AS n
        FROM (SELECT patent_id, title, {tokenize("title || ' ' || abstract")} AS words FROM ({clean.CLEAN_PATENTS}))),
    hits AS (
        SELECT patent_id, title, l, a, n, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
        FROM (SELECT *, unnest(words) AS word FROM texts) WHERE word IN ('porous', 'battery', 'separator')
        GROUP BY patent_id, title, l, a, n, word),
    scores AS (
        SELECT patent_id, title,
            sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
        FROM hits GROUP BY ALL)
    SELECT patent_id, {position('round(score, 6) DESC, patent_id')}, title, score FROM scores QUALIFY position <= 100"""
