-- Distinct patents per inventor country, most first.
WITH presence AS (
    SELECT DISTINCT country, patent_id FROM relationships JOIN inventors USING (inventor_id)
)
SELECT country, count(*) AS patent_count, row_number() OVER (ORDER BY count(*) DESC, country) AS position
FROM presence
GROUP BY country
ORDER BY position
