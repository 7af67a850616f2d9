-- Patents per known year, linked or not, oldest year first.
SELECT row_number() OVER (ORDER BY year) AS position, year, count(*) AS patent_count
FROM patents
WHERE year IS NOT NULL
GROUP BY year
ORDER BY position
