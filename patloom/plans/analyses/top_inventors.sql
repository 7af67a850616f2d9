-- The :top_n inventors with the most distinct patents.
WITH tally AS (
    SELECT inventor_id, count(DISTINCT patent_id) AS patent_count FROM relationships GROUP BY inventor_id
),
leaders AS (
    SELECT * FROM tally JOIN inventors USING (inventor_id) ORDER BY patent_count DESC, name, inventor_id LIMIT :top_n
)
SELECT
    row_number() OVER (ORDER BY patent_count DESC, name, inventor_id) AS position,
    name AS inventor_name,
    patent_count
FROM leaders
ORDER BY position
