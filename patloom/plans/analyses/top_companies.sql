-- The :top_n companies with the most distinct patents.
WITH tally AS (
    SELECT company_id, count(DISTINCT patent_id) AS patent_count FROM relationships GROUP BY company_id
),
leaders AS (
    SELECT * FROM tally JOIN companies USING (company_id) ORDER BY patent_count DESC, name, company_id LIMIT :top_n
)
SELECT
    row_number() OVER (ORDER BY patent_count DESC, name, company_id) AS position,
    name AS company_name,
    patent_count
FROM leaders
ORDER BY position
