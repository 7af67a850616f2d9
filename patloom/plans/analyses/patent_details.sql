-- The newest hundred patent-inventor-company links with title and names.
WITH newest AS (
    SELECT patent_id, inventor_id, company_id, year, inventors.name AS inventor_name, companies.name AS company_name
    FROM relationships
    JOIN patents USING (patent_id)
    JOIN inventors USING (inventor_id)
    JOIN companies USING (company_id)
    ORDER BY year DESC NULLS LAST, patent_id, inventor_id, company_id
    LIMIT 100
)
SELECT
    row_number() OVER (ORDER BY newest.year DESC NULLS LAST, patent_id, inventor_id, company_id) AS position,
    patent_id,
    title,
    newest.year,
    inventor_name,
    company_name
FROM newest
JOIN patents USING (patent_id)
ORDER BY position
