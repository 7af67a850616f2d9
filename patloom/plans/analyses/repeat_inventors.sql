-- The :top_n leaders among inventors with at least two patents, and how many such inventors there are.
WITH tally AS (
    SELECT inventor_id, count(DISTINCT patent_id) AS patents FROM relationships GROUP BY inventor_id HAVING patents >= 2
),
qualifying AS (
    SELECT inventor_id, name, patents FROM tally JOIN inventors USING (inventor_id)
),
leaders AS (
    SELECT * FROM qualifying ORDER BY patents DESC, name, inventor_id LIMIT :top_n
)
SELECT
    row_number() OVER (ORDER BY patents DESC, name, inventor_id) AS position,
    name AS inventor_name,
    patents,
    (SELECT count(*) FROM qualifying) AS qualifying_inventors
FROM leaders
ORDER BY position
