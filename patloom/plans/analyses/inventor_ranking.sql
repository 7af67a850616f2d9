-- The :top_n leading inventors with a rank that ties share. Everyone who outranks a leader is a leader too, so only
-- the short list is ranked.
WITH tally AS (
    SELECT inventor_id, count(DISTINCT patent_id) AS patent_count FROM relationships GROUP BY inventor_id
),
leaders AS (
    SELECT * FROM tally JOIN inventors USING (inventor_id) ORDER BY patent_count DESC, name, inventor_id LIMIT :top_n
)
SELECT
    row_number() OVER (ORDER BY patent_count DESC, name, inventor_id) AS position,
    name AS inventor_name,
    patent_count,
    CAST(rank() OVER (ORDER BY patent_count DESC) AS BIGINT) AS patent_rank
FROM leaders
ORDER BY position
