"""DuckDB SQL equivalents of the co-inventor edge and triangle count queries."""

from patloom.queries.cleaning_sql import INVENTOR_PAIRS

COINVENTOR_EDGES = f"""
    WITH pairs AS ({INVENTOR_PAIRS})
    SELECT a.inventor_id AS inventor_a, b.inventor_id AS inventor_b, count(*) AS shared_patents
    FROM pairs a JOIN pairs b ON a.patent_id = b.patent_id AND a.inventor_id < b.inventor_id GROUP BY ALL"""

INVENTOR_TRIANGLES = f"""
    WITH edges AS (SELECT inventor_a AS a, inventor_b AS b FROM ({COINVENTOR_EDGES})),
    degrees AS (
        SELECT inventor_id, count(*) AS degree FROM (SELECT unnest([a, b]) AS inventor_id FROM edges) GROUP BY 1),
    corners AS (
        SELECT unnest([x.a, x.b, y.b]) AS corner
        FROM edges x JOIN edges y ON y.a = x.b JOIN edges z ON z.a = x.a AND z.b = y.b)
    SELECT inventor_id, degree, count(corner) AS triangles,
        CASE WHEN degree > 1 THEN 2 * count(corner) / (degree * (degree - 1)) ELSE 0 END AS clustering
    FROM degrees LEFT JOIN corners ON corner = inventor_id GROUP BY inventor_id, degree"""
