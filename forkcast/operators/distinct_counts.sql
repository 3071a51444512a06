-- Exact number of distinct non-null cuisines and areas.
SELECT 'cuisine_type' AS column_name, CAST(count(DISTINCT cuisine_type) AS BIGINT) AS n_distinct FROM restaurants
UNION ALL
SELECT 'area', CAST(count(DISTINCT area) AS BIGINT) FROM restaurants
