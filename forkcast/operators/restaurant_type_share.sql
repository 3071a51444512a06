-- Count and percentage of each non-null restaurant type.
SELECT restaurant_type, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM restaurants WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
