-- Distinct (city, area) pairs among restaurants, both non-null.
SELECT DISTINCT city, area FROM restaurants WHERE city IS NOT NULL AND area IS NOT NULL
