-- Distinct cities and restaurant types of restaurants, null included.
SELECT DISTINCT 'city' AS column_name, city AS value FROM restaurants
UNION ALL
SELECT DISTINCT 'restaurant_type', restaurant_type FROM restaurants
