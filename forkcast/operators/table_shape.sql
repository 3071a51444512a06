-- Row and column counts of the four source tables.
SELECT 'restaurants' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(10 AS INT) AS n_cols FROM restaurants
UNION ALL SELECT 'diners' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(3 AS INT) AS n_cols FROM diners
UNION ALL SELECT 'food_orders' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(10 AS INT) AS n_cols FROM food_orders
UNION ALL SELECT 'reviews' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS INT) AS n_cols FROM reviews
