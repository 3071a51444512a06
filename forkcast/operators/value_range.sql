-- Smallest and largest diner age and order amount.
SELECT 'diners' AS table_name, 'age' AS column_name, CAST(min(age) AS DOUBLE) AS min, CAST(max(age) AS DOUBLE) AS max FROM diners
UNION ALL
SELECT 'food_orders', 'total_amount', min(total_amount), max(total_amount) FROM food_orders
